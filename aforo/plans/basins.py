"""Every basin's monthly record, and what can be learned from it.

The panel puts a basin's rain, river level and pH beside the climate index and the
reservoir storage that belong to it by ``basin_links``. It has one row per basin and
calendar month, so everything here that looks at a basin's months together is bounded
by the calendar, however large the feeds are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.functions.parsing import month_index, month_start, nan_to_null
from aforo.operators import impute, profiling, scaling, series
from aforo.plans import climate, hydrology, macro, masters
from aforo.sources import index_text, reservoirs, river
from aforo.sources.sinks import publish
from aforo.sources.tables import output_dir, read_table

BASIN = "basin_code"
SOURCE = "index_source"
OBSERVED = ["precipitation", "level", "ph"]
MEASURES = [*OBSERVED, "climate_index", "volume"]
# What the index tables write for a missing month.
INDEX_FILL_VALUE = -99.9

# An episode lasts at least so many months with an index this far from zero.
EPISODE_MONTHS = 5
EPISODE_INDEX = 0.5
PHASES = {"el_nino": 1, "la_nina": -1}
NEUTRAL = "neutral"

DRIVERS = ["precipitation", "ph", "climate_index", "volume"]
MAX_LAG = 12


# ---------------------------------------------------------------- transforms


def monthly_index(lines: DataFrame) -> DataFrame:
    """Mean index value per source and month over all years, fill values left out."""
    values = macro.index_series_from_lines(lines, "0001-01-31", "9999-12-31").where(F.col("value") != INDEX_FILL_VALUE)
    by_month = values.groupBy(F.col("source").alias(SOURCE), month_start("month_end").alias("month"))
    return by_month.agg(F.avg("value").alias("climate_index"))


def monthly_region_volume(reservoir_raw: DataFrame) -> DataFrame:
    """Mean daily volume of each region's total per month."""
    days = reservoirs.typed_reservoirs(reservoir_raw).where(F.col("reservoir_code").startswith("AGG-"))
    return days.groupBy("region", month_start("day").alias("month")).agg(F.avg(nan_to_null("useful_volume")).alias("volume"))


def observed_layers(clean: DataFrame, raw_readings: DataFrame, lab: DataFrame, stations: DataFrame) -> DataFrame:
    """Per basin every month from its first to its last observation: mean rain, level
    (spikes above the technical ceiling left out) and pH, null where there is none."""
    readings = river.valid_readings(raw_readings, ["reading_id", masters.STATION, "observed_at", "value"])
    layers = {
        "precipitation": masters.climate_layer(clean, stations),
        "level": hydrology.basin_monthly_level(river.under_ceiling(readings), stations),
        "ph": masters.ph_layer(lab, stations),
    }
    fused = masters.fuse_monthly(layers, [BASIN, "month"]).where(F.coalesce(*OBSERVED).isNotNull())
    return series.densify_months(fused.where(F.col(BASIN).isNotNull()), [BASIN])


def add_context(observed: DataFrame, links: DataFrame, index: DataFrame, volume: DataFrame) -> DataFrame:
    """Each basin's months with the index and reservoir volume that it is linked to."""
    linked = observed.join(links.select(BASIN, "region", SOURCE), BASIN, "left")
    out = linked.join(index, [SOURCE, "month"], "left").join(volume, ["region", "month"], "left")
    return out.select(BASIN, "month", *MEASURES)


def phase_episodes(wide: DataFrame) -> DataFrame:
    """El Niño and La Niña episodes per index source: unbroken runs of at least
    ``EPISODE_MONTHS`` calendar months whose three-month mean anomaly, rounded to two
    decimals, reaches ``EPISODE_INDEX`` on one side of zero.

    A month without a mean, because an anomaly is missing around it, ends a run.
    """
    months = index_text.unpivot_index_table(wide).where(F.col("month").isNotNull()).select("source", "month", "value").distinct()
    known = months.where(F.col("value").isNotNull() & ~F.isnan("value") & (F.col("value") != INDEX_FILL_VALUE))
    known = known.withColumn("at", month_index("month"))
    own = Window.partitionBy("source").orderBy("at")
    complete = (F.lag("at").over(own) == F.col("at") - 1) & (F.lead("at").over(own) == F.col("at") + 1)
    three = F.lag("value").over(own) + F.col("value") + F.lead("value").over(own)
    smooth = known.select("source", "month", "at", F.when(complete, F.round(three / 3, 2)).alias("index"))

    phase = F.lit(None).cast("string")
    for name, side in PHASES.items():
        phase = F.when(F.col("index") * side >= EPISODE_INDEX, name).otherwise(phase)
    phased = smooth.withColumn("phase", phase).where(F.col("phase").isNotNull())
    # Consecutive months keep the same distance to their number among the phase's months.
    number = F.row_number().over(Window.partitionBy("source", "phase").orderBy("at"))
    runs = phased.withColumn("run", F.col("at") - number).groupBy("source", "phase", "run").agg(
        F.min("month").alias("start_month"),
        F.max("month").alias("end_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.max_by("index", F.abs("index")).alias("peak"),
    )
    return runs.where(F.col("months") >= EPISODE_MONTHS).select("source", "start_month", "phase", "end_month", "months", "peak")


def phase_response(panel: DataFrame, links: DataFrame, episodes: DataFrame, sources: DataFrame) -> DataFrame:
    """Per basin and phase: mean rain and level next to their normals, the basin's means
    for the same calendar months over all years.

    Episodes are spread over their months, so months meet their phase by equality, not
    by comparing every month with every episode. Basins without an index in ``sources``
    are left out.
    """
    spread = F.explode(F.sequence("start_month", "end_month", F.expr("INTERVAL 1 MONTH"))).alias("month")
    phases = episodes.select(F.col("source").alias(SOURCE), "phase", spread)
    linked = links.select(BASIN, SOURCE).join(sources.select(F.col("source").alias(SOURCE)).distinct(), SOURCE)
    same_month = Window.partitionBy(BASIN, F.month("month"))
    normals = {f"{c}_normal": F.when(F.col(c).isNotNull(), F.avg(c).over(same_month)) for c in ("precipitation", "level")}
    rows = panel.withColumns(normals).join(linked, BASIN).join(phases, [SOURCE, "month"], "left")
    return rows.groupBy(BASIN, F.coalesce("phase", F.lit(NEUTRAL)).alias("phase")).agg(
        F.count(F.lit(1)).alias("months"),
        *[F.avg(c).alias(c) for c in ("precipitation", "precipitation_normal", "level", "level_normal")],
    )


def driver_lags(panel: DataFrame, drivers: list[str] = DRIVERS, max_lag: int = MAX_LAG) -> DataFrame:
    """Per basin, driver and lag: the correlation of the driver with the river level so
    many calendar months later, where it is defined.

    The panel has every month, so a later level is so many rows on. One window gives all
    lags and one aggregation all correlations.
    """
    own = Window.partitionBy(BASIN).orderBy("month")
    later = F.array(*[F.lead("level", lag).over(own) for lag in range(max_lag + 1)])
    rows = panel.select(BASIN, *drivers, later.alias("levels"))
    rows = rows.select(BASIN, *drivers, F.posexplode("levels").alias("lag", "level")).where(F.col("level").isNotNull())
    named = F.inline(F.array(*[F.struct(F.lit(d).alias("driver"), F.col(d).alias("value")) for d in drivers]))
    pairs = rows.select(BASIN, "lag", "level", named).where(F.col("value").isNotNull())
    varied = (F.min("value") < F.max("value")) & (F.min("level") < F.max("level"))
    out = pairs.groupBy(BASIN, "driver", "lag").agg(
        F.count(F.lit(1)).alias("pairs"), F.when(varied, profiling.pearson("value", "level")).alias("r")
    )
    return out.where(F.col("r").isNotNull())


def fill_panel(panel: DataFrame, links: DataFrame, index: DataFrame) -> DataFrame:
    """The panel without gaps, for basins that have a river level.

    Rain, level and pH are carried forward, then back; the index takes its source's
    overall mean; the volume takes the basin's mean for the calendar month, then its
    mean over what is filled so. What is still missing is 0.
    """
    has_level = F.count("level").over(Window.partitionBy(BASIN)) > 0
    rows = panel.withColumn("_has", has_level).where("_has").drop("_has")
    rows = series.fill_forward_backward(rows, [BASIN], "month", OBSERVED)
    means = index.groupBy(SOURCE).agg(F.avg("climate_index").alias("_mean"))
    of_basin = links.select(BASIN, SOURCE).join(means, SOURCE).select(BASIN, "_mean")
    rows = rows.join(of_basin, BASIN, "left").withColumn("climate_index", F.coalesce("climate_index", "_mean")).drop("_mean")
    rows = impute.seasonal_mean_impute(rows, [BASIN], "month", "volume")
    rows = impute.mean_impute(rows, [BASIN], "volume")
    return rows.select(BASIN, "month", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in MEASURES])


def training_windows(filled: DataFrame, length: int = 12, cutoff: str = "2023-12-31") -> DataFrame:
    """Training samples: per basin and month, ``length`` months up to it of all measures,
    scaled to [0, 1] over the basin, with the next month's scaled level as target."""
    own = Window.partitionBy(BASIN).orderBy("month")
    rows = scaling.minmax_scale_over(filled, [BASIN], MEASURES)
    samples = rows.select(
        BASIN,
        "month",
        F.collect_list(F.array(*MEASURES)).over(own.rowsBetween(1 - length, 0)).alias("window"),
        F.lead("level").over(own).alias("target"),
    )
    next_end = F.last_day(F.add_months("month", 1))
    split = F.when(next_end <= F.to_date(F.lit(cutoff)), "train").otherwise("validation").alias("split")
    return samples.where((F.size("window") == length) & F.col("target").isNotNull()).select("*", split)


def against_earlier_years(panel: DataFrame) -> DataFrame:
    """Every known value of the panel beside the basin's values of the same calendar month
    in earlier years: their number and mean, and how many were higher and lower.

    Values are compared to six decimals. Later months never change a row.
    """
    named = F.inline(F.array(*[F.struct(F.lit(m).alias("indicator"), F.col(m).alias("value")) for m in MEASURES]))
    values = panel.select(BASIN, "month", named).where(F.col("value").isNotNull())
    same_month = Window.partitionBy(BASIN, "indicator", F.month("month")).orderBy("month")
    earlier = same_month.rowsBetween(Window.unboundedPreceding, -1)
    rows = values.withColumns(
        {
            "normal": F.avg("value").over(earlier),
            "_now": F.round("value", 6),
            "_then": F.collect_list(F.round("value", 6)).over(earlier),
        }
    )
    return rows.select(
        BASIN,
        "month",
        "indicator",
        "value",
        "normal",
        F.size("_then").alias("years"),
        F.size(F.filter("_then", lambda x: x > F.col("_now"))).alias("higher"),
        F.size(F.filter("_then", lambda x: x < F.col("_now"))).alias("lower"),
    )


# ------------------------------------------------------------------- queries


def build_panel(spark: SparkSession, root: str) -> DataFrame:
    observed = observed_layers(
        climate.clean_climate(read_table(spark, root, "climate_monthly")),
        read_table(spark, root, "river_readings"),
        read_table(spark, root, "lab_results"),
        read_table(spark, root, "stations"),
    )
    index = monthly_index(read_table(spark, root, "index_lines"))
    volume = monthly_region_volume(read_table(spark, root, "reservoir_daily"))
    return add_context(observed, read_table(spark, root, "basin_links"), index, volume)


def basin_context_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every basin's full monthly record with its own index and reservoirs; published."""
    path = publish(build_panel(spark, root), output_dir(spark), "basin_context_panel")
    return spark.read.parquet(path)


def basin_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """What is unusual in each basin's months, next to earlier years; published."""
    path = publish(against_earlier_years(build_panel(spark, root)), output_dir(spark), "basin_monthly_report")
    return spark.read.parquet(path)


def climate_phase_episodes(spark: SparkSession, root: str) -> DataFrame:
    """El Niño and La Niña episodes of each climate index source."""
    return phase_episodes(read_table(spark, root, "index_wide"))


def basin_phase_response(spark: SparkSession, root: str) -> DataFrame:
    """How rain and river level differ from normal in each phase, per basin."""
    wide = read_table(spark, root, "index_wide")
    return phase_response(build_panel(spark, root), read_table(spark, root, "basin_links"), phase_episodes(wide), wide)


def level_driver_lags(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each driver goes with the river level up to a year later, per basin."""
    return driver_lags(build_panel(spark, root))


def knn_impute(spark: SparkSession, root: str) -> DataFrame:
    """Each basin's missing values from its nearest complete months."""
    return impute.knn_impute(build_panel(spark, root), [BASIN], "month", MEASURES)


def mice_impute(spark: SparkSession, root: str) -> DataFrame:
    """Each basin's missing values by chained regressions on its other measures."""
    return impute.chained_impute(build_panel(spark, root), [BASIN], "month", MEASURES)


def basin_training_windows(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month training samples of all measures per basin; published by split."""
    index = monthly_index(read_table(spark, root, "index_lines"))
    filled = fill_panel(build_panel(spark, root), read_table(spark, root, "basin_links"), index)
    path = publish(training_windows(filled), output_dir(spark), "basin_training_windows", partition_by=["split"])
    return spark.read.parquet(path).select(BASIN, "month", "window", "target", "split")
