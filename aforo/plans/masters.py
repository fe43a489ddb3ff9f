"""Fusing the layers: climate, river level, water quality, climate index and
reservoir storage on one monthly timeline per basin.

Layers are fused by a union followed by one group-by on (basin, month),
instead of chained full outer joins: one shuffle with partial aggregation,
and a (basin, month) present in any layer appears once. Each layer
contributes at most one value per (basin, month), so ``first`` with nulls
ignored picks it, and a layer present with only nulls stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.parsing import clean_numeric_text, feed_day, feed_timestamp, key_to_month, month_start
from aforo.functions.text import trim_space
from aforo.operators import impute, scaling, series
from aforo.plans import climate, hydrology, macro, water_quality
from aforo.sources import river
from aforo.sources.tables import materialize, read_table

BASIN = "basin_code"
STATION = "station_code"
# Regional total whose storage the enrichment example attaches to climate rows.
EXAMPLE_REGION_TOTAL = "AGG-R00-000"
PH_PARAMETER = "PH"


# ---------------------------------------------------------------- transforms


def fuse_monthly(layers: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """Union layers of (keys, value) rows, one value column per layer, and
    keep one row per key with each layer's value (null where absent)."""
    names = list(layers)
    types = {name: df.schema[name].dataType for name, df in layers.items()}
    parts = []
    for name, df in layers.items():
        parts.append(df.select(*keys, *[(F.col(name) if n == name else F.lit(None).cast(types[n])).alias(n) for n in names]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*keys).agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])


def climate_layer(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean non-null precipitation per basin and month, identical rows once."""
    rows = climate.with_basins(climate.distinct_climate(clean), stations)
    rows = rows.select(BASIN, key_to_month(climate.KEY).alias("month"), "precipitation_mm").where(F.col("month").isNotNull())
    return rows.groupBy(BASIN, "month").agg(F.avg("precipitation_mm").alias("precipitation"))


def level_layer(raw_readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean valid level per basin and month of observation."""
    readings = river.valid_readings(raw_readings, ["reading_id", STATION, "observed_at", "value"])
    return hydrology.basin_monthly_level(readings, stations)


def ph_layer(lab: DataFrame, stations: DataFrame, parameter: str = PH_PARAMETER) -> DataFrame:
    """Mean pH per basin and month of sampling (results read with detection
    limits and decimal commas)."""
    rows = lab.where(trim_space("parameter") == parameter).select(
        STATION, month_start(feed_timestamp("sample_date")).alias("month"), clean_numeric_text("result").alias("value")
    )
    rows = rows.where(F.col("month").isNotNull()).join(stations.select(STATION, BASIN), STATION, "inner")
    return rows.groupBy(BASIN, "month").agg(F.avg("value").alias("ph"))


def fuse_layers(clean: DataFrame, raw_readings: DataFrame, lab: DataFrame, stations: DataFrame) -> DataFrame:
    """Climate, level and pH layers per basin and month start, full outer."""
    layers = {
        "precipitation": climate_layer(clean, stations),
        "level": level_layer(raw_readings, stations),
        "ph": ph_layer(lab, stations),
    }
    return fuse_monthly(layers, [BASIN, "month"]).select(BASIN, "month", "precipitation", "level", "ph")


# Index values from here down mark a missing month.
INDEX_FILL_VALUE = -99.0
REGION = "reservoir_code"


def region_monthly_volume(reservoir_raw: DataFrame, code: str) -> DataFrame:
    """Mean non-null daily volume per calendar month of one reservoir code,
    days with unparsable dates dropped, repeats counted as stored."""
    rows = reservoir_raw.where(F.col("reservoir_code") == code).select(feed_day("obs_date").alias("day"), "useful_volume")
    rows = rows.where(F.col("day").isNotNull())
    return rows.groupBy(month_start("day").alias("month")).agg(F.avg("useful_volume").alias("volume"))


def regional_volume(reservoir_raw: DataFrame, region_total: str | None = None) -> DataFrame:
    """Per month, the sum of all regional totals' mean volumes (or one total's).
    A gap in a region's series takes that region's seasonal mean, then its mean.
    A month that some region's series does not reach has no sum."""
    chosen = F.col(REGION).startswith("AGG-") if region_total is None else F.col(REGION) == region_total
    days = reservoir_raw.where(chosen).select(REGION, feed_day("obs_date").alias("day"), "useful_volume")
    monthly = days.where(F.col("day").isNotNull()).groupBy(REGION, month_start("day").alias("month"))
    dense = series.densify_months(monthly.agg(F.avg("useful_volume").alias("volume")), [REGION])
    filled = impute.mean_impute(impute.seasonal_mean_impute(dense, [REGION], "month", "volume"), [REGION], "volume")
    filled = materialize(filled)
    regions = filled.select(REGION).distinct().count()
    summed = filled.groupBy("month").agg(F.sum("volume").alias("reservoir_volume"), F.count("volume").alias("regions"))
    return summed.where(F.col("regions") == regions).drop("regions")


def enrich_climate_by_month(clean: DataFrame, reservoir_raw: DataFrame, code: str = EXAMPLE_REGION_TOTAL) -> DataFrame:
    """Every clean climate row with the region's mean volume for its month.
    The volume side has one row per month (a bounded calendar)."""
    vol = region_monthly_volume(reservoir_raw, code)
    rows = clean.select(STATION, climate.KEY, "precipitation_mm", key_to_month(climate.KEY).alias("month"))
    return rows.join(vol, "month", "left").select(STATION, climate.KEY, "precipitation_mm", "volume")


def basin_quality(lab: DataFrame, stations: DataFrame) -> DataFrame:
    """Per basin, the gap-free monthly matrix of its laboratory stations'
    ten most sampled parameters, as one map per month."""
    rows = lab.join(stations.select(STATION, BASIN), STATION, "inner")
    panel = water_quality.quality_panel(rows, BASIN)
    return panel.groupBy(BASIN, month_start("month_end").alias("month")).agg(
        F.map_from_entries(F.collect_list(F.struct("parameter", "value"))).alias("quality")
    )


def basin_levels(levels: DataFrame, stations: DataFrame) -> DataFrame:
    """Per basin and month, the mean of its gauges' filled levels."""
    rows = levels.join(stations.select(STATION, BASIN), STATION, "inner")
    return rows.groupBy(BASIN, month_start("month_end").alias("month")).agg(
        F.avg("level").alias("level"), F.avg("level_norm").alias("level_norm")
    )


def build_fused_master(clean: DataFrame, stations: DataFrame, raw_readings: DataFrame, lab: DataFrame) -> DataFrame:
    """Per basin, the climate matrix, river level and water-quality layers on
    one dense monthly timeline (first to last month of any layer), gaps
    carried forward then backward."""
    master = climate.build_climate_master(clean, stations).select(BASIN, key_to_month(climate.KEY).alias("month"), "features")
    readings = river.basin_readings(raw_readings, columns=["reading_id", STATION, "observed_at", "value"])
    levels = basin_levels(hydrology.level_series(readings), stations)
    quality = basin_quality(lab, stations)
    layers = {
        "features": master,
        "level": levels.select(BASIN, "month", "level"),
        "level_norm": levels.select(BASIN, "month", "level_norm"),
        "quality": quality,
    }
    fused = fuse_monthly(layers, [BASIN, "month"]).where(F.col("month").isNotNull())
    dense = series.densify_months(fused, [BASIN])
    filled = series.fill_forward_backward(dense, [BASIN], "month", ["features", "level", "level_norm", "quality"])
    return filled.select(BASIN, "month", "features", "level", "level_norm", "quality")


def build_enriched_master(
    fused: DataFrame,
    index_lines: DataFrame,
    reservoir_raw: DataFrame,
    index_source: str | None = None,
    region_total: str | None = None,
) -> DataFrame:
    """Add the climate index (missing months take the index's own mean) and the
    monthly regional reservoir volume (missing months filled with the same
    calendar month's mean, then with the overall mean after that filling).

    The index is the mean of all sources over all their years, fill values left
    out; the volume is the sum of all regional totals. ``index_source`` and
    ``region_total`` choose a single one instead.
    """
    fused = materialize(fused)
    idx = macro.index_series_from_lines(index_lines, "0001-01-31", "9999-12-31").where(F.col("value") > INDEX_FILL_VALUE)
    if index_source is not None:
        idx = idx.where(F.col("source") == index_source)
    idx_month = idx.groupBy(month_start("month_end").alias("month")).agg(F.avg("value").alias("climate_index"))
    out = fused.join(idx_month, "month", "left")
    out = impute.mean_impute_from(out, "climate_index", idx_month, "climate_index")
    out = out.join(regional_volume(reservoir_raw, region_total), "month", "left")
    out = impute.seasonal_mean_impute(out, [BASIN], "month", "reservoir_volume")
    # Months still empty take one mean over the whole seasonally filled table.
    out = impute.mean_impute(materialize(out), [], "reservoir_volume")
    return out


def build_final_table(enriched: DataFrame, keys: tuple[str, ...] = (BASIN, "month")) -> DataFrame:
    """Parse the master's date, impute reservoir volume seasonally where the
    column is present, and scale every numeric column to [0, 1]; map-valued
    features are scaled per key over the whole table. ``keys`` identify a
    row of the master."""
    out = materialize(enriched.withColumn("month", F.col("month").cast("date")))
    if "reservoir_volume" in out.columns:
        out = impute.seasonal_mean_impute(out, [BASIN], "month", "reservoir_volume")
    out = scaling.minmax_scale_numeric(out, exclude=("year_month",), fill=0.0)
    for m in [f.name for f in out.schema.fields if f.dataType.simpleString().startswith("map<string,double")]:
        out = scale_map_values(out, m, list(keys))
    return out


def scale_map_values(df: DataFrame, col: str, keys: list[str]) -> DataFrame:
    """Scale each key of a map column to [0, 1] over all rows (nulls as 0).

    The entries are exploded, the per-key ranges joined on the entry key,
    and the maps rebuilt per row (``keys`` identify a row); the number of
    map keys never matters to the driver."""
    entries = df.select(*keys, F.explode(col).alias("k", "v")).withColumn("v", F.coalesce("v", F.lit(0.0)))
    ranges = entries.groupBy("k").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    scaled = entries.join(ranges, "k").select(
        *keys, "k", F.when(F.col("hi") > F.col("lo"), (F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo"))).otherwise(F.lit(0.0)).alias("v")
    )
    maps = scaled.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias(col))
    return df.drop(col).join(maps, keys, "left").select(*df.columns)


# ------------------------------------------------------------------- queries


def fuse_layers_outer(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join of monthly climate, level and pH layers per basin."""
    stations = read_table(spark, root, "stations")
    clean = climate.clean_climate(read_table(spark, root, "climate_monthly"))
    return fuse_layers(clean, read_table(spark, root, "river_readings"), read_table(spark, root, "lab_results"), stations)


def enrich_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Clean climate rows with a regional monthly mean reservoir volume."""
    clean = climate.clean_climate(read_table(spark, root, "climate_monthly"))
    return enrich_climate_by_month(clean, read_table(spark, root, "reservoir_daily"))


def _fused(spark: SparkSession, root: str) -> DataFrame:
    stations = read_table(spark, root, "stations")
    clean = climate.clean_climate(read_table(spark, root, "climate_monthly"))
    return build_fused_master(clean, stations, read_table(spark, root, "river_readings"), read_table(spark, root, "lab_results"))


def fused_master(spark: SparkSession, root: str) -> DataFrame:
    """Each basin's layers on one gap-filled monthly timeline."""
    return _fused(spark, root)


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return build_enriched_master(_fused(spark, root), read_table(spark, root, "index_lines"), read_table(spark, root, "reservoir_daily"))


def enriched_master(spark: SparkSession, root: str) -> DataFrame:
    """The fused master with the climate index and regional reservoir volume."""
    return _enriched(spark, root)


def final_training_table(spark: SparkSession, root: str) -> DataFrame:
    """The enriched master imputed and scaled to [0, 1] for training."""
    return build_final_table(_enriched(spark, root))


def station_inventory(stations: DataFrame, clean: DataFrame, raw_readings: DataFrame, lab: DataFrame) -> DataFrame:
    """Per listed station: its basin and kind, the first and last month with
    an observation in any layer (valid climate keys, valid river readings,
    laboratory samples with a parsable date) and the number of such months.

    Each layer is reduced to distinct (station, month) pairs by a partially
    aggregated group-by, so copies and hot gauges collapse before the
    shuffle; months need no de-duplication of readings.
    """
    climate_months = clean.select(STATION, key_to_month(climate.KEY).alias("month"))
    typed = river.typed_readings(raw_readings)
    valid = F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("value").isNotNull() & F.col("observed_at").isNotNull()
    level_months = typed.where(valid).select(STATION, month_start("observed_at").alias("month"))
    lab_months = lab.select(STATION, month_start(feed_timestamp("sample_date")).alias("month"))
    months = climate_months.unionByName(level_months).unionByName(lab_months).where(F.col("month").isNotNull()).distinct()
    per_station = months.groupBy(STATION).agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("months")
    )
    out = stations.select(BASIN, STATION, "kind").join(per_station, STATION, "left")
    return out.select(BASIN, STATION, "kind", "first_month", "last_month", F.coalesce("months", F.lit(0)).cast("bigint").alias("months"))


def basin_station_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Which stations of each basin observe which span of months."""
    return station_inventory(
        read_table(spark, root, "stations"),
        climate.clean_climate(read_table(spark, root, "climate_monthly")),
        read_table(spark, root, "river_readings"),
        read_table(spark, root, "lab_results"),
    )
