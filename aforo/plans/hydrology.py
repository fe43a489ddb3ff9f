"""River levels: from the raw feed to gap-free monthly series per gauge.

The feed is the largest table, stored by arrival, with one gauge carrying a
tenth of all rows. Every job here parses in the scan stage, drops invalid
rows before any shuffle, de-duplicates on ``reading_id`` (an even spread
whatever the gauge skew), and aggregates partially before shuffling by gauge
and month, so the windows that fill and scale see only monthly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.functions.parsing import decimal_text, feed_timestamp, month_end, month_index, month_start
from aforo.operators import audits, profiling, scaling, series
from aforo.sources import river
from aforo.sources.sinks import publish
from aforo.sources.tables import output_dir, read_table, stored

STATION = "station_code"

# Quantile accuracy for per-gauge approximations: the rank error is at most
# 1/APPROX_ACCURACY of the gauge's count.
APPROX_ACCURACY = 10000

# High water is above the level that this percentage of a gauge's readings keep to;
# readings at most so many hours apart are one event.
USUAL_PERCENT = 95
EVENT_HOURS = 72


# ---------------------------------------------------------------- transforms


def dense_monthly_levels(readings: DataFrame) -> DataFrame:
    """Per gauge, every month from its first to its last reading, with the
    mean value (null for months without readings)."""
    sparse = series.monthly_mean(readings, "observed_at", ["value"], keys=[STATION]).withColumnRenamed("value", "level")
    return series.densify_months(sparse, [STATION])


def level_series(readings: DataFrame) -> DataFrame:
    """Dense monthly mean level per gauge, interpolated linearly by month
    position (ends take the nearest value), with ``level_norm`` scaled to
    [0, 1] over the gauge's filled series."""
    dense = dense_monthly_levels(readings)
    filled = series.interpolate_linear(dense, [STATION], "month", "level", position=month_index("month"))
    scaled = scaling.minmax_scale_over(filled, [STATION], ["level"], fill=None, suffix="_norm")
    return scaled.select(STATION, month_end("month").alias("month_end"), "level", "level_norm")


def gate_levels(levels: DataFrame, ceiling: float = river.LEVEL_CEILING) -> DataFrame:
    """Four pass/fail rules per gauge on a monthly level series: ceiling,
    null cells, normalised range and missing months."""
    per = levels.groupBy(STATION).agg(
        F.max("level").alias("max_level"),
        (F.count_if(F.col("level").isNull()) + F.count_if(F.col("level_norm").isNull())).alias("nulls"),
        F.count_if((F.col("level_norm") < 0) | (F.col("level_norm") > 1)).alias("outside"),
        (F.months_between(F.max("month_end"), F.min("month_end")).cast("bigint") + 1 - F.count(F.lit(1))).alias("missing"),
    )
    rules = F.array(
        F.struct(F.lit("max_at_most_ceiling").alias("rule"), F.col("max_level").cast("double").alias("observed"), (F.col("max_level") <= ceiling).alias("passed")),
        F.struct(F.lit("no_nulls").alias("rule"), F.col("nulls").cast("double").alias("observed"), (F.col("nulls") == 0).alias("passed")),
        F.struct(F.lit("norm_in_range").alias("rule"), F.col("outside").cast("double").alias("observed"), (F.col("outside") == 0).alias("passed")),
        F.struct(F.lit("no_missing_months").alias("rule"), F.col("missing").cast("double").alias("observed"), (F.col("missing") == 0).alias("passed")),
    )
    return per.select(STATION, F.inline(rules))


def lookback_samples(levels: DataFrame, length: int = 12) -> DataFrame:
    """Per gauge and month t with months t-11..t and t+1 all present: the
    window of levels in month order and the next month's level as target."""
    w = Window.partitionBy(STATION).orderBy("month_end")
    frame = w.rowsBetween(-(length - 1), 0)
    idx = month_index("month_end")
    out = levels.select(
        STATION,
        "month_end",
        F.collect_list("level").over(frame).alias("window"),
        F.count(F.lit(1)).over(frame).alias("_n"),
        (idx - F.first(idx).over(frame)).alias("_span"),
        F.lead("level").over(w).alias("target"),
        (F.lead(idx).over(w) - idx).alias("_next"),
    )
    ok = (F.col("_n") == length) & (F.col("_span") == length - 1) & (F.col("_next") == 1)
    return out.where(ok).select(STATION, "month_end", "window", "target")


def split_samples(samples: DataFrame, cutoff: str = "2023-12-31") -> DataFrame:
    """Label each sample by whether its target month ends on or before the cut-off."""
    target_end = F.last_day(F.add_months(F.col("month_end"), 1))
    split = F.when(target_end <= F.to_date(F.lit(cutoff)), "train").otherwise("validation")
    return samples.select(STATION, "month_end", split.alias("split"))


def readings_in_metres(raw: DataFrame) -> DataFrame:
    """Valid readings as ``level`` in metres, impossible levels left out, repeats kept."""
    metres = F.round(F.when(F.col("unit") == "cm", F.col("value") / 100).otherwise(F.col("value")), 5)
    rows = river.valid_rows(raw).select("reading_id", STATION, "observed_at", metres.alias("level"))
    return river.under_ceiling(rows, "level")


def usual_levels(levels: DataFrame, percent: int = USUAL_PERCENT) -> DataFrame:
    """Per gauge the smallest level (``threshold``) that at least ``percent`` of its
    readings do not exceed. Exact, from running counts over the distinct levels, of which
    a gauge has a bounded number however many readings it has."""
    counts = levels.groupBy(STATION, "level").agg(F.count(F.lit(1)).alias("n"))
    gauge = Window.partitionBy(STATION)
    reached = F.sum("n").over(gauge.orderBy("level")) * 100 >= F.sum("n").over(gauge) * percent
    return counts.withColumn("_reached", reached).where("_reached").groupBy(STATION).agg(F.min("level").alias("threshold"))


def high_water(levels: DataFrame, thresholds: DataFrame, hours: int = EVENT_HOURS) -> DataFrame:
    """Events of readings above their gauge's threshold: a reading more than ``hours``
    (at least 24) after the gauge's high reading before it begins a new one.

    A day's high readings always belong together, so they are summed up by gauge and day
    first; the search for gaps then orders days, not readings, even of the busiest gauge.
    Copies of a reading are dropped after the threshold has left few rows.
    """
    if hours < 24:
        raise ValueError("readings of one day must belong to one event")
    high = levels.join(thresholds, STATION).where(F.col("level") > F.col("threshold")).distinct()
    # The least of these is the highest level at its earliest time.
    top = F.struct((-F.col("level")).alias("below"), F.col("observed_at").alias("at"))
    days = high.groupBy(STATION, "threshold", F.to_date("observed_at").alias("_day")).agg(
        F.min("observed_at").alias("start_at"),
        F.max("observed_at").alias("end_at"),
        F.count(F.lit(1)).alias("readings"),
        F.min(top).alias("_top"),
    )
    gauge = Window.partitionBy(STATION).orderBy("_day")
    apart = F.col("start_at") - F.lag("end_at").over(gauge) > F.make_dt_interval(hours=F.lit(hours))
    begins = days.withColumn("_begins", F.coalesce(apart, F.lit(True)).cast("int"))
    events = begins.withColumn("_event", F.sum("_begins").over(gauge)).groupBy(STATION, "threshold", "_event").agg(
        F.min("start_at").alias("start_at"),
        F.max("end_at").alias("end_at"),
        F.sum("readings").alias("readings"),
        F.min("_top").alias("_top"),
    )
    return events.select(
        STATION, "start_at", "end_at", "readings", "threshold", (-F.col("_top.below")).alias("peak"), F.col("_top.at").alias("peak_at")
    )


# ------------------------------------------------------------------- queries


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "river_readings")


def river_readings_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Type and de-duplicate the feed; publish valid readings partitioned by
    observation year and invalid ones to a quarantine table."""
    raw = _raw(spark, root)
    out = output_dir(spark)
    valid = river.valid_readings(raw).withColumn("year", F.year("observed_at"))
    path = publish(valid, out, "river_readings", partition_by=["year"])
    publish(river.invalid_readings(raw), out, "river_readings_quarantine")
    return spark.read.parquet(path).select(*river.TYPED_COLUMNS)


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's value text as a number, null when it is not decimal text."""
    return _raw(spark, root).select("reading_id", "value", decimal_text("value").alias("value_num"))


def coerce_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose observation time parses, with the typed time."""
    df = _raw(spark, root).select("reading_id", STATION, feed_timestamp("observed_at").alias("observed_at"))
    return df.where(F.col("observed_at").isNotNull())


def bounding_box_filter(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings inside the basin box, typed; repeats kept."""
    typed = river.typed_readings(_raw(spark, root))
    return river.in_box(typed).select("reading_id", STATION, "lat", "lon", "value", "observed_at")


def outlier_ceiling_filter(spark: SparkSession, root: str) -> DataFrame:
    """Readings at or below the technical ceiling; repeats kept."""
    df = _raw(spark, root).select("reading_id", STATION, decimal_text("value").alias("value"))
    return river.under_ceiling(df)


def monthly_resample(spark: SparkSession, root: str) -> DataFrame:
    """Dense monthly mean level per gauge, null for months without readings."""
    readings = river.valid_readings(_raw(spark, root), ["reading_id", STATION, "observed_at", "value"])
    dense = dense_monthly_levels(readings)
    return dense.select(STATION, month_end("month").alias("month_end"), "level")


def build_river_level_series(spark: SparkSession, root: str) -> DataFrame:
    return level_series(river.basin_readings(_raw(spark, root), columns=["reading_id", STATION, "observed_at", "value"]))


def river_level_series(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free monthly level per gauge with a scaled copy; published."""
    path = publish(build_river_level_series(spark, root), output_dir(spark), "river_level_series")
    return spark.read.parquet(path)


def column_extent(spark: SparkSession, root: str) -> DataFrame:
    """Per gauge, first and last observation time and smallest and largest level."""
    spec = {"first_observed": "min:observed_at", "last_observed": "max:observed_at", "min_value": "min:value", "max_value": "max:value"}
    readings = river.valid_readings(_raw(spark, root), ["reading_id", STATION, "observed_at", "value"])
    return profiling.column_extent(readings, spec, keys=[STATION])


def audit_dataset(spark: SparkSession, root: str) -> DataFrame:
    """One-row audit of the raw feed."""
    return audits.audit_dataset(_raw(spark, root))


def row_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows at each cleaning stage of the feed and what each stage removes.

    One de-duplication of (id, stage flags) gives every stage after the
    first, since copies agree on all flags; the raw count is a plain scan.
    """
    raw = _raw(spark, root)
    typed = river.typed_readings(raw)
    valid = F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("value").isNotNull() & F.col("observed_at").isNotNull()
    box = river.BASIN_BOX
    boxed = valid & F.col("lat").between(box["lat_min"], box["lat_max"]) & F.col("lon").between(box["lon_min"], box["lon_max"])
    ceiling = boxed & (F.col("value") <= river.LEVEL_CEILING)
    flags = typed.select("reading_id", valid.alias("v"), boxed.alias("b"), ceiling.alias("c")).distinct()
    per_id = flags.agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if("v").alias("valid"),
        F.count_if("b").alias("in_box"),
        F.count_if("c").alias("under_ceiling"),
    )
    stages = ["distinct_ids", "valid", "in_box", "under_ceiling"]
    rows = per_id.select(F.inline(F.array(*[F.struct(F.lit(i + 2).alias("step"), F.lit(n).alias("stage"), F.col(n).alias("rows")) for i, n in enumerate(stages)])))
    raw_rows = raw.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(1).alias("step"), F.lit("raw").alias("stage"), "rows")
    out = raw_rows.unionByName(rows)
    prev = F.lag("rows").over(Window.orderBy("step"))
    return out.select(
        F.col("step").cast("int").alias("step"),
        "stage",
        F.col("rows").cast("bigint").alias("rows"),
        F.coalesce(prev - F.col("rows"), F.lit(0)).cast("bigint").alias("lost"),
    )


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail each gauge's monthly series on four rules."""
    return gate_levels(build_river_level_series(spark, root))


def first_readings(readings: DataFrame, n: int, by_station: bool = False) -> DataFrame:
    """The first ``n`` readings in observation-time order (station first
    with ``by_station``), ties by id, ranked 1..n. Spark runs it as a top-n
    per task merged on one task, never a full sort."""
    order = ([STATION] if by_station else []) + ["observed_at", "reading_id"]
    head = readings.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return head.select(rank.alias("rank"), "reading_id", STATION, "observed_at", "value")


def ordered_head(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The first ``n`` valid readings by observation time, then id."""
    valid = river.valid_readings(_raw(spark, root), ["reading_id", STATION, "observed_at", "value"])
    return first_readings(valid, n)


def approx_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of valid levels per gauge, from mergeable
    quantile sketches (no gauge's values are ever held together)."""
    valid = river.valid_readings(_raw(spark, root), ["reading_id", STATION, "value"])
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], APPROX_ACCURACY)
    agg = valid.groupBy(STATION).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(STATION, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def outlier_cap_p99(spark: SparkSession, root: str) -> DataFrame:
    """Cap each gauge's valid readings at its approximate 99th percentile."""
    valid = river.valid_readings(_raw(spark, root), ["reading_id", STATION, "value"])
    p99 = valid.groupBy(STATION).agg(F.percentile_approx("value", 0.99, APPROX_ACCURACY).alias("p99"))
    out = valid.join(stored(p99), STATION, "inner")
    return out.select("reading_id", STATION, "value", "p99", F.least("value", "p99").alias("capped"))


def high_water_events(spark: SparkSession, root: str) -> DataFrame:
    """When each gauge had high water, for how long and how high it rose."""
    levels = readings_in_metres(_raw(spark, root))
    return high_water(levels, stored(usual_levels(levels.distinct())))


def zscore_scale(spark: SparkSession, root: str) -> DataFrame:
    """Each gauge's filled monthly level as z-scores over its series."""
    z = scaling.zscore_over(build_river_level_series(spark, root), [STATION], "level")
    return z.select(STATION, "month_end", "z")


def lookback_windows(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month look-back samples with next month's level as target."""
    return lookback_samples(build_river_level_series(spark, root))


def train_validation_split(spark: SparkSession, root: str) -> DataFrame:
    """Training or validation label per look-back sample, cut at 2023-12-31."""
    return split_samples(lookback_samples(build_river_level_series(spark, root)))


def basin_monthly_level(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean level per basin and month start of the given readings."""
    rows = readings.join(stations.select(STATION, "basin_code"), STATION, "inner")
    return rows.groupBy("basin_code", month_start("observed_at").alias("month")).agg(F.avg("value").alias("level"))
