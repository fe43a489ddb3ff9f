"""Station climate: cleaning, per-station features and the basin matrix.

Input is ``climate_monthly``, the station climate workbooks stacked: one row
per station and ``YYYYMM`` key with precipitation and temperatures, keys as
text (``201501``, ``201501.0``, junk, and month 13 for the annual figure),
NaN for missing values, and exact repeats. Stations link to basins through
``stations``.

Per-station windows are partitioned by station and run on distinct rows,
one per station and month, so a window partition is bounded by the
calendar however often a station's rows were copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.parsing import key_to_month, nan_to_null, valid_year_month, year_month_key, year_month_to_date
from aforo.functions.text import trim_space
from aforo.operators import profiling, reshape, scaling, series
from aforo.sources import payloads as payloads_src
from aforo.sources.sinks import publish
from aforo.sources.tables import output_dir, read_table

MEASURES = ["precipitation_mm", "temp_max_c", "temp_min_c"]
STATION = "station_code"
KEY = "year_month"

# Key prefixes of the basin training matrix, as the forecasting model expects them.
MASTER_PREFIXES = {"precipitation_mm": "Precipitacion_mm_", "prec_lag1": "Prec_Lag1_"}


# ---------------------------------------------------------------- transforms


def flag_year_months(raw: DataFrame) -> DataFrame:
    """Each raw row's station, raw key and whether the key is valid."""
    return raw.select(STATION, KEY, valid_year_month(KEY).alias("valid"))


def month_of_keys(raw: DataFrame) -> DataFrame:
    """Each raw row's station, raw key and the first day of its month."""
    return raw.select(STATION, KEY, year_month_to_date(KEY).alias("month"))


def clean_climate(raw: DataFrame) -> DataFrame:
    """Drop rows with invalid month keys (month 13, junk), make the key an
    integer and turn NaN measures into null; repeats stay."""
    return raw.where(valid_year_month(KEY)).select(
        STATION,
        year_month_key(KEY).alias(KEY),
        *[nan_to_null(c).alias(c) for c in MEASURES],
        "source_file",
        "loaded_at",
    )


def distinct_climate(clean: DataFrame) -> DataFrame:
    """Clean rows with identical rows counted once. The distinct step
    aggregates partially before its shuffle, so copies collapse where they
    are read and even a heavily copied station sends one row per task."""
    return clean.dropDuplicates()


def station_series(clean: DataFrame) -> DataFrame:
    """One row per station and key; a station with two different rows for
    one key stops the job."""
    return series.fail_on_repeated_key(distinct_climate(clean), [STATION], KEY, "station month")


def with_basins(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach each station's basin; stations not listed drop. The stations
    table is a small dimension and is broadcast by the planner."""
    return df.join(stations.select(STATION, "basin_code"), STATION, "inner")


def series_differences(clean: DataFrame) -> DataFrame:
    diffs = {"precipitation_diff": "precipitation_mm", "temp_max_diff": "temp_max_c", "temp_min_diff": "temp_min_c"}
    s = series.add_diffs(station_series(clean), [STATION], KEY, diffs)
    return s.select(STATION, KEY, "precipitation_diff", "temp_max_diff", "temp_min_diff")


def series_lags(clean: DataFrame) -> DataFrame:
    s = series.add_lags(station_series(clean), [STATION], KEY, {"prec_lag1": ("precipitation_mm", 1), "prec_lag12": ("precipitation_mm", 12)})
    return s.select(STATION, KEY, "prec_lag1", "prec_lag12")


def weekly_positions(clean: DataFrame, start: str = "2015-01-04", step_days: int = 7) -> DataFrame:
    s = series.positional_calendar(station_series(clean), [STATION], KEY, start, step_days)
    return s.select(STATION, KEY, "month")


def add_climate_features(clean: DataFrame) -> DataFrame:
    """Raw differences and precipitation lag per station, then the three
    measures and the lag scaled over the whole table (nulls as 0 first);
    the differences stay unscaled."""
    s = station_series(clean)
    s = series.add_diffs(s, [STATION], KEY, {"precipitation_diff": "precipitation_mm", "temp_max_diff": "temp_max_c", "temp_min_diff": "temp_min_c"})
    s = series.add_lags(s, [STATION], KEY, {"prec_lag1": ("precipitation_mm", 1)})
    s = s.select(
        STATION, KEY, key_to_month(KEY).alias("month"), *MEASURES, "precipitation_diff", "temp_max_diff", "temp_min_diff", "prec_lag1"
    )
    return scaling.minmax_scale(s, [*MEASURES, "prec_lag1"], fill=0.0)


def build_station_matrix(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Per basin and key, a map ``measure_station`` -> raw value over every
    station of the basin, 0 for a missing station-month or null value."""
    rows = with_basins(distinct_climate(clean), stations)
    return reshape.pivot_to_map(
        rows, ["basin_code", KEY], ["basin_code"], STATION, {c: f"{c}_" for c in MEASURES}, fill=0.0, out_col="cells"
    )


def build_climate_master(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """The multi-station training matrix: per basin and key, each station's
    precipitation and one-month precipitation lag, scaled to [0, 1] per basin
    (nulls as 0 first), 0 where a station lacks the key."""
    s = series.add_lags(station_series(clean), [STATION], KEY, {"prec_lag1": ("precipitation_mm", 1)})
    s = with_basins(s.select(STATION, KEY, "precipitation_mm", "prec_lag1"), stations)
    s = scaling.minmax_scale_by(s, ["basin_code"], ["precipitation_mm", "prec_lag1"], fill=0.0)
    return reshape.pivot_to_map(s, ["basin_code", KEY], ["basin_code"], STATION, MASTER_PREFIXES, fill=0.0, out_col="features")


def audit_master(master: DataFrame, stations: DataFrame) -> DataFrame:
    """Per basin: rows, distinct feature keys against twice the number of its
    climate stations, null feature values and values outside [0, 1]. It
    reports and does not enforce."""
    values = F.map_values("features")
    per_basin = master.groupBy("basin_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.size(F.filter(values, lambda v: v.isNull()))), F.lit(0)).cast("bigint").alias("null_values"),
        F.coalesce(F.sum(F.size(F.filter(values, lambda v: (v < 0) | (v > 1)))), F.lit(0)).cast("bigint").alias("outside_0_1_range"),
    )
    keys = master.select("basin_code", F.explode(F.map_keys("features")).alias("k")).groupBy("basin_code").agg(
        F.count_distinct("k").cast("int").alias("feature_columns")
    )
    expected = (
        stations.where(F.col("kind") == "climate")
        .groupBy("basin_code")
        .agg((F.count(F.lit(1)) * 2).cast("int").alias("expected_feature_columns"))
    )
    out = per_basin.join(keys, "basin_code", "left").join(expected, "basin_code", "left")
    return out.select(
        "basin_code",
        F.col("rows").cast("bigint"),
        F.coalesce("feature_columns", F.lit(0)).cast("int").alias("feature_columns"),
        F.coalesce("expected_feature_columns", F.lit(0)).cast("int").alias("expected_feature_columns"),
        "null_values",
        "outside_0_1_range",
    )


def align_inner(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Per basin, only the keys every station of the basin reports, in long
    form with all of those stations' rows for each kept key."""
    rows = with_basins(distinct_climate(clean), stations)
    per_key = rows.groupBy("basin_code", KEY).agg(F.count_distinct(STATION).alias("_n"))
    per_basin = rows.groupBy("basin_code").agg(F.count_distinct(STATION).alias("_n"))
    complete = per_key.join(per_basin, ["basin_code", "_n"], "left_semi").select("basin_code", KEY)
    kept = rows.join(complete, ["basin_code", KEY], "left_semi")
    return kept.select("basin_code", KEY, STATION, *MEASURES)


def identical_pairs(clean: DataFrame) -> DataFrame:
    """Pairs of stations whose sets of (key, measures) rows are equal.

    Each station's set is reduced to a sorted array and a SHA-256 digest; the
    self-join is an equi-join on the digest (checked on the arrays), so only
    stations with identical series ever meet.
    """
    rows = clean.select(STATION, KEY, *MEASURES).distinct()
    sets = rows.groupBy(STATION).agg(F.array_sort(F.collect_list(F.struct(KEY, *MEASURES))).alias("rows"))
    sets = sets.withColumn("digest", F.sha2(F.to_json("rows"), 256))
    a = sets.select(F.col(STATION).alias("station_a"), F.col("digest"), F.col("rows").alias("rows_a"))
    b = sets.select(F.col(STATION).alias("station_b"), F.col("digest"), F.col("rows").alias("rows_b"))
    pairs = a.join(b, "digest").where((F.col("station_a") < F.col("station_b")) & F.col("rows_a").eqNullSafe(F.col("rows_b")))
    return pairs.select("station_a", "station_b")


def stack_named(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean rows of all stations, tagged with the trimmed station name and
    month date; duplicates kept, unlisted stations named null."""
    names = stations.select(STATION, trim_space("station_name").alias("station_name"))
    out = clean.join(names, STATION, "left")
    return out.select(STATION, "station_name", KEY, key_to_month(KEY).alias("month"), *MEASURES)


def merged_record(clean: DataFrame, flat: DataFrame) -> DataFrame:
    """One row per station and month from workbook rows and flattened payloads.

    Each measure is chosen by itself: the last loaded workbook value, else the last
    fetched payload value, the larger one of a tie. ``from_payload`` counts the measures
    that payloads gave. One aggregation over both sources, so repeats change nothing.
    """
    rows = clean.select(STATION, KEY, *MEASURES, F.lit(True).alias("_own"), F.col("loaded_at").alias("_at")).unionByName(
        flat.select(STATION, KEY, *MEASURES, F.lit(False).alias("_own"), F.col("fetched_at").alias("_at"))
    )
    best = [F.max(F.when(F.col(m).isNotNull(), F.struct("_own", "_at", F.col(m).alias("value")))).alias(m) for m in MEASURES]
    filled = sum((F.coalesce(~F.col(f"{m}._own"), F.lit(False)).cast("int") for m in MEASURES), F.lit(0))
    return rows.groupBy(STATION, KEY).agg(*best).select(
        STATION, KEY, *[F.col(f"{m}.value").alias(m) for m in MEASURES], filled.alias("from_payload")
    )


# ------------------------------------------------------------------- queries


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_climate(read_table(spark, root, "climate_monthly"))


def valid_year_month_query(spark: SparkSession, root: str) -> DataFrame:
    """Flag each raw climate row whose key names a month 1..12."""
    return flag_year_months(read_table(spark, root, "climate_monthly"))


def year_month_to_date_query(spark: SparkSession, root: str) -> DataFrame:
    """Each raw climate row's key as the first day of its month."""
    return month_of_keys(read_table(spark, root, "climate_monthly"))


def clean_climate_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw climate rows with invalid keys dropped and values typed."""
    return _clean(spark, root)


def stack_stations(spark: SparkSession, root: str) -> DataFrame:
    """All stations' clean rows in one long table, with names and dates."""
    return stack_named(_clean(spark, root), read_table(spark, root, "stations"))


def series_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per station, each measure minus the previous row's."""
    return series_differences(_clean(spark, root))


def series_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per station, precipitation one and twelve rows back."""
    return series_lags(_clean(spark, root))


def positional_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the n-th row dated by the n-th weekly Sunday from 2015-01-04."""
    return weekly_positions(_clean(spark, root))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """The three clean measures scaled to [0, 1] over the whole table."""
    clean = _clean(spark, root).select(STATION, KEY, *MEASURES)
    return scaling.minmax_scale(clean, MEASURES, fill=0.0)


def climate_features(spark: SparkSession, root: str) -> DataFrame:
    """Per station and month: differences, lag, and scaled measures."""
    return add_climate_features(_clean(spark, root))


def pivot_station_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per basin and key, raw measures of every station as one map."""
    return build_station_matrix(_clean(spark, root), read_table(spark, root, "stations"))


def climate_master(spark: SparkSession, root: str) -> DataFrame:
    """Build the basin training matrix, publish it partitioned by basin, and
    publish its audit beside it; returns the published matrix."""
    stations = read_table(spark, root, "stations")
    master = build_climate_master(_clean(spark, root), stations)
    out = output_dir(spark)
    path = publish(master, out, "climate_master", partition_by=["basin_code"])
    written = spark.read.parquet(path).select("basin_code", KEY, "features")
    publish(audit_master(written, stations), out, "climate_master_audit")
    return written


def audit_feature_range(spark: SparkSession, root: str) -> DataFrame:
    """Per basin audit of the training matrix."""
    stations = read_table(spark, root, "stations")
    return audit_master(build_climate_master(_clean(spark, root), stations), stations)


def align_stations_inner(spark: SparkSession, root: str) -> DataFrame:
    """Per basin, the months every climate station of the basin reports."""
    return align_inner(_clean(spark, root), read_table(spark, root, "stations"))


def identical_series_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of stations with identical clean series."""
    return identical_pairs(_clean(spark, root))


def describe_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Per station, summary statistics of each clean measure."""
    return profiling.describe_columns(_clean(spark, root), MEASURES, keys=[STATION], name_col="measure")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per station, Pearson correlation of each pair of measures."""
    return profiling.correlation_matrix(_clean(spark, root), MEASURES, keys=[STATION])


def climate_payload_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Landed point-climate payloads as one row per payload and month;
    bodies that are not valid JSON go to a quarantine table."""
    payloads = read_table(spark, root, "climate_payloads")
    publish(payloads_src.invalid_payloads(payloads), output_dir(spark), "climate_payloads_quarantine")
    return payloads_src.flatten_payloads(payloads)


def payload_latest_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Per station and month, the measures of its latest fetch, earlier
    fetches filling what a re-fetch lacks."""
    payloads = read_table(spark, root, "climate_payloads")
    flat = payloads_src.flatten_payloads(payloads, ("payload_id", "station_code", "fetched_at"))
    out = payloads_src.latest_fetch(flat)
    return out.select(STATION, KEY, "month", *MEASURES, "fetches")


def station_climate_record(spark: SparkSession, root: str) -> DataFrame:
    """One monthly record per station, workbook gaps filled from its payloads; published."""
    flat = payloads_src.flatten_payloads(read_table(spark, root, "climate_payloads"), (STATION, "fetched_at"))
    record = merged_record(clean_climate(read_table(spark, root, "climate_monthly")), flat)
    path = publish(record, output_dir(spark), "station_climate_record")
    return spark.read.parquet(path)
