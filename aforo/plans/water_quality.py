"""Laboratory water quality: long results to gap-free monthly matrices.

``lab_results`` holds one row per sample and parameter, the result as text
(decimal commas, detection limits such as ``<0,5``, words). Several
parameters share one sampling event. Parameter frequencies are strongly
skewed (pH is a quarter of the rows), so every aggregation here is a
partially aggregated group-by, and rankings run over counts already reduced
to one row per parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.functions.parsing import clean_numeric_text, decimal_text, feed_timestamp, month_end, month_index, month_start
from aforo.functions.text import fold_names, trim_space
from aforo.operators import audits, filters, profiling, series
from aforo.sources import laboratory
from aforo.sources.sinks import publish
from aforo.sources.tables import output_dir, read_table

# Name hints used to find the laboratory columns, and the names they get.
COLUMN_HINTS = {"date": "obs_date", "water": "stream", "municipal": "municipality", "param": "parameter", "result": "result"}
TARGET_RIVER = "RIO ALTAVERDE"
MATRIX_KEYWORD = "ALTAVERDE"
DISSOLVED_OXYGEN = "OXIGENO DISUELTO (OD)"
TOP_K = 10


# ---------------------------------------------------------------- transforms


def conform(df: DataFrame, hints: dict[str, str] = COLUMN_HINTS) -> DataFrame:
    """Select columns by name hints and rename them, values untouched.

    Column names are trimmed. A column named exactly as the hint wins;
    otherwise the first column in table order whose name contains the hint
    is taken. A hint that matches nothing stops the job.
    """
    names = [c.strip() for c in df.columns]
    picked = []
    for hint, out in hints.items():
        exact = [i for i, n in enumerate(names) if n == hint]
        loose = [i for i, n in enumerate(names) if hint in n]
        found = exact or loose
        if not found:
            raise ValueError(f"no column matches the hint {hint!r}")
        picked.append(F.col(f"`{df.columns[found[0]]}`").alias(out))
    return df.select(*picked)


def per_timestamp_means(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean of plain-decimal results per sample timestamp and parameter, over
    non-null results; rows with an unparsable date drop."""
    typed = rows.select(
        *keys,
        "parameter",
        feed_timestamp("sample_date").alias("sample_ts"),
        decimal_text("result").alias("value"),
    ).where(F.col("sample_ts").isNotNull())
    return typed.groupBy(*keys, "sample_ts", "parameter").agg(F.avg("value").alias("value"))


def quality_panel(rows: DataFrame, body: str, k: int = TOP_K) -> DataFrame:
    """Per body, a gap-free monthly matrix of its ``k`` most sampled
    parameters, in long form (body, month, parameter, value).

    Parameters are ranked by row count before any parsing (text taken
    exactly, ties by name). The monthly value is the mean of per-timestamp
    means. All parameters of a body share one month spine from its earliest
    to its latest month with a value; gaps are filled linearly by month
    position and the ends take the nearest value.

    The raw results are read and shuffled once: one partially aggregated
    group-by per (body, parameter, timestamp) carries both the row counts
    that rank the parameters and the per-timestamp means; the ranking reuses
    that exchange.
    """
    typed = rows.select(
        body, "parameter", feed_timestamp("sample_date").alias("sample_ts"), decimal_text("result").alias("value")
    )
    per_ts = typed.groupBy(body, "parameter", "sample_ts").agg(
        F.count(F.lit(1)).alias("_rows"), F.avg("value").alias("value")
    )
    counts = per_ts.groupBy(body, "parameter").agg(F.sum("_rows").alias("n"))
    top = profiling.rank_rows(counts, [F.desc("n"), F.asc("parameter")], [body]).where(F.col("rank") <= k)
    kept = per_ts.where(F.col("sample_ts").isNotNull()).join(top.select(body, "parameter"), [body, "parameter"], "left_semi")
    monthly = (
        kept.groupBy(body, "parameter", month_start("sample_ts").alias("month"))
        .agg(F.avg("value").alias("value"))
        .where(F.col("value").isNotNull())
    )
    # Each parameter's months gathered per (body, parameter); the body's
    # shared span is a window over at most k rows per body.
    gathered = series.gather_months(monthly, [body, "parameter"])
    shared = Window.partitionBy(body)
    gathered = gathered.withColumn("_lo", F.min("_lo").over(shared)).withColumn("_hi", F.max("_hi").over(shared))
    dense = series.spread_months(gathered, [body, "parameter"], ["value"])
    filled = series.interpolate_linear(dense, [body, "parameter"], "month", "value", position=month_index("month"))
    return filled.select(body, month_end("month").alias("month_end"), "parameter", "value")


def river_matrix(lab: DataFrame, keyword: str = MATRIX_KEYWORD, k: int = TOP_K) -> DataFrame:
    """The monthly matrix of one river: water body upper-cased containing
    ``keyword`` (accents not folded)."""
    rows = filters.keyword_filter(lab, "water_body", [keyword], fold=False).withColumn("_body", F.lit(keyword))
    return quality_panel(rows, "_body", k).drop("_body")


def body_panel(lab: DataFrame, k: int = TOP_K) -> DataFrame:
    """The monthly matrix of every water body at once, bodies named by their
    folded, trimmed text."""
    rows = lab.withColumn("body", trim_space(fold_names("water_body"))).where(F.col("body").isNotNull())
    return quality_panel(rows, "body", k)


def means_by_timestamp(lab: DataFrame) -> DataFrame:
    """One row per sample timestamp with a map parameter -> mean result,
    holding only parameters with a numeric result there."""
    per_ts = per_timestamp_means(lab).where(F.col("value").isNotNull())
    return per_ts.groupBy("sample_ts").agg(F.map_from_entries(F.collect_list(F.struct("parameter", "value"))).alias("means"))


def rank_by_correlation(lab: DataFrame, target: str = DISSOLVED_OXYGEN, top: int = 6, bottom: int = 5) -> DataFrame:
    """Parameters ranked by Pearson correlation of their per-timestamp means
    with the target's, over shared timestamps; undefined correlations are
    left out. Reports ranks 1..top and the last ``bottom`` ranks."""
    per_ts = per_timestamp_means(lab).where(F.col("value").isNotNull())
    tgt = per_ts.where(F.col("parameter") == target).select("sample_ts", F.col("value").alias("_t"))
    pairs = per_ts.join(tgt, "sample_ts", "inner")
    r = profiling.pearson("value", "_t")
    corr = pairs.groupBy("parameter").agg(r.alias("r")).where(F.col("r").isNotNull())
    corr = corr.withColumn("r", F.when(F.col("parameter") == target, F.lit(1.0)).otherwise(F.col("r")))
    # Rank on r rounded to 12 places so rounding noise cannot split ties.
    ranked = profiling.rank_rows(corr, [F.desc(F.round("r", 12)), F.asc("parameter")])
    n = F.max("rank").over(profiling.whole())
    ranked = ranked.withColumn("_n", n)
    top_rows = ranked.where(F.col("rank") <= top).withColumn("position", F.lit("top"))
    bottom_rows = ranked.where(F.col("rank") > F.col("_n") - bottom).withColumn("position", F.lit("bottom"))
    return top_rows.unionByName(bottom_rows).select("parameter", "position", F.col("rank").cast("int"), "r")


def limit_effect(lab: DataFrame) -> DataFrame:
    """Per body, parameter and month: the mean with detection limits read as values and
    the mean without them (null where all results are limits).

    Both are means of the means per sample time, so that a sample analysed several times
    counts once. The first aggregation carries all that the second needs.
    """
    measured = F.when(~F.col("is_limit"), F.col("value"))
    per_time = laboratory.body_results(lab).groupBy("body", "parameter", "sampled_at").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if("is_limit").alias("limits"),
        F.avg("value").alias("value"),
        F.avg(measured).alias("value_without_limits"),
    )
    return per_time.groupBy("body", "parameter", month_start("sampled_at").alias("month")).agg(
        F.sum("results").alias("results"),
        F.sum("limits").alias("limits"),
        F.avg("value").alias("value"),
        F.avg("value_without_limits").alias("value_without_limits"),
    )


def downstream_profile(lab: DataFrame, stations: DataFrame) -> DataFrame:
    """Each parameter's yearly mean per station of a water body, beside that of the next
    station upstream, the river running from the highest station to the lowest.

    Results are reduced to one row per station and year before they meet the elevations;
    the order along a river then concerns only its stations.
    """
    keys = ["body", "parameter", "station_code"]
    per_time = laboratory.body_results(lab).groupBy(*keys, "sampled_at").agg(F.avg("value").alias("value"))
    yearly = per_time.groupBy(*keys, F.year("sampled_at").alias("year")).agg(F.avg("value").alias("value"))
    heights = stations.where(F.col("elevation_m").isNotNull() & ~F.isnan("elevation_m")).select("station_code", "elevation_m")
    river = Window.partitionBy("body", "parameter", "year").orderBy(F.desc("elevation_m"), "station_code")
    return yearly.join(heights, "station_code").select(
        "body",
        "parameter",
        "year",
        "station_code",
        F.row_number().over(river).alias("position"),
        "value",
        F.lag("station_code").over(river).alias("upstream_station"),
        F.lag("value").over(river).alias("upstream_value"),
    )


# ------------------------------------------------------------------- queries


def _lab(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lab_results")


def clean_numeric_text_query(spark: SparkSession, root: str) -> DataFrame:
    """Each result's text as a number, keeping detection limits as values."""
    return _lab(spark, root).select("result_id", "result", clean_numeric_text("result").alias("value"))


def calendar_keys(spark: SparkSession, root: str) -> DataFrame:
    """Month start, year and month of year of each result's sample date."""
    ts = feed_timestamp("sample_date")
    return _lab(spark, root).select(
        "result_id", month_start(ts).alias("month"), F.year(ts).alias("year"), F.month(ts).alias("month_of_year")
    )


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    """Laboratory columns picked by name hints under standard names."""
    return conform(_lab(spark, root))


def keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """Results whose folded water body names the target river."""
    kept = filters.keyword_filter(_lab(spark, root), "water_body", [TARGET_RIVER], fold=True)
    return kept.select("result_id", "water_body", "parameter", "result")


def date_range_filter(spark: SparkSession, root: str, start: str = "2015-01-01", end: str = "2024-12-31") -> DataFrame:
    """Results sampled within an inclusive date range."""
    day = feed_timestamp("sample_date").cast("date")
    df = _lab(spark, root).select("result_id", day.alias("sample_day"))
    return filters.date_range_filter(df, "sample_day", start, end)


def keep_top_k_categories(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Results whose parameter is among the ``k`` most frequent. The top-k
    side has exactly ``k`` rows, so it is broadcast."""
    lab = _lab(spark, root)
    top = profiling.top_k_frequent(lab, "parameter", k).select("parameter")
    return lab.join(F.broadcast(top), "parameter", "left_semi").select("result_id", "parameter")


def top_k_frequent(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent parameters with their row counts."""
    return profiling.top_k_frequent(_lab(spark, root), "parameter", k).select("rank", "parameter", "n")


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """The distinct parameter names, exactly as stored."""
    return profiling.distinct_values(_lab(spark, root), "parameter")


def records_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Result rows per sample year, skipping unparsable dates."""
    year = F.year(feed_timestamp("sample_date"))
    df = _lab(spark, root).select(year.alias("year")).where(F.col("year").isNotNull())
    return df.groupBy("year").agg(F.count(F.lit(1)).alias("n"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every laboratory column."""
    return audits.null_profile(_lab(spark, root))


def pivot_mean(spark: SparkSession, root: str) -> DataFrame:
    """Per sample timestamp, each parameter's mean result as one map."""
    return means_by_timestamp(_lab(spark, root))


def target_correlation_rank(spark: SparkSession, root: str) -> DataFrame:
    """Parameters ranked by correlation with dissolved oxygen."""
    return rank_by_correlation(_lab(spark, root))


def water_quality_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free monthly matrix of the target river's ten most sampled
    parameters; published."""
    path = publish(river_matrix(_lab(spark, root)), output_dir(spark), "water_quality_matrix")
    return spark.read.parquet(path)


def water_quality_panel(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free monthly matrices of every water body."""
    return body_panel(_lab(spark, root))


def lab_results_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed laboratory results, published partitioned by sample year, with unreadable
    ones sent to a quarantine table."""
    raw = _lab(spark, root)
    out = output_dir(spark)
    typed = laboratory.typed_results(raw).withColumn("year", F.year("sampled_at"))
    path = publish(typed, out, "lab_results", partition_by=["year"])
    publish(laboratory.unreadable_results(raw), out, "lab_results_quarantine")
    return spark.read.parquet(path).select(*laboratory.TYPED_COLUMNS)


def detection_limit_effect(spark: SparkSession, root: str) -> DataFrame:
    """Monthly water quality with and without detection limits."""
    return limit_effect(_lab(spark, root))


def river_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Yearly water quality along each river, station by station downstream."""
    return downstream_profile(_lab(spark, root), read_table(spark, root, "stations"))
