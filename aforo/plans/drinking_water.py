"""Drinking water: the municipal risk index and tap-water samples.

Municipality names are text keys with accents, stray spaces and case
variants; matching is exact unless a job says it folds. Tap samples are
skewed towards a few municipalities and one year; all aggregations are
partial before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.parsing import feed_timestamp
from aforo.functions.text import fold_names, trim_space
from aforo.operators import filters, profiling, scaling, series
from aforo.sources.sinks import publish
from aforo.sources.tables import output_dir, read_table

# Municipalities of the study, written as the risk table stores them.
TARGET_MUNICIPALITIES = ["Montebajo, D.C.", "Tamarí", "Pueblo Ámbar", "Cañaverde"]
# The same municipalities as folded search terms.
TARGET_TERMS = ["MONTEBAJO", "TAMARI", "PUEBLO AMBAR", "CAÑAVERDE"]
EXTRACT_LIMIT = 20000
# The name under which the risk table stores a department's total.
DEPARTMENT_TOTAL = "#TODOS"


# ---------------------------------------------------------------- transforms


def sample_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year(feed_timestamp("sampled_at"))).where(F.col("year").isNotNull())


def annual_means(taps: DataFrame) -> DataFrame:
    """Per sample year, mean non-null pH and residual chlorine (negative
    chlorine included)."""
    return sample_year(taps).groupBy("year").agg(
        F.avg("ph").alias("ph_mean"), F.avg("residual_chlorine").alias("chlorine_mean")
    )


def monthly_means(taps: DataFrame) -> DataFrame:
    """Per municipality and month with samples: count and mean pH and chlorine."""
    rows = taps.withColumn("_ts", feed_timestamp("sampled_at"))
    out = series.monthly_mean(rows, "_ts", ["ph", "residual_chlorine"], keys=["municipality"], count_col="n")
    return out.select("municipality", "month", "n", F.col("ph").alias("ph_mean"), F.col("residual_chlorine").alias("chlorine_mean"))


def with_annual_means(risk: DataFrame, taps: DataFrame) -> DataFrame:
    """Every risk row with its year's tap-water means (one row per year on
    the right, a bounded calendar, so the planner broadcasts it)."""
    return risk.join(annual_means(taps), "year", "left")


def risk_against_samples(risk: DataFrame, taps: DataFrame) -> DataFrame:
    """Per year and official risk level: how many municipalities have it, how many of
    them were sampled at the tap, and what the samples say.

    Each municipality counts once, however many samples it has. Names match by their
    folded, trimmed form; department totals are left out.
    """
    name = trim_space(fold_names("municipality")).alias("_name")
    measured = sample_year(taps).groupBy(name, "year").agg(F.avg("ph").alias("ph"), F.avg("residual_chlorine").alias("chlorine"))
    rated = risk.where(trim_space("municipality") != DEPARTMENT_TOTAL).select(name, "year", "risk_level", "irca")
    rows = rated.join(measured.withColumn("_sampled", F.lit(True)), ["_name", "year"], "left")
    return rows.groupBy("year", "risk_level").agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.count("_sampled").alias("sampled"),
        *[F.avg(c).alias(c) for c in ("irca", "ph", "chlorine")],
    )


def folded_names(risk: DataFrame) -> DataFrame:
    names = risk.select("municipality").distinct()
    return names.select("municipality", fold_names("municipality").alias("folded"))


def crosstab_counts(risk: DataFrame) -> DataFrame:
    """Year by municipality count of non-null risk values, 0 where a
    municipality has no row that year.

    The set of years is bounded by the calendar, so it is gathered as a
    literal array and exploded per municipality; the counts are one
    partially aggregated group-by.
    """
    years = sorted(r[0] for r in risk.select("year").distinct().collect())
    counts = risk.groupBy("year", "municipality").agg(F.count("irca").alias("n"))
    if not years:
        return counts.select("year", "municipality", F.col("n").cast("bigint"))
    grid = risk.select("municipality").distinct().select(
        F.explode(F.array(*[F.lit(y) for y in years])).alias("year"), "municipality"
    )
    out = grid.join(counts, ["year", "municipality"], "left")
    return out.select(F.col("year").cast("int"), "municipality", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def absent_years(risk: DataFrame, terms: list[str] = TARGET_TERMS) -> DataFrame:
    """For each stored spelling whose folded form contains a target term,
    the years between the first and last year of all matched spellings for
    which it has no row."""
    matched = filters.keyword_filter(risk, "municipality", terms, fold=True).select("municipality", "year")
    bounds = matched.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return matched.select("municipality", F.col("year").cast("int")).where(F.lit(False))
    names = matched.select("municipality").distinct()
    grid = names.select("municipality", F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("year"))
    return grid.join(matched, ["municipality", "year"], "left_anti").select("municipality", F.col("year").cast("int"))


# ------------------------------------------------------------------- queries


def _risk(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "water_risk")


def _taps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tap_samples")


def monthly_mean(spark: SparkSession, root: str) -> DataFrame:
    """Sparse monthly mean tap-water pH and chlorine per municipality."""
    return monthly_means(_taps(spark, root))


def annual_mean(spark: SparkSession, root: str) -> DataFrame:
    """Annual mean pH and residual chlorine over all tap samples."""
    return annual_means(_taps(spark, root)).select(F.col("year").cast("int"), "ph_mean", "chlorine_mean")


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of tap-water pH and residual chlorine."""
    return profiling.describe_columns(_taps(spark, root), ["ph", "residual_chlorine"])


def group_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-null tap-water pH values per municipality."""
    return profiling.group_counts(_taps(spark, root), ["municipality"], "ph")


def fold_names_query(spark: SparkSession, root: str) -> DataFrame:
    """Each stored municipality name with its folded matching form."""
    return folded_names(_risk(spark, root))


def completeness_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Year by municipality count of non-null risk index values."""
    return crosstab_counts(_risk(spark, root))


def missing_periods(spark: SparkSession, root: str) -> DataFrame:
    """Years absent for each matched target municipality spelling."""
    return absent_years(_risk(spark, root))


def filtered_extract(spark: SparkSession, root: str, limit: int = EXTRACT_LIMIT) -> DataFrame:
    """Risk rows of the target municipalities as stored, by year, up to a limit."""
    rows = filters.membership_filter(_risk(spark, root), "municipality", TARGET_MUNICIPALITIES, trim=False)
    return rows.orderBy("year").limit(limit)


def enrich_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Every risk row with its year's annual tap-water means."""
    out = with_annual_means(_risk(spark, root), _taps(spark, root))
    return out.select("municipality", "department", "year", "irca", "ph_mean", "chlorine_mean")


def build_drinking_water_matrix(risk: DataFrame, taps: DataFrame) -> DataFrame:
    rows = filters.membership_filter(risk, "municipality", TARGET_MUNICIPALITIES, trim=True)
    out = with_annual_means(rows, taps)
    return out.select("municipality", "year", "irca", "risk_level", "ph_mean", "chlorine_mean")


def drinking_water_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Risk index per target municipality and year with annual tap means; published."""
    matrix = build_drinking_water_matrix(_risk(spark, root), _taps(spark, root))
    path = publish(matrix, output_dir(spark), "drinking_water_matrix")
    return spark.read.parquet(path)


def minmax_scale_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric column of the risk table scaled to [0, 1]."""
    return scaling.minmax_scale_numeric(_risk(spark, root))


def risk_index_validation(spark: SparkSession, root: str) -> DataFrame:
    """The official risk level against measured tap water of the same place and year."""
    return risk_against_samples(read_table(spark, root, "water_risk"), read_table(spark, root, "tap_samples"))
