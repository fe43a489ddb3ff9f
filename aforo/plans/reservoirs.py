"""Reservoir storage: daily typing, gap filling and monthly imputation.

Per-reservoir windows are partitioned by reservoir code; a reservoir's daily
history is bounded by the calendar (a few thousand days), and the monthly
imputations run on one row per reservoir and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.functions.parsing import month_index, month_start
from aforo.operators import filters, impute, series
from aforo.sources import reservoirs as src
from aforo.sources.sinks import publish
from aforo.sources.tables import output_dir, read_table

CODE = "reservoir_code"
# Codes kept by the membership example: the first two regional totals.
EXAMPLE_CODES = ["AGG-R00-000", "AGG-R00-001"]
# Months of the training calendar, inclusive.
CALENDAR_START = "2015-01-01"
CALENDAR_END = "2026-03-01"


def daily_series(typed: DataFrame) -> DataFrame:
    """One row per reservoir and day; a reservoir with two rows for one day
    stops the job."""
    rows = typed.select(CODE, "day", F.col("useful_volume").alias("volume"))
    return series.fail_on_repeated_key(rows, [CODE], "day", "reservoir day")


def interpolate_daily(typed: DataFrame) -> DataFrame:
    """Fill missing daily volumes linearly by row position (missing days do
    not count as rows); ends take the nearest observed value."""
    return series.interpolate_linear(daily_series(typed), [CODE], "day", "volume").select(CODE, "day", "volume")


def fill_daily(typed: DataFrame) -> DataFrame:
    """Fill missing daily volumes with the last earlier value, and leading
    gaps with the first value."""
    return series.fill_forward_backward(daily_series(typed), [CODE], "day", ["volume"]).select(CODE, "day", "volume")


def monthly_on_calendar(typed: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Per reservoir, every month of the calendar with the mean of its days'
    non-null volumes (null when none)."""
    observed = typed.groupBy(CODE, month_start("day").alias("month")).agg(F.avg("useful_volume").alias("observed"))
    gathered = series.gather_months(observed, [CODE])
    gathered = gathered.withColumn("_lo", F.to_date(F.lit(start))).withColumn("_hi", F.to_date(F.lit(end)))
    return series.spread_months(gathered, [CODE], ["observed"])


def seasonal_fill(typed: DataFrame) -> DataFrame:
    """Monthly volume on the calendar, gaps filled with the same calendar
    month's mean across years (within the reservoir)."""
    monthly = monthly_on_calendar(typed)
    filled = impute.seasonal_mean_impute(monthly, [CODE], "month", "observed", out_col="volume")
    imputed = F.col("observed").isNull() & F.col("volume").isNotNull()
    return filled.select(CODE, "month", "volume", imputed.alias("imputed"))


def overall_fill(seasonal: DataFrame) -> DataFrame:
    """Months still missing after seasonal filling take the reservoir's
    overall mean of its seasonally filled volumes."""
    return impute.mean_impute(seasonal, [CODE], "volume").select(CODE, "month", "volume")


def backtest_fills(monthly: DataFrame) -> DataFrame:
    """How far off each way of filling would be, per reservoir, with every known month
    hidden in turn: ``monthly_mean`` (the same calendar month in other years), ``linear``
    (between the known months around it, or the nearest one at an end) and
    ``overall_mean``. A method skips months that it has nothing to estimate from.

    Leaving one month out is a matter of sums and of the rows before and after, so
    all estimates come from one pass over the series.
    """
    v = F.col("observed")
    known = monthly.where(v.isNotNull()).withColumn("at", month_index("month"))

    def mean_of_others(*keys: Column | str) -> Column:
        own = Window.partitionBy(CODE, *keys)
        return F.try_divide(F.sum(v).over(own) - v, F.count(v).over(own) - 1)

    own = Window.partitionBy(CODE).orderBy("at")
    before, after = (side(F.struct("at", v.alias("v"))).over(own) for side in (F.lag, F.lead))
    share = (F.col("at") - before["at"]) / (after["at"] - before["at"])
    line = before["v"] + (after["v"] - before["v"]) * share
    methods = {
        "monthly_mean": mean_of_others(F.month("month")),
        "linear": F.coalesce(line, before["v"], after["v"]),
        "overall_mean": mean_of_others(),
    }
    estimates = known.select(CODE, "observed", *[estimate.alias(name) for name, estimate in methods.items()])
    named = F.inline(F.array(*[F.struct(F.lit(name).alias("method"), F.col(name).alias("estimate")) for name in methods]))
    off = F.col("estimate") - v
    return estimates.select(CODE, "observed", named).where(F.col("estimate").isNotNull()).groupBy(CODE, "method").agg(
        F.count(F.lit(1)).alias("months"), F.avg(F.abs(off)).alias("mae"), F.sqrt(F.avg(off * off)).alias("rmse")
    )


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return src.typed_reservoirs(read_table(spark, root, "reservoir_daily"))


def reservoir_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily storage without exact repeats, published partitioned by
    year, with unparsable dates sent to a quarantine table."""
    raw = read_table(spark, root, "reservoir_daily")
    out = output_dir(spark)
    typed = src.typed_reservoirs(raw).withColumn("year", F.year("day"))
    path = publish(typed, out, "reservoir_daily", partition_by=["year"])
    publish(src.quarantined_reservoirs(raw), out, "reservoir_daily_quarantine")
    return spark.read.parquet(path).select(*src.TYPED_COLUMNS)


def membership_filter(spark: SparkSession, root: str) -> DataFrame:
    """Raw daily rows of the listed reservoir codes, unchanged."""
    return filters.membership_filter(read_table(spark, root, "reservoir_daily"), CODE, EXAMPLE_CODES)


def linear_interpolate(spark: SparkSession, root: str) -> DataFrame:
    """Each reservoir's missing daily volumes filled linearly."""
    return interpolate_daily(_typed(spark, root))


def forward_backward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each reservoir's missing daily volumes carried forward, then back."""
    return fill_daily(_typed(spark, root))


def seasonal_mean_impute(spark: SparkSession, root: str) -> DataFrame:
    """Monthly volume per reservoir on the training calendar, seasonally filled."""
    return seasonal_fill(_typed(spark, root))


def mean_impute(spark: SparkSession, root: str) -> DataFrame:
    """Monthly volumes still missing after seasonal filling, filled with the
    reservoir's overall mean."""
    return overall_fill(seasonal_fill(_typed(spark, root)))


def region_consistency(typed: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per region and day with a regional-total row: the total's volume
    against the sum of the region's single reservoirs that day.

    Totals are the ``AGG-`` codes. ``difference`` = total minus the sum of
    non-null single volumes, rounded to 0.001; ``consistent`` when the relative difference is
    within ``tolerance`` and no single reservoir of that day lacks a volume.
    Both sides are one partially aggregated group-by on (region, day).
    """
    is_total = F.col(CODE).startswith("AGG-")
    totals = typed.where(is_total).groupBy("region", "day").agg(
        F.min(CODE).alias("total_code"), F.avg("useful_volume").alias("total_volume")
    )
    singles = typed.where(~is_total).groupBy("region", "day").agg(
        F.sum("useful_volume").alias("singles_volume"),
        F.count(F.lit(1)).alias("singles"),
        F.count_if(F.col("useful_volume").isNull()).alias("singles_missing"),
    )
    out = totals.join(singles, ["region", "day"], "left")
    # Volumes carry one decimal; rounding keeps summation order out of the result.
    diff = F.round(F.col("total_volume") - F.col("singles_volume"), 3)
    rel = F.try_divide(F.abs(diff), F.abs(F.col("total_volume")))
    consistent = F.coalesce((rel <= tolerance) & (F.col("singles_missing") == 0), F.lit(False))
    return out.select(
        "region",
        "day",
        "total_code",
        "total_volume",
        "singles_volume",
        F.coalesce("singles", F.lit(0)).cast("bigint").alias("singles"),
        F.coalesce("singles_missing", F.lit(0)).cast("bigint").alias("singles_missing"),
        diff.alias("difference"),
        consistent.alias("consistent"),
    )


def reservoir_region_check(spark: SparkSession, root: str) -> DataFrame:
    """Per region and day, whether the regional total equals the sum of its
    single reservoirs."""
    return region_consistency(_typed(spark, root))


def imputation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The error of three ways of filling missing monthly volumes, per reservoir."""
    return backtest_fills(monthly_on_calendar(_typed(spark, root)))
