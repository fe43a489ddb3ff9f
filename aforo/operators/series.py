"""Time-series operators on long tables keyed by series.

Every operator takes ``keys``, the columns that identify one series, and an
explicit order column: Spark tables have no row order. Windows are always
partitioned by ``keys``, so each series is handled by one task and the work
spreads over as many tasks as there are series. Run them on data already
reduced to one row per series and period (months or days), whose size per
series the calendar bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aforo.functions.parsing import month_start


def _window(keys: Sequence[str], order: str | Column):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(order)


def fail_on_repeated_key(df: DataFrame, keys: Sequence[str], order_col: str, what: str) -> DataFrame:
    """Stop the job when two rows of one series share a value of ``order_col``.

    The check is a filter predicate, so column pruning cannot remove it even
    when a caller only counts rows, and it shares the sort of any later
    window with the same keys and order.
    """
    w = _window(keys, order_col)
    repeated = F.lag(order_col).over(w) == F.col(order_col)
    message = F.concat(F.lit(f"repeated {what}: "), F.col(order_col).cast("string"))
    checked = df.withColumn("_unique", F.when(repeated, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.where(F.col("_unique")).drop("_unique")


def add_lags(df: DataFrame, keys: Sequence[str], order_col: str, lags: dict[str, tuple[str, int]]) -> DataFrame:
    """Add ``name = lag(column, n)`` per series in ``order_col`` order.

    Lags count rows, not calendar periods: a skipped period is bridged.
    """
    w = _window(keys, order_col)
    return df.withColumns({name: F.lag(c, n).over(w) for name, (c, n) in lags.items()})


def add_diffs(df: DataFrame, keys: Sequence[str], order_col: str, diffs: dict[str, str]) -> DataFrame:
    """Add ``name = column - previous row's column`` per series; null for the
    first row or when either value is null."""
    w = _window(keys, order_col)
    return df.withColumns({name: F.col(c) - F.lag(c).over(w) for name, c in diffs.items()})


def monthly_mean(
    df: DataFrame,
    time_col: str,
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
    month_col: str = "month",
    count_col: str | None = None,
) -> DataFrame:
    """Mean per month start and series; only months with rows appear.

    Rows with a null time or a null key drop. Spark aggregates partially
    before the shuffle, so a hot series costs one row per task and month.
    The mean of equal values is that value, without rounding, so a constant
    series stays constant.
    """
    rows = df.where(F.col(time_col).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    aggs = [F.when(F.min(c) == F.max(c), F.min(c)).otherwise(F.avg(c)).alias(c) for c in value_cols]
    if count_col:
        aggs.insert(0, F.count(F.lit(1)).alias(count_col))
    return rows.groupBy(*keys, month_start(time_col).alias(month_col)).agg(*aggs)


def gather_months(sparse: DataFrame, keys: Sequence[str], month_col: str = "month") -> DataFrame:
    """One row per series: its monthly rows as a map month -> values, and its
    first and last month. A series has at most one entry per calendar month,
    so the map is bounded by the calendar."""
    values = [c for c in sparse.columns if c not in keys and c != month_col]
    entry = F.struct(F.col(month_col), F.struct(*[F.col(c) for c in values]))
    return sparse.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_months"),
        F.min(month_col).alias("_lo"),
        F.max(month_col).alias("_hi"),
    )


def spread_months(gathered: DataFrame, keys: Sequence[str], values: Sequence[str], month_col: str = "month") -> DataFrame:
    """Explode gathered series over every month from ``_lo`` to ``_hi``,
    looking each month's values up (null where the month has none)."""
    months = F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 MONTH"))).alias(month_col)
    out = gathered.select(*keys, months, "_months")
    looked = F.element_at(F.col("_months"), F.col(month_col))
    return out.select(*keys, month_col, *[looked[c].alias(c) for c in values])


def densify_months(sparse: DataFrame, keys: Sequence[str], month_col: str = "month") -> DataFrame:
    """Give every series a row for each month between its first and last
    month; values of months without a row are null.

    The series is gathered and spread in one group-by, with no self-join, so
    the input is read and shuffled once and the result stays partitioned by
    the series keys for later windows.
    """
    values = [c for c in sparse.columns if c not in keys and c != month_col]
    return spread_months(gather_months(sparse, keys, month_col), keys, values, month_col)


def interpolate_linear(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    position: Column | None = None,
    out_col: str | None = None,
) -> DataFrame:
    """Fill nulls linearly between the nearest observed neighbours.

    ``position`` is the x axis (default: row number in ``order_col`` order).
    Leading nulls take the first observed value and trailing nulls the last;
    an all-null series stays null; observed values are kept. The look-ahead
    runs over a descending running frame, which stays linear in the series
    length where an unbounded-following frame would be quadratic.
    """
    out_col = out_col or value_col
    asc = _window(keys, F.col(order_col).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    desc = _window(keys, F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pos = position if position is not None else F.row_number().over(_window(keys, order_col))
    v = F.col(value_col)
    tmp = df.withColumn("_pos", pos.cast("double"))
    seen = F.when(v.isNotNull(), F.struct(F.col("_pos").alias("i"), v.alias("v")))
    tmp = tmp.withColumn("_prev", F.last(seen, ignorenulls=True).over(asc))
    tmp = tmp.withColumn("_next", F.last(seen, ignorenulls=True).over(desc))
    i0, v0 = F.col("_prev.i"), F.col("_prev.v")
    i1, v1 = F.col("_next.i"), F.col("_next.v")
    between = F.when(i1 > i0, v0 + (v1 - v0) * (F.col("_pos") - i0) / (i1 - i0))
    filled = F.coalesce(v, between, v0, v1)
    return tmp.withColumn(out_col, filled).drop("_pos", "_prev", "_next")


def fill_forward_backward(
    df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Carry the last observed value forward, then fill leading nulls with
    the first observed value; an all-null series stays null."""
    asc = _window(keys, F.col(order_col).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    desc = _window(keys, F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {
            c: F.coalesce(F.last(c, ignorenulls=True).over(asc), F.last(c, ignorenulls=True).over(desc))
            for c in value_cols
        }
    )


def positional_calendar(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    start: str,
    step_days: int = 7,
    out_col: str = "month",
) -> DataFrame:
    """Give the n-th row of each series the month of ``start + step (n - 1)``
    days: a positional calendar for rows that carry no usable date."""
    n = F.row_number().over(_window(keys, order_col))
    day = F.date_add(F.to_date(F.lit(start)), ((n - 1) * step_days).cast("int"))
    return df.withColumn(out_col, F.trunc(day, "month"))
