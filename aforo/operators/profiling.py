"""Profiling: summaries, correlations, counts, extents and rankings.

All statistics are Spark aggregates with partial aggregation before the
shuffle, so a hot group (one station with a third of the rows) costs one
buffer per task, not one task holding the group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aforo.sources.tables import materialize

QUARTILES = (0.25, 0.5, 0.75)


def order_statistics(df: DataFrame, group: str, value: str, shares: Sequence[float]) -> DataFrame:
    """Exact quantiles of ``value`` per ``group``, as an array ``quantiles`` in the order
    of ``shares``: linear between the values at ``share * (n - 1)``. Nulls are left out.

    Equal values are counted first. The counts are sorted by ranges over all tasks, and
    each range starts at the number of values before it, so every value's rank is known
    without any task holding a group's values.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_times"))
    ranged = materialize(counts.repartitionByRange(group, value).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(group).agg(F.sum("_times").alias("_n"))
    starts = (
        ranged.groupBy(group, "_range")
        .agg(F.sum("_times").alias("_sum"))
        .select(group, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
        .join(totals, group)
    )
    inside = F.sum("_times").over(Window.partitionBy(group, "_range").orderBy(value))
    ranked = ranged.withColumn("_end", inside).join(starts, [group, "_range"])
    end, n = F.col("_start") + F.col("_end"), F.col("_n")

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < end) & (rank >= end - F.col("_times")), F.col(value)))

    places = [(n - 1) * share for share in shares]
    sides = [(at(F.floor(p)).alias(f"_low{i}"), at(F.ceil(p)).alias(f"_high{i}")) for i, p in enumerate(places)]
    found = ranked.groupBy(group).agg(F.first("_n").alias("_n"), *[c for pair in sides for c in pair])

    def between(i: int) -> Column:
        low, high, above = F.col(f"_low{i}"), F.col(f"_high{i}"), places[i] - F.floor(places[i])
        return F.when(low == high, low).otherwise((1 - above) * low + above * high)

    return found.select(group, F.array(*[between(i) for i in range(len(shares))]).alias("quantiles"))


def describe_columns(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = (),
    name_col: str = "column_name",
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Per column (and group): count, mean, sample std, min, quartiles, max.

    Quartiles interpolate linearly between order statistics at ``p (n - 1)``. They are
    exact, from ranks counted over sorted ranges (``order_statistics``); pass
    ``approx_accuracy`` to save that sort and use ``percentile_approx`` instead.
    """
    long = df.select(*keys, F.explode(F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).cast("double").alias("x")) for c in cols])).alias("_c"))
    # Fields of a struct may be null and still be equal, so groups with null keys stay.
    long = long.select(F.struct(*keys, F.col("_c.n").alias(name_col)).alias("_group"), F.col("_c.x").alias("x"))
    n = F.count("x")
    stats = [
        n.alias("count"),
        F.avg("x").alias("mean"),
        F.when(n >= 2, F.stddev_samp("x")).alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    ]
    if approx_accuracy:
        out = long.groupBy("_group").agg(*stats, F.percentile_approx("x", list(QUARTILES), approx_accuracy).alias("quantiles"))
    else:
        out = long.groupBy("_group").agg(*stats).join(order_statistics(long, "_group", "x", QUARTILES), "_group", "left")
    quartiles = [F.col("quantiles")[i].alias(name) for i, name in enumerate(("q25", "median", "q75"))]
    return out.select("_group.*", "count", "mean", "std", "min", *quartiles, "max")


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both values are present; null for
    fewer than two such rows or when either side is constant over them."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    ok = (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0)
    # Rounding error can carry a perfect correlation just past 1.
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy))))


def correlation_matrix(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), prefix: str | None = None) -> DataFrame:
    """Long correlation matrix: one row per group and unordered column pair
    (``column_a < column_b`` by name), computed in one aggregation; with
    ``prefix`` only columns whose name starts with it take part."""
    chosen = [c for c in cols if prefix is None or c.startswith(prefix)]
    pairs = list(combinations(sorted(chosen), 2))
    agg = df.groupBy(*keys).agg(*[pearson(a, b).alias(f"_r{i}") for i, (a, b) in enumerate(pairs)])
    entries = F.array(
        *[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"_r{i}").alias("r")) for i, (a, b) in enumerate(pairs)]
    )
    return agg.select(*keys, F.inline(entries))


def top_k_frequent(df: DataFrame, col: str, k: int = 10, count_col: str = "n") -> DataFrame:
    """The ``k`` most frequent values with counts; ties by value ascending.

    The top-k runs as a per-partition top-k merged on one task (Spark's
    take-ordered), over counts already reduced to distinct values.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    top = counts.orderBy(F.desc(count_col), F.asc(col)).limit(k)
    w = Window.orderBy(F.desc(count_col), F.asc(col))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def column_extent(df: DataFrame, spec: dict[str, str], keys: Sequence[str] = ()) -> DataFrame:
    """Minimum and maximum of columns, per group: ``spec`` maps an output
    name to ``min:column`` or ``max:column``."""
    aggs = []
    for name, what in spec.items():
        fn, c = what.split(":", 1)
        aggs.append((F.min(c) if fn == "min" else F.max(c)).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def group_counts(df: DataFrame, keys: Sequence[str], col: str, out_col: str = "n") -> DataFrame:
    """Non-null count of ``col`` per group (0 for groups with only nulls)."""
    return df.groupBy(*keys).agg(F.count(col).alias(out_col))


def distinct_values(df: DataFrame, col: str, first: int | None = None) -> DataFrame:
    """Distinct values of a column, exactly as stored; with ``first`` only
    the first values in ascending order."""
    out = df.select(col).distinct()
    return out.orderBy(F.asc_nulls_last(col)).limit(first) if first else out


def whole() -> Window:
    """A window over a whole table: only for tables of bounded size, such as
    one row per parameter."""
    return Window.partitionBy()


def rank_rows(df: DataFrame, order: Sequence[Column], keys: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` 1..n in the given order (within groups)."""
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
