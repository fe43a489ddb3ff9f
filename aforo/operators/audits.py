"""Data-quality audits, each a small table computed by one or two aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_cells(cols: Sequence[str]) -> Column:
    """Number of null cells over ``cols`` (as an aggregate)."""
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + F.count_if(F.col(c).isNull())
    return total


def _row_groups(df: DataFrame) -> DataFrame:
    """The different rows of ``df`` with their number ``_n``, nulls comparing equal,
    as grouping by all columns has it and ``count(DISTINCT ...)`` has not.

    Most rows of a table differ, so counting them before they are dealt out would
    keep a whole input split in a task's memory and join next to none. They are dealt
    out first; a task then holds one partition's rows."""
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One-row table: rows equal in every column to an earlier row (copies
    after the first), nulls comparing equal."""
    return _row_groups(df).agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def audit_dataset(df: DataFrame) -> DataFrame:
    """One row: ``rows``, ``columns``, ``null_values`` (cells) and
    ``duplicate_rows``."""
    cols = df.columns
    nulls = F.lit(0).cast("bigint")
    for c in cols:
        nulls = nulls + F.col(c).isNull().cast("bigint")
    return _row_groups(df).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(len(cols)).cast("int").alias("columns"),
        F.coalesce(F.sum(F.col("_n") * nulls), F.lit(0)).cast("bigint").alias("null_values"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def null_profile(df: DataFrame, only_nonzero: bool = False) -> DataFrame:
    """Null count of every column: one row per column, in table order."""
    cols = df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_z{i}").cast("bigint").alias("nulls")) for i, c in enumerate(cols)])
    out = wide.select(F.inline(entries))
    return out.where(F.col("nulls") > 0) if only_nonzero else out


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row counts at successive cleaning stages and what each stage removes.

    Each stage is counted by its own aggregation; the one-row results are
    unioned, and ``lost`` = previous stage minus this one comes from a window
    over those few rows (one per stage).
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(i + 1).alias("step"), F.lit(name).alias("stage"), "rows")
        for i, (name, df) in enumerate(stages)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    prev = F.lag("rows").over(Window.orderBy("step"))
    return out.select(
        F.col("step").cast("int").alias("step"),
        "stage",
        F.col("rows").cast("bigint").alias("rows"),
        F.coalesce(prev - F.col("rows"), F.lit(0)).cast("bigint").alias("lost"),
    )
