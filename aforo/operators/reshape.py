"""Reshaping: long to map-valued wide rows, wide to long.

Wide results are returned as one ``map<string, double>`` column instead of a
column per series: the set of series is data, and a map keeps the schema
stable however many stations a basin has, keeps whole-stage code generation
within its field limit and lets each basin carry its own station set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_to_map(
    df: DataFrame,
    row_keys: Sequence[str],
    group_keys: Sequence[str],
    series_col: str,
    measures: dict[str, str],
    fill: float | None = 0.0,
    out_col: str = "cells",
) -> DataFrame:
    """Long rows -> one row per ``row_keys`` with a map of
    ``prefix + series`` -> value, for every series of the row's group.

    ``group_keys`` (a prefix of ``row_keys``) name the group whose series set
    every row of it carries: a series missing from a row, or a null value,
    gives ``fill``. ``measures`` maps each value column to its key prefix.
    Two rows for one series in one output row stop the job.
    """
    entry = F.struct(F.col(series_col).alias("s"), *[F.col(c).alias(c) for c in measures])
    per_row = df.groupBy(*row_keys).agg(F.collect_list(entry).alias("_entries"))
    series = F.transform("_entries", lambda e: e["s"])
    # A filter predicate, so the check survives column pruning.
    repeated = F.size(series) != F.size(F.array_distinct(series))
    per_row = per_row.where(F.when(repeated, F.raise_error(F.lit("repeated series in one row"))).otherwise(F.lit(True)))
    members = df.groupBy(*group_keys).agg(F.array_sort(F.collect_set(series_col)).alias("_members"))
    joined = per_row.join(members, list(group_keys), "inner")
    present = F.map_from_arrays(F.transform("_entries", lambda e: e["s"]), F.col("_entries"))
    joined = joined.withColumn("_present", present)
    def cell_of(c: str, prefix: str):
        def cell(s):
            value = F.element_at(F.col("_present"), s)[c]
            filled = F.coalesce(value, F.lit(fill)) if fill is not None else value
            return F.struct(F.concat(F.lit(prefix), s).alias("k"), filled.cast("double").alias("v"))

        return cell

    parts = [F.transform("_members", cell_of(c, prefix)) for c, prefix in measures.items()]
    cells = F.map_from_entries(F.concat(*parts)) if len(parts) > 1 else F.map_from_entries(parts[0])
    return joined.select(*row_keys, cells.alias(out_col))


def positional_unpivot(
    df: DataFrame, ids: Sequence[str], cols: Sequence[str], pos_col: str = "pos", value_col: str = "value"
) -> DataFrame:
    """Wide -> long where the meaning of a column is its position (1-based),
    such as month columns of a year-by-month table. Null cells stay."""
    arr = F.array(*[F.col(c).cast("double") for c in cols])
    return df.select(*ids, F.posexplode(arr).alias("_p", value_col)).withColumn(pos_col, F.col("_p") + 1).drop("_p")
