"""Row helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aforo.sources.tables import materialize


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_of(name: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def number_within(df: DataFrame, group: str, out: str) -> DataFrame:
    """Number the rows of each ``group`` value from 0 without gaps.

    The rows are stored once, with the partition they came from. A group is
    numbered by partition: a partition's first number is the count of the
    group's rows in the partitions before it. So a group may hold any share of
    the table and still no task sorts more than one partition's rows of it.
    """
    part, at, before = (free_name(df, n) for n in ("_part", "_at", "_before"))
    stored = materialize(df.withColumn(part, F.spark_partition_id()).withColumn(at, F.monotonically_increasing_id()))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        stored.groupBy(group, part)
        .agg(F.count(F.lit(1)).alias(before))
        .withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    )
    inside = F.row_number().over(Window.partitionBy(group, part).orderBy(at)) - 1
    return stored.withColumn(out, inside.cast("long")).join(starts, [group, part]).select(
        *df.columns, (F.col(out) + F.col(before)).alias(out)
    )
