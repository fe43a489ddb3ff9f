"""Sharding by jump consistent hashing.

A key jumps from shard to shard: from shard ``b`` its next one is
``floor((b + 1) / u)``, where ``u`` is a uniform number that only the key and
``b`` decide. Its shard is the last one below the shard count. No table of
shards is kept, and a further shard takes ``1 / (n + 1)`` of the keys, from all
others alike, and moves no other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.rows import number_within, text_of
from aforo.sources.tables import read_table

# A key makes about ln(n) jumps among n shards; over a million shards the
# chance of more than this many is below 1e-20.
MOST_JUMPS = 64


def _jumps(key: Column, shards: int) -> Column:
    """Struct of the key's shard (``at``) and the one it would jump to next."""

    def jump(state: Column, _: Column) -> Column:
        here = state["next"]
        uniform = (F.shiftrightunsigned(F.xxhash64(key, here), 11) + 1) / F.lit(float(2**53))
        further = F.struct(here.alias("at"), F.floor((here + 1) / uniform).cast("double").alias("next"))
        return F.when(here < shards, further).otherwise(state)

    start = F.struct(F.lit(-1.0).alias("at"), F.lit(0.0).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start, jump)


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1), ``grown_shard`` (the shard with one
    shard more: either the same or the new one) and ``slot`` (the row's place in
    its shard, from 0 without gaps).

    Rows with equal keys share a shard; null keys count as one key. Columns of
    these names are replaced; an empty table stays empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state = _jumps(F.col(key).cast("string"), shards)
    kept = df.drop("shard", "grown_shard", "slot")
    if key not in kept.columns:
        raise ValueError(f"{key} is the name of a result column")
    placed = kept.withColumn("shard", state).select(
        *kept.columns,
        F.col("shard.at").cast("int").alias("shard"),
        F.when(F.col("shard.next") == shards, shards).otherwise(F.col("shard.at")).cast("int").alias("grown_shard"),
    )
    return number_within(placed, "shard", "slot")


def sharded_documents(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """Every document's shard by its id, with its size and text checksum."""
    text = text_of("text")
    sized = read_table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(sized, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
