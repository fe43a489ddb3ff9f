"""Removal of lines that stand on many different sites.

Menus, licences and notices are the same line on site after site. For each line
a HyperLogLog sketch of its sites is merged from all documents, so a line that
half of them share is one small sketch, not a list. Where the estimate is too
near the threshold to be sure, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.rows import free_name
from aforo.sources.tables import materialize, read_table, stored

SITES = 10
SKETCH_BITS = 9
# Five standard errors of a sketch with 2 ** SKETCH_BITS registers.
MARGIN = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n")


def _without(lines: Column, drop: Column) -> Column:
    """The text of ``lines`` less those that ``drop`` names by place and hash.

    Places are taken from each other as sets, so the work grows with the lines,
    not with their square. The outer transform splits the text only once.
    """

    def join(lines: Column) -> Column:
        gone = F.filter(drop, lambda d: F.xxhash64(F.get(lines, d["_at"])) == d["_line"])
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.transform(gone, lambda d: d["_at"]))
        return F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n")

    return F.get(F.transform(F.array(lines), join), F.lit(0))


def spread_lines(lines: DataFrame, sites: int) -> DataFrame:
    """The hashes of lines on at least ``sites`` sites, each with the least hash
    of the texts that have it (``_keeper``)."""
    spread = stored(
        lines.groupBy("_line")
        .agg(F.hll_sketch_agg("_site", F.lit(SKETCH_BITS)).alias("_sites"), F.min("_text").alias("_keeper"))
        .select("_line", "_keeper", F.hll_sketch_estimate("_sites").alias("_about"))
        .where(F.col("_about") >= sites * (1 - MARGIN))
    )
    sure = F.col("_about") > sites * (1 + MARGIN)
    exact = (
        lines.select("_line", "_site")
        .join(spread.where(~sure).select("_line"), "_line", "left_semi")
        .distinct()
        .groupBy("_line")
        .count()
        .where(F.col("count") >= sites)
    )
    return spread.where(sure).drop("_about").unionByName(spread.join(exact, "_line", "left_semi").drop("_about"))


def remove_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", sites: int = SITES) -> DataFrame:
    """Take out of ``text`` the lines that stand on at least ``sites`` sites,
    and add ``removed_lines``, their number.

    One text keeps each such line, and so do its exact copies: nothing is lost
    from the whole table, and a document that was copied as it is stays whole.
    Every row stays; one of nothing but such lines gets an empty text, and a
    null text stays null. Null is one site. Blank lines stay. A column named
    ``removed_lines`` is replaced.
    """
    kept = docs.drop("removed_lines")
    key, drop = free_name(kept, "_text_key"), free_name(kept, "_drop")
    hashes = F.transform(_lines(text), lambda x: F.when(F.trim(x) != "", F.xxhash64(x)))
    # Hashed before the lines part, or each line would hash its whole text.
    whole = docs.select(
        F.xxhash64(text).alias("_text"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("_site"), hashes.alias("_lines")
    )
    lines = materialize(whole.select("_text", "_site", F.posexplode("_lines").alias("_at", "_line")).where("_line IS NOT NULL"))
    drops = (
        lines.select("_text", "_at", "_line")
        .join(spread_lines(lines, sites), "_line")
        .where(F.col("_text") != F.col("_keeper"))
        .groupBy(F.col("_text").alias(key))
        .agg(F.collect_set(F.struct("_at", "_line")).alias(drop))
    )
    joined = kept.withColumn(key, F.xxhash64(text)).join(drops, key, "left")
    cleaned = F.when(F.col(drop).isNull(), F.col(text)).otherwise(_without(_lines(text), F.col(drop)))
    removed = F.when(F.col(drop).isNull(), 0).otherwise(F.size(drop))
    return joined.select(*[cleaned.alias(c) if c == text else c for c in kept.columns], removed.alias("removed_lines"))


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs).select("doc_id", "removed_lines", "text")
