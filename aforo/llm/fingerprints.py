"""Order MinHash fingerprints of texts.

A text's words are cut into overlapping runs of ``RUN`` words. A run that
occurs again is numbered, so that repeats count. All numbered runs are hashed
and dealt into bins by hash; the two smallest of a bin are put back in text
order and hashed together. Two texts share a bin's value only if they share
both runs in the same order, so the share of equal values falls with the edits
between the texts, moved passages included.

Everything is array expressions inside one row: no text is exploded.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.llm.rows import free_name, text_of
from aforo.sources.tables import read_table

RUN = 3
BIN_BITS = 6
# A run is one long: 40 bits of hash above 24 bits of position. Words beyond
# the sixteen millionth share the last position.
POSITION_BITS = 24
LAST_POSITION = (1 << POSITION_BITS) - 1


def _hash_bits(run: Column) -> Column:
    return F.shiftright(run, POSITION_BITS)


def _bin(run: Column) -> Column:
    return F.shiftright(run, 64 - BIN_BITS)


def _position(run: Column) -> Column:
    return run.bitwiseAND(F.lit(LAST_POSITION).cast("long"))


def _pack(hashed: Column, position: Column) -> Column:
    return F.shiftleft(_hash_bits(hashed), POSITION_BITS).bitwiseOR(position.cast("long"))


def _same(x: Column, y: Column) -> Column:
    return F.coalesce(_hash_bits(x) == _hash_bits(y), F.lit(False))


def _number(runs: Column) -> Column:
    """Give the second and later of equal runs hashes of their own.

    ``runs`` is sorted, so equal runs are neighbours in text order. Each entry
    first points at its equal neighbour; following pointers twice as far each
    time leads to the first of its kind, and the distance is its number.
    """
    before = F.transform(runs, lambda x, i: F.when((i > 0) & _same(F.get(runs, i - 1), x), i - 1).otherwise(i))
    doublings = F.sequence(F.lit(1), F.ceil(F.log2(F.size(runs) + 1)).cast("int"))
    first = F.aggregate(doublings, before, lambda p, _: F.transform(p, lambda j: F.get(p, j)))
    return F.zip_with(
        runs,
        F.transform(first, lambda j, i: i - j),
        lambda x, n: F.when(n == 0, x).otherwise(_pack(F.xxhash64(_hash_bits(x), n), _position(x))),
    )


def _shifted(runs: Column, by: int) -> Column:
    """``runs`` with ``by`` nulls before it."""
    return F.concat(F.array(*[F.lit(None).cast("long")] * by), runs)


def _tuple(chosen: Column, x: Column, i: Column) -> Column:
    """The hash of a bin's one or two runs in text order, at the bin's first run; else null."""
    other = F.get(chosen, i + 1)
    paired = (
        F.when(F.coalesce(_bin(other) != _bin(x), F.lit(True)), F.xxhash64(_hash_bits(x)))
        .when(_position(x) <= _position(other), F.xxhash64(_hash_bits(x), _hash_bits(other)))
        .otherwise(F.xxhash64(_hash_bits(other), _hash_bits(x)))
    )
    return F.when((i == 0) | (_bin(F.get(chosen, i - 1)) != _bin(x)), paired)


def add_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, an array of at most 64 numbers: the fingerprint of ``text``.

    Equal texts have equal fingerprints; a null text has that of the empty one.
    A text of fewer than ``RUN`` words has runs of the words it has. A column
    named ``out`` is replaced.
    """
    names = [c for c in df.columns if c != out]
    step, again = free_name(df, "_runs"), free_name(df, "_repeated")
    runs = F.col(step)
    spaced = F.replace(F.replace(text_of(text), F.lit("\n"), F.lit(" ")), F.lit("\t"), F.lit(" "))
    hashed = df.select(*df.columns, F.transform(F.split(spaced, " "), lambda w: F.xxhash64(w)).alias(step))
    joined = runs
    for ahead in range(1, RUN):
        joined = F.zip_with(
            joined,
            F.slice(runs, ahead + 1, F.greatest(F.size(runs) - ahead, F.lit(0))),
            lambda x, y: F.xxhash64(x, y),
        )
    cut = hashed.withColumn(step, joined)
    packed = F.sort_array(F.transform(runs, lambda x, i: _pack(x, F.least(i, F.lit(LAST_POSITION)))))
    ordered = cut.select(*df.columns, packed.alias(step), (F.size(F.array_distinct(runs)) < F.size(runs)).alias(again))
    repeated = F.filter(runs, lambda x, i: _same(x, F.get(runs, i + 1)) | ((i > 0) & _same(x, F.get(runs, i - 1))))
    split = ordered.withColumn(again, F.when(F.col(again), repeated))
    numbered = F.sort_array(F.concat(F.array_except(runs, again), _number(F.col(again))))
    whole = split.select(*df.columns, F.when(F.col(again).isNull(), runs).otherwise(numbered).alias(step))
    smallest = F.zip_with(runs, _shifted(runs, 2), lambda x, y: F.when(y.isNull() | (_bin(x) != _bin(y)), x))
    picked = whole.withColumn(step, F.array_compact(smallest))
    hashes = F.array_compact(F.transform(runs, lambda x, i: _tuple(runs, x, i)))
    return picked.withColumn(step, hashes).select(*names, runs.alias(out))


def likeness(a: str, b: str) -> Column:
    """Share of equal values of two fingerprints, 0 to 1; two empty ones are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each value."""
    digits = lambda h: F.hex(h.bitwiseAND(F.lit(0xFFFFFFF)).bitwiseOR(F.lit(0x10000000)))
    return F.array_join(F.transform(fingerprint, digits), "")


def with_next_document(docs: DataFrame, key: str, text: str, blocks: int) -> DataFrame:
    """Pair every row with the fingerprint and text of the next row in descending
    ``key`` order (after the last comes the first). Rows without a key come last.

    The key range is cut into ``blocks`` of about equal row counts. Each block
    also gets a copy of the row that follows it, so the neighbour is found
    inside the block and whole texts are shuffled once.
    """
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    keyed = docs.select(key, order.alias("_order"), F.xxhash64(text).alias("_tie"), text_of(text).alias(text))
    shares = [i / blocks for i in range(1, blocks)] or [0.5]
    cuts = (docs.select(order.alias("k")).agg(F.percentile_approx("k", shares, max(10_000, 10 * blocks))).first()[0]) or []
    cuts = sorted(set(cuts))
    edges = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<bigint>")

    def halve(state: Column, _: Column) -> Column:
        """One step of the search for how many cuts lie below the key."""
        middle = F.floor((state["low"] + state["high"]) / 2).cast("int")
        below = F.get(edges, middle) < F.col("_order")
        return F.when(state["low"] >= state["high"], state).otherwise(
            F.struct(
                F.when(below, middle + 1).otherwise(state["low"]).alias("low"),
                F.when(below, state["high"]).otherwise(middle).alias("high"),
            )
        )

    steps = F.sequence(F.lit(0), F.lit(math.ceil(math.log2(len(cuts) + 1))))
    search = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.lit(len(cuts)).alias("high")), halve)
    rows = keyed.withColumn("_block", search["low"])

    # One row a block: its first key, then the first key of the block after it.
    heads = rows.groupBy("_block").agg(F.max("_order").alias("_head"))
    down = Window.orderBy(F.desc("_block"))
    whole = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = heads.select(
        F.col("_block").alias("_before"),
        F.coalesce(F.lead("_head").over(down), F.first("_head").over(whole)).alias("_order"),
    )
    guards = (
        keyed.join(F.broadcast(after), "_order")
        .groupBy("_before")
        .agg(F.max_by(F.struct(key, "_order", "_tie", text), "_tie").alias("row"))
        .select("row.*", F.col("_before").alias("_block"), F.lit(True).alias("_guard"))
    )
    marked = add_fingerprint(rows.withColumn("_guard", F.lit(False)).unionByName(guards), text, "fingerprint")
    inside = Window.partitionBy("_block").orderBy("_guard", F.desc("_order"), F.desc("_tie"))
    return (
        marked.withColumn("next_text", F.lead(text).over(inside))
        .withColumn("next_fingerprint", F.lead("fingerprint").over(inside))
        .where(~F.col("_guard"))
        .select(key, text, "fingerprint", "next_text", "next_fingerprint")
    )


def fingerprinted_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint, held against that of its edited text (the
    second half replaced by the start of the next document) and of the next
    document."""
    docs = read_table(spark, tables, "documents")
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    paired = with_next_document(docs, "doc_id", "text", blocks)
    n_chars = F.char_length("text").cast("long")
    half = F.floor(n_chars / 2).cast("int")
    edited = paired.select(
        "doc_id",
        n_chars.alias("n_chars"),
        "fingerprint",
        "next_fingerprint",
        F.concat(
            F.substring("text", F.lit(1), (n_chars - half).cast("int")), F.substring("next_text", F.lit(1), half)
        ).alias("edited"),
    )
    return add_fingerprint(edited, "edited", "edited_fingerprint").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("fingerprint").alias("fingerprint"),
        as_text("edited_fingerprint").alias("edited_fingerprint"),
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
