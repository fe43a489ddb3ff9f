"""Texts that share most of their five-word runs.

Equal texts are one class from the start. Of the others, those that agree on a
band of MinHash values are candidates. A pair of candidates is compared on more
and more of these values, and dropped once it is all but certain that its
similarity is below the threshold. What remains is verified on the runs
themselves. Groups of candidates are compared in blocks, and a block gives only
each text's number of links and the texts that hang together, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from aforo.llm.rows import free_name, text_of
from aforo.llm.tasks import per_task
from aforo.sources.tables import materialize, read_table

RUN = 5
THRESHOLD = 0.8
# A pair at the threshold agrees on no band with a chance of 0.00005.
BANDS, BAND_VALUES = 25, 5
VALUES = BANDS * BAND_VALUES
# Values compared at a time, and the chance of a similar pair at which it is dropped.
STEP, TOLERANCE = 25, 1e-7
# Texts of a block. A group of n is compared in (n / BLOCK) ** 2 / 2 tasks.
BLOCK = 400
REMEMBERED = 400_000

_numbers = np.random.default_rng(5)
FACTORS = _numbers.integers(1, 2**63, VALUES, dtype=np.uint64) | np.uint64(1)
ADDENDS = _numbers.integers(0, 2**63, VALUES, dtype=np.uint64)
RUN_FACTORS = _numbers.integers(1, 2**63, RUN, dtype=np.uint64) | np.uint64(1)

SKETCH = StructType(
    [StructField("bands", ArrayType(LongType())), StructField("values", BinaryType()), StructField("runs", BinaryType())]
)


def run_hasher() -> Callable[[str], np.ndarray]:
    """A function from a text to the sorted hashes of its different runs of five
    words; a shorter text is one run."""
    words: dict[str, int] = {}

    def hashes(text: str) -> np.ndarray:
        split = text.split()
        needed = set(split)
        if len(words) + len(needed) > REMEMBERED:
            words.clear()
        words.update((w, xxhash.xxh3_64_intdigest(w)) for w in needed.difference(words))
        codes = np.fromiter(map(words.__getitem__, split), dtype=np.uint64, count=len(split))
        size = max(len(codes) - RUN + 1, min(len(codes), 1))
        mixed = np.zeros(size, dtype=np.uint64)
        for i, factor in enumerate(RUN_FACTORS[: len(codes)]):
            mixed += (codes[i : i + size] ^ (codes[i : i + size] >> np.uint64(29))) * factor
        return np.unique(mixed ^ (mixed >> np.uint64(32)))

    return hashes


def sketcher(full: bool) -> Callable[[], Callable[[str], tuple]]:
    """Builds a function from a text to its bands and, if ``full``, its MinHash
    values and runs. A text without words has none of them."""

    def build() -> Callable[[str], tuple]:
        hashes = run_hasher()

        def sketch(text: str) -> tuple:
            runs = hashes(text)
            if not len(runs):
                return [], None, None
            least = np.full(VALUES, 2**32 - 1, dtype=np.uint32)
            for at in range(0, len(runs), 4096):
                part = (runs[at : at + 4096, None] * FACTORS + ADDENDS) >> np.uint64(32)
                least = np.minimum(least, part.min(axis=0).astype(np.uint32))
            bands = [xxhash.xxh3_64_intdigest(b.tobytes(), seed=i) >> 1 for i, b in enumerate(least.reshape(BANDS, -1))]
            return bands, *((least.tobytes(), runs.tobytes()) if full else (None, None))

        return sketch

    return build


def fewest_agreeing(threshold: float) -> dict[int, int]:
    """For each number of compared values: with fewer agreeing ones than this, the
    posterior chance of a similarity of ``threshold`` is below the tolerance."""
    share = (np.arange(4000) + 0.5) / 4000
    fewest = {}
    for n in range(STEP, VALUES + 1, STEP):
        logs = [m * np.log(share) + (n - m) * np.log1p(-share) for m in range(n + 1)]
        likely = [np.exp(x - x.max()) for x in logs]
        chances = [x[share >= threshold].sum() / x.sum() for x in likely]
        fewest[n] = next(m for m, chance in enumerate(chances) if chance >= TOLERANCE)
    return fewest


def similar_pairs(
    values: np.ndarray, runs: list[np.ndarray], pairs: np.ndarray, threshold: float, fewest_at: dict[int, int]
) -> np.ndarray:
    """Which of ``pairs`` (rows of two places) are at least ``threshold`` similar;
    ``fewest_at`` is from ``fewest_agreeing``."""
    agreeing = np.zeros(len(pairs), dtype=np.int32)
    left = np.arange(len(pairs))
    for n, fewest in fewest_at.items():
        a, b = pairs[left].T
        agreeing[left] += (values[a, n - STEP : n] == values[b, n - STEP : n]).sum(axis=1)
        left = left[agreeing[left] >= fewest]
    similar = np.zeros(len(pairs), dtype=bool)
    if not len(left):
        return similar
    # Exact: common runs counted by multiplying the matrix of texts and shared runs.
    used, places = np.unique(pairs[left], return_inverse=True)
    a, b = places.reshape(-1, 2).T
    sizes = np.array([len(runs[i]) for i in used])
    _, columns, times = np.unique(np.concatenate([runs[i] for i in used]), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    rows, columns, keep = np.repeat(np.arange(len(used)), sizes), shared[columns], (times > 1)[columns]
    rows, columns = rows[keep], columns[keep]
    common = np.zeros((len(used), len(used)), dtype=np.float32)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, 8192):
        within = slice(*np.searchsorted(columns, [start, start + 8192]))
        has = np.zeros((len(used), 8192), dtype=np.float32)
        has[rows[within], columns[within] - start] = 1
        common += has @ has.T
    both = common[a, b].astype(np.int64)
    similar[left] = both >= threshold * (sizes[a] + sizes[b] - both) - 1e-9
    return similar


def _compare_block(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    fewest_at = fewest_agreeing(threshold)

    def compare(texts: pd.DataFrame) -> pd.DataFrame:
        bucket, first, second = texts[["_bucket", "_first", "_second"]].iloc[0]
        values = np.stack([np.frombuffer(v, dtype=np.uint32) for v in texts["values"]])
        runs = [np.frombuffer(r, dtype=np.uint64) for r in texts["runs"]]
        buckets, block = np.stack(texts["_buckets"].to_list()), texts["_block"].to_numpy()
        links, root = np.zeros(len(texts), dtype=np.int64), np.arange(len(texts))
        members = np.arange(len(texts))
        others = members[block == second]
        for at in range(0, len(texts), 64):
            some = members[at : at + 64][block[at : at + 64] == first]
            if not len(some) or not len(others):
                continue
            pairs = np.stack(np.meshgrid(some, others, indexing="ij"), axis=-1).reshape(-1, 2)
            if first == second:
                pairs = pairs[pairs[:, 0] < pairs[:, 1]]
            # A pair that shares several groups counts in the one with the least number.
            a, b = buckets[pairs[:, 0]], buckets[pairs[:, 1]]
            pairs = pairs[np.where((a == b) & (a >= 0), a, np.iinfo(np.int64).max).min(axis=1) == bucket]
            pairs = pairs[similar_pairs(values, runs, pairs, threshold, fewest_at)] if len(pairs) else pairs
            links += np.bincount(pairs.ravel(), minlength=len(texts))
            # Join what hangs together: everyone takes the least root of a partner until none changes.
            while len(pairs):
                least = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
                renewed = root.copy()
                for side in (0, 1):
                    np.minimum.at(renewed, root[pairs[:, side]], least)
                renewed = np.minimum(renewed, renewed[root])
                if (renewed == root).all():
                    break
                root = renewed
        while (root[root] != root).any():
            root = root[root]
        keys = texts["_text"].to_numpy()
        found = links > 0
        return pd.DataFrame({"_text": keys[found], "_other": keys[root[found]], "_links": links[found]})

    return compare


def connected(edges: DataFrame) -> DataFrame:
    """The least text (``_root``) that each text of ``edges`` hangs together with."""
    both = materialize(edges.union(edges.select("_other", "_text")).distinct())
    labels = materialize(both.groupBy("_text").agg(F.min(F.least("_text", "_other")).alias("_root")))
    while True:
        near = both.join(labels.select(F.col("_text").alias("_other"), "_root"), "_other").select("_text", "_root")
        # Also the label of one's label, which halves long chains.
        far = labels.select("_text", F.col("_root").alias("_via")).join(
            labels.select(F.col("_text").alias("_via"), "_root"), "_via"
        )
        least = near.union(far.select("_text", "_root")).groupBy("_text").agg(F.min("_root").alias("_new"))
        renewed = materialize(labels.join(least, "_text").select("_text", F.least("_root", "_new").alias("_root"), "_root"))
        renewed = renewed.toDF("_text", "_root", "_old")
        if renewed.where(F.col("_root") != F.col("_old")).isEmpty():
            return renewed.drop("_old")
        labels = renewed.drop("_old")


def _digest(text: str) -> Column:
    return F.unhex(F.md5(text_of(text).cast("binary")))


def similarity_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """For each different text (``_text``, its MD5): ``class_id``, the least ``key``
    of all texts that hang together by links of at least ``threshold``, ``links``,
    the number of other texts it is linked with, ``copies``, its rows, and
    ``first``, whether it is the text that stands for its class.

    A null text counts as the empty one. Texts without words are similar only to
    equal ones. A class in which no row has a key has no ``class_id``.
    """
    hashed = docs.select(F.col(key).alias("_key"), _digest(text).alias("_text"), text_of(text).alias("_full"))
    bands = per_task(sketcher(full=False), SKETCH)
    keyed = hashed.select("_key", "_text", bands("_full").alias("_s"))
    copies = materialize(
        keyed.groupBy("_text").agg(
            F.min("_key").alias("_least"), F.count(F.lit(1)).alias("copies"), F.first("_s.bands").alias("bands")
        )
    )

    # Groups that agree on a band; where the same texts agree on several, one stays.
    members = copies.select("_text", F.explode("bands").alias("_bucket"))
    groups = (
        members.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_size"), F.bit_xor(F.xxhash64("_text")).alias("_set"), F.min("_text").alias("_min"))
        .where("_size > 1")
        .groupBy("_size", "_set", "_min")
        .agg(F.min("_bucket").alias("_bucket"))
        .select("_bucket", F.ceil(F.col("_size") / BLOCK).cast("int").alias("_blocks"))
    )
    buckets = (
        members.join(groups, "_bucket")
        .groupBy("_text")
        .agg(F.sort_array(F.collect_list(F.struct("_bucket", "_blocks"))).alias("_groups"))
    )
    candidates = (
        hashed.select("_text", "_full")
        .join(buckets, "_text")
        .groupBy("_text")
        .agg(F.first("_full").alias("_full"), F.first("_groups").alias("_groups"))
        .select("_text", "_groups", per_task(sketcher(full=True), SKETCH)("_full").alias("_s"))
    )
    remaining = F.transform("_groups", lambda g: g["_bucket"])
    aligned = F.transform("_s.bands", lambda b: F.when(F.array_contains(remaining, b), b).otherwise(F.lit(-1).cast("long")))
    in_groups = candidates.select("_text", aligned.alias("_buckets"), "_s.values", "_s.runs", F.explode("_groups").alias("_g"))
    own = F.pmod(F.xxhash64("_text"), F.col("_g._blocks")).cast("int")
    in_blocks = in_groups.select(
        "*", own.alias("_block"), F.explode(F.sequence(F.lit(0), F.col("_g._blocks") - 1)).alias("_with")
    ).select(
        "_text", "_buckets", "values", "runs", "_block", F.col("_g._bucket").alias("_bucket"),
        F.least("_block", "_with").alias("_first"), F.greatest("_block", "_with").alias("_second"),
    )
    linked = materialize(
        in_blocks.groupBy("_bucket", "_first", "_second").applyInPandas(
            _compare_block(threshold), "_text binary, _other binary, _links long"
        )
    )
    roots = connected(linked.select("_text", "_other"))
    links = linked.groupBy("_text").agg(F.sum("_links").alias("links"))
    texts = (
        copies.join(roots, "_text", "left")
        .join(links, "_text", "left")
        .select("_text", "_least", "copies", F.coalesce("_root", "_text").alias("_root"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    # The least key stands for the class; a text with any key goes before one without.
    order = F.struct(F.col("_least").isNull(), "_least", "_text")
    least = texts.groupBy("_root").agg(F.min(order).alias("_first"))
    return texts.join(least, "_root").select(
        "_text",
        F.col("_first._least").alias("class_id"),
        "links",
        "copies",
        (F.col("_text") == F.col("_first._text")).alias("first"),
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Of each class of similar texts the row with the least ``key`` stays, with all
    its columns; of repeated rows with that key, one. A row without a key stays
    only where no row of its class has one."""
    digest, kept = free_name(docs, "_digest"), free_name(docs, "_class")
    classes = similarity_classes(docs, key, text, threshold).where("first")
    return (
        docs.withColumn(digest, _digest(text))
        .join(classes.select(F.col("_text").alias(digest), F.col("class_id").alias(kept)), digest)
        .where(F.col(key).eqNullSafe(F.col(kept)))
        .dropDuplicates([digest])
        .select(*docs.columns)
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's class of similar texts, and its number of links."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    classes = similarity_classes(docs)
    return (
        docs.select("doc_id", _digest("text").alias("_text"))
        .join(classes, "_text")
        .select("doc_id", "class_id", "links", "copies")
    )
