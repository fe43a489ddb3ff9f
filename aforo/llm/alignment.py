"""Which tokens of one tokenizer cover the same text as which of another.

Two tokenizers cut a text at different places. Where both cut at the same byte,
a group of tokens ends on either side; inside a group, tokens whose bytes overlap
are linked. How many documents of a corpus hold a pair of ids linked tells which
ids of the two vocabularies stand for each other.

Both tokenizers here cut where white space follows a letter or sign, so a text is
put together from its words, and a task aligns each different word only once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aforo.llm.byte_bpe import SPLIT
from aforo.llm.packing import byte_letters
from aforo.llm.rows import text_of
from aforo.llm.tasks import per_task
from aforo.sources.tables import materialize, read_table

# A word with the white space before it.
WORDS = re.compile(r"[ \n]*[^ \n]+")
# Texts with white space of other kinds, or at their end, are aligned as one word.
UNSPLIT = re.compile("[\t\x0b-\r\x1c-\x1f\x85\xa0  -     　]|[ \n]\\Z")
BLANK_MARK = "▁"
# Aligned words that a task remembers at most.
REMEMBERED = 600_000
# Texts aligned at a time, and rows weighed at a time (as a power of two).
TEXTS = 500
BLOCK_BITS = 10
# A pair of ids as one number: the first id times this, plus the second id.
SECOND_IDS = 1 << 16

# A word's groups as text, each followed by ";"; its numbers of tokens of both kinds,
# groups and links, packed; and its links as packed pair numbers.
Alignment = tuple[str, bytes, bytes]


def first_tokens(described: str) -> tuple[dict[bytes, int], tiktoken.Encoding]:
    """The tokens' bytes with their ids, and an encoder, of a byte-level tokenizer file."""
    tokenizer = json.loads(described)
    special = {token["content"] for token in tokenizer["added_tokens"]}
    letters = byte_letters()
    ids = {bytes(map(letters.__getitem__, t)): i for t, i in tokenizer["model"]["vocab"].items() if t not in special}
    return ids, tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})


def second_tokens(model: bytes) -> tuple[list[bytes], sentencepiece.SentencePieceProcessor]:
    """The tokens' bytes by id, and an encoder, of a sentencepiece model."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def spelled(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace(BLANK_MARK, " ").encode()

    return [spelled(i) for i in range(pieces.get_piece_size())], pieces


def written_ids(count: int, last: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids below ``count`` as text, each followed by a comma, and each by ``last``."""
    return tuple(np.array([f"{i}{after}" for i in range(count)], dtype=object) for after in (",", last))


def align(
    words: list[str],
    a: np.ndarray,
    a_ends: np.ndarray,
    b: np.ndarray,
    b_ends: np.ndarray,
    written_a: tuple[np.ndarray, np.ndarray],
    written_b: tuple[np.ndarray, np.ndarray],
) -> list[Alignment]:
    """Align the ids ``a`` and ``b`` of the joined words, given where their bytes end
    and how to write them inside and at the end of a group.

    The ends that both have in common cut both lists into groups. Every word's end
    is such an end.
    """
    a_at = dict(zip(a_ends.tolist(), range(1, len(a) + 1)))
    b_at = dict(zip(b_ends.tolist(), range(1, len(b) + 1)))
    common = sorted(a_at.keys() & b_at.keys())
    a_cuts = np.fromiter(map(a_at.__getitem__, common), np.int64, len(common))
    b_cuts = np.fromiter(map(b_at.__getitem__, common), np.int64, len(common))

    # In a group's text come its ids of the one kind, "|", its ids of the other, and ";".
    written = np.empty(len(a) + len(b), dtype=object)
    a_place = np.arange(len(a)) + np.repeat(np.append(0, b_cuts[:-1]), np.diff(a_cuts, prepend=0))
    b_place = np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))
    written[a_place], written[b_place] = written_a[0][a], written_b[0][b]
    written[a_place[a_cuts - 1]], written[b_place[b_cuts - 1]] = written_a[1][a[a_cuts - 1]], written_b[1][b[b_cuts - 1]]
    written = written.tolist()

    # A token a overlaps the tokens b from ``low`` to before ``high``, all of them in its own group.
    a_starts, b_starts = np.append(0, a_ends[:-1]), np.append(0, b_ends[:-1])
    low, high = np.searchsorted(b_ends, a_starts, "right"), np.searchsorted(b_starts, a_ends, "left")
    links_before = np.append(0, np.cumsum(high - low))
    of_a = np.repeat(np.arange(len(a)), high - low)
    of_b = np.arange(len(of_a)) - links_before[of_a] + low[of_a]
    links = (a[of_a] * SECOND_IDS + b[of_b]).astype("<u4").tobytes()

    groups = np.searchsorted(common, np.cumsum([len(w.encode()) for w in words])) + 1
    ends = np.column_stack([a_cuts[groups - 1], b_cuts[groups - 1], groups, links_before[a_cuts[groups - 1]]])
    sizes = np.diff(ends, axis=0, prepend=0).astype("<u4").tobytes()
    text_ends, link_ends = (ends[:, 0] + ends[:, 1]).tolist(), (4 * ends[:, 3]).tolist()
    return [
        ("".join(written[i:j]), sizes[at : at + 16], links[k:n])
        for at, i, j, k, n in zip(range(0, len(sizes), 16), [0, *text_ends], text_ends, [0, *link_ends], link_ends)
    ]


def word_aligner(first: str, second: bytes) -> Callable[[list[str]], dict[str, Alignment | None]]:
    """A function that aligns words, each with the white space before it; None for
    a word that the two tokenizers spell differently."""
    ids, encoding = first_tokens(first)
    a_length = np.zeros(max(ids.values()) + 1, dtype=np.int64)
    a_length[list(ids.values())] = list(map(len, ids))
    b_bytes, pieces = second_tokens(second)
    b_length = np.array(list(map(len, b_bytes)))
    written = written_ids(len(a_length), "|"), written_ids(len(b_length), ";")

    def encode_second(words: list[str]) -> list[list[int]]:
        # The encoder puts a blank first: it takes the place of the word's own, or is dropped.
        found = pieces.encode([w.removeprefix(" ") for w in words], num_threads=1)
        return [f if w[0] == " " else f[1:] for w, f in zip(words, found)]

    def align_words(words: list[str]) -> dict[str, Alignment | None]:
        if not words:
            return {}
        seconds = encode_second(words)
        b = np.fromiter(chain.from_iterable(seconds), dtype=np.int64)
        if b"".join(map(b_bytes.__getitem__, b.tolist())) != "".join(words).encode():
            good = [w for w, s in zip(words, seconds) if b"".join(map(b_bytes.__getitem__, s)) == w.encode()]
            return dict.fromkeys(words) | align_words(good)
        a = encoding.encode_to_numpy("".join(words)).astype(np.int64)
        return dict(zip(words, align(words, a, np.cumsum(a_length[a]), b, np.cumsum(b_length[b]), *written)))

    return align_words


def text_aligner(first: str, second: bytes, digest: bool = False) -> Callable[[list[str]], list[tuple]]:
    """A function from texts to their numbers of tokens of both kinds, groups and
    links, their groups (or those's SHA-256), and how often they hold each pair of ids
    linked, as packed pair numbers and counts."""
    align_words = word_aligner(first, second)
    known: dict[str, Alignment | None] = {}
    nothing = (0, 0, 0, 0, "", b"", b"")

    def summed(words: list[str], parts: dict[str, Alignment | None]) -> tuple:
        found = list(map(parts.__getitem__, words))
        if not found or None in found:
            return nothing
        groups, sizes, links = zip(*found)
        numbers = np.frombuffer(b"".join(sizes), "<u4").reshape(-1, 4).sum(axis=0).tolist()
        pairs, times = np.unique(np.frombuffer(b"".join(links), "<u4"), return_counts=True)
        groups = "".join(groups)[:-1]
        groups = sha256(groups.encode()).hexdigest() if digest else groups
        return (*numbers, groups, pairs.tobytes(), times.astype("<u4").tobytes())

    def aligned(texts: list[str]) -> list[tuple]:
        whole = [bool(UNSPLIT.search(t)) for t in texts]
        split = [[] if apart or not t or BLANK_MARK in t else WORDS.findall(" " + t) for t, apart in zip(texts, whole)]
        words = set(chain.from_iterable(split))
        new = [w for w in words if w not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(words)
        known.update(align_words(new))
        return [
            summed([" " + t], align_words([" " + t])) if apart else summed(found, known)
            for t, found, apart in zip(texts, split, whole)
        ]

    return aligned


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each ``block`` and linked pair of ids, how many of its texts hold it."""
    for batch in batches:
        blocks, packed = batch["block"].to_numpy(), batch["pairs"].to_pylist()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for i, j in zip(cuts, cuts[1:]):
            pairs, texts = np.unique(np.frombuffer(b"".join(packed[i:j]), "<u4").astype(np.int64), return_counts=True)
            columns = [np.full(len(pairs), blocks[i] if len(blocks) else 0), pairs, texts]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["block", "pair", "texts"])


def weigh_links(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up a block's links: those whose count is the best of their first id, and all counts."""
    order = np.argsort(pairs["pair"].to_numpy())
    known, counts, best = (pairs[c].to_numpy()[order] for c in ("pair", "texts", "best"))
    packed = texts["pairs"].to_pylist()
    at = np.searchsorted(known, np.frombuffer(b"".join(packed), "<u4"))
    times = np.frombuffer(b"".join(texts["times"].to_pylist()), "<u4").astype(np.int64)
    ends = np.cumsum([len(p) // 4 for p in packed])

    def each(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.append(0, np.cumsum(values))[ends], prepend=0), pa.int64())

    sums = {"n_best": each(times * best[at]), "count_sum": each(times * counts[at])}
    rest = texts.drop_columns(["block", "pairs", "times"])
    return pa.table(dict(zip(rest.column_names, rest.columns)) | sums)


def align_texts(
    docs: DataFrame, first_file: str, second_file: str, key: str = "doc_id", text: str = "text", digest: bool = False
) -> DataFrame:
    """Align the tokens of a byte-level tokenizer file with those of a sentencepiece model.

    One row for each row of ``docs``, with its ``key`` (null and repeated ones too) and

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens of both kinds, groups and links;
    - ``groups``: ``a1,a2|b1;a3|b2`` with the ids in order; with ``digest`` its SHA-256;
    - ``n_best``: links whose pair is held by as many texts as any pair of its first id;
    - ``count_sum``: over all links, the number of texts that hold their pair.

    A blank is put before each text, as the second tokenizer does. Null and empty texts,
    and texts that a tokenizer does not give back as they are, have no tokens: zeros and
    an empty ``groups``. The other columns of ``docs`` are left out.

    Pairs are counted in blocks of rows before they are shuffled, and each block gets
    only the counts of its own pairs, so no task holds those of the corpus.
    """
    with open(first_file, encoding="utf-8") as one, open(second_file, "rb") as other:
        shared = docs.sparkSession.sparkContext.broadcast((one.read(), other.read()))
    fields = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"
    tokens = per_task(lambda: text_aligner(*shared.value, digest), StructType.fromDDL(fields), TEXTS)
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    aligned = docs.select(F.col(key), tokens(text_of(text)).alias("tokens"))
    stored = materialize(aligned.select(F.col(key).alias("key"), "tokens.*", block.alias("block")))

    held = stored.select("block", "pairs").mapInArrow(count_pairs, "block long, pair long, texts long")
    of_first = Window.partitionBy(F.floor(F.col("pair") / SECOND_IDS))
    counts = held.groupBy("pair").agg(F.sum("texts").alias("texts"))
    counts = counts.withColumn("best", F.col("texts") == F.max("texts").over(of_first))
    weights = held.select("block", "pair").join(counts, "pair")

    key_type = docs.select(key).schema[0].dataType.simpleString()
    result = f"key {key_type}, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    weighed = stored.groupBy("block").cogroup(weights.groupBy("block")).applyInArrow(weigh_links, result)
    return weighed.withColumnRenamed("key", key)


def aligned_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers lie on each other in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = align_texts(read_table(spark, tables, "documents"), *files, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
