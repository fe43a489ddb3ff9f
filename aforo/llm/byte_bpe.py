"""Byte-level BPE encoding and decoding with a rank file's vocabulary.

The vocabulary is written as a sentencepiece BPE model: every byte becomes one
character, a piece's score is its negative rank, and texts are not normalised.
Merging the best-scored neighbours is then merging by lowest rank.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable

import numpy as np
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.rows import text_of
from aforo.llm.tasks import per_task
from aforo.sources.tables import read_table

# How the vocabulary's makers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte b is the character 256 + b, which is never a blank or a control character.
CHARACTERS = {b: 256 + b for b in range(256)}
# Encoded words that a task remembers at most.
REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and their ids from a rank file: base64 and a number a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _as_characters(token: bytes) -> str:
    return token.decode("latin-1").translate(CHARACTERS)


def _number(n: int) -> bytes:
    """A protocol buffer's variable-length number."""
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _block(field: int, content: bytes) -> bytes:
    return _number(field << 3 | 2) + _number(len(content)) + content


def _flag(field: int, value: int) -> bytes:
    return _number(field << 3) + _number(value)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a serialised sentencepiece model. Pieces stand in rank
    order; the unknown piece, which the format requires, is the last."""

    def piece(characters: str, score: float, kind: int) -> bytes:
        scored = _number(2 << 3 | 5) + struct.pack("<f", score)
        return _block(1, _block(1, characters.encode()) + scored + _flag(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece(_as_characters(token), -ranks[token], normal) for token in sorted(ranks, key=ranks.get)]
    trainer = _flag(3, bpe)
    identity = _block(1, b"identity") + _flag(3, 0) + _flag(4, 0) + _flag(5, 0)
    return b"".join(pieces) + piece("<unk>", 0.0, unknown) + _block(2, trainer) + _block(3, identity)


def text_encoder(ranks: dict[bytes, int], model: bytes) -> Callable[[str | None], bytes]:
    """A function from a text to its ids as little-endian 32-bit numbers."""
    merger = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = np.array(sorted(ranks.values()), dtype="<u4")
    find = regex.compile(SPLIT).findall
    words: dict[str, bytes] = {}

    def merge(parts: list[str]) -> dict[str, bytes]:
        """The ids of each part; a part that is a token itself is not merged."""
        known = {p: ranks.get(p.encode()) for p in parts}
        rest = [p for p, rank in known.items() if rank is None]
        merged = merger.encode([_as_characters(p.encode()) for p in rest], num_threads=1) if rest else []
        out = {p: struct.pack("<I", rank) for p, rank in known.items() if rank is not None}
        return out | {p: ids[found].tobytes() for p, found in zip(rest, merged, strict=True)}

    def learn(new: set[str]) -> None:
        split = {w: find(w) for w in new}
        parts = merge(list({p for found in split.values() for p in found}))
        words.update((w, b"".join(map(parts.__getitem__, found))) for w, found in split.items())

    def encode(text: str | None) -> bytes:
        if not text:
            return b""
        if "  " in text or text[-1].isspace():
            pieces = find(text)
        else:
            # Between single blanks no match of the pattern crosses a blank.
            first, *others = text.split(" ")
            pieces = [first, *[" " + w for w in others]]
        try:
            return b"".join(map(words.__getitem__, pieces))
        except KeyError:
            needed = set(pieces)
            if len(words) + len(needed) > REMEMBERED:
                words.clear()
            learn(needed.difference(words))
            return b"".join(map(words.__getitem__, pieces))

    return encode


def encode_texts(docs: DataFrame, ranks_file: str, text: str = "text", out: str = "ids") -> DataFrame:
    """Add the ids of ``text`` as packed little-endian 32-bit numbers.

    Null and empty texts have no ids. A column named ``out`` is replaced. The
    driver reads the rank file, so the executors need no copy of it.
    """
    ranks = read_ranks(ranks_file)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, sentencepiece_model(ranks)))
    encode = per_task(lambda: text_encoder(*shared.value), "binary")
    return docs.withColumn(out, encode(text_of(text)))


def decode_ids(docs: DataFrame, ranks_file: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that packed ``ids`` stand for; null ids are read as none.
    A column named ``out`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast({rank: token for token, rank in read_ranks(ranks_file).items()})

    def build() -> Callable[[bytes | None], bytes]:
        token_of = shared.value.__getitem__
        return lambda packed: b"".join(map(token_of, np.frombuffer(packed or b"", dtype="<u4").tolist()))

    return docs.withColumn(out, per_task(build, "binary")(F.col(ids)))


def encoded_documents(spark: SparkSession, tables: str, ranks_file: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the bytes
    that they decode to."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, ranks_file).drop("text")
    return decode_ids(encoded, ranks_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
