"""Packing token sequences of at most a given length as full as can be.

Lengths are whole numbers up to the capacity, so the whole table is summed up
by one count for each length. The packing is worked out on those counts, for
all equal sequences at once:

1. Dominance reduction: a length that some other one fills up exactly shares a
   sequence with it, and one that no other fits stays alone. No other choice
   can do better there, so these are fixed and taken out. The same holds for
   the largest partner where no two smaller ones could take its place.
2. The rest goes by decreasing length where it leaves the least room.

The result is a short list of rules, "pieces number a to b of length n go to
sequences from s on", which every row then applies to its own number.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aforo.llm.rows import free_name, number_within, text_of
from aforo.llm.tasks import per_task
from aforo.sources.tables import read_table

# Encoded words that a task remembers at most.
REMEMBERED = 400_000
# Texts encoded at a time.
TEXTS = 500
END_OF_DOCUMENT = 1
# Words that composing accents leaves as they are.
PLAIN = re.compile("^[!-~\u00a1-\u024f\u0400-\u0481]++$", re.MULTILINE)
SEPARATORS = re.compile("[\x1c-\x1f]")

# Lengths with how often each occurs in one sequence, and the number of such sequences.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> tuple[list[Pattern], dict[int, int]]:
    """The sequences that no other packing can better, and the counts left over.

    A partner dominates every set of smaller pieces that would fit inside it.
    """
    left = {n: c for n, c in counts.items() if c}
    live = sorted(left)
    fixed: list[Pattern] = []

    def take(content: dict[int, int], times: int) -> None:
        fixed.append((tuple(content.items()), times))
        for n, each in content.items():
            left[n] -= each * times
            if not left[n]:
                live.remove(n)

    for n in sorted(left, reverse=True):
        while left[n]:
            fitting = live[: bisect_right(live, capacity - n)]
            others = {x: left[x] - (x == n) for x in (*fitting[:3], *fitting[-2:])}
            partner = max((x for x, c in others.items() if c), default=None)
            smallest = [x for x in fitting[:3] for _ in range(min(2, others[x]))][:2]
            if partner is None:
                take({n: 1}, left[n])
            elif partner < capacity - n and len(smallest) == 2 and sum(smallest) <= capacity - n:
                break  # two smaller pieces may do better
            elif partner == n:
                take({n: 2}, left[n] // 2)
            else:
                take({n: 1, partner: 1}, min(left[n], left[partner]))
    return fixed, {n: left[n] for n in live}


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Pack by decreasing length, each piece where it leaves the least room."""
    open_at: dict[int, list[Pattern]] = defaultdict(list)
    rooms: list[int] = []

    def put(content: dict[int, int], times: int) -> None:
        room = capacity - sum(n * k for n, k in content.items())
        if room not in open_at or not open_at[room]:
            insort(rooms, room)
        open_at[room].append((tuple(content.items()), times))

    for n in sorted(counts, reverse=True):
        still = counts[n]
        while still:
            at = bisect_left(rooms, n)
            if at == len(rooms):
                each = min(capacity // n, still)
                put({n: each}, still // each)
                still %= each
                continue
            room = rooms[at]
            content, times = open_at[room].pop()
            if not open_at[room]:
                rooms.pop(at)
            each = min(room // n, still)
            filled = min(times, still // each)
            if filled < times:
                put(dict(content), times - filled)
            put(Counter(dict(content)) + Counter({n: each}), filled)
            still -= filled * each
    return [p for patterns in open_at.values() for p in patterns]


def placement_rules(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """For each length, from which piece number (``start``) on: the first
    sequence, the offset there, and how many such pieces a sequence takes."""
    fixed, rest = reduce_by_dominance(counts, capacity)
    rules, used, sequence = [], Counter(), 0
    for content, times in fixed + best_fit(rest, capacity):
        offset = 0
        for n, each in content:
            rules.append((n, used[n], each, sequence, offset))
            used[n] += each * times
            offset += n * each
        sequence += times
    table = pd.DataFrame(rules, columns=["length", "start", "each", "sequence", "offset"], dtype="int64")
    return table.sort_values(["length", "start"], ignore_index=True)


def pack(pieces: DataFrame, length: str, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence a row is put in and its
    place there. Sequences are filled from 0 without gaps.

    Lengths must be from 1 to ``capacity``; any other, and null, fails the job.
    Columns of the two names are replaced; an empty table stays empty. At most
    ``capacity`` counts reach the driver, whatever the size of the table.
    """
    rank = free_name(pieces, "_rank")
    checked = F.when(F.col(length).between(1, capacity), F.col(length).cast("long")).otherwise(
        F.raise_error(F.lit(f"{length} must be from 1 to {capacity}")).cast("long")
    )
    numbered = number_within(pieces.drop("sequence_id", "offset").withColumn(length, checked), length, rank)
    counts = {row[0]: row[1] for row in numbered.groupBy(length).agg(F.count(F.lit(1))).collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(placement_rules(counts, capacity))

    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        rules = shared.value
        # Numbers of one length lie between those of the lengths around it.
        width = np.int64(rules["start"].max() + 1) if len(rules) else np.int64(1)
        keys = (rules["length"] * width + rules["start"]).to_numpy()
        for lengths, ranks in batches:
            at = np.searchsorted(keys, lengths * width + np.minimum(ranks, width - 1), side="right") - 1
            rule = rules.iloc[at].reset_index(drop=True)
            turn = ranks.to_numpy() - rule["start"]
            yield pd.DataFrame(
                {
                    "sequence_id": rule["sequence"] + turn // rule["each"],
                    "offset": rule["offset"] + turn % rule["each"] * rule["length"],
                }
            )

    placed = F.pandas_udf(place, "sequence_id long, offset long").asNondeterministic()
    at = free_name(numbered, "_placed")
    return numbered.withColumn(at, placed(length, rank)).select(
        *[c for c in numbered.columns if c != rank], f"{at}.sequence_id", f"{at}.offset"
    )


def byte_letters() -> dict[str, int]:
    """The bytes by the letters that stand for them in a byte-level vocabulary:
    printable ones stand for themselves, the others follow from letter 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_word_encoder(tokenizer: str, width: int = 4) -> Callable[[list[str]], list[bytes]]:
    """A function from words of Latin and Cyrillic letters, digits and marks
    (``PLAIN``) to their ids, as packed little-endian numbers of ``width`` bytes.

    It merges by the ranks of the tokenizer's own merges, in one call for all
    words. The mark of a word's end is a zero byte, whose merges come first.
    """
    described = json.loads(tokenizer)
    vocabulary, merges = described["model"]["vocab"], described["model"]["merges"]
    suffix = described["model"]["end_of_word_suffix"]
    parts = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    letters = byte_letters()
    ends = [letter + suffix for letter in letters]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
    tokens = [*ends, *merged, *letters]

    def raw(token: str) -> bytes:
        stem = token.removesuffix(suffix)
        return bytes(map(letters.__getitem__, stem)) + b"\0" * (stem != token)

    ranks = {raw(token): rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})
    ids = np.array([vocabulary[token] for token in tokens], dtype=f"<u{width}")
    between = ranks[b"\n"]

    def encode(words: list[str]) -> list[bytes]:
        marked = parts.sub("\\g<0>\0", "\n".join(words).lower())
        found = encoding.encode_to_numpy(marked)
        stops = np.flatnonzero(found == between)
        packed = ids[found].tobytes()
        starts = [0, *((stops + 1) * width).tolist()]
        return [packed[a:b] for a, b in zip(starts, [*(stops * width).tolist(), len(packed)], strict=True)]

    return encode


def word_encoder(tokenizer: str, width: int = 4) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids and the end mark, as packed
    little-endian numbers of ``width`` bytes, for a tokenizer that lowers letters,
    drops white space and merges nothing across it.

    Each different word of the texts is looked up once; Arrow splits the texts and
    puts the words' ids in their places.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    merger = Tokenizer.from_str(tokenizer)
    merger.encode_special_tokens = True
    encode_plain = plain_word_encoder(tokenizer, width)
    words: dict[str, bytes] = {}
    end = END_OF_DOCUMENT.to_bytes(width, "little")

    def merge(pieces: list[str]) -> Iterator[bytes]:
        found = merger.encode_batch_fast(pieces, add_special_tokens=False)
        return (np.array(e.ids, dtype=f"<u{width}").tobytes() for e in found)

    def ids_of(needed: list[str]) -> list[bytes]:
        known = list(map(words.get, needed))
        new = [word for word, ids in zip(needed, known, strict=True) if ids is None]
        if not new:
            return known
        plain = PLAIN.findall("\n".join(new))
        found = dict(zip(plain, encode_plain(plain), strict=True)) if plain else {}
        others = [word for word in new if word not in found] if len(plain) < len(new) else []
        found.update(zip(others, merge(others), strict=True))
        if len(words) + len(found) > REMEMBERED:
            words.clear()
        words.update(found)
        return [found[word] if ids is None else ids for word, ids in zip(needed, known, strict=True)]

    def encode(texts: list[str]) -> list[bytes]:
        # Arrow also splits at some separators that are no white space to the tokenizer.
        whole = {i for i, text in enumerate(texts) if SEPARATORS.search(text)}
        split = pc.utf8_split_whitespace(pa.array(["" if i in whole else t for i, t in enumerate(texts)], pa.large_string()))
        coded = split.values.dictionary_encode()
        ids = pa.array(ids_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        placed = pa.ListArray.from_arrays(split.offsets, ids.take(coded.indices))
        joined = pc.binary_join(placed, pa.scalar(b"", pa.large_binary())).to_pylist()
        for i in whole:
            joined[i] = next(merge([texts[i]]))
        return [found + end for found in joined]

    return encode


def id_bytes(tokenizer_file: str) -> int:
    """The bytes that every id of the tokenizer is carried in: 2 or, where some are no
    single UTF-16 character, 4."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return 2 if max(json.load(file)["model"]["vocab"].values()) < 0xD800 else 4


def widen_ids(ids: str) -> Column:
    """Packed 16-bit numbers as packed 32-bit numbers: two zero bytes follow each.
    They are read as UTF-16 characters and joined with the zero character."""
    characters = F.split(F.decode(ids, "UTF-16LE"), "")
    return F.rpad(F.encode(F.array_join(characters, "\0"), "UTF-16LE"), 2 * F.octet_length(ids), F.lit(b"\0"))


def token_pieces(docs: DataFrame, tokenizer_file: str, longest: int, text: str = "text", width: int = 4) -> DataFrame:
    """Tokenize ``text`` and cut what is longer than ``longest`` tokens.

    One row for each piece, with the columns of ``docs`` but the text and with
    ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``ids``
    (packed little-endian numbers of ``width`` bytes), which replace columns of these
    names. Null and empty texts have one piece, the end mark.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in docs.columns if c not in (text, "piece", "start", "length", "ids")]

    encode = per_task(lambda: word_encoder(shared.value, width), "binary", TEXTS)
    encoded = docs.select(*kept, encode(text_of(text)).alias("ids"))
    tokens = (F.octet_length("ids") / width).cast("int")
    cut = encoded.select(*kept, "ids", F.explode(F.sequence(F.lit(0), F.floor((tokens - 1) / longest))).alias("piece"))
    part = F.substring("ids", (F.col("piece") * longest * width + 1).cast("int"), F.lit(longest * width))
    return cut.select(
        *kept,
        F.col("piece").cast("int").alias("piece"),
        (F.col("piece") * longest).cast("long").alias("start"),
        (F.octet_length(part) / width).cast("long").alias("length"),
        part.alias("ids"),
    )


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096, width: int = 4
) -> DataFrame:
    """Place the documents' tokens in sequences: one row for each piece, with its
    ``ids`` (packed little-endian numbers of ``width`` bytes), which go to ``offset``
    of ``sequence_id``. A ``width`` of ``id_bytes`` moves and stores the least."""
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_file or word_tokenizer(), capacity, width=width)
    return pack(pieces, "length", capacity)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where all documents' tokens lie in sequences of at most 4096, with a
    checksum in the place of each piece's ids."""
    width = id_bytes(word_tokenizer())
    packed = pack_documents(read_table(spark, tables, "documents"), width=width)
    ids = widen_ids("ids") if width == 2 else F.col("ids")
    return packed.select("doc_id", "piece", "start", "length", F.crc32(ids).alias("ids_crc32"), "sequence_id", "offset")
