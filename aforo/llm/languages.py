"""Language of a text by character language models.

Each language has an interpolated Kneser-Ney model of the letters in a word,
given up to three before. Its n-grams are numbers of 16 bits a letter, kept in
sorted arrays; a letter beyond U+FFFF is spelled by the two halves that UTF-16
has for it. A text belongs to the language whose model needs the fewest bits
a letter. Labelled texts that the models have not seen calibrate how sure that
is, and from how many bits on a text is in none of the languages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from aforo.llm.rows import text_of
from aforo.llm.tasks import per_task
from aforo.sources.tables import read_table

UNDETERMINED = "und"
ORDER = 4
# Distinct words whose scores a task remembers at most.
REMEMBERED = 400_000
# Texts whose new words are scored together.
BLOCK = 256
# A letter with the letters and marks after it: signs such as ½ and ② are none.
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*+")
RESULT = StructType(
    [
        StructField("lang", StringType()),
        StructField("score", DoubleType()),
        StructField("bits", DoubleType()),
        StructField("accepted", BooleanType()),
    ]
)


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The 4-grams that spell each word and its end, and the word each is of.

    Three zeros go before a word, so that nothing depends on the one before.
    """
    codes = np.frombuffer(("\0\0\0" + "\0\0\0".join(words) + "\0\0\0").encode("utf-16-le"), dtype="<u2")
    codes = codes.astype(np.uint64)
    grams = codes[3:].copy()
    for back in range(1, ORDER):
        grams |= codes[3 - back : len(codes) - back] << np.uint64(16 * back)
    spells = (codes[3:] != 0) | (codes[2:-1] != 0)
    ends = (codes[3:] == 0) & (codes[2:-1] != 0)
    of = np.cumsum(ends) - ends
    return grams[spells], of[spells]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def fit_model(grams: np.ndarray, counts: np.ndarray, discount: float = 0.75) -> list[tuple[np.ndarray, ...]]:
    """Interpolated Kneser-Ney estimates from the counts of distinct 4-grams.

    For each order from 1 to 4: sorted n-grams, their log probabilities, sorted
    contexts, and the log weight with which each gives way to the order below.
    """
    levels = [(grams, counts.astype(float))]
    for order in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts the different letters before it.
        shorter = levels[0][0] & np.uint64((1 << 16 * order) - 1)
        levels.insert(0, tuple(np.unique(shorter, return_counts=True)))
    model, below = [], None
    for order, (keys, n) in enumerate(levels, start=1):
        order_of = np.argsort(keys)
        keys, n = keys[order_of], n[order_of].astype(float)
        contexts, of, kinds = np.unique(keys >> np.uint64(16), return_inverse=True, return_counts=True)
        total = np.bincount(of, weights=n)
        gives = discount * kinds / total
        if below is None:
            lower = np.full(len(keys), 1.0 / (len(keys) + 1))
        else:
            at, _ = _find(below[0], keys & np.uint64((1 << 16 * (order - 1)) - 1))
            lower = np.exp(below[1][at])
        chance = np.maximum(n - discount, 0) / total[of] + gives[of] * lower
        below = (keys, np.log(chance), contexts, np.log(gives))
        model.append(below)
    return model


def log_chances(model: list[tuple[np.ndarray, ...]], grams: np.ndarray) -> np.ndarray:
    """The log probability of each 4-gram's last letter after the others."""
    out = np.zeros(len(grams))
    left = np.arange(len(grams))
    for order in range(ORDER, 0, -1):
        keys, chances, contexts, gives = model[order - 1]
        wanted = grams[left] & np.uint64((1 << 16 * order) - 1)
        at, found = _find(keys, wanted)
        out[left[found]] += chances[at[found]]
        left, wanted = left[~found], wanted[~found]
        at, found = _find(contexts, wanted >> np.uint64(16))
        out[left[found]] += gives[at[found]]
    # A letter that the language never uses.
    out[left] -= np.log(len(model[0][0]) + 1)
    return out


@dataclass
class LanguageModels:
    """Models by language, the entropy above which each rejects, and how fast
    confidence falls with the difference in entropy."""

    names: list[str]
    models: list[list[tuple[np.ndarray, ...]]]
    limits: np.ndarray
    sharpness: float = 1.0


def entropies(fitted: LanguageModels) -> Callable[[list[str | None]], list[np.ndarray | None]]:
    """A function from texts to their bits a letter in each language, or None
    for a text without a letter."""
    place: dict[str, int] = {}
    table = np.zeros((0, len(fitted.names) + 1))

    def learn(new: list[str]) -> np.ndarray:
        """Scores of white-space separated words: bits by language, then letters."""
        parts = [LETTERS.findall(w.lower()) for w in new]
        flat = [p for found in parts for p in found]
        of_word = np.repeat(np.arange(len(new)), [len(found) for found in parts])
        rows = np.zeros((len(new), len(fitted.names) + 1))
        if flat:
            grams, of = word_grams(flat)
            different, back = np.unique(grams, return_inverse=True)
            owner = of_word[of]
            for i, model in enumerate(fitted.models):
                bits = -log_chances(model, different)[back] / np.log(2)
                rows[:, i] = np.bincount(owner, weights=bits, minlength=len(new))
            # The second half of a letter is none of its own.
            letters = (grams & np.uint64(0xFC00)) != 0xDC00
            rows[:, -1] = np.bincount(owner[letters], minlength=len(new))
        return rows

    def measure(texts: list[str | None]) -> list[np.ndarray | None]:
        nonlocal table
        split = [(text or "").split() for text in texts]
        needed = set().union(*split)
        if len(place) + len(needed) > REMEMBERED:
            place.clear()
        new = sorted(needed.difference(place))
        used, size = len(place), len(place) + len(new)
        if size > len(table):
            table = np.vstack([table[:used], np.zeros((size + used, table.shape[1]))])
        table[used:size] = learn(new)
        place.update(zip(new, range(used, size), strict=True))
        at = (np.fromiter(map(place.__getitem__, words), dtype=np.int64, count=len(words)) for words in split)
        totals = (table[rows].sum(axis=0) for rows in at)
        return [total[:-1] / total[-1] if total[-1] else None for total in totals]

    return measure


def _fit_language(words: pd.DataFrame) -> pd.DataFrame:
    """One language's model, packed, from the counts of its words."""
    parts = [(p, n) for w, n in zip(words["word"], words["n"], strict=True) for p in LETTERS.findall(w)]
    if not parts:
        return pd.DataFrame({"lang": [], "model": []})
    grams, of = word_grams([p for p, _ in parts])
    keys, at = np.unique(grams, return_inverse=True)
    counts = np.bincount(at, weights=np.array([n for _, n in parts])[of])
    arrays = [a for level in fit_model(keys, counts) for a in level]
    packed = [a.tobytes() for a in arrays]
    return pd.DataFrame({"lang": [words["lang"].iloc[0]], "model": [packed]})


def fit_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", texts_each: int = 1500, seed: int = 7
) -> LanguageModels:
    """Fit a model for each language named in ``labelled``.

    About ``texts_each`` whole texts of each language are drawn; a fifth of them
    calibrates. So the models, which every executor gets, are bounded by
    ``texts_each`` however large the table is. Rows without a text or a language
    are left out; without any other row there are no languages.
    """
    named = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    sizes = {row[0]: row[1] for row in named.groupBy("lang").count().collect()}
    drawn = named.sampleBy("lang", {k: min(1.0, texts_each / n) for k, n in sizes.items()}, seed)
    drawn = drawn.withColumn("checks", F.pmod(F.xxhash64("text"), F.lit(5)) == 0)
    words = (
        drawn.where(~F.col("checks"))
        .select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    fitted = words.groupBy("lang").applyInPandas(_fit_language, "lang string, model array<binary>").collect()
    names, models = [], []
    for row in sorted(fitted, key=lambda r: r["lang"]):
        kinds = [np.uint64, np.float64] * (2 * ORDER)
        arrays = [np.frombuffer(packed, dtype=kind) for packed, kind in zip(row["model"], kinds, strict=True)]
        names.append(row["lang"])
        models.append([tuple(arrays[i : i + 4]) for i in range(0, len(arrays), 4)])
    result = LanguageModels(names, models, np.full(len(names), np.inf))
    return _calibrate(result, drawn.where("checks")) if names else result


def _calibrate(fitted: LanguageModels, checks: DataFrame) -> LanguageModels:
    """Set the limits and the sharpness by texts that the models have not seen."""
    shared = checks.sparkSession.sparkContext.broadcast(fitted)

    def build() -> Callable[[list[str | None]], list[np.ndarray | None]]:
        return entropies(shared.value)

    measured = checks.select("lang", per_task(build, "array<double>", BLOCK)("text").alias("bits")).collect()
    known = [(fitted.names.index(r["lang"]), r["bits"]) for r in measured if r["bits"] and r["lang"] in fitted.names]
    if not known:
        return fitted
    of, bits = np.array([k for k, _ in known]), np.array([b for _, b in known])
    own = bits[np.arange(len(of)), of]
    limits = np.array([own[of == i].max() * 1.25 if (of == i).any() else np.inf for i in range(len(fitted.names))])

    def loss(sharpness: float) -> float:
        odds = np.exp2(-sharpness * (bits - bits.min(axis=1, keepdims=True)))
        return -np.log(np.maximum(odds[np.arange(len(of)), of] / odds.sum(axis=1), 1e-12)).mean()

    return LanguageModels(fitted.names, fitted.models, limits, min((2.0**k for k in range(-1, 7)), key=loss))


def identify_languages(docs: DataFrame, fitted: LanguageModels, text: str = "text", out: str = "language") -> DataFrame:
    """Add ``out``, a struct: ``lang``, ``score`` (0 to 1), ``bits`` a letter,
    and ``accepted``, false where the text fits none of the languages.

    A null text and one without a letter are ``und``, with score 0 and not
    accepted. On a tie the first language by name is taken. A column named
    ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def build() -> Callable[[list[str | None]], list[tuple]]:
        models = shared.value
        measure = entropies(models)

        def identify(bits: np.ndarray | None) -> tuple:
            if bits is None or not models.names:
                return UNDETERMINED, 0.0, None, False
            best = int(bits.argmin())
            score = 1 / np.exp2(-models.sharpness * (bits - bits[best])).sum()
            return models.names[best], float(score), float(bits[best]), bool(bits[best] <= models.limits[best])

        return lambda texts: [identify(bits) for bits in measure(texts)]

    return docs.withColumn(out, per_task(build, RESULT, BLOCK)(text_of(text)))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    docs = read_table(spark, tables, "documents").select(
        "doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    fitted = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), fitted).select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.bits").alias("bits"),
        F.col("language.accepted").alias("accepted"),
    )
