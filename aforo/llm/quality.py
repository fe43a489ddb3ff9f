"""Quality rules: texts whose statistics are far from those of their kind.

Simple rules reject what is too short or repeats itself. For the others the
minimum covariance determinant gives the centre and the spread of the
statistics for each language and source: the mean and covariance of that share
of the texts whose covariance has the smallest determinant. It is looked for from
three robust starts, each by choosing the texts nearest to the estimate and
estimating anew until the determinant falls no more. Outliers cannot pull such an
estimate. A text at a large Mahalanobis distance from it is rejected.

The fewer texts a source has, the more its language counts in its estimate, and
all texts in that of a language. Each step is a grouped sum over all texts, so a
source may hold any share of them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from aforo.llm.rows import free_name, text_of
from aforo.llm.tasks import per_task
from aforo.sources.tables import materialize, read_table, stored

SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED = 0.5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["word_length", "symbols", "repeated", "same_lines", "capitals", "marks"]
# A spread below this is noise: a group of equal texts must not reject all others.
# Most texts repeat nothing, so their middle does not show how far repeats may vary.
LEAST_SPREAD = {"word_length": 0.04, "symbols": 0.04, "repeated": 0.15, "same_lines": 0.15, "capitals": 0.04, "marks": 0.04}
# The share of texts that an estimate rests on.
CENTRAL = 0.75
# A determinant that falls by less than this share has settled.
SETTLED = 0.05
# So many texts of a source weigh as much as all of its language, and so on.
SHARED_WEIGHT = 100
MOST_DISTANCE = 8.0

CAPITALS = bytes(range(65, 91))
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def text_statistics() -> Callable[[str], tuple]:
    """A function from a text to its counts (``COUNTS``) and shares (``SHARES``).

    Words are runs of anything but blanks and the five control characters from
    tab to carriage return; bytes.split() splits at exactly these.
    """
    blanks = re.compile(r"[\x20\x09-\x0D]+")

    def measure(text: str) -> tuple:
        raw = text.encode()
        words = raw.split()
        n = len(words)
        chars = len(text) - sum(map(len, blanks.findall(text)))
        symbols = sum(map(text.count, SYMBOLS))
        lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
        repeated = 0
        windows = list(zip(words, words[1:], words[2:], strict=False))
        if len(set(windows)) < len(windows):
            seen: set = set()
            twice = {w for w in windows if w in seen or seen.add(w)}
            end = 0
            for at, window in enumerate(windows):
                if window in twice:
                    repeated += at + 3 - max(at, end)
                    end = at + 3
        same = len(lines) - len(set(lines))
        size = max(len(raw), 1)
        capitals, marks = (len(raw) - len(raw.translate(None, kind)) for kind in (CAPITALS, MARKS))
        shares = (symbols / max(n, 1), repeated / max(n, 1), same / max(len(lines), 1), capitals / size, marks / size)
        return n, chars, symbols, same, repeated, float(np.log1p(chars / max(n, 1))), *map(float, np.sqrt(shares))

    return measure


STATISTICS = StructType([StructField(c, LongType()) for c in COUNTS] + [StructField(c, DoubleType()) for c in SHARES])


def measure_texts(docs: DataFrame, text: str = "text", out: str = "measured") -> DataFrame:
    """Add ``out``, a struct of the counts and shares of ``text`` and of
    ``base_failed``: too few words, or too many in repeated runs of three. A null
    text has no words. A column named ``out`` is replaced."""
    measured = docs.withColumn(out, per_task(text_statistics, STATISTICS)(text_of(text)))
    n, repeated = F.col(f"{out}.n_words"), F.col(f"{out}.n_repeat_words")
    failed = (n < FEWEST_WORDS) | (repeated > MOST_REPEATED * n)
    return measured.withColumn(out, F.col(out).withField("base_failed", failed))


ESTIMATE = "centre array<double>, inverse array<double>, size double"


def _estimates(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Centre, inverse covariance and logarithm of its determinant from moments
    (a count, sums, and sums of products) of statistics that were taken less
    ``middle`` and then divided by ``width``."""
    size = len(SHARES)
    upper = np.triu_indices(size)
    for columns in batches:
        moments, middle, width = (np.array(c.tolist(), dtype=float).reshape(len(c), -1) for c in columns)
        means = moments.reshape(len(moments), 1 + size + len(upper[0]))[:, 1:] / np.maximum(moments[:, :1], 1)
        centre, spread = means[:, :size], np.zeros((len(means), size, size))
        spread[:, upper[0], upper[1]] = spread[:, upper[1], upper[0]] = means[:, size:]
        spread -= centre[:, :, None] * centre[:, None, :]
        spread *= width[:, :, None] * width[:, None, :]
        spread += np.diag([LEAST_SPREAD[c] ** 2 for c in SHARES])
        inverse = np.linalg.inv(spread).reshape(len(means), size * size)
        found = {"centre": list(middle + width * centre), "inverse": list(inverse), "size": np.linalg.slogdet(spread)[1]}
        yield pd.DataFrame(found)


def _moments(values: list[Column]) -> Column:
    products = [a * b for i, a in enumerate(values) for b in values[i:]]
    return F.array(F.count(F.lit(1)).cast("double"), *[F.sum(v) for v in values + products])


def _distance(values: list[Column], centre: Column, inverse: Column) -> Column:
    """The squared Mahalanobis distance to ``centre`` under ``inverse``."""
    off = [v - F.get(centre, F.lit(i)) for i, v in enumerate(values)]
    terms = [a * b * F.get(inverse, F.lit(i * len(off) + j)) for i, a in enumerate(off) for j, b in enumerate(off)]
    return sum(terms[1:], terms[0])


def _robust_starts(grouped: DataFrame) -> DataFrame:
    """Three first estimates a group: medians with spreads from the quartiles, and
    covariances of what outliers hardly move, which are the hyperbolic tangents of
    the statistics and their directions from the median."""
    cuts = grouped.groupBy("_group").agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in SHARES])
    spread = [F.sqrt(F.pow((F.get(c, F.lit(2)) - F.get(c, F.lit(0))) / 1.349, 2) + LEAST_SPREAD[c] ** 2) for c in SHARES]
    middles = stored(cuts.select("_group", F.array(*[F.get(c, F.lit(1)) for c in SHARES]).alias("middle"), F.array(*spread).alias("width")))
    off = [(F.col(c) - F.get("middle", F.lit(i))) / F.get("width", F.lit(i)) for i, c in enumerate(SHARES)]
    scaled = grouped.join(middles, "_group").select("_group", *[v.alias(c) for v, c in zip(off, SHARES, strict=True)])
    length = F.sqrt(sum((F.col(c) * F.col(c) for c in SHARES), F.lit(1e-12)))
    bounded = scaled.select("_group", *SHARES, length.alias("_length")).groupBy("_group").agg(
        _moments([F.tanh(c) for c in SHARES]).alias("tangents"), _moments([F.col(c) / F.col("_length") for c in SHARES]).alias("directions")
    )
    alone = [1.0, *[0.0] * len(SHARES), *[float(i == j) for i in range(len(SHARES)) for j in range(i, len(SHARES))]]
    starts = F.posexplode(F.array(F.lit(alone), "tangents", "directions")).alias("_start", "moments")
    return bounded.join(middles, "_group").select("_group", "middle", "width", starts)


def least_determinants(grouped: DataFrame) -> DataFrame:
    """For each ``_group`` the ``moments`` of its central texts, and ``size``, the
    logarithm of their covariance's determinant, the least that any start led to."""
    estimate = F.pandas_udf(_estimates, ESTIMATE)
    values = [F.col(c) for c in SHARES]
    nothing, one = (F.lit([x] * len(SHARES)) for x in (0.0, 1.0))
    first = _robust_starts(grouped).select("_group", "_start", estimate("moments", "middle", "width").alias("_new"))
    falling = stored(first.select("_group", "_start", "_new.centre", "_new.inverse", F.lit(float("inf")).alias("size")))
    settled = []
    # Each determinant falls by a fixed share or is done, and LEAST_SPREAD bounds it below, so this ends.
    while not falling.isEmpty():
        placed = grouped.join(falling, "_group").select(
            "_group", "_start", *SHARES, "size", _distance(values, F.col("centre"), F.col("inverse")).alias("_far")
        )
        edge = stored(placed.groupBy("_group", "_start").agg(F.percentile_approx("_far", CENTRAL, 1000).alias("_edge")))
        central = placed.join(edge, ["_group", "_start"]).where(F.col("_far") <= F.col("_edge"))
        renewed = central.groupBy("_group", "_start").agg(_moments(values).alias("moments"), F.first("size").alias("before"))
        renewed = stored(renewed.withColumn("_new", estimate("moments", nothing, one)).select("_group", "_start", "moments", "before", "_new.*"))
        falls = F.col("size") < F.col("before") - SETTLED
        settled.append(renewed.where(~falls).select("_group", "moments", "size"))
        falling = renewed.where(falls).select("_group", "_start", "centre", "inverse", "size")
    found = reduce(DataFrame.unionAll, settled) if settled else grouped.sparkSession.createDataFrame([], "_group long, moments array<double>, size double")
    return found.groupBy("_group").agg(F.min_by("moments", "size").alias("moments"), F.min("size").alias("size"))


def fit_estimates(measured: DataFrame, lang: str, source: str, out: str = "measured") -> DataFrame:
    """For each pair of language and source (``_lang``, ``_source``): the ``centre``,
    ``inverse`` covariance and ``scale`` that its texts are held against.

    Texts that fail the simple rules do not count.
    """
    keys = [F.col(lang).cast("string").alias("_lang"), F.col(source).cast("string").alias("_source")]
    texts = materialize(measured.where(~F.col(f"{out}.base_failed")).select(*keys, *[F.col(f"{out}.{c}").alias(c) for c in SHARES]))
    # Every text counts for its source, its language and the whole; hashes of these name the groups.
    none = F.lit(None).cast("string")
    levels = [F.struct(F.lit(i).alias("i"), a.alias("a"), b.alias("b")) for i, (a, b) in enumerate([(F.col("_lang"), F.col("_source")), (F.col("_lang"), none), (none, none)])]
    kinds = stored(texts.select("_lang", "_source").distinct().withColumn("_groups", F.array(*[F.xxhash64(F.to_json(g)) for g in levels])))

    def with_kind(rows: DataFrame, table: DataFrame) -> DataFrame:
        same = rows["_lang"].eqNullSafe(table["_lang"]) & rows["_source"].eqNullSafe(table["_source"])
        return rows.join(table, same).drop(table["_lang"]).drop(table["_source"])

    def blended(table: DataFrame, value: str, blend: Callable[[Column, Column, Column], Column]) -> DataFrame:
        """Each kind's ``value``: its own with that of its language, which has in it that of all."""
        each = kinds.select("_lang", "_source", F.posexplode("_groups").alias("_level", "_group")).join(table, "_group")
        levels = each.groupBy("_lang", "_source").agg(*[F.max(F.when(F.col("_level") == i, F.struct("texts", value))).alias(f"_{i}") for i in range(3)])
        wide = F.col(f"_2.{value}")
        for i in (1, 0):
            own = F.col(f"_{i}.texts") / (F.col(f"_{i}.texts") + SHARED_WEIGHT)
            wide = blend(F.col(f"_{i}.{value}"), wide, own)
        return levels.select("_lang", "_source", wide.alias(value))

    grouped = with_kind(texts, kinds).select(F.explode("_groups").alias("_group"), *SHARES)
    central = least_determinants(grouped).select(
        "_group", F.get("moments", F.lit(0)).alias("texts"), F.transform("moments", lambda m: m / F.get("moments", F.lit(0))).alias("moments")
    )
    mixed = blended(central, "moments", lambda a, b, own: F.zip_with(a, b, lambda x, y: x * own + y * (1 - own)))
    nothing, one = (F.lit([x] * len(SHARES)) for x in (0.0, 1.0))
    estimates = stored(
        mixed.select("_lang", "_source", F.pandas_udf(_estimates, ESTIMATE)("moments", nothing, one).alias("_new")).select("_lang", "_source", "_new.centre", "_new.inverse")
    )
    # The central texts spread less than all: half of all must be within the median of chi-square.
    far = with_kind(texts, estimates).select("_lang", "_source", _distance([F.col(c) for c in SHARES], F.col("centre"), F.col("inverse")).alias("_far"))
    median = len(SHARES) * (1 - 2 / (9 * len(SHARES))) ** 3
    excess = F.log(F.greatest(F.percentile_approx("_far", 0.5, 1000) / median, F.lit(1.0)))
    halves = with_kind(far, kinds).select(F.explode("_groups").alias("_group"), "_far").groupBy("_group").agg(F.count(F.lit(1)).alias("texts"), excess.alias("scale"))
    scales = blended(halves, "scale", lambda a, b, own: a * own + b * (1 - own))
    return stored(with_kind(estimates, scales).withColumn("scale", F.exp("scale")))


def judge_measured(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``distance`` and ``kept`` to texts with their counts; see ``judge_quality``.
    The table is read several times, so it should be a stored one."""
    estimate = free_name(measured, "_estimate")
    kind = [free_name(measured, c) for c in ("_kind_lang", "_kind_source")]
    estimates = fit_estimates(measured, lang, source).select(
        F.col("_lang").alias(kind[0]), F.col("_source").alias(kind[1]), F.struct("centre", "inverse", "scale").alias(estimate)
    )
    same = F.col(lang).cast("string").eqNullSafe(F.col(kind[0])) & F.col(source).cast("string").eqNullSafe(F.col(kind[1]))
    squared = _distance([F.col(f"measured.{c}") for c in SHARES], F.col(f"{estimate}.centre"), F.col(f"{estimate}.inverse"))
    distance = F.sqrt(F.greatest(squared / F.col(f"{estimate}.scale"), F.lit(0.0)))
    far = F.coalesce(distance > MOST_DISTANCE, F.lit(False))
    return measured.join(estimates, same, "left").select(
        *measured.columns, distance.alias("distance"), (~F.col("measured.base_failed") & ~far).alias("kept")
    )


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``measured`` (see ``measure_texts``), ``distance`` from the texts of the
    same language and source, and ``kept``: false where the simple rules fail or
    the distance is above ``MOST_DISTANCE``.

    Null languages and sources count as ones of their own. A text whose kind has
    no estimate has no distance and passes. Columns of these names are replaced;
    every row stays. The texts are stored once with their counts.
    """
    return judge_measured(stored(measure_texts(docs.drop("measured", "distance", "kept"), text)), lang, source)


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang", "source")
    return judge_measured(stored(measure_texts(docs).drop("text"))).select(
        "doc_id", *[f"measured.{c}" for c in COUNTS], "measured.base_failed", "kept", "distance"
    )
