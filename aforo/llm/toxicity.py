"""Toxicity of a text by a learned lexicon of abusive terms.

The lexicon holds words and word stems that stand in toxic texts far more often
than in others. It is kept as a trie. The trie together with a Levenshtein
automaton makes one automaton over a word's letters that also accepts terms
with one letter wrong, missing or too many; its states are worked out when a
word first reaches them. The terms found within a few words of each other add
up, less so between quotation marks, and the strongest such window decides.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from aforo.llm.rows import text_of
from aforo.llm.tasks import per_task
from aforo.sources.tables import materialize, read_table

SHORTEST_STEM, LONGEST_CUT = 4, 10
# Stems in fewer labelled texts can tell nothing.
FEWEST_TEXTS = 5
# Words from this length on are seldom shared by unrelated texts.
RARE_LENGTH = 7
# Terms of fewer letters are too close to ordinary words to allow a wrong letter.
SHORTEST_MISSPELLED = 5
WINDOW = 8
# Quotation marks with those that close them.
CLOSING = {'"': '"', "“": "”", "”": "”", "„": "“”", "«": "»", "»": "«", "‹": "›", "›": "‹", "‘": "’", "「": "」"}
# What a term counts for where it is quoted.
QUOTED = 0.5
EDGES = ".,;:!?¡¿()[]{}<>*_~#/\\|=+-–—\"'“”„«»‹›‘’「」…"
# What parts the words of a run without blanks.
PARTS = regex.compile(r"[^\p{L}\p{M}\p{N}]+")
REMEMBERED = 400_000
RESULT = StructType([StructField("score", DoubleType()), StructField("terms", IntegerType())])


@dataclass
class Lexicon:
    """The weight of each term (the logarithm of how much likelier it makes a
    toxic text), the beginnings of ordinary words that look like misspelled terms,
    and the share of toxic texts, of all and of those without a term."""

    terms: dict[str, float] = field(default_factory=dict)
    ordinary: frozenset[str] = frozenset()
    share: float = 0.0
    missed: float = 0.0


class TermAutomaton:
    """Finds the term that a word begins with, with at most one letter wrong.

    A state is the set of trie nodes reached, each with the errors made so far.
    """

    def __init__(self, terms: list[str]) -> None:
        self.nodes: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in sorted(terms):
            node = 0
            for letter in term:
                if letter not in self.nodes[node]:
                    self.nodes.append({})
                    self.nodes[node][letter] = len(self.nodes) - 1
                node = self.nodes[node][letter]
            self.ends[node] = term
        start = self._with_missing({(0, 0)})
        self.states = [start]
        self.numbers = {start: 0}
        self.steps: list[dict[str, int]] = [{}]
        self.found = [self._term(start)]

    def _with_missing(self, reached: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Also the nodes reached if the word lacks the trie's next letter."""
        skipped = {(child, 1) for node, errors in reached if not errors for child in self.nodes[node].values()}
        exact = {node for node, errors in reached if not errors}
        return frozenset(x for x in reached | skipped if not x[1] or x[0] not in exact)

    def _term(self, state: frozenset[tuple[int, int]]) -> tuple[int, str] | None:
        ends = ((errors, self.ends[node]) for node, errors in state if node in self.ends)
        return min((x for x in ends if not x[0] or len(x[1]) >= SHORTEST_MISSPELLED), default=None)

    def _step(self, number: int, letter: str) -> int:
        reached = set()
        for node, errors in self.states[number]:
            if letter in self.nodes[node]:
                reached.add((self.nodes[node][letter], errors))
            if not errors:
                reached.add((node, 1))
                reached.update((child, 1) for child in self.nodes[node].values())
        state = self._with_missing(reached)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            self.found.append(self._term(state))
        self.steps[number][letter] = self.numbers[state]
        return self.numbers[state]

    def match(self, word: str) -> tuple[int, str] | None:
        """The errors and the term; the fewest errors win, then the longest reach."""
        found = self.spelled(word)
        return found and found[:2]

    def spelled(self, word: str) -> tuple[int, str, str] | None:
        """As ``match``, with the letters of the word that stand for the term."""
        number, best, reach = 0, None, 0
        for at, letter in enumerate(word, start=1):
            following = self.steps[number].get(letter)
            number = self._step(number, letter) if following is None else following
            if not self.states[number]:
                break
            if (found := self.found[number]) and (best is None or found[0] <= best[0]):
                best, reach = found, at
        return best and (*best, word[:reach])


def term_finder(terms: list[str]) -> Callable[[str | None], tuple[list[str], dict[int, tuple[int, str, str]]]]:
    """A function from a text to its words and, by place, the terms among them:
    the errors, the term and how it is spelled."""
    automaton = TermAutomaton(terms)
    known: dict[str, tuple[int, str, str] | None] = {}

    def look_up(word: str) -> tuple[int, str, str] | None:
        """The term in a run of letters and signs: in the whole, as signs may
        stand for letters, or in a part of it."""
        whole = word.strip(EDGES).lower()
        parts = {whole, *PARTS.split(whole)} - {""}
        found = [automaton.spelled(part.ljust(SHORTEST_STEM)) for part in parts]
        return min(filter(None, found), default=None)

    def find(text: str | None) -> tuple[list[str], dict[int, tuple[int, str, str]]]:
        words = (text or "").split()
        needed = set(words)
        if len(known) + len(needed) > REMEMBERED:
            known.clear()
        for word in needed.difference(known):
            known[word] = look_up(word)
        if not any(map(known.__getitem__, needed)):
            return words, {}
        return words, {i: found for i, found in enumerate(map(known.__getitem__, words)) if found}

    return find


def quoted_words(words: list[str]) -> bytearray:
    """For each word 1 if it stands between a quotation mark and the next one
    that closes it, else 0. A mark that nothing closes quotes nothing."""
    quoted = bytearray(len(words))
    opened: dict[str, int] = {}
    for at, word in enumerate(words):
        bare = word.strip(".,;:!?¡¿()[]{}*_…")
        first, last = bare[:1], bare[-1:]
        # A mark that stands alone closes if it can, else it opens.
        if first in CLOSING and not (len(bare) == 1 and any(first in marks for marks in opened)):
            opened[CLOSING[first]] = at
            if len(bare) == 1:
                continue
        for marks in [m for m in opened if last and last in m]:
            start = opened.pop(marks)
            quoted[start : at + 1] = b"\1" * (at + 1 - start)
    return quoted


def text_scorer(lexicon: Lexicon) -> Callable[[str | None], tuple[float, int]]:
    """A function from a text to its score and the number of terms in it."""
    find = term_finder(list(lexicon.terms))
    share = min(max(lexicon.share, 1e-6), 1 - 1e-6)
    base = math.log(share / (1 - share))

    def score(text: str | None) -> tuple[float, int]:
        words, found = find(text)
        if not found:
            return lexicon.missed, 0
        weights = {}
        quoted = quoted_words(words)
        for at, (errors, term, spelling) in found.items():
            # A misspelled term has half the term's own weight.
            weight = lexicon.terms[term] / (2 if errors else 1)
            if weight > 0 and not (errors and spelling in lexicon.ordinary):
                weights[at] = (term, weight * (QUOTED if quoted[at] else 1.0))
        best = 0.0
        for at in weights:
            near = {}
            for other in range(at, at + WINDOW + 1):
                if other in weights:
                    term, weight = weights[other]
                    near[term] = max(near.get(term, 0.0), weight)
            best = max(best, sum(near.values()))
        return 1 / (1 + math.exp(-base - best)) if weights else lexicon.missed, len(weights)

    return score


def _log_ratio(toxic: float, others: float, n_toxic: int, n_others: int) -> float:
    """How much likelier a term is in toxic texts, as a logarithm."""
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((others + 0.5) / (n_others + 1))


def most_telling(stems: DataFrame) -> DataFrame:
    """Of a stem and longer ones that start with it the one of most ``surprise``
    stays; on a tie, the longest. Such stems share their first letters."""
    ranked = F.struct((-F.col("surprise")).alias("rank"), (-F.length("stem")).alias("shorter"), "stem", "toxic", "others")
    groups = stems.groupBy(F.left("stem", F.lit(SHORTEST_STEM))).agg(F.sort_array(F.collect_list(ranked)).alias("all"))

    def add(kept: Column, new: Column) -> Column:
        overlaps = F.exists(kept, lambda k: new["stem"].startswith(k["stem"]) | k["stem"].startswith(new["stem"]))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(new)))

    kept = F.aggregate("all", F.slice("all", 1, 0), add)
    return groups.select(F.explode(kept).alias("kept")).select("kept.stem", "kept.toxic", "kept.others")


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", rows: int = 10_000
) -> Lexicon:
    """Learn the terms from at most ``rows`` labelled texts, drawn by a hash of
    ``key``; rows without a label are left out, and 1 wins over 0 if labels differ.

    Copies of one text would make each of its words look telling. So texts count
    by the smallest hash among their (long) words, which near copies mostly share, and
    a term must stand in more different toxic texts than chance allows.
    """
    drawn = (
        labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_key"))
        .agg(F.max(toxic).cast("int").alias("_toxic"))
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(rows)
    )
    words = F.array_remove(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+")), "")
    texts = materialize(
        docs.select(F.col(key).alias("_key"), text_of(text).alias("text")).join(F.broadcast(drawn), "_key").drop("_key")
    ).select("_toxic", "text", words.alias("words"))
    rare = F.filter("words", lambda w: F.length(w) >= RARE_LENGTH)
    kind = F.array_min(F.transform(F.when(F.size(rare) >= 10, rare).otherwise(F.col("words")), lambda w: F.xxhash64(w)))
    kinds = texts.groupBy(kind.alias("kind")).agg(F.max("_toxic").alias("_toxic"), F.max_by("words", "_toxic").alias("words"))
    # Shorter words count whole: blanks fill them up, which no longer word has.
    lengths = F.sequence(F.lit(SHORTEST_STEM), F.lit(LONGEST_CUT))
    filled = F.transform("words", lambda w: F.rpad(w, F.greatest(F.length(w), F.lit(SHORTEST_STEM)), F.lit(" ")))
    cuts = F.transform(filled, lambda w: F.transform(lengths, lambda n: F.left(w, n)))
    stems = (
        kinds.select("_toxic", F.explode(F.array_distinct(F.flatten(cuts))).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("_toxic").alias("toxic"), F.sum(1 - F.col("_toxic")).alias("others"))
        .where(F.col("toxic") + F.col("others") >= FEWEST_TEXTS)
    )
    stems = materialize(stems)
    sizes = {row[0]: row[1] for row in kinds.groupBy("_toxic").count().collect()}
    n_toxic, n_others = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_others:
        return Lexicon(share=float(n_toxic > 0), missed=float(n_toxic > 0))
    # How surprising so many toxic texts are among all that have the stem, against the number of stems tried.
    p = n_toxic / (n_toxic + n_others)
    seen = F.col("toxic") + F.col("others")
    among_others = F.when(F.col("others") > 0, F.col("others") * F.log(F.col("others") / seen / (1 - p))).otherwise(0.0)
    surprise = F.col("toxic") * F.log(F.greatest("toxic", F.lit(0.5)) / seen / p) + among_others
    telling = stems.withColumn("surprise", surprise).where(
        (F.col("toxic") > 0.8 * seen) & (F.col("surprise") > math.log(max(stems.count(), 1)) + 1)
    )
    terms = {row["stem"]: (row["toxic"], row["others"]) for row in most_telling(telling).collect()}
    weights = {t: _log_ratio(a, b, n_toxic, n_others) for t, (a, b) in terms.items()}
    return _weigh_the_rest(Lexicon(weights, frozenset(), p, p), texts)


def _weigh_the_rest(lexicon: Lexicon, texts: DataFrame) -> Lexicon:
    """Weigh texts without a term, and find what is near a term but an ordinary
    word in clean texts. It must not count; other misspellings of the term do."""
    shared = texts.sparkSession.sparkContext.broadcast(list(lexicon.terms))

    def build() -> Callable[[str | None], list[str]]:
        find = term_finder(shared.value)
        # An exact term is noted as the empty one.
        return lambda text: sorted({spelling if errors else "" for errors, _, spelling in find(text)[1].values()})

    near = texts.select("_toxic", per_task(build, "array<string>")("text").alias("spellings"))
    found = [(row[0], row[1]) for row in near.collect()]
    toxic, clean = (Counter(s for is_toxic, spellings in found if is_toxic == kind for s in spellings) for kind in (1, 0))
    # One clean text does not make a word ordinary that mostly toxic ones have.
    ordinary = frozenset(s for s, n in clean.items() if s and toxic[s] <= 4 * n)
    without = [is_toxic for is_toxic, spellings in found if ordinary.issuperset(spellings)]
    return Lexicon(lexicon.terms, ordinary, lexicon.share, (sum(without) + 0.5) / (len(without) + 1))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add ``out``, a struct: ``score`` (0 to 1, the chance of a toxic text) and
    ``terms``, the number of terms found.

    A null text, an empty one and one without a term get the lowest score. A
    column named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    return docs.withColumn(out, per_task(lambda: text_scorer(shared.value), RESULT)(text_of(text)))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labels."""
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    held_out = F.coalesce(part == 2, F.lit(False))
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(docs, read_table(spark, tables, "labels").where(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.3).cast("int").alias("predicted"),
        F.col("toxicity.terms").alias("terms"),
    )
