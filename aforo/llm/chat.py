"""Trees of chat messages as training conversations.

A message answers the one that it names as its parent, so one question can have
many answers. Every way from a first message to one without an answer is a branch.
Branches are ranked by score, and the best of each tree are written out as text,
with the spans that a model learns from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aforo.sources.tables import materialize

# A turn is START role MESSAGE text END.
START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(MESSAGE)}(.*?){re.escape(END)}", re.DOTALL)
# What tokenizers may read as control strings, this format's own included. In a role or
# text a backslash follows the first character of each, one more where some stand there.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
HIDE = "|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROLS)
SHOW = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
LEARNED_ROLE = "assistant"

MESSAGES = ["tree", "node", "parent", "role", "text", "score"]


def hide_controls(c: str) -> Column:
    """The column with control strings made harmless; null reads as empty."""
    return F.regexp_replace(F.coalesce(F.col(c).cast("string"), F.lit("")), HIDE, r"\\")


def show_controls(text: str) -> str:
    """The text as it was before ``hide_controls``."""
    return SHOW.sub("", text)


def climb(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Every message's way up its tree, in jumps of 1, 2, 4, ... messages.

    Returns the jumps of each length, from ``node`` to ``up``, and for each message with
    a first one above it the number (``depth``) and scores (``total``) of the messages
    from it to there. A round joins the ways that go on with all ways known so far, so
    a way is only followed as long as it lasts.
    """
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    start = messages.select("tree", "node", F.col("parent").alias("up"), F.lit(1).cast("long").alias("depth"), score.alias("total"))
    ways, whole, jumps = materialize(start), [], []
    most = ways.count().bit_length()
    while True:
        whole.append(ways.where(F.col("up").isNull()))
        going = ways.where(F.col("up").isNotNull())
        # Messages that answer each other in a circle never reach a first one.
        if len(jumps) > most or going.isEmpty():
            return jumps, reduce(DataFrame.unionByName, whole).drop("up")
        jumps.append(going.select("tree", "node", "up"))
        known = reduce(DataFrame.unionByName, [*whole, going])
        above = known.select("tree", F.col("node").alias("up"), F.struct(F.col("up").alias("up"), "depth", "total").alias("above"))
        ways = materialize(
            going.join(above, ["tree", "up"], "left").select(
                "tree",
                "node",
                F.col("above.up").alias("up"),
                (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
                (F.col("total") + F.coalesce("above.total", F.lit(0.0))).alias("total"),
            )
        )


def best_branches(messages: DataFrame, branches: int) -> DataFrame:
    """The messages of each tree's best branches: ``tree``, ``rank`` (from 1), ``depth``
    (from 1) and ``node``. The best have the highest mean score, then the least last node."""
    jumps, depths = climb(messages)
    answered = messages.select("tree", F.col("parent").alias("node"))
    ends = depths.join(answered, ["tree", "node"], "left_anti")
    by_score = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), "node")
    best = ends.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= branches)
    found = [materialize(best.select("tree", "rank", "node"))]
    # Each jump doubles how far up from its end a branch is known.
    for jump in jumps:
        so_far = reduce(DataFrame.unionByName, found)
        found.append(materialize(so_far.join(jump, ["tree", "node"]).select("tree", "rank", F.col("up").alias("node"))))
    return reduce(DataFrame.unionByName, found).join(depths.select("tree", "node", "depth"), ["tree", "node"])


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Write the ``branches`` best branches of each tree as conversations.

    ``messages`` has the columns ``MESSAGES``; ``node`` is unique in a ``tree`` (of
    further rows with the same node, one is kept), others are ignored. A message whose
    ``parent`` is null or missing is the first of a branch. Null roles and texts are
    empty, a null score is 0. One row for each branch: ``tree``, ``rank``, ``n_turns``,
    ``formatted``, and ``learned``: start and length, in characters, of the assistant's
    texts.
    """
    known = F.col("tree").isNotNull() & F.col("node").isNotNull()
    row = F.min(F.struct("parent", "score", "role", "text")).alias("row")
    stored = materialize(messages.where(known).groupBy("tree", "node").agg(row).select("tree", "node", "row.*"))
    turns = best_branches(stored, branches).join(stored.select("tree", "node", "role", "text"), ["tree", "node"])

    text = hide_controls("text")
    written = F.concat(F.lit(START), hide_controls("role"), F.lit(MESSAGE), text, F.lit(END))
    so_far = Window.partitionBy("tree", "rank").orderBy("depth")
    turns = turns.withColumns({"written": written, "length": F.length(text).cast("long")})
    turns = turns.withColumn("start", F.sum(F.length("written")).over(so_far) - len(END) - F.col("length"))
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct("start", "length")).alias("span")
    in_order = F.array_sort(F.collect_list(F.struct("depth", "written", span)))
    return turns.groupBy("tree", "rank").agg(F.count(F.lit(1)).alias("n_turns"), in_order.alias("turns")).select(
        "tree",
        "rank",
        "n_turns",
        F.array_join(F.col("turns.written"), "").alias("formatted"),
        F.array_compact(F.col("turns.span")).alias("learned"),
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(show_controls(role), show_controls(text)) for role, text in TURN.findall(formatted)]


def as_replies(conversations: DataFrame) -> DataFrame:
    """Conversations without branches as messages, each answering the one before it.
    Rows go by ``turn``, nulls first; ties by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
    return numbered.select(
        F.col("conv_id").alias("tree"),
        "node",
        F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) and read them back:
    their turns and what a model learns from, as lengths and digests."""

    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for formatted, learned in batches:
            rows = []
            for text, spans in zip(formatted, learned):
                turns = "".join(f"{role}\n{said}\n" for role, said in read_turns(text))
                shown = "".join(show_controls(text[s["start"] : s["start"] + s["length"]]) for s in spans)
                rows.append((sha256(turns.encode()).hexdigest(), len(shown), sha256(shown.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["turns_sha256", "loss_chars", "loss_sha256"])

    read_back = F.pandas_udf(read, "turns_sha256 string, loss_chars long, loss_sha256 string")
    formatted = format_branches(as_replies(conversations))
    return formatted.withColumn("read", read_back("formatted", "learned")).select(
        F.col("tree").alias("conv_id"),
        "n_turns",
        "read.*",
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
