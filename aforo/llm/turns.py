"""Repair of conversations whose turns are out of order, doubled, empty or cut off.

A sound conversation is an optional system message, then user and assistant in turn.
The cheapest edits that make one sound are kept, given a new role, deleted or put in.
Of equally cheap ways the one is taken whose audit, the edits' initials, comes first
in ASCII order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aforo.llm.tasks import per_task

WHITE_SPACE = " \t\n\x0b\x0c\r"
LEGAL_NEIGHBOURS = ("su", "ua", "au")
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# What a repaired conversation has so far: nothing, a system message, or a last turn of
# the user or of the assistant. Only nothing and the assistant's turn may be its end.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The turn that comes next: where it leads and its role.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# A row for the repair: its role's initial, in upper case where its text is cut off, or
# this where it must go.
MUST_GO = "-"
# Conversations repaired at a time.
BLOCK = 500


def cheapest_edits(rows: str) -> tuple[int, list[tuple[int, int, str]]]:
    """The least cost of making the rows sound, and every edit on some cheapest way.

    An edit leads from one state to another. States are numbered: four for each number
    of rows dealt with, by what the conversation has so far.
    """
    edits: list[tuple[int, int, str]] = []
    later = [0, 2 * INSERT_COST, INSERT_COST, 0]
    end = 4 * len(rows)
    edits += [(end + SYSTEM, end + USER, INSERT), (end + USER, end + ASSISTANT, INSERT)]
    for i in range(len(rows) - 1, -1, -1):
        row, here, after = rows[i].lower(), 4 * i, 4 * i + 4
        cut_off = TRUNCATED_COST if rows[i] != row else 0
        options = []
        for state in range(4):
            ways = [(DELETE_COST + later[state], after + state, DELETE)]
            if row != MUST_GO:
                then = NEXT[state]
                ways.append((REROLE_COST + cut_off + later[then], after + then, REROLE))
                if row == ROLES[then][0]:
                    ways.append((cut_off + later[then], after + then, KEEP))
                elif row == "s" and state == NOTHING:
                    ways.append((cut_off + later[SYSTEM], after + SYSTEM, KEEP))
            options.append(ways)
        least = [min(ways)[0] for ways in options]
        # Two insertions in a row can pay only before the first turn.
        least[USER], least[ASSISTANT] = min(least[USER], INSERT_COST + least[ASSISTANT]), min(least[ASSISTANT], INSERT_COST + least[USER])
        for state in (NOTHING, SYSTEM, USER, ASSISTANT):
            then = NEXT[state]
            ways = [*options[state], (INSERT_COST + least[then], here + then, INSERT)]
            least[state] = min(least[state], ways[-1][0])
            edits += [(here + state, to, edit) for cost, to, edit in ways if cost == least[state]]
        later = least
    return later[NOTHING], edits


def least_audits(problems: list[tuple[int, list[tuple[int, int, str]]]]) -> list[str]:
    """For each problem (its number of states, and edits between them), the audit from
    state 0 to the end that comes first in ASCII order.

    All states are ranked by their least audit of one letter, then of two, four and so
    on: an audit's first half has a rank, and so has what follows where it ends. These
    ranks choose each state's edit. Reading an audit goes by the same doubled jumps.
    """
    starts = np.cumsum([0, *(states for states, _ in problems)])
    parts = [(start + a, start + b, ord(e)) for start, (_, edits) in zip(starts.tolist(), problems) for a, b, e in edits]
    states, (source, target, letter) = starts[-1], np.array(parts, dtype=np.int64).reshape(-1, 3).T

    def chosen(*order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each state's first edit in this order: where it leads and its letter; an end stays where it is."""
        by = np.lexsort((*order, source))
        first = by[np.flatnonzero(np.diff(source[by], prepend=-1))]
        to, read = np.arange(states), np.zeros(states, dtype=np.int64)
        to[source[first]], read[source[first]] = target[first], letter[first]
        return to, read

    # Insertions are fewer than the rows, so no audit is longer than this.
    longest = int(np.diff(starts).max(initial=0)) // 2 + 2
    jump, rank = chosen(letter)
    for _ in range(longest.bit_length()):
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]

    jump, letters = chosen(rank[target], letter)
    lengths = np.diff(starts) // 2 + 2
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = np.repeat(starts[:-1], lengths)
    for bit in range(longest.bit_length()):
        further = place >> bit & 1 == 1
        at[further] = jump[at[further]]
        jump = jump[jump]
    read = letters[at].astype(np.uint8).tobytes().decode()
    ends = np.cumsum(lengths).tolist()
    return [read[i:j].rstrip("\0") for i, j in zip([0, *ends], ends)]


def apply_audit(rows: str, audit: str) -> tuple[list[int | None], list[str | None]]:
    """The repaired conversation: for each turn the row that it comes from (None: put
    in) and its role (None: the row's own)."""
    i, state = 0, NOTHING
    places: list[int | None] = []
    roles: list[str | None] = []
    for edit in audit:
        if edit != DELETE:
            places.append(None if edit == INSERT else i)
            system = edit == KEEP and state == NOTHING and rows[i].lower() == "s"
            state = SYSTEM if system else NEXT[state]
            roles.append(None if edit == KEEP else ROLES[state])
        i += edit != INSERT
    return places, roles


def repairer() -> Callable[[list[str]], list[tuple]]:
    """A function that repairs conversations given as one letter for each row: their
    costs, audits, and the rows and roles of their new turns."""

    def repair(conversations: list[str]) -> list[tuple]:
        different = list(dict.fromkeys(conversations))
        costs, edits = zip(*map(cheapest_edits, different), strict=True) if different else ((), ())
        audits = least_audits([(4 * len(rows) + 4, e) for rows, e in zip(different, edits)]) if different else []
        found = {rows: (cost, audit, *apply_audit(rows, audit)) for rows, cost, audit in zip(different, costs, audits)}
        return [found[rows] for rows in conversations]

    return repair


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Rows go by ``turn``, nulls first, ties by role and text; null roles and texts are
    empty. A row is blank (nothing but white space), else a duplicate (role and text
    stood before), else truncated (no ``.``, ``!`` or ``?`` at its end), or sound. Blank
    rows and duplicates must go.

    One row for each conversation: ``gaps`` (turn numbers left out), the numbers of
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (a role after one that it
    cannot follow) rows, ``cost``, ``audit``, and ``repaired``, its new turns. A
    conversation's rows meet in one task, as they do in its result.
    """
    own = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = messages.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    initial, end = F.left("role", F.lit(1)), F.rtrim("text", F.lit(WHITE_SPACE))
    rows = rows.withColumns(
        {
            "place": F.row_number().over(own),
            "neighbours": F.concat(F.lag(initial).over(own), initial),
            "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(own)),
            "seen": F.row_number().over(alike) > 1,
        }
    )
    truncated = ~F.right(end, F.lit(1)).isin(".", "!", "?")
    rows = rows.withColumn("fault", F.when(end == "", "blank").when(F.col("seen"), "duplicate").when(truncated, "truncated"))

    fault = F.coalesce("fault", F.lit(""))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(fault.isin("blank", "duplicate"), MUST_GO).when(fault == "truncated", F.upper(known)).otherwise(known)
    faults = {name: F.count_if(fault == name) for name in ("blank", "duplicate", "truncated")}
    gathered = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[count.alias(name) for name, count in faults.items()],
        F.count_if(~F.col("neighbours").isin(*LEGAL_NEIGHBOURS)).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"), "role", "text"))).alias("rows"),
    )
    repair = per_task(repairer, StructType.fromDDL("cost long, audit string, places array<int>, roles array<string>"), BLOCK)
    repaired = gathered.withColumn("repair", repair(F.array_join("rows.letter", "")))

    def turn(place: Column, role: Column) -> Column:
        row = F.get("rows", place)
        return F.struct(F.coalesce(role, row["role"]).alias("role"), F.coalesce(row["text"], F.lit("")).alias("text"))

    return repaired.select(
        "conv_id", "gaps", *faults, "illegal", "repair.cost", "repair.audit",
        F.zip_with("repair.places", "repair.roles", turn).alias("repaired"),
    )


def repair_digests(conversations: DataFrame, messages: DataFrame) -> DataFrame:
    """The repair of every conversation in ``conversations`` by what ``messages`` has of
    it, with a digest in the place of its turns; one without messages needs no repair."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    found = repair_conversations(messages).withColumn("repaired", F.array_join(lines, "\n"))
    every = conversations.select("conv_id").distinct().join(found, "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return every.select(
        "conv_id",
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("repaired", F.lit("")).cast("binary"), 256).alias("repaired_sha256"),
    )
