"""Turn repair against a search over all edits. All conversations are made up."""

import heapq
import random
import re

from aforo.llm.turns import apply_audit, repair_conversations, repairer

SOUND, BEGUN = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"(s?(ua)*u?)?\Z")


def searched(rows):
    """Cost, audit and role initials of the cheapest repair, the least audit first."""
    ways, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, roles = heapq.heappop(ways)
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        if i == len(rows) and SOUND.match(roles):
            return cost, audit, roles
        steps = [(5, "I", i, r) for r in "ua"]
        if i < len(rows):
            steps.append((2, "D", i + 1, ""))
            if rows[i] != "-":
                cut_off = 5 * rows[i].isupper()
                steps += [(cut_off, "K", i + 1, rows[i].lower()), *((1 + cut_off, "R", i + 1, r) for r in "ua")]
        for more, edit, then, role in steps:
            if BEGUN.match(roles + role):
                heapq.heappush(ways, (cost + more, audit + edit, then, roles + role))


def test_repairs_are_the_cheapest_with_the_least_audit():
    chosen = random.Random(4)
    rows = ["", "s", "-", *("".join(chosen.choices("suaoSUAO-", k=chosen.randint(1, 12))) for _ in range(3000))]
    for given, (cost, audit, places, roles) in zip(rows, repairer()(rows), strict=True):
        want_cost, want_audit, want_roles = searched(given)
        assert (cost, audit) == (want_cost, want_audit), given
        assert "".join((role or given[place])[0].lower() for place, role in zip(places, roles)) == want_roles
        assert (places, roles) == apply_audit(given, audit)


def test_a_long_conversation():
    rows = "ua" * 20_000 + "u"
    cost, audit, *_ = repairer()([rows])[0]
    assert (cost, audit) == (2, "K" * 40_000 + "D")


def test_faults_of_odd_rows(spark):
    rows = [(1, None, None, None, 9), (1, 0, "user", "Hi.", 9), (1, 0, "user", "Hi.", 9), (1, 4, "assistant", "so", 9), (2, None, "user", "\t \n", 9)]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")
    got = {r["conv_id"]: r for r in repair_conversations(messages).collect()}
    assert tuple(got[1])[1:] == (3, 1, 1, 1, 2, 8, "DDDD", [])
    assert tuple(got[2])[1:] == (0, 1, 0, 0, 0, 2, "D", [])
    assert repair_conversations(messages.limit(0)).collect() == []
