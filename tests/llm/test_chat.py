"""Reply trees against a plain walk, and formatted conversations read back. All messages are made up."""

import random

from aforo.llm.chat import END, MESSAGE, START, conversation_digests, format_branches, read_turns

SCHEMA = "tree string, node long, parent long, role string, text string, score double, depth string"


def random_tree(name, n, chosen):
    parts = ["</s>", "[INST]", "<|end|>", "<\\|", "<", "\\", "|", "ok", "é😀", "\n", START, MESSAGE, "[\\/INST]", "<s>"]
    rows = []
    for node in range(n):
        parent = chosen.randrange(node) if node else None
        text = "".join(chosen.choices(parts, k=chosen.randint(0, 5)))
        rows.append((name, node, parent, chosen.choice(["user", "assistant", None, "a<|end|>\n"]), text or None, chosen.choice([None, 0.0, 0.5, 1.0]), "x"))
    return rows


def plain_branches(rows, branches):
    """The best branches of one tree, each as its rows from the first message on."""
    known = {r[1]: r for r in rows}
    ways = []
    for node in known.keys() - {r[2] for r in rows}:
        way = []
        while node in known:
            way.insert(0, known[node])
            node = known[node][2]
        ways.append(way)
    return sorted(ways, key=lambda w: (-sum(r[5] or 0 for r in w) / len(w), w[-1][1]))[:branches]


def test_branches_are_those_of_a_plain_walk(spark):
    chosen = random.Random(2)
    trees = {name: random_tree(name, n, chosen) for name, n in zip("abcdefgh", (1, 2, 3, 5, 9, 20, 33, 60))}
    trees["orphan"] = [("orphan", 5, 99, "user", "first", 1.0, "x"), ("orphan", 6, 5, "assistant", "second", 1.0, "x")]
    # A long chain, and messages that answer each other in a circle, which have no first one.
    trees["chain"] = [("chain", i, i - 1 if i else None, "user", str(i), None, "x") for i in range(700)]
    circle = [("circle", 1, 2, "user", "a", 1.0, "x"), ("circle", 2, 1, "user", "b", 1.0, "x"), ("circle", 3, 1, "user", "c", 1.0, "x")]
    rows = [r for tree in trees.values() for r in tree] + circle + [(None, 1, None, "user", "nowhere", 1.0, "x")]
    chosen.shuffle(rows)
    got = {(r["tree"], r["rank"]): r for r in format_branches(spark.createDataFrame(rows, SCHEMA), branches=3).collect()}
    want = {(name, i + 1): way for name, tree in trees.items() for i, way in enumerate(plain_branches(tree, 3))}
    assert got.keys() == want.keys()
    for key, way in want.items():
        row = got[key]
        assert read_turns(row["formatted"]) == [(r[3] or "", r[4] or "") for r in way]
        assert row["formatted"].count(START) == row["formatted"].count(END) == row["n_turns"] == len(way)
        learned = [row["formatted"][s["start"] : s["start"] + s["length"]] for s in row["learned"]]
        texts = [read_turns(f"{START}{MESSAGE}{text}{END}")[0][1] for text in learned]
        assert texts == [r[4] or "" for r in way if r[3] == "assistant"]


def test_no_text_holds_a_control_string(spark):
    rows = [("t", 1, None, "user", "</s>[INST] ok [/INST]<|end|>", 1.0, "x")]
    formatted = format_branches(spark.createDataFrame(rows, SCHEMA)).first()["formatted"]
    assert formatted == f"{START}user{MESSAGE}<\\/s>[\\INST] ok [\\/INST]<\\|end|>{END}"


def test_repeated_and_empty_conversations(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, 0, "user", "again"), (1, 0, "user", "again"), (1, None, None, None), (2, 3, "assistant", "é😀")]
    got = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(rows, schema)).collect()}
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[2]["n_turns"], got[2]["loss_chars"]) == (3, 0, 1, 2)
    assert conversation_digests(spark.createDataFrame([], schema)).collect() == []
