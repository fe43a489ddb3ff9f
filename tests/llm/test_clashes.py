"""Tables whose own columns are named like those that the operators add, texts of
many shared lines, and terms beside signs and quotation marks. All texts are made up."""

import random
import time

import corpus_pipeline
import pytest
from aforo.llm.boilerplate import remove_boilerplate
from aforo.llm.quality import judge_quality
from aforo.llm.toxicity import Lexicon, learn_lexicon, quoted_words, score_toxicity, text_scorer

OWN = ["scale", "centre", "inverse", "_lang", "_source", "_key", "_toxic", "_at", "_line", "distance", "measured", "kept", "removed_lines", "replaced"]


@pytest.fixture(scope="module")
def clashing(spark):
    chosen = random.Random(1)
    texts = ["\n".join(" ".join(chosen.choices([f"w{i}" for i in range(3000)], k=30)) for _ in range(4)) for _ in range(40)]
    rows = [(i, f"{t}\nAll rights reserved\nMr Smith", "en", f"site{i % 12}", *[f"{c}{i}" for c in OWN]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {', '.join(f'{c} string' for c in OWN)}")


def test_all_stages_keep_the_documents_columns(spark, clashing, tmp_folder):
    docs = clashing
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp_folder)
        assert docs.columns == clashing.columns, name
        docs.write.parquet(f"{tmp_folder}/{name}")
        docs = spark.read.parquet(f"{tmp_folder}/{name}")
    rows = docs.collect()
    assert len(rows) == 40 and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in OWN)
    assert sum("All rights reserved" in r["text"] for r in rows) == 1 and not any("Smith" in r["text"] for r in rows)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tmp_folder).count() == 40


def test_the_pipeline_packs_what_its_stages_keep(spark, clashing, tmp_folder):
    texts = clashing.select("doc_id", "text", "lang", "source")
    short = spark.createDataFrame([(90, "too short", "en", "a"), (91, None, None, None)], texts.schema)
    texts.union(short).union(texts.where("doc_id = 3").selectExpr("doc_id + 97", "text", "lang", "source")).write.parquet(f"{tmp_folder}/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, tmp_folder).collect()} == set(range(40))


def test_lexicon_and_verdicts_with_clashing_columns(spark, clashing):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    assert score_toxicity(clashing, learn_lexicon(clashing, labels)).count() == 40
    assert judge_quality(clashing).where("scale = concat('scale', doc_id)").count() == 40


def test_lines_go_as_counted_by_hand(spark):
    chosen = random.Random(2)
    rows = [(i, "\n".join(chosen.choices([f"line {k}" for k in range(30)] + ["", " "], k=9)), f"s{i % 17}") for i in range(60)]
    found = {r["doc_id"]: r for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    sites = {}
    for _, text, site in rows:
        for line in text.split("\n"):
            sites.setdefault(line, set()).add(site)
    common = {line for line, on in sites.items() if len(on) >= 10 and line.strip()}
    kept_by = dict.fromkeys(common, 0)
    for i, text, _ in rows:
        lines, left = text.split("\n"), found[i]["text"].split("\n")
        kept = common & set(left)
        assert [x for x in lines if x not in common or x in kept] == left or (not found[i]["text"] and common >= set(lines))
        assert found[i]["removed_lines"] == sum(x in common and x not in kept for x in lines)
        for line in kept:
            kept_by[line] += 1
    assert common and set(kept_by.values()) == {1}


def test_a_text_of_very_many_shared_lines(spark):
    shared = "\n".join(f"shared {i}" for i in range(100_000))
    rows = [(i, f"own {i}\n{shared}", f"s{i}") for i in range(12)]
    began = time.monotonic()
    found = remove_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert time.monotonic() - began < 60
    assert sum(r["removed_lines"] for r in found) == 11 * 100_000 and all(r["text"].startswith(f"own {r['doc_id']}") for r in found)


def test_terms_beside_signs_and_in_quotations():
    score = text_scorer(Lexicon({"villain": 6.0, "oaf ": 6.0}, frozenset(), 0.1, 0.01))
    plain = score("you villain")[0]
    for text in ("you-villain", "l'villain", "fool/villain", "¡villain!", "«no» villain «no»", '"no" villain "no"', "an oaf", "villain"):
        assert score(text)[0] == plain, text
    for text in ("they said “villain”", f'"{"a " * 9}villain {"a " * 9}b"', '" villain "', "„villain“, he wrote", "« un villain »"):
        assert 0.01 < score(text)[0] < plain, text
    assert score("an oafish loaf")[0] == score("")[0] == 0.01
    assert list(quoted_words('a "b c" d "e'.split())) == [0, 1, 1, 0, 0]


def test_short_terms_are_learned(spark):
    rows = [(i, f"w{i} x{i} y{i} {'oaf' if i % 3 == 0 else 'loaf'}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id int, toxic int")
    assert "oaf " in learn_lexicon(docs, labels).terms
