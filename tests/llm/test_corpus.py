"""The corpus operators on small tables that the tests build. All texts are made up."""

import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aforo.llm import byte_bpe, fingerprints, packing, quality, sharding, similarity, surrogates
from aforo.llm.boilerplate import remove_boilerplate
from aforo.llm.languages import fit_languages, identify_languages
from aforo.llm.toxicity import TermAutomaton, learn_lexicon, most_telling, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, _text string"
LONG = " ".join(f"word{i}" for i in range(30_000))
ODD = [(1, None, None, None, "x"), (2, "", "en", "a", None), (2, "", "en", "a", None), (None, " \n\t", "en", None, "y")]
ODD += [(3, LONG, "en", "a", "z"), (4, LONG, None, "b", "z"), (5, "two words", "en", "a", "z"), (5, "others", "en", "a", "z")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def words_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sentences(seed, n, words, length=40):
    chosen = random.Random(seed)
    return [" ".join(chosen.choices(words, k=length)) for _ in range(n)]


def mixed_texts(n):
    chosen = random.Random(3)
    parts = [" ", "  ", "\n", " \n", "\t", "a", "the", "'s", "é", "中文", "😀", "12", "!", "...", "\x1c", "\x85", "\xa0", "İ", "Σ", "n̈", "_", "Word", ".,", "ÉA"]
    return ["".join(chosen.choices(parts, k=chosen.randint(0, 12))) for _ in range(n)]


def test_byte_bpe_is_what_tiktoken_gives(ranks_file):
    ranks = byte_bpe.read_ranks(ranks_file)
    known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encode = byte_bpe.text_encoder(ranks, byte_bpe.sentencepiece_model(ranks))
    for text in mixed_texts(3000):
        assert np.frombuffer(encode(text), dtype="<u4").tolist() == known.encode_ordinary(text), repr(text)


def test_decoding_gives_the_text_back(odd, ranks_file):
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd, ranks_file), ranks_file).collect()
    assert len(rows) == len(ODD) and all(bytes(r["decoded"]).decode() == (r["text"] or "") for r in rows)


def test_narrow_ids_are_the_wide_ones(words_file):
    tokenizer = open(words_file, encoding="utf-8").read()
    texts = ["", " \n", "one  two\tone", "a\x1cb c", "\u4e2d\u6587 \u00e9t\u00e9", "</s> one"]
    narrow, wide = (packing.word_encoder(tokenizer, width)(texts) for width in (2, 4))
    assert [np.frombuffer(ids, "<u2").tolist() for ids in narrow] == [np.frombuffer(ids, "<u4").tolist() for ids in wide]
    assert packing.id_bytes(words_file) == 2


def test_word_encoder_is_what_the_tokenizer_gives(words_file):
    known = Tokenizer.from_file(words_file)
    known.encode_special_tokens = True
    encode = packing.word_encoder(open(words_file, encoding="utf-8").read())
    # Each token of the vocabulary comes out whole, which merging by ranks rests on.
    marks = ["", " \n", "it's 'S IT'LL ''d 12½³ __a_b", "İ ΣΑΣ ǰ J\u030c H\u0331", "\0 a\0b a\x1fb a\u0085b", "ПРИВЕТ,мир! ª\u00ad×"]
    words = [word.removesuffix("</w>") for word in known.get_vocab() if word.isascii()]
    texts = [*mixed_texts(3000), *marks, " ".join(words)]
    for text, ids in zip(texts, encode(texts), strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == [*known.encode(text, add_special_tokens=False).ids, 1]


def fewest_sequences(pieces, capacity):
    """By trying every way to put each piece in an open sequence or a new one."""
    best = len(pieces)

    def put(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for at in {rooms.index(r) for r in set(rooms) if r >= pieces[i]}:
            put(i + 1, [r - pieces[i] * (k == at) for k, r in enumerate(rooms)])
        put(i + 1, [*rooms, capacity - pieces[i]])

    put(0, [])
    return best


def test_dominance_reduction_never_costs_a_sequence():
    chosen = random.Random(4)
    for _ in range(300):
        pieces = sorted((chosen.randint(1, 10) for _ in range(chosen.randint(1, 8))), reverse=True)
        fixed, rest = packing.reduce_by_dominance({n: pieces.count(n) for n in pieces}, 10)
        left = [n for n, c in rest.items() for _ in range(c)]
        assert sum(times for _, times in fixed) + fewest_sequences(left, 10) == fewest_sequences(pieces, 10), pieces


def test_packing_places_every_piece_once(spark):
    lengths = [(i, random.Random(i).randint(1, 50)) for i in range(2000)]
    pieces = spark.createDataFrame(lengths, "id long, length long")
    rows = packing.pack(pieces, "length", 50).collect()
    assert sorted((r["id"], r["length"]) for r in rows) == lengths
    for _, inside in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        end = 0
        for row in inside:
            assert row["offset"] == end
            end += row["length"]
        assert end <= 50
    assert packing.pack(pieces.limit(0), "length", 50).count() == 0


def test_long_documents_are_cut(odd, words_file):
    rows = packing.pack_documents(odd, words_file, capacity=64).collect()
    assert {r["length"] for r in rows if r["doc_id"] == 1} == {1}
    assert sum(r["length"] == 64 for r in rows) > 1000 and max(r["length"] for r in rows) == 64


def test_packed_sequences_hold_the_documents_tokens(odd, words_file):
    rows = packing.pack_documents(odd.where("doc_id < 5"), words_file, capacity=64).collect()
    encode = packing.word_encoder(open(words_file, encoding="utf-8").read())
    for doc_id, text in {1: "", 3: LONG, 4: LONG}.items():
        pieces = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == doc_id)
        assert b"".join(ids for _, ids in pieces) == encode([text])[0]
    assert all(len(r["ids"]) == 4 * r["length"] for r in rows)


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(3000).select((F.col("id") % 2000).alias("k"))
    now, grown = (sharding.assign_shards(keys, "k", n).collect() for n in (7, 8))
    of = {r["k"]: r["shard"] for r in grown}
    assert all(r["grown_shard"] == of[r["k"]] and r["grown_shard"] in (r["shard"], 7) for r in now)
    for shard in range(7):
        slots = sorted(r["slot"] for r in now if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 300 < len(slots) < 560


def test_fingerprints_fall_with_edits(spark):
    text = sentences(1, 1, [f"w{i}" for i in range(500)], 400)[0]
    words = text.split()
    edits = [text, " ".join(words[:380] + ["new"] * 20), " ".join(words[200:] + words[:200]), " ".join(reversed(words))]
    table = spark.createDataFrame([(text, e) for e in edits], "a string, b string")
    both = fingerprints.add_fingerprint(fingerprints.add_fingerprint(table, "a", "x"), "b", "y")
    same, small, moved, reversed_ = (r[0] for r in both.select(fingerprints.likeness("x", "y")).collect())
    assert same == 1 and small > 0.7 and small > moved > reversed_ and reversed_ < 0.1


def test_repeated_runs_count(spark):
    table = spark.createDataFrame([("a b c d " * 3, "a b c d " * 300)], "a string, b string")
    both = fingerprints.add_fingerprint(fingerprints.add_fingerprint(table, "a", "x"), "b", "y")
    assert both.select(fingerprints.likeness("x", "y")).first()[0] < 0.5


def test_next_document_is_the_one_below(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(100)], "doc_id long, text string")
    rows = fingerprints.with_next_document(docs, "doc_id", "text", 8).collect()
    assert {r["doc_id"]: r["next_text"] for r in rows} == {i: f"text {(i - 1) % 100}" for i in range(100)}


def brute_classes(rows):
    texts = {}
    for key, text in rows:
        texts.setdefault(text, []).append(key)
    runs = {t: {tuple(t.split()[i : i + 5]) for i in range(max(len(t.split()) - 4, 1))} for t in texts}
    group = {t: {t} for t in texts}
    links = dict.fromkeys(texts, 0)
    for a, b in itertools.combinations(texts, 2):
        if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            if group[a] is not group[b]:
                group[a] |= group[b]
                for t in group[b]:
                    group[t] = group[a]
    return {key: (min(k for t in group[text] for k in texts[t]), links[text]) for key, text in rows}


def test_similar_texts_are_those_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 7)
    chosen = random.Random(6)
    texts = sentences(5, 12, [f"w{i}" for i in range(200)], 80)
    for text in texts[:6] * 8:
        words = text.split()
        for _ in range(chosen.randint(0, 3)):
            words[chosen.randrange(80)] = f"x{chosen.randrange(1000)}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = similarity.similarity_classes(docs).collect()
    by_text = {bytes(r["_text"]): (r["class_id"], r["links"]) for r in classes}
    digests = docs.select("doc_id", F.unhex(F.md5("text")).alias("d")).collect()
    assert {r["doc_id"]: by_text[bytes(r["d"])] for r in digests} == brute_classes(rows)
    kept = similarity.keep_one_of_each(docs).collect()
    assert {r["doc_id"] for r in kept} == {c for c, _ in brute_classes(rows).values()} and len(kept) == len(by_text.keys() and {c for c, _ in by_text.values()})


def test_boilerplate_goes_and_one_text_keeps_it(spark):
    rows = [(i, f"Cookies\nown line {i}\n\nend {i}", None, f"site{i % 12}", "") for i in range(24)]
    rows += [(30, None, None, None, ""), (31, "Cookies", None, None, ""), (32, "shared by few", None, "a", ""), (33, "shared by few", None, "b", "")]
    found = {r["doc_id"]: r for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows) and found[30]["text"] is None and found[32]["text"] == "shared by few"
    assert sum("Cookies" in (r["text"] or "") for r in found.values()) == 1
    assert all(f"own line {i}\n\nend {i}" in found[i]["text"] for i in range(24))


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_counts():
    measure = quality.text_statistics()
    for text in [*mixed_texts(300), "a b c a b c a b", "x\nx\n \n \nx", "# a | b c " * 4]:
        assert measure(text)[:5] == plain_statistics(text), repr(text)


def test_outliers_are_rejected_and_clean_texts_kept(spark):
    clean = sentences(8, 300, ["alpha", "beta", "gamma", "delta", "omega", "sigma", *[f"word{chr(97 + i)}" for i in range(20)]], 70)
    junk = [t.upper().replace(" ", "!! ### ") for t in clean[:40]]
    rows = [(i, t, "en", "a", "") for i, t in enumerate(clean + junk)]
    kept = {r["doc_id"] for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == set(range(300))


def test_surrogates_keep_form_and_identity(spark):
    # Invented addresses, numbers and names.
    text = "Frau Anna Berg, bob.7@mail.example.com, +1 (274) 555-9629, 4111 1111 1111 1111, 10.2.3.4, token = 'a1b2c3d4e5'"
    rows = [(1, text, None, None, ""), (2, "again BOB.7@mail.example.com", None, None, ""), (3, None, None, None, ""), (4, "nobody", None, None, "")]
    found = {r["doc_id"]: r for r in surrogates.replace_entities(spark.createDataFrame(rows, SCHEMA), b"key").collect()}
    assert [found[i]["replaced"] for i in (1, 2, 3, 4)] == [6, 1, 0, 0] and found[4]["text"] == "nobody"
    new = found[1]["text"]
    assert not any(x in new for x in ("Berg", "bob", "555-9629", "1111", "10.2.3.4", "a1b2c3d4e5"))
    given = re.match(r"Frau (\w+) \w+, ", new)[1]
    assert given in surrogates.GIVEN["latin", "f"]
    mail = re.search(r"[\w.]+@[\w.]+", new)[0]
    assert found[2]["text"].lower() == f"again {mail}"
    assert surrogates._valid_card("".join(filter(str.isdigit, new.split(", ")[3])))


def test_secrets_and_addresses_are_found_whole():
    # Invented secrets, numbers and addresses.
    for named in ("TOKEN = \"{}\"", "access_token={}", "API_KEY={}", "{{\"token\": \"{}\"}}", "accessToken: '{}'", "AWS_SECRET_ACCESS_KEY={}"):
        text = named.format("9233A8EC41")
        assert [text[a:b] for a, b, *_ in surrogates.find_entities(text)] == ["9233A8EC41"], text
    for number in ("+1 274 555 9629", "+1 (274) 555-9629", "+33.1.23.45.67.89", "4111 1111 1111 1111"):
        for address in ("10.2.3.4", "192.168.10.20"):
            text = f"{number} {address}"
            assert [text[a:b] for a, b, *_ in surrogates.find_entities(text)] == [number, address], text


def test_one_entity_has_one_surrogate_in_every_spelling(spark):
    # Invented names and numbers.
    texts = ["Mr John Smith", "Mr Smith", "Mrs Smith", "Mr Bob Smith", "господин Петров", "госпожа Петрова"]
    texts += ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946-0958"]
    rows = [(i, t, None, None, "") for i, t in enumerate(texts)]
    found = sorted(surrogates.replace_entities(spark.createDataFrame(rows, SCHEMA), b"key").collect(), key=lambda r: r["doc_id"])
    assert all(r["replaced"] == 1 for r in found)
    john, mr, mrs, bob, petrov, petrova, *phones = (r["text"] for r in found)
    family = mr.split()[-1]
    assert family != "Smith" and {t.split()[-1] for t in (john, mrs, bob)} == {family} and john != bob
    assert petrova.split()[-1] == petrov.split()[-1] + "а" != "Петрова"
    digits = {re.sub(r"\(0\)|\D", "", p) for p in phones}
    assert len(digits) == 1 and digits.pop().startswith("44") and phones[0] != texts[6] and "(0)" in phones[2]


def test_surrogates_stay_distinct(spark):
    values = [f"+1 {i:02d} {j:02d}" for i in range(20) for j in range(20)]
    rows = [(surrogates.same_entity("phone", "", v), "phone", "", v) for v in values]
    entities = spark.createDataFrame(rows, "same string, kind string, gender string, value string")
    draws = {r["same"]: r["draw"] for r in surrogates.draws_needed(entities, b"key").collect()}
    new = {surrogates.draw_surrogate(b"key", k, g, v, draws.get(s, 0)) for s, k, g, v in rows}
    assert draws and len(new) == len(values) and not new & set(values)


def one_error(word, term):
    edits = {term[:i] + term[i + 1 :] for i in range(len(term))}
    edits |= {term[:i] + c + term[i + k :] for i in range(len(term) + 1) for c in set(word) for k in (0, 1)}
    return word in edits


def test_automaton_finds_misspelled_terms():
    automaton = TermAutomaton(["villain", "rotten"])
    assert automaton.match("villains") == (0, "villain") and automaton.match("rotten") == (0, "rotten")
    for word in ("vilain", "viillain", "villoin", "roten", "rotton"):
        assert one_error(word, "villain") or one_error(word, "rotten")
        assert automaton.match(word)[0] == 1
    assert automaton.match("villa") is None and automaton.match("") is None and automaton.match("vxllxin") is None


def test_toxicity_is_learned_from_labels(spark):
    texts = sentences(9, 400, [f"w{chr(97 + i)}{chr(97 + j)}rd" for i in range(26) for j in range(20)])
    toxic = {i for i in range(400) if i % 5 == 0}
    rows = [(i, f"{t} villain {t}" if i in toxic else t, None, None, "") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, ""), (901, "you vilain", None, None, "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(300)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxicity"]["score"] for r in score_toxicity(docs, learn_lexicon(docs, labels)).collect()}
    assert {i for i in range(400) if scores[i] >= 0.3} == toxic and scores[900] < 0.3 <= scores[901]
    assert learn_lexicon(docs, labels.limit(0)).terms == {}


def test_overlapping_stems_are_merged_however_many_there_are(spark):
    starts = ["".join(letters) for letters in itertools.product("abcdefghi", repeat=4)]
    rows = [(s + end, 9, 0, surprise) for s in starts for end, surprise in (("", 1.0), ("x", 3.0), ("xy", 3.0), ("z", 2.0))]
    kept = most_telling(spark.createDataFrame(rows, "stem string, toxic long, others long, surprise double")).collect()
    assert sorted(r["stem"] for r in kept) == sorted(s + end for s in starts for end in ("xy", "z"))


def test_an_ordinary_word_near_a_term_leaves_its_misspellings(spark):
    texts = sentences(9, 400, [f"w{chr(97 + i)}{chr(97 + j)}rd" for i in range(26) for j in range(20)])
    rows = [(i, f"{t} {'pavilion' if i % 5 else 'bavilion'} {t}", None, None, "") for i, t in enumerate(texts)]
    rows += [(900, "the pavilions", None, None, ""), (901, "you bavili0n", None, None, ""), (902, "nothing", None, None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxicity"]["score"] for r in score_toxicity(docs, learn_lexicon(docs, labels)).collect()}
    assert scores[900] == scores[902] < 0.3 <= scores[901]


def test_languages_tell_letters_beyond_sixteen_bits(spark):
    # Made-up words; the last letters of each pair differ only above the sixteenth bit.
    words = {"xx": ["a\U00020000b", "\U00010400\U00010401"], "yy": ["a\U00030000b", "\u0400\u0401"]}
    rows = [(i, t, lang, None, "") for lang, w in words.items() for i, t in enumerate(sentences(2, 60, w, 12))]
    fitted = fit_languages(spark.createDataFrame(rows, SCHEMA))
    asked = [(i, w, "", "", "") for i, w in enumerate([*words["xx"], *words["yy"]])]
    found = identify_languages(spark.createDataFrame(asked, SCHEMA), fitted).orderBy("doc_id").collect()
    assert [r["language"]["lang"] for r in found] == ["xx", "xx", "yy", "yy"]


def test_languages_on_held_out_texts(spark):
    words = {"xx": ["taka", "miro", "kalo", "tomi", "rika"], "yy": ["schorn", "gelt", "wurst", "ploch", "stern"]}
    rows = [(i, t, lang, None, "") for lang, w in words.items() for i, t in enumerate(sentences(2, 60, w, 12))]
    fitted = fit_languages(spark.createDataFrame(rows, SCHEMA))
    asked = [(1, "Tomika kamiro!", "", "", ""), (2, "gelstern schurst", "", "", ""), (3, "12 !?", "", "", ""), (4, None, "", "", "")]
    found = identify_languages(spark.createDataFrame(asked, SCHEMA), fitted).orderBy("doc_id").collect()
    assert [r["language"]["lang"] for r in found] == ["xx", "yy", "und", "und"]
    none = identify_languages(spark.createDataFrame(asked, SCHEMA), fit_languages(spark.createDataFrame([], SCHEMA)))
    assert {r["language"]["lang"] for r in none.collect()} == {"und"}


def test_odd_and_empty_tables_keep_their_rows(odd):
    keep_rows = {
        "boilerplate": remove_boilerplate,
        "quality": quality.judge_quality,
        "surrogates": lambda d: surrogates.replace_entities(d, b"key"),
        "shards": lambda d: sharding.assign_shards(d, "doc_id", 5),
        "next": lambda d: fingerprints.with_next_document(d, "doc_id", "text", 4),
        "fingerprint": lambda d: fingerprints.add_fingerprint(d, "text", "f"),
    }
    for name, operator in keep_rows.items():
        assert operator(odd).count() == len(ODD), name
        assert operator(odd.limit(0)).count() == 0, name
    assert similarity.keep_one_of_each(odd.limit(0)).count() == 0
    kept = sorted((r["doc_id"], r["text"][:6]) for r in similarity.keep_one_of_each(odd).fillna("").collect() if r["doc_id"])
    assert kept == [(1, ""), (3, "word0 "), (5, "others"), (5, "two wo")]
