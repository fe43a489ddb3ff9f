"""Very long words and keys, and packed ids. All texts are made up."""

import time

import numpy as np

from aforo.llm.languages import LETTERS
from aforo.llm.packing import widen_ids
from aforo.llm.surrogates import draw_surrogate, find_entities


def test_a_word_of_a_million_letters_is_read_once():
    began = time.process_time()
    for text in ("7 " + "a" * 1_000_000, "7 " + "a.b-" * 250_000 + "@", "1a" * 500_000, "Mr " + "A" + "b" * 1_000_000):
        find_entities(text)
    assert time.process_time() - began < 10
    found = find_entities("x" * 100_000 + " me.too+a@mail.example.org, +44 20 7946 0958you@example.org")
    assert [(kind, end - start) for start, end, kind, _ in found if kind == "email"] == [("email", 25), ("email", 19)]


def test_long_keys_count_to_their_end():
    keys = [b"k" * 64, b"k" * 65, b"k" * 64 + b"x", b"k" * 200]
    assert len({draw_surrogate(key, "address", "", "10.0.0.1") for key in keys}) == 4


def test_widened_ids(spark):
    ids = [np.array(row) for row in ([], [0, 1, 2600, 65535], range(5000))]
    packed = spark.createDataFrame([(i, bytearray(row.astype("<u2").tobytes())) for i, row in enumerate(ids)], "i int, ids binary")
    wide = packed.select("i", widen_ids("ids").alias("ids")).orderBy("i").collect()
    assert [bytes(r["ids"]) for r in wide] == [row.astype("<u4").tobytes() for row in ids]


def test_signs_are_no_letters_and_marks_stay_in_words():
    assert LETTERS.findall("½ ²③ 12_ ⅷ") == []
    assert LETTERS.findall("नमस्ते l'été_x สวัสดี") == ["नमस्ते", "l", "été", "x", "สวัสดี"]
