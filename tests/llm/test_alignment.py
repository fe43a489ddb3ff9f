"""Token alignment against a plain version that compares all byte ranges. All texts are made up."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from aforo.llm.alignment import SECOND_IDS, align_texts, first_tokens, second_tokens, text_aligner

PARTS = [" ", "  ", "\n", " \n", "\t", "a", "the", "'s", "é", "中文", "😀", "12", "!", "...", "\x1c", "\x85", "\xa0", "İ", "▁", "_", "._"]
PARTS += ["Word", ".,", "ÉA", "\0", "<s>", "<|endoftext|>", "<0x0A>", "\r\n", "<unk>", " world", "123"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def mixed_texts(n):
    chosen = random.Random(5)
    return ["".join(chosen.choices(PARTS, k=chosen.randint(0, 12))) for _ in range(n)]


def plain_aligner(first_file, second_file):
    first = open(first_file, encoding="utf-8").read()
    one, other = Tokenizer.from_str(first), sentencepiece.SentencePieceProcessor(model_file=second_file)
    one.encode_special_tokens = True
    a_bytes = {i: token for token, i in first_tokens(first)[0].items()}
    b_bytes = second_tokens(open(second_file, "rb").read())[0]

    def spans(ids, spelled):
        at, found = 0, []
        for i in ids:
            found.append((i, at, at := at + len(spelled[i])))
        return found

    def align(text):
        a, b = one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)
        whole = (" " + text).encode()
        if not text or any(b"".join(map(known.__getitem__, ids)) != whole for ids, known in ((a, a_bytes), (b, b_bytes))):
            return 0, 0, 0, "", Counter()
        a, b = spans(a, a_bytes), spans(b, b_bytes)
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, _ in ids if start <= s < end) for ids in (a, b)))
            start = end
        return len(a), len(b), len(groups), ";".join(groups), Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e)

    return align


def test_texts_align_as_all_ranges_do(files):
    plain = plain_aligner(*files)
    align = text_aligner(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    texts = mixed_texts(3000)
    for text, (n_a, n_b, n_groups, n_links, groups, pairs, times) in zip(texts, align(texts), strict=True):
        pairs = [divmod(p, SECOND_IDS) for p in np.frombuffer(pairs, "<u4").tolist()]
        links = Counter(dict(zip(pairs, np.frombuffer(times, "<u4").tolist())))
        assert (n_a, n_b, n_groups, groups, links) == plain(text), repr(text)
        assert n_links == links.total()


def test_links_are_weighed_by_the_texts_that_hold_them(spark, files):
    long = " ".join(f"word{i}" for i in range(20_000))
    texts = [None, "", long, long, "the same", "the same", *mixed_texts(1500)]
    rows = [(i if i else None, text, "x", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, n_a int").repartition(3)
    got = {r["doc_id"]: r for r in align_texts(docs, *files).collect()}
    assert len(got) == len(texts)

    plain = plain_aligner(*files)
    small = {i: plain(text or "") for i, text, *_ in rows if text != long}
    held = Counter(pair for *_, links in small.values() for pair in links)
    # The long text stands twice; its plain alignment would compare all its tokens.
    align = text_aligner(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    of_long = [divmod(p, SECOND_IDS) for p in np.frombuffer(align([long])[0][5], "<u4").tolist()]
    held.update(of_long * 2)
    best = defaultdict(int)
    for (a, _), texts_holding in held.items():
        best[a] = max(best[a], texts_holding)
    for i, (n_a, n_b, n_groups, groups, links) in small.items():
        want_best = sum(n for (a, b), n in links.items() if held[a, b] == best[a])
        want_sum = sum(n * held[pair] for pair, n in links.items())
        assert tuple(got[i])[1:] == (n_a, n_b, n_groups, links.total(), groups, want_best, want_sum), i


def test_empty_table_stays_empty(spark, files):
    assert align_texts(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
