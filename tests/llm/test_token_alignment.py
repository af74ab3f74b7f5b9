"""Aligned tokens against whole texts cut by both tokenizers and compared offset by offset."""

import hashlib
import os
from bisect import bisect_right
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bundlelake.llm import token_alignment
from bundlelake.llm.token_alignment import Tokenizers, align_documents, shared_ends

FOLDER = Path(os.environ.get("TOKENIZER_DIR", ""))
pytestmark = pytest.mark.skipif(not (FOLDER / "piece_bpe_32k.model").is_file(), reason="TOKENIZER_DIR names no tokenizers")


@pytest.fixture(scope="module")
def files():
    return (FOLDER / "byte_bpe_50k.json").read_text(), (FOLDER / "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def tools(files):
    return Tokenizers(*files)


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
@settings(max_examples=300, deadline=None)
def test_shared_ends_equal_the_intersection(a, b):
    a, b = (np.array(sorted(x | {61})) for x in (a, b))
    assert shared_ends(a, b).tolist() == np.intersect1d(a, b).tolist()


# Texts made up for the test; some no tokenizer of the two gives back.
TEXTS = [
    "The cat sat on the mat.", "The cat sat on the hat, twice.", "The cat sat on the hat, twice.", None, "", " ", "   two   spaces  ", "tab\t x\n\n  y \r\n z\r z",
    "a▁b", "▁", "<|endoftext|> x<s> </s> <0x41>", "naïve café — 漢字かな 漢 字  🙂🙂 e\u0301 ½ ｆ \u3000 \xa0 \x85 x", "\x00 zero \x1c x", "ab" * 300, " " * 50, "don't can't I'll 'sx",
    "x" * 999 + " " + "9" * 500, "word " * 5000 + "end", ";\r\n }\r {", "1 2 3\n4", "\ufeff bom", "ünïcödé " * 40,
]


def brute_force(tools, texts):
    docs, counts = [], Counter()
    for text in texts:
        a = tools.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = tools.b.encode(text) if text else []
        raw = (" " + (text or "")).encode()
        if not text or b"".join(tools.bytes_a[i] for i in a) != raw or b"".join(tools.bytes_b[i] for i in b) != raw:
            docs.append(([], [], [], Counter()))
            continue
        ends = lambda ids, table: np.cumsum([len(table[i]) for i in ids]).tolist()
        ends_a, ends_b = ends(a, tools.bytes_a), ends(b, tools.bytes_b)
        groups, links, low = [], Counter(), 0
        for cut in sorted({*ends_a} & {*ends_b}):
            x, y = (ids[bisect_right(ends, low) : bisect_right(ends, cut)] for ids, ends in ((a, ends_a), (b, ends_b)))
            groups.append((x, y))
            links.update((i, j) for i in x for j in y)
            low = cut
        docs.append((a, b, groups, links))
        counts.update(links.keys())
    most = Counter()
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    for a, b, groups, links in docs:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (
            len(a), len(b), len(groups), links.total(), sum(n for p, n in links.items() if counts[p] == most[p[0]]),
            sum(n * counts[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if a else "",
        )


@pytest.mark.parametrize("block", [30, 8 << 20])
def test_alignment_matches_whole_texts(spark, files, tools, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARACTERS", block)
    monkeypatch.setattr(token_alignment, "SLICE_WORDS", block)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, block string, pairs int")
    got = {r[0]: tuple(r)[1:] for r in align_documents(docs.repartition(3), *files).collect()}
    assert got == dict(enumerate(brute_force(tools, TEXTS)))
    assert align_documents(docs.limit(0), *files).collect() == []


@given(st.text(alphabet="ab ▁\n\r\t.é漢'1s\u3000", max_size=40))
@settings(max_examples=300, deadline=None)
def test_words_are_tokenised_as_in_the_whole_text(tools, text):
    words = tools.words(text)
    assert [i for w in words for i in tools.a.encode(w).ids] == tools.a.encode(" " + text).ids
    if text and "▁" not in text:
        assert [i for w in words for i in tools.b.encode(w[1:])] == tools.b.encode(text)
