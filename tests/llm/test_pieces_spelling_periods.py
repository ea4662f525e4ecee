"""SentencePiece ids, spelling variants and periodic runs against plain Python versions; all texts are made up."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martkit.llm import periods, pieces, spelling

DOCS = "doc_id bigint, text string, block string, chunk string, word string"
TEXTS = [None, "", " ", "\n", "  two  blanks ", "a\n\n b\tc\n", "▁marked▁ text", "Übung 数学 \U0001f600 é", "<s> no markers </s>",
         "same words same words " * 40, "word " * 30_000, "\x00 \x01", " "]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def frame(spark, texts):
    """``texts`` with repeated and null ids and with columns named like the operators' own."""
    return spark.createDataFrame([(i // 2 or None, t, "b", "c", "w") for i, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("table_chunks", [2, 500_000])
def test_ids_equal_the_library_and_decode_back(spark, model, monkeypatch, table_chunks):
    monkeypatch.setattr(pieces, "TABLE_CHUNKS", table_chunks)
    known = sentencepiece.SentencePieceProcessor(model_file=model)
    found = pieces.encode(frame(spark, TEXTS), model).withColumn("text", pieces.decode(F.col("ids"), model)).collect()
    want = [(i // 2 or None, known.encode(t or ""), known.decode(known.encode(t or "")) if t else "") for i, t in enumerate(TEXTS)]
    assert sorted(((r.doc_id, r.ids, r.text) for r in found), key=str) == sorted(want, key=str)
    assert pieces.encode(frame(spark, TEXTS).limit(0), model).count() == 0
    at_once = pieces.encode(frame(spark, TEXTS), model, decoded=True).collect()
    assert [(r.ids, r.decoded) for r in at_once] == [(r.ids, r.text) for r in found]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab \n\t▁é", max_size=30))
def test_chunks_segment_on_their_own(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = pieces.processor(pieces.read_model(path))
    joined = [i for chunk in pieces.chunks_of(text) for i in known.encode("\n" + chunk)[2:]]
    assert joined == known.encode(text)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(words: list[str]) -> dict:
    counts = {w: n for w, n in Counter(words).items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    out = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (n, len(near[w]), form.get(w), counts.get(form.get(w)), root)
    return out


@pytest.mark.parametrize("index_words", [100_000, 20])
def test_variants_equal_comparing_all_words(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)  # 20: several indexes, and halves dealt to more than one
    pick = np.random.default_rng(1)
    words = ["".join(pick.choice(list("aabé"), pick.integers(4, 8))) for _ in range(150)]
    words = [w for w in words for _ in range(pick.integers(1, 12))] + ["chain" + "s" * i for i in range(6) for _ in range(3 * 2**i)]
    rows = spark.createDataFrame([(w,) for w in [*words, None, ""]], "word string")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.variants(rows).collect()}
    assert got == plain_variants(words)
    assert got["chain"][4] == "chainsssss"
    assert spelling.variants(rows.limit(0)).count() == 0


def test_letter_words_keep_accents_and_lower_case_ascii(spark):
    got = [r.word for r in spelling.letter_words(frame(spark, ["Ärger! DON'T x2y\nÉtÉ", None, "", "12"])).collect()]
    assert got == ["Ärger", "don", "t", "x", "y", "ÉtÉ"]


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


PART = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 9), st.integers(0, 5))


@settings(max_examples=300, deadline=None)
@given(st.lists(PART, max_size=4))
def test_runs_equal_comparing_at_every_lag(parts):
    words = [w for base, times, cut in parts for w in (base * times)[cut:]]
    assert [tuple(r) for r in periods.periodic_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_collapsed_texts_keep_one_period(spark):
    long = " ".join(f"w{i % 700}" for i in range(40_000))
    texts = [None, "", "once upon", "x a b a b a b a b y", "no no no no no no", "no no no no no", long]
    got = periods.find_periods(frame(spark, texts)).collect()
    assert [r.collapsed for r in got] == ["", "", "once upon", "x a b y", "no", "no no no no no", " ".join(f"w{i}" for i in range(700))]
    assert [[tuple(run) for run in r.runs] for r in got] == [[], [], [], [(1, 8, 2)], [(0, 6, 1)], [], [(0, 40_000, 700)]]
    assert periods.find_periods(frame(spark, texts).limit(0)).count() == 0
