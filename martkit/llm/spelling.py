"""Grouping the spelling variants of a corpus: words one edit apart, led by the commonest.

Two words one edit apart agree in their first or in their last half.  So each word is looked
up twice: as it is and reversed.  The half at its end is matched exactly, and the search goes
on across the other half with one error allowed.  The index is an FM-index over the words, each
between delimiters: a set of suffixes that begin alike is a range of ranks, and one step
extends it by a character.

Words meet in tasks by the half that they must share, so that no task needs the whole
vocabulary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import lower_ascii, stored

LETTERS = r"A-Za-zÀ-ÿ"
#: Words that one index is meant to hold.
INDEX_WORDS = 100_000
#: Words looked up at a time, which bounds the memory that their open searches take.
QUERIES = 10_000


class SuffixRanks:
    """FM-index over distinct words, built with numpy for many searches at once."""

    def __init__(self, words: list[str]):
        points = np.frombuffer("".join(f"\n{w}" for w in words).encode("utf-32-le") + b"\n\0\0\0", "<u4")
        self.symbols = np.unique(np.append(points, 10))  # the delimiter comes first
        text = np.searchsorted(self.symbols, points)
        rank, width = text, 1
        while width <= max(map(len, words), default=0) + 1:  # ranks by twice as many characters each time
            following = np.zeros_like(rank)
            following[:-width] = rank[width:] + 1
            _, rank = np.unique(rank * (len(text) + 1) + following, return_inverse=True)
            width *= 2
        order = np.argsort(rank, kind="stable")
        self.before = text[order - 1]  # the character in front of each suffix
        self.size = len(text) + 1
        places = np.argsort(self.before, kind="stable")
        self.steps = self.before[places] * self.size + places
        self.delimiters = len(words) + 1
        self.word_at = (np.cumsum(text == 0) - 1)[order]

    def extend(self, char: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that have ``char`` in front of one in ``lo`` to ``hi``."""
        return np.searchsorted(self.steps, char * self.size + lo), np.searchsorted(self.steps, char * self.size + hi)

    def extensions(self, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every way to extend each range by a letter: number of the range, letter, new range."""
        letters = len(self.symbols)
        wide = hi - lo > letters
        few = np.flatnonzero(~wide)
        sizes = (hi - lo)[few]
        rows = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(lo[few], sizes)
        seen = np.unique(np.repeat(few, sizes) * letters + self.before[rows])
        every = np.add.outer(np.flatnonzero(wide) * letters, np.arange(letters)).ravel()
        of, char = np.divmod(np.concatenate((seen, every)), letters)
        of, char = of[char > 0], char[char > 0]
        new_lo, new_hi = self.extend(char, lo[of], hi[of])
        found = new_lo < new_hi
        return of[found], char[found], new_lo[found], new_hi[found]

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, place in the index) one edit apart that share the last half of the first word."""
        size = np.array([len(w) for w in words])
        first = np.cumsum(size) - size
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        chars = np.minimum(np.searchsorted(self.symbols, points), len(self.symbols) - 1)
        chars = np.append(np.where(self.symbols[chars] == points, chars, len(self.symbols)), 0)  # a letter no word has finds nothing
        query, left = np.arange(len(words)), size.copy()  # ``left``: letters still to match, the last one first
        lo, hi = np.zeros(len(words), np.int64), np.full(len(words), self.delimiters)
        wrong = []
        while len(query):
            open_ = np.flatnonzero(size[query] - left >= size[query] // 2)
            of, char, new_lo, new_hi = self.extensions(lo[open_], hi[open_])
            of = open_[of]
            wrong.append((query[of], left[of], new_lo, new_hi))  # one letter more
            changed = (left[of] > 0) & (char != chars[first[query[of]] + left[of] - 1])
            wrong.append((query[of][changed], left[of][changed] - 1, new_lo[changed], new_hi[changed]))
            fewer = open_[left[open_] > 0]
            wrong.append((query[fewer], left[fewer] - 1, lo[fewer], hi[fewer]))
            query, left, lo, hi = self._step(chars, first, query, left, lo, hi)
        query, left, lo, hi = map(np.concatenate, zip(*wrong, strict=True))
        found = []
        while len(query):
            done = left == 0
            at, end = self.extend(np.zeros(done.sum(), np.int64), lo[done], hi[done])
            found.append(query[done][at < end] * self.size + self.word_at[at[at < end]])
            query, left, lo, hi = self._step(chars, first, query, left, lo, hi)
        return np.divmod(np.unique(np.concatenate(found)), self.size) if found else (np.zeros(0, int),) * 2

    def _step(self, chars, first, query, left, lo, hi) -> tuple[np.ndarray, ...]:
        """The searches that can match their next letter, extended by it."""
        on = left > 0
        query, left, lo, hi = query[on], left[on] - 1, lo[on], hi[on]
        lo, hi = self.extend(chars[first[query] + left], lo, hi)
        on = lo < hi
        return query[on], left[on], lo[on], hi[on]


def letter_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters in the texts, A-Z lower-cased."""
    found = F.split(lower_ascii(docs["text"]), f"[^{LETTERS}]+")
    return docs.select("doc_id", F.explode(found).alias("word")).where("word <> ''")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` among the distinct ``word`` that one inserted, deleted or replaced character parts."""
    half = lambda n: F.floor(n / 2).cast("int")
    size = F.length("word")
    both = words.select(F.explode(F.array(F.struct(F.lit(False).alias("reversed"), "word"), F.struct(
        F.lit(True).alias("reversed"), F.reverse("word").alias("word")))).alias("w")).select("w.*")
    keyed = both.select("*", F.explode(F.array_distinct(F.array(*[half(size + d) for d in (-1, 0, 1)]))).alias("shared")) \
        .withColumn("key", F.xxhash64("reversed", F.expr("right(word, shared)")))
    # Words that share a very common half are dealt to several indexes, and looked up in all of them.
    common = keyed.groupBy("key").agg(F.ceil(F.count("*") / INDEX_WORDS).cast("int").alias("parts")).where("parts > 1")
    indexes = max(1, keyed.count() // INDEX_WORDS)
    dealt = keyed.join(common, "key", "left").na.fill(1, ["parts"]).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).select(
            "word", "reversed", F.pmod(F.xxhash64("key", "part"), F.lit(indexes)).alias("index"),
            (F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part")).alias("held"), (F.col("shared") == half(size)).alias("asks")) \
        .where("held OR asks")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        held = sorted(set(rows["word"][rows["held"]]))
        asking = sorted(set(rows["word"][rows["asks"]]))
        index, found = SuffixRanks(held), []
        for start in range(0, len(asking), QUERIES):
            some = asking[start : start + QUERIES]
            found += [(some[q], held[w]) for q, w in zip(*map(np.ndarray.tolist, index.near(some)), strict=True)]
        back = slice(None, None, -1 if rows["reversed"].iloc[0] else 1)
        return pd.DataFrame([(a[back], b[back]) for a, b in found], columns=["word", "near"], dtype=object)

    return dealt.repartition(2 * indexes, "index", "reversed").groupBy("index", "reversed").applyInPandas(search, "word string, near string").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain from ``word`` to ``form`` and on; chains must end.

    Each round doubles how far every word has followed its chain.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(onward, "root")
        if further.isEmpty():
            return reached
        reached = stored(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def variants(words: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """One row per distinct ``word`` of ``words`` (a row per occurrence) with enough letters and occurrences.

    ``n`` counts the word and ``n_near`` the words one edit from it.  ``form`` is the most
    frequent of these (the smallest, if equally frequent), with its count ``form_n``, if it is at
    least twice as frequent as the word; else both are null.  ``root`` is where following the
    forms ends: the word itself without a form.  Null words don't count.
    """
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counted = stored(counted, "spelling-counts")
    near = near_words(counted.select("word")).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    led = -F.col("best.n") >= 2 * F.col("n")
    known = stored(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, F.col("best.near")).alias("form"), F.when(led, -F.col("best.n")).alias("form_n")), "spelling-forms")
    return known.join(roots(known.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
