"""Language identification by known words, with character n-grams for the rest.

A word of the trained vocabulary scores its log frequency in each language.  Any
other word falls back to its longest character n-grams that the model knows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.common import stored

#: A word: letters with their marks.
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


@dataclass(frozen=True)
class LanguageModel:
    """Settings of the training."""

    #: Documents per language that train the model, about: a share drawn by id hash.
    sample: int = 5_000
    #: Words, and n-grams of each length, that the model keeps for each language: the most frequent.
    entries: int = 25_000
    #: Longest character n-gram.
    longest: int = 4
    smoothing: float = 0.5
    #: Words whose scores a worker remembers.
    remembered: int = 300_000


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with a blank at either end."""
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def train(docs: DataFrame, model: LanguageModel = LanguageModel()) -> pd.DataFrame:
    """Counts per ``size`` (0: words, n: n-grams), ``gram`` and ``lang``, of bounded size.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows with a null in ``text`` or
    ``lang`` teach nothing.
    """
    known = docs.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    rates = known.groupBy("lang").count().select("lang", (F.lit(float(model.sample)) / F.col("count")).alias("rate"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for t in texts for w in LETTERS.findall(t.lower()))
                found = Counter({(0, w): c for w, c in words.items()})
                for w, c in words.items():
                    for n in range(1, model.longest + 1):
                        for g in grams(w, n):
                            found[n, g] += c
                yield pd.DataFrame([(n, g, lang, c) for (n, g), c in found.items()], columns=["size", "gram", "lang", "n"])

    counts = known.join(F.broadcast(rates), "lang").where(share < F.col("rate")).mapInPandas(
        count, "size int, gram string, lang string, n long").groupBy("size", "gram", "lang").agg(F.sum("n").alias("n"))
    counts = stored(counts, "gram-counts")
    place = F.row_number().over(Window.partitionBy("size", "lang").orderBy(F.desc("n"), "gram"))
    common = counts.withColumn("place", place).where(F.col("place") <= model.entries).select("size", "gram").distinct()
    return counts.join(common, ["size", "gram"]).toArrow().to_pandas()


class Scorer:
    """Log frequencies per language of words, remembered as they are met."""

    def __init__(self, counts: pd.DataFrame, model: LanguageModel):
        self.model, self.langs = model, sorted(counts["lang"].unique())
        place = {lang: i for i, lang in enumerate(self.langs)}
        self.tables: list[dict[str, np.ndarray]] = [{} for _ in range(model.longest + 1)]
        totals = np.zeros((model.longest + 1, len(self.langs)))
        for size, gram, lang, n in zip(counts["size"], counts["gram"], counts["lang"], counts["n"], strict=True):
            self.tables[size].setdefault(gram, np.full(len(self.langs), model.smoothing))[place[lang]] += n
            totals[size, place[lang]] += n
        for size, table in enumerate(self.tables):
            norm = np.log(totals[size] + model.smoothing * max(len(table), 1))
            for gram, n in table.items():
                table[gram] = np.log(n) - norm
        self.known: dict[str, np.ndarray] = {}

    def word(self, word: str) -> np.ndarray:
        """Scores of a word: its own, or the mean of its longest known n-grams."""
        if (found := self.tables[0].get(word)) is not None:
            return found
        for n in range(self.model.longest, 0, -1):
            if hits := [self.tables[n][g] for g in grams(word, n) if g in self.tables[n]]:
                return np.mean(hits, axis=0)
        return np.zeros(len(self.langs))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        words = LETTERS.findall((text or "").lower())
        if not words or not self.langs:
            return "und", 0.0
        if len(self.known) > self.model.remembered:
            self.known.clear()
        known, counted = self.known, Counter(words)
        for w in counted:
            if w not in known:
                known[w] = self.word(w)
        sums = np.fromiter(counted.values(), float) @ np.array([known[w] for w in counted])
        odds = np.exp(sums - sums.max())
        return self.langs[int(odds.argmax())], float(1 / odds.sum())


def identify(docs: DataFrame, counts: pd.DataFrame, model: LanguageModel = LanguageModel()) -> DataFrame:
    """``docs`` with the struct ``predicted`` (``lang_pred``, ``score`` from 0 to 1), judged by the whole ``text`` alone.

    A text that is null or has no letter gives ``und`` and 0, as every text does when
    ``counts`` is empty.  Ties go to the first language by name.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(counts, model)
        for texts in batches:
            yield pd.DataFrame([scorer.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("predicted", predict("text"))
