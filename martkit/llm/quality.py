"""Quality rules: plain text statistics, then a hashed n-gram likelihood ratio.

A document's words and word pairs fall into a fixed number of hash buckets.  Two
multinomials over the buckets, one counted on trusted documents and one on the
whole corpus, give each bucket a log ratio; a document's score is the mean log
ratio of its n-grams.  A document is kept when it passes the plain rules and its
score reaches a fixed threshold, so equal texts always get equal verdicts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import WORD_CHAR, let, total, words_of

#: Words in a window; words in windows that occur twice count as repeated.
WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Settings of the plain rules and of the likelihood ratio."""

    min_words: int = 20
    max_repeated_percent: int = 30
    buckets: int = 65_536
    #: Trusted documents used at most, those with the smallest id hashes.
    trusted_sample: int = 20_000
    #: Counts added to each bucket, spread as the corpus is, against unseen n-grams.
    smoothing: float = 4.0
    #: Least mean log ratio (nats per n-gram) of a kept document.
    min_score: float = -0.12


def _paired(hashes: Column, step: int) -> Column:
    """Hash of each element with the one ``step`` places on (alone at the end)."""
    return F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + F.lit(step))))


def _covered(windows: Column) -> Column:
    """Number of words in windows that occur at least twice."""
    def spans(starts: Column) -> Column:
        lengths = F.transform(starts, lambda x, j: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, j + F.lit(1)) - x, F.lit(WINDOW))).cast("long"))
        return total(lengths, F.lit(0).cast("long"))

    def repeated(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda e, j: (e["h"] == F.get(ordered, j - F.lit(1))["h"])
                         | (e["h"] == F.get(ordered, j + F.lit(1))["h"]))
        return let(F.sort_array(F.transform(twice, lambda e: e["i"])), spans)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")) \
        .otherwise(let(ordered, repeated))


def _ngrams(words: Column) -> Column:
    """Hashes of the words (``one``) and of neighbouring words (``two``)."""
    return let(F.transform(words, lambda w: F.xxhash64(w)),
               lambda one: F.struct(one.alias("one"), _paired(one, 1).alias("two")))


def _repeated_words(two: Column) -> Column:
    last = F.size(two) - F.lit(WINDOW - 1)
    eight = let(_paired(two, 2), lambda four: _paired(four, 4))
    return F.when(last < 2, F.lit(0).cast("long")).otherwise(
        let(F.slice(eight, F.lit(1), F.greatest(last, F.lit(1))), _covered))


def _statistics(text: Column, log_ratios: Column, rules: QualityRules) -> Column:
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_CHAR))

    def measured(words: Column, grams: Column) -> Column:
        sums = total(F.transform(_buckets(grams, rules), lambda b: F.get(log_ratios, b)), F.lit(0.0))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(grams["two"]).alias("n_repeat_words"),
            (sums / F.greatest(2 * F.size(words) - 1, F.lit(1))).alias("score"))

    return let(words_of(text), lambda words: let(_ngrams(words), lambda grams: measured(words, grams)))


def _buckets(grams: Column, rules: QualityRules) -> Column:
    """Bucket numbers of a document's words and word pairs."""
    pairs = F.slice(grams["two"], F.lit(1), F.greatest(F.size(grams["two"]) - 1, F.lit(0)))
    return F.transform(F.concat(grams["one"], pairs), lambda h: F.pmod(h, F.lit(rules.buckets)).cast("int"))


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row with the array ``log_ratios``: log of trusted over raw probability per bucket.

    ``docs`` has ``doc_id`` and ``text``; ``trusted`` has the ``doc_id`` of trusted
    documents.  The raw multinomial counts every document, the trusted one at most
    ``rules.trusted_sample`` documents, whose ids are small enough to broadcast.
    Without trusted documents every ratio is 0.
    """
    sample = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rules.trusted_sample).withColumn("trusted", F.lit(1))
    grams = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").select(
        "trusted", F.explode(let(_ngrams(words_of(F.col("text"))), lambda g: _buckets(g, rules))).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("good"))
    every = docs.sparkSession.range(rules.buckets).select(F.col("id").cast("int").alias("bucket")) \
        .join(counts, "bucket", "left").na.fill(0, ["raw", "good"])
    one = every.agg(F.sort_array(F.collect_list(F.struct("bucket", "raw", "good"))).alias("cells"),
                    F.sum("raw").alias("n_raw"), F.sum("good").alias("n_good"))
    prior = rules.smoothing * rules.buckets

    def log_ratio(cell: Column) -> Column:
        raw = (cell["raw"] + 1) / (F.col("n_raw") + rules.buckets)
        return F.log((cell["good"] + prior * raw) / (F.col("n_good") + prior) / raw)

    return one.select(F.transform("cells", log_ratio).alias("log_ratios"))


def judge(docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, beside the struct ``judged`` about its ``text``.

    Fields of ``judged``: ``counts`` (``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` for lines with a word that equal an earlier line,
    ``n_repeat_words`` and the ``score``), ``base_failed`` (too few words or too many
    repeated ones) and ``kept``.  A null or empty text has zero counts and fails.  The fitted ratios arrive as a scalar
    subquery of fixed size, so no text is shuffled.
    """
    def verdict(s: Column) -> Column:
        failed = (s["n_words"] < rules.min_words) \
            | (100 * s["n_repeat_words"] > rules.max_repeated_percent * s["n_words"])
        return F.struct(s.alias("counts"), failed.alias("base_failed"),
                        (~failed & (s["score"] >= rules.min_score)).alias("kept"))

    rows = docs.select(F.struct("*").alias("row"), fit_log_ratios(docs, trusted, rules).scalar().alias("log_ratios"))
    return rows.select("row", let(_statistics(F.col("row.text"), F.col("log_ratios"), rules), verdict).alias("judged"))


def keep_good(docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    return judge(docs, trusted, rules).where("judged.kept").select("row.*")
