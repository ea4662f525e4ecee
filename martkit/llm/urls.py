"""URL filter: host and path rules first, then a character language-model ratio.

URLs that a rule decides train two smoothed variable-order Markov models, one of
accepted and one of rejected URLs.  Other URLs are judged by the difference of the
two log-likelihoods per character, against a threshold calibrated on URLs kept out
of the training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import lower_ascii


@dataclass(frozen=True)
class UrlModel:
    """Settings of the Markov models."""

    #: Longest context in bytes.
    order: int = 5
    #: Buckets of the hashed n-gram counts.
    buckets: int = 1 << 18
    #: Weight of the next shorter context's estimate, in counts.
    backoff: float = 2.0
    #: One labelled URL in this many calibrates the threshold instead of training.
    held_out: int = 5


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as the struct ``verdict``, ``rule``; null without one.

    A rule is (verdict, host and path); it fits its host and all subdomains when the
    path starts with the rule's.
    """
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fitting, F.lit(None))


def _grams(urls: pd.Series, model: UrlModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per byte and order: buckets of the context with the byte and of the context; the bytes' URLs."""
    texts = [u.encode() for u in urls]
    pad = b"\0" * model.order
    data = np.frombuffer(b"".join(pad + t for t in texts), np.uint8).astype(np.uint64) + np.uint64(1)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(sizes.sum()) + (owner + 1) * model.order
    mix = lambda h: (h ^ h >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)
    context, whole, base = np.zeros(len(at), np.uint64), [], []
    for k in range(model.order + 1):
        if k:
            context = context * np.uint64(1_000_003) + data[at - k]
        seed = context * np.uint64(31) + np.uint64(k * 7919)
        whole.append(mix(seed * np.uint64(1_000_003) + data[at]) % np.uint64(model.buckets))
        base.append(mix(seed + np.uint64(0x9E3779B97F4A7C15)) % np.uint64(model.buckets))
    return np.array(whole, np.int64), np.array(base, np.int64), owner


def count_grams(labelled: DataFrame, model: UrlModel) -> DataFrame:
    """Hashed n-gram counts: ``bucket`` (contexts follow the n-grams), ``accepted``, ``rejected``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = []
            for accepted in (True, False):
                whole, base, _ = _grams(batch["text"][batch["accepted"] == accepted], model)
                cells = np.concatenate([whole.ravel(), base.ravel() + model.buckets])
                counts.append(np.bincount(cells, minlength=2 * model.buckets))
            found = np.flatnonzero(counts[0] + counts[1])
            yield pd.DataFrame({"bucket": found, "accepted": counts[0][found], "rejected": counts[1][found]})

    return labelled.select("text", "accepted").mapInPandas(count, "bucket long, accepted long, rejected long") \
        .groupBy("bucket").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))


def with_scores(urls: DataFrame, counts: pd.DataFrame, model: UrlModel) -> DataFrame:
    """``urls`` with ``score``: accepted minus rejected log-likelihood of ``text`` per byte.

    ``counts`` is the table of :func:`count_grams`, whose size the buckets bound.  An
    empty text scores 0.
    """
    tables = np.zeros((2, 2 * model.buckets), np.float32)
    tables[0, counts["bucket"]], tables[1, counts["bucket"]] = counts["accepted"], counts["rejected"]

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        whole, base, owner = _grams(texts, model)
        logs = []
        for table in tables:
            p = np.full(whole.shape[1], 1 / 256)
            for k in range(model.order + 1):
                p = (table[whole[k]] + model.backoff * p) / (table[model.buckets + base[k]] + model.backoff)
            logs.append(np.log(p))
        sums = np.bincount(owner, logs[0] - logs[1], minlength=len(texts))
        return pd.Series(sums / np.maximum(np.bincount(owner, minlength=len(texts)), 1))

    return urls.withColumn("score", score("text"))


def threshold(scored: DataFrame) -> float:
    """The score that parts ``accepted`` from rejected URLs with the best balanced accuracy.

    Works on counts per hundredth of a score; without URLs of both kinds it is 0.
    """
    cells = scored.groupBy(F.round("score", 2).alias("score")).agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")).toArrow().to_pandas().sort_values("score")
    if not cells["yes"].sum() or not cells["no"].sum():
        return 0.0
    right = 1 - (cells["yes"].cumsum() - cells["yes"]) / cells["yes"].sum() \
        + (cells["no"].cumsum() - cells["no"]) / cells["no"].sum()
    best = cells["score"][right >= right.max() - 1e-9]
    return float(min(best, key=abs)) - 0.005


def judge(pages: DataFrame, rules: list[tuple[str, str]], model: UrlModel = UrlModel()) -> DataFrame:
    """Verdict on every row's ``url``, as the struct ``row`` beside the verdict's columns.

    Returns ``host``, ``path``, ``rule`` (null when none fits), ``verdict`` (``allow`` or
    ``block``) and ``score``.  A null url, or one without ``://``, has an empty host and
    path and the score 0.
    """
    parts = pages.select(F.struct("*").alias("row"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = parts.withColumn("ruled", rule_of(F.col("host"), F.col("path"), rules)).withColumn(
        "text", F.concat("host", "path"))
    labelled = parts.where("ruled IS NOT NULL").select("text", (F.col("ruled.verdict") == "allow").alias("accepted"))
    kept_out = F.pmod(F.crc32("text"), F.lit(model.held_out)) == 0
    counts = count_grams(labelled.where(~kept_out), model).toArrow().to_pandas()
    least = threshold(with_scores(labelled.where(kept_out), counts, model))
    return with_scores(parts, counts, model).select("row", "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce(
        "ruled.verdict", F.when(F.col("score") >= least, "allow").otherwise("block")).alias("verdict"), "score")
