"""Queries that apply each corpus operator to the whole tables of a zone folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import jaccard, language, licenses, line_dedup, mixing, packing, pieces, quality, secret_scan, topk, urls
from martkit.llm.common import words_of
from martkit.sources.tables import read_table


def quality_rules(spark: SparkSession, zone: str) -> DataFrame:
    """Text statistics and quality verdict of every document, trusting documents labelled good."""
    docs = read_table(spark, zone, "documents")
    good = read_table(spark, zone, "labels").where("quality = 1")
    return quality.judge(docs, good).select("row.doc_id", "judged.counts.*", "judged.base_failed", "judged.kept")


#: First and last weight of the sources in turn; they average 3, 1 and 2.
RAMPS = ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0))


def source_mix(spark: SparkSession, zone: str) -> DataFrame:
    """How many words of every document a mix takes, by source weights and a limit of two passes.

    Documents are sorted by their first position in training, those left out last.
    """
    docs = read_table(spark, zone, "documents").select("doc_id", "source", F.size(words_of(F.col("text"))).alias("words"))
    plan = mixing.plan_mix(docs, F.col("words"), mixing.cycled_schedule(docs, RAMPS))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "positions").orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def tokenizer_file() -> str:
    """The lower-case BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, zone: str) -> DataFrame:
    """Place of every piece of every tokenised document in sequences of 4096 tokens."""
    pieces = packing.token_pieces(read_table(spark, zone, "documents"), tokenizer_file())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)


#: Verdicts on hosts (with their subdomains) and path prefixes.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def url_verdicts(spark: SparkSession, zone: str) -> DataFrame:
    """Whether to crawl every page's URL: by rule where one fits, else by the language models."""
    found = urls.judge(read_table(spark, zone, "pages"), URL_RULES)
    return found.select("row.page_id", "host", "path", "rule", "verdict", "score")


def languages(spark: SparkSession, zone: str) -> DataFrame:
    """Language of every document, by a model that a quarter of the documents never trains."""
    docs = read_table(spark, zone, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    counts = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), counts).select(
        "doc_id", held_out.alias("held_out"), "predicted.*")


def nearest_vectors(spark: SparkSession, zone: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = read_table(spark, zone, "embeddings").select("vec_id", topk.quantised(F.col("embedding"), 256).alias("vector"))
    return topk.search(vectors, vectors.where("vec_id % 50 = 0"), 5)


def secrets(spark: SparkSession, zone: str) -> DataFrame:
    """Counts and places of the secrets in every document.

    ``spans`` lists kind:start:end; ``base_sha256`` digests those of the first three kinds.
    """
    found = secret_scan.find_secrets(read_table(spark, zone, "documents").select("doc_id", "text"))
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("row.doc_id", *map(count, base), F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256)
                        .alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_lines(spark: SparkSession, zone: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one within two edits."""
    return line_dedup.repeated_lines(read_table(spark, zone, "documents"))


def near_duplicates(spark: SparkSession, zone: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return jaccard.near_duplicates(read_table(spark, zone, "documents"))


def license_notices(spark: SparkSession, zone: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licenses.find_licenses(read_table(spark, zone, "documents"))


def piece_ids(spark: SparkSession, zone: str) -> DataFrame:
    """Number and digest of the SentencePiece ids of every document, and the digest of their decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = pieces.encode(read_table(spark, zone, "documents"), model, decoded=True)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
