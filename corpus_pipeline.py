"""Preparing a training corpus: documents in, packed sequences out.

Each stage takes (spark, docs, sf_dir) and returns the rows for the next one; all but
the last keep the columns of ``documents``.  Stages that shuffle much store their result
themselves, so that their work tables can go before the next one begins.  Give a stage a stored
copy of the last one's rows: results and work tables of earlier stages are deleted when a stage
begins that doesn't read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import jaccard, line_dedup, mixing, packing, quality
from martkit.llm.common import settled, step, stored, words_of
from martkit.llm.queries import RAMPS, tokenizer_file
from martkit.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels").where("quality = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line within two edits."""
    return step(docs, lambda: settled(lambda: line_dedup.drop_repeated_lines(docs), "deduplicated-lines"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return step(docs, lambda: settled(lambda: jaccard.keep_firsts(docs), "distinct-documents"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their weights, in training order."""
    return step(docs, lambda: mixing.mix(docs, F.size(words_of(F.col("text"))), mixing.cycled_schedule(docs, RAMPS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' token pieces, ids included, in sequences of 4096 tokens, early documents in early ones."""
    return step(docs, lambda: packing.pack(packing.token_pieces(docs, tokenizer_file(), position=packing.row_position(docs))))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
