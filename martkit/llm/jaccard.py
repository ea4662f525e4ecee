"""Near-duplicate documents: an exact Jaccard join over word shingles.

Each document is a set of hashed shingles in one order for the whole corpus, frequent
ones last.  Two sets that are similar enough share a shingle among their first ones,
the prefix.  Documents with the same prefix and size form a group; groups are joined on
prefix shingles, filtered by size, expanded to their members and verified on the whole
sets.  Equal sets count once throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import id_filter, id_order, keyed_rows, may_be_in, settled, stored
from martkit.llm.linking import linked_components, shared_keys


@dataclass(frozen=True)
class Similarity:
    """When two documents are near duplicates."""

    words: int = 5
    percent: int = 80
    #: Buckets of the table that counts shingles.
    buckets: int = 1 << 20


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z lower-cased.

    A shorter text is one shingle; one without words has none.
    """
    found = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    runs = max(len(found) - words + 1, min(len(found), 1))
    mixed = np.full(runs, len(found) if len(found) < words else words, np.uint64)
    for i in range(min(words, len(found))):
        mixed = (mixed ^ hashes[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def shingle_counts(docs: DataFrame, like: Similarity) -> np.ndarray:
    """How many shingles fall into each bucket, over all documents.

    The counts only set the order of shingles: those of common passages come last.
    Collisions cost time, never a link.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(like.buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, shingles(text, like.words) % np.uint64(like.buckets), 1)
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": found, "n": counts[found]})

    found = docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    table = np.zeros(like.buckets, np.int64)
    table[found["bucket"]] = found["n"]
    return table


def prefixes(docs: DataFrame, like: Similarity) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (hash of the set), ``group_id`` (of prefix and size),
    ``prefix`` and ``bits`` (512 bits, set where prefix shingles hash to)."""
    frequent = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, like))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = frequent.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingles(text, like.words)
                size = len(found)
                order = np.argsort(counts[found % np.uint64(like.buckets)], kind="stable")
                first = found[order[: size + (-like.percent * size // 100) + 1 if size else 0]]
                bits = np.zeros(512, np.uint8)
                bits[first % np.uint64(512)] = 1
                rows.append((doc_id, size, _digest(found, 0), _digest(first, size), first.view(np.int64),
                             np.packbits(bits).view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "group_id", "prefix", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        describe, f"doc_id {kind}, n_shingles long, set_id long, group_id long, prefix array<long>, bits array<long>")


def _digest(values: np.ndarray, seed: int) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(values.tobytes(), seed)).astype(np.int64))


def near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when their shingle sets share at least ``percent`` of their union;
    ``component_id`` is the smallest ``doc_id`` that links reach, its own included.  A
    document without words links with nothing.  Rows with equal ids are told apart by
    their text.  Ids must not be null: a text that only a null id has is not compared.
    """
    return settled(lambda: _near_duplicates(docs, like), "near-duplicates")


def _near_duplicates(docs: DataFrame, like: Similarity) -> DataFrame:
    described = stored(prefixes(docs, like), "shingle-prefixes")
    sets = described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("group_id").alias("group_id"),
        F.first("bits").alias("bits"))
    sets = stored(sets, "shingle-sets")
    groups = described.where("n_shingles > 0").groupBy("group_id").agg(F.first("prefix").alias("prefix"))
    joined = shared_keys(groups.select(F.col("group_id").alias("id"), F.explode("prefix").alias("key")))
    members = joined.select(F.col("id").alias("group_id"), "key").join(sets.select("group_id", "set_id"), "group_id") \
        .select(F.col("set_id").alias("id"), "key").unionAll(
            sets.select(F.col("set_id").alias("id"), F.col("group_id").alias("key")))
    signs = sets.select(F.col("set_id").alias("id"), F.struct("n", "bits").alias("sign"))

    def may_link(x: Column, y: Column) -> Column:
        """Whether size and prefix bits leave room for similarity; a bit that one set alone has is a shingle it alone has."""
        only = lambda one, other: sum(F.bit_count(F.get(one["bits"], F.lit(i)).bitwiseAND(
            F.bitwise_not(F.get(other["bits"], F.lit(i))))) for i in range(8))
        common = F.least(prefix_size(x["n"], like) - only(x, y), prefix_size(y["n"], like) - only(y, x))
        sizes = 100 * F.least(x["n"], y["n"]) >= like.percent * F.greatest(x["n"], y["n"])
        return sizes & enough_in_common(x["n"], y["n"], common, like)

    def similar(pairs: DataFrame) -> DataFrame:
        fitting = stored(near_prefixes(pairs, described, like), "set-pairs")
        wanted = ids_of(fitting)
        found = stored(shingle_sets(docs, sets.join(wanted, "set_id").select("doc_id", "set_id"), like), "compared-sets")
        common = F.size(F.array_intersect("set_a", "set_b"))
        return fitting.join(found.toDF("a", "set_a"), "a").join(found.toDF("b", "set_b"), "b").where(
            100 * common >= like.percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")

    labels = linked_components(shared_keys(members), signs, may_link, similar)
    labelled = described.select("doc_id", "n_shingles", F.col("set_id").alias("id")).join(labels, "id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "id").alias("component"))
    firsts = labelled.groupBy("component").agg(F.min("doc_id").alias("first"))
    return labelled.join(firsts, "component").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("first")).alias("component_id"))


def ids_of(pairs: DataFrame) -> DataFrame:
    """The distinct sets in ``pairs``, as ``set_id``."""
    return pairs.select(F.col("a").alias("set_id")).distinct().union(pairs.select("b").distinct()).distinct()


def prefix_size(n: Column, like: Similarity) -> Column:
    """Shingles in the prefix of a set of ``n``."""
    return n - F.ceil(n * like.percent / 100) + 1


def enough_in_common(n_x: Column, n_y: Column, common: Column, like: Similarity) -> Column:
    """Whether two sets with ``common`` prefix shingles can be similar.

    Other shared shingles lie behind the end of one of the prefixes, so they are at most
    as many as the longer rest of the two sets.
    """
    rest = F.greatest(n_x - prefix_size(n_x, like), n_y - prefix_size(n_y, like))
    return (100 + like.percent) * (common + rest) >= like.percent * (n_x + n_y)


def near_prefixes(pairs: DataFrame, described: DataFrame, like: Similarity) -> DataFrame:
    """The ``pairs`` whose prefixes have enough in common for their sets to be similar."""
    pairs = stored(pairs, "sized-pairs")
    ids = ids_of(pairs)
    found = described.select("set_id", "n_shingles", "prefix", id_filter(ids).alias("listed")) \
        .where(may_be_in(F.col("listed"), F.col("set_id"))).join(ids, "set_id", "left_semi") \
        .groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix"))
    found = stored(found, "compared-prefixes")
    common = F.size(F.array_intersect("prefix_a", "prefix_b"))
    return pairs.join(found.toDF("a", "n_a", "prefix_a"), "a").join(found.toDF("b", "n_b", "prefix_b"), "b").where(
        enough_in_common(F.col("n_a"), F.col("n_b"), common, like)).select("a", "b", "n_a", "n_b")


def shingle_sets(docs: DataFrame, wanted: DataFrame, like: Similarity) -> DataFrame:
    """``set_id`` and ``shingles`` of the documents that ``wanted`` (``doc_id``, ``set_id``) lists."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(text, like.words) for text in batch["text"]]
            yield pd.DataFrame({"set_id": [_digest(x, 0) for x in found], "shingles": [x.view(np.int64) for x in found]})

    texts = docs.select("doc_id", "text", id_filter(wanted.select("doc_id")).alias("listed")) \
        .where(may_be_in(F.col("listed"), F.col("doc_id"))).join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = texts.select("text").mapInPandas(describe, "set_id long, shingles array<long>")
    return sets.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])


def keep_firsts(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, unchanged: that of the smallest id.

    Null ids come last, and of rows with equal ids one stays.
    """
    rows = keyed_rows(docs)
    groups = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "row.text"), like) \
        .select(F.col("doc_id").alias("row_key"), "component_id")
    firsts = rows.select("row_key", id_order("row.doc_id", "row_key").alias("place")).join(groups, "row_key") \
        .groupBy("component_id").agg(F.min("place").alias("first"))
    return rows.join(firsts.select("first.row_key"), "row_key", "left_semi").select("row.*")
