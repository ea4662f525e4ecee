"""Exact top-k search by inner product over a bit-sliced index.

Vectors of whole numbers lie in blocks.  A block keeps, for each dimension, one
bitmap per binary digit of its values.  A query's scores are built digit by digit
with bitmap additions, and the best rows are then picked from the highest digit
down; ties at the boundary go to the smaller ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block and queries compared with it at once, about.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 256


def quantised(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null when a component is null or not finite."""
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), values)


class BitSlices:
    """The bit-sliced index of one block: a matrix of whole numbers, one row per vector."""

    def __init__(self, values: np.ndarray):
        self.rows = len(values)
        self.low, self.high = values.min(axis=0), values.max(axis=0)
        width = max(1, int((self.high - self.low).max()).bit_length())
        digits = np.arange(width)
        # The second half counts down from the highest value, for negative query components.
        self.slices = np.stack([self._bitmaps((part.T[:, None, :] >> digits[:, None]) & 1)
                                for part in (values - self.low, self.high - values)])

    @staticmethod
    def _bitmaps(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits.astype(np.uint8), axis=-1, bitorder="little")
        missing = -packed.shape[-1] % 8
        return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, missing)]).view(np.uint64)

    def score_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the digits of ``query @ row`` less its least possible value, lowest first."""
        sizes, levels = np.abs(query), {}
        chosen = self.slices[(query < 0).astype(int), np.arange(len(query))]  # dimension, digit, words
        for j in range(int(sizes.max(initial=0)).bit_length()):
            used = chosen[(sizes >> j & 1).astype(bool)]
            for digit in range(used.shape[1]):
                levels.setdefault(j + digit, []).append(used[:, digit])
        found, level = [], 0
        while levels:
            stack = np.concatenate(levels.pop(level)) if level in levels else np.zeros((1, chosen.shape[-1]), np.uint64)
            while len(stack) > 1:  # full adders: three bitmaps to a sum here and a carry one level up
                n = len(stack) // 3 or 1
                a, b = stack[:n], stack[n : 2 * n]
                c = stack[2 * n : 3 * n] if len(stack) > 2 else np.zeros_like(a)
                half = a ^ b
                levels.setdefault(level + 1, []).append(a & b | half & c)
                stack = np.concatenate([half ^ c, stack[3 * n :]])
            found.append(stack[0] if len(stack) else np.zeros(chosen.shape[-1], np.uint64))
            level += 1
        return found

    def best(self, query: np.ndarray, k: int, left_out: np.ndarray) -> np.ndarray:
        """Numbers of the ``k`` rows of highest score, without ``left_out``; ties go to the first rows."""
        open_rows = np.zeros(self.slices.shape[-1] * 64, np.uint8)
        open_rows[: self.rows] = 1
        open_rows[left_out] = 0
        tied, sure = self._bitmaps(open_rows), np.zeros(self.slices.shape[-1], np.uint64)
        for digit in reversed(self.score_slices(query)):
            more = sure | tied & digit
            count = int(np.bitwise_count(more).sum())
            if count > k:
                tied = tied & digit
            else:
                sure, tied = more, tied & ~digit
                if count == k:
                    break
        rows = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        certain = rows(sure)
        return np.concatenate([certain, rows(tied)[: k - len(certain)]])


def _blocks(vectors: DataFrame, count: int, names: str) -> DataFrame:
    """Vectors of equal length as ``count`` blocks at most: ``dims``, ``{names}_block`` (from 0), ids and values."""
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", kind="stable")
        values = np.array(group["vector"].tolist(), np.int64)
        return pd.DataFrame({"dims": [values.shape[1]], "block": [group["block"].iloc[0]], "ids": [
            group["vec_id"].to_numpy(np.int64).tobytes()], "packed": [values.tobytes()]})

    return vectors.withColumn("dims", F.size("vector")).withColumn(
        "block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)).cast("int")).groupBy("dims", "block").applyInPandas(
            pack, "dims int, block int, ids binary, packed binary").toDF("dims", f"{names}_block", f"{names}_ids", f"{names}_values")


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors of other ids.

    Both tables have ``vec_id`` (whole number) and ``vector`` (array of whole numbers);
    rows with a null in either, and empty vectors, take no part.  Vectors are compared
    with queries of their own length.  Of queries with equal ids one counts, the least
    vector.  Scores must fit 63 bits.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.
    """
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0"
    asked = queries.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = vectors.where(usable).select("vec_id", "vector")
    row_blocks, query_blocks = (max(1, -(-table.count() // size)) for table, size in ((rows, BLOCK_ROWS), (asked, BLOCK_QUERIES)))
    # The queries, far fewer than the rows, go to every block of rows.
    sent = _blocks(asked, query_blocks, "query").withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, index = None, None
        for batch in batches:
            for dims, block, ids, values, query_ids, asked in zip(*(batch[c] for c in names), strict=True):
                if (dims, block) != last:
                    ids, values = np.frombuffer(ids, np.int64), np.frombuffer(values, np.int64).reshape(-1, dims)
                    last, index, kept = (dims, block), BitSlices(values), (ids, values)
                ids, values = kept
                found = []
                for query_id, query in zip(np.frombuffer(query_ids, np.int64),
                                           np.frombuffer(asked, np.int64).reshape(-1, dims), strict=True):
                    own = np.arange(np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, "right"))
                    best = index.best(query, k, own)
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": values[best] @ query}))
                yield pd.concat(found)

    names = ["dims", "row_block", "row_ids", "row_values", "query_ids", "query_values"]
    # A merge join keeps the queries of a row block together, so each task builds a block's index once.
    pairs = _blocks(rows, row_blocks, "row").join(sent.hint("merge"), ["dims", "row_block"]).select(*names)
    found = pairs.mapInPandas(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
