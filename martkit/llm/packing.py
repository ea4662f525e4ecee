"""Tokenising documents and packing them into sequences of a fixed length.

Only the number of pieces of each length matters for packing.  The plan is made
from that table, which the sequence length bounds: each bin gets the fullest
combination of lengths still available, and the combination serves as many bins as
the supply allows.  Spark then ranks the pieces of each length and looks their
places up in the plan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.common import stored

#: Hash ranges per length, so that no task ranks a common length alone.
SLICES = 256
#: Chunks of text whose ids a worker remembers, twice: those met of late and those before them.
REMEMBERED = 400_000

_encoders: dict[str, "ChunkEncoder"] = {}


class KnownChunks(dict):
    """Token ids by chunk; looking up a new chunk gives an empty array, which is filled once it is tokenised.

    So each chunk of a text is looked up once, and its new ones are tokenised together.
    """

    def __init__(self):
        self.earlier: dict[str, bytes] = {}
        self.new: dict[str, bytearray] = {}

    def __missing__(self, chunk: str) -> bytes | bytearray:
        if chunk in self.earlier:
            return self.setdefault(chunk, self.earlier[chunk])
        return self.new.setdefault(chunk, bytearray())


class ChunkEncoder:
    """Token ids of a text, remembered for each chunk between blanks and line ends.

    Right for tokenizers that drop white space, never join what it separates and don't tell
    upper from lower case.
    """

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.known = KnownChunks()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        chunks = text.encode().lower().replace(b"\n", b" ").decode().split(" ")  # bytes: A-Z alone become lower case
        known = self.known
        parts = list(map(known.__getitem__, chunks))
        if known.new:
            if len(known) > REMEMBERED:  # what isn't met again before the next time is forgotten then
                known.earlier = dict(known)
                known.clear()
            found = self.tokenizer.encode_batch_fast(list(known.new), add_special_tokens=False)
            for (chunk, part), tokens in zip(known.new.items(), found, strict=True):
                part[:] = known[chunk] = np.array(tokens.ids, "<u4").tobytes()
            known.new = {}
        return b"".join(parts)


def _encoder(model: str) -> ChunkEncoder:
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = ChunkEncoder(model)
    return _encoders[model]


def row_position(docs: DataFrame) -> Column:
    """A number that grows from row to row in the order in which ``docs`` was written or is computed.

    Whole numbers stand for files or partitions, fractions for the rows in them.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:  # not read from files
        return F.monotonically_increasing_id() / float(1 << 33)
    part = F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1)
    return F.coalesce(part.try_cast("double"), F.lit(0.0)) + F.col("_metadata.row_index") / 1e9


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 1, max_tokens: int = 4096,
                 position: Column | None = None) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``max_tokens``.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty, and an empty one gives a
    piece that holds ``end_id`` alone.  Returns ``doc_id``, ``piece`` (from 0), ``start``
    (ids of the document before the piece), ``length`` and ``ids`` (binary, unsigned
    32-bit little-endian numbers), and the document's ``position`` if one is given.  Only
    documents above ``max_tokens`` are cut.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    end, step = np.array([end_id], "<u4").tobytes(), 4 * max_tokens

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text, *place in batch.itertuples(index=False):
                ids = encoder.encode(text or "") + end
                rows += [(doc_id, *place, i // step, i // 4, min(step, len(ids) - i) // 4, ids[i : i + step])
                         for i in range(0, len(ids), step)]
                held += len(ids)
                if held > 16_000_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    place = [] if position is None else [position.alias("position")]
    names = ["doc_id", *["position"] * len(place), "piece", "start", "length", "ids"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *place).mapInPandas(
        cut, f"doc_id {kind}, {'position double, ' * len(place)}piece int, start long, length long, ids binary")


def fullest_bins(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Bins as (pieces taken of each length, number of such bins), using up ``counts``.

    Each bin starts with the longest piece left.  A bitset of reachable sums, grown one
    length at a time, finds the fullest way to complete it.
    """
    left = {n: c for n, c in sorted(counts.items(), reverse=True) if c}
    bins = []
    while left:
        longest = next(iter(left))
        room = capacity - longest
        mask, sums, steps = (1 << room + 1) - 1, 1, []
        for n, c in left.items():
            if n > room:
                continue
            c = min(c - (n == longest), room // n)
            steps.append((n, c, sums))
            size = 1
            while c > 0:  # multiples of 1, 2, 4 ... and the rest reach every number of pieces
                size = min(size, c)
                sums |= sums << n * size & mask
                c -= size
                size *= 2
            if sums >> room & 1:
                break
        best, taken = sums.bit_length() - 1, {longest: 1}
        for n, c, before in reversed(steps):
            used = next(k for k in range(c + 1) if k * n <= best and before >> best - k * n & 1)
            if used:
                taken[n] = taken.get(n, 0) + used
                best -= used * n
        times = min(left[n] // k for n, k in taken.items())
        bins.append((taken, times))
        for n, k in taken.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
    return bins


def _places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, pieces a bin, first bin, offset in the bin), by length and rank."""
    used: dict[int, int] = {}
    rows, first_bin = [], 0
    for taken, times in fullest_bins(counts, capacity):
        offset = 0
        for n, k in taken.items():
            rows.append((n, used.get(n, 0), k, first_bin, offset))
            used[n] = used.get(n, 0) + k * times
            offset += n * k
        first_bin += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, max_tokens: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: few sequences, filled gapless from 0.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` of 1 to ``max_tokens``; it is stored
    first.  With a column ``position``, pieces of one length fill sequences in its order, and
    sequences are numbered by the mean position of their pieces, so training order is kept as far
    as packing allows.  Places are then worked out from lengths and positions alone, and token
    ids are shuffled only once, to meet their places.
    """
    if "position" not in pieces.columns:
        return _placed(stored(pieces, "token-pieces"), max_tokens)
    rows = stored(pieces.withColumn("row_key", F.monotonically_increasing_id()), "token-pieces")
    placed = stored(_placed(rows.select("row_key", "length", "position"), max_tokens), "places")
    numbers = stored(placed.groupBy("sequence_id").agg(F.avg("position").alias("mean")).orderBy("mean", "sequence_id")
                     .select("sequence_id", F.monotonically_increasing_id().alias("number")), "sequence-order")
    places = placed.join(numbers, "sequence_id").select("row_key", F.col("number").alias("sequence_id"), "offset")
    return rows.join(places, "row_key").drop("row_key")


def _placed(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """The stored ``pieces`` with a sequence and an offset in it, ranked by ``position`` if they have one."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(counts, max_tokens)
    starts = places[:, 0] * (1 << 48) + places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, r = length.to_numpy(), rank.to_numpy()
        _, first, each, first_bin, offset = places[np.searchsorted(starts, n * (1 << 48) + r, "right") - 1].T
        return pd.DataFrame({"sequence_id": first_bin + (r - first) // each, "offset": offset + (r - first) % each * n})

    ordered = "position" in pieces.columns
    order = ["position"] * ordered + [c for c in pieces.columns if c not in ("length", "position")]
    part = F.floor(F.col("position") * 20_000) if ordered else F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES))
    sliced = pieces.withColumn("slice", part)
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    first = sliced.groupBy("length", "slice").count().select(
        "length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    rank = F.row_number().over(Window.partitionBy("length", "slice").orderBy(*order)) - 1 + F.col("first")
    return sliced.join(first, ["length", "slice"]).withColumn("rank", rank) \
        .select(*pieces.columns, place("length", "rank").alias("placed")).select(*pieces.columns, "placed.*")
