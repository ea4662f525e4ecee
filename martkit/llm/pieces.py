"""SentencePiece encoding and decoding over a table of distinct chunks.

No piece of the model reaches across the start of a run of white-space markers, nor across a
line end.  So a text falls into chunks that are segmented on their own: a run of markers
with the characters behind it, or a line end with those behind it.  Most texts repeat the same
chunks.  All chunks are counted, the commonest are segmented once for the whole corpus, and
their ids are put where the chunks stand.  The table has a fixed length, so every task can hold
it; chunks that didn't get in are rare and are segmented where they are found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = re.compile(r" +[^ \n]*|\n[^ \n]*")
MARKER = "▁"
#: Most chunks in the table, and characters in one of them: together they bound its size.
TABLE_CHUNKS, TABLE_CHARS = 200_000, 32
#: Chunks whose ids a task gathers before it hands them on, about.
HELD_CHUNKS = 1_000_000


@lru_cache(maxsize=1)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model, loaded once for each Python worker."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def read_model(path: str) -> bytes:
    """The model file's content, if its chunks can be segmented on their own; else ValueError."""
    with open(path, "rb") as f:
        model = f.read()
    known = processor(model)
    pieces = [known.id_to_piece(i) for i in range(known.vocab_size())]
    if any(MARKER in p.lstrip(MARKER) or ("\n" in p and p != "\n") for p in pieces) \
            or known.normalize("\n  a\t") != f"{MARKER}\n{MARKER * 2}a\t":
        raise ValueError(f"{path}: pieces cross white space, or the model changes it")
    return model


def chunks_of(text: str) -> list[str]:
    """The chunks of a text as the model sees it: with a marker in front, here written as blanks."""
    return CHUNK.findall(" " + text.replace(MARKER, " ")) if text else []


def segment(known: sentencepiece.SentencePieceProcessor, chunk: str) -> bytes:
    """The ids of a chunk as unsigned 32-bit little-endian numbers."""
    # A line end in front keeps the chunk's own start; it and its marker are two ids.
    return np.array(known.encode("\n" + chunk)[2:], "<u4").tobytes()


class ChunkIds(dict):
    """The ids of chunks: those of a table, and of others from their first use on."""

    def __init__(self, model: bytes, table: pa.Table):
        super().__init__(zip(*(table[c].to_pylist() for c in ("chunk", "ids")), strict=True))
        self.known = processor(model)

    def __missing__(self, chunk: str) -> bytes:
        self[chunk] = ids = segment(self.known, chunk)
        return ids


def chunk_table(docs: DataFrame, model: bytes) -> DataFrame:
    """``chunk`` and ``ids`` of the commonest chunks of all texts, each segmented once."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(chunks_of(text or ""))
                if len(counts) > TABLE_CHUNKS:
                    yield listed(counts)
                    counts.clear()
        yield listed(counts)

    def listed(counts: Counter) -> pd.DataFrame:
        short = [(c, n) for c, n in counts.items() if len(c) <= TABLE_CHARS]
        return pd.DataFrame(short, columns=["chunk", "n"]).astype({"n": "int64"})

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = processor(model)
        for batch in batches:
            yield batch.assign(ids=[segment(known, c) for c in batch["chunk"]])

    found = docs.select("text").mapInPandas(count, "chunk string, n long").groupBy("chunk").agg(F.sum("n").alias("n"))
    common = found.where("n > 1").orderBy(F.desc("n"), "chunk").limit(TABLE_CHUNKS)
    return common.select("chunk").mapInPandas(encoded, "chunk string, ids binary")


def encode(docs: DataFrame, model_file: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs``, as the library's ``encode`` gives them.

    With ``decoded`` also ``decoded``, the text that its ``decode`` makes of the ids.  The same Python
    workers do both, so fewer of them hold the model than with :func:`decode` on the result.

    ``docs`` has ``doc_id`` and ``text``.  A null or empty text has no ids.  Ids may be null or
    repeated: rows are never matched by them.
    """
    model = read_model(model_file)
    shared = docs.sparkSession.sparkContext.broadcast(chunk_table(docs, model).toArrow())

    columns = ["doc_id", "ids", "decoded"] if decoded else ["doc_id", "ids"]

    def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = ChunkIds(model, shared.value)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                chunks = chunks_of(text or "")
                ids = np.frombuffer(b"".join(map(known.__getitem__, chunks)), "<i4")
                rows.append((doc_id, ids, text_of(known.known, ids)) if decoded else (doc_id, ids))
                held += len(chunks)
                if held > HELD_CHUNKS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
                if len(known) > 2 * TABLE_CHUNKS:
                    known = ChunkIds(model, shared.value)
            yield pd.DataFrame(rows, columns=columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(put, f"doc_id {kind}, ids array<int>" + ", decoded string" * decoded)


def text_of(known: sentencepiece.SentencePieceProcessor, ids: np.ndarray | None) -> str:
    """The text of ids; empty for none."""
    return known.decode(ids.tolist()) if ids is not None and len(ids) else ""


def decode(ids: Column, model_file: str) -> Column:
    """The text of an array of ids, as the library's ``decode`` gives it; empty for no ids."""
    model = read_model(model_file)

    @F.pandas_udf("string")
    def texts(lists: pd.Series) -> pd.Series:
        known = processor(model)
        return pd.Series([text_of(known, found) for found in lists], dtype=object)

    return texts(ids)
