"""Finding stretches of text that repeat with a period, such as looping boilerplate.

At each scale, windows of word runs keep their smallest run: a minimizer.  Inside a periodic
stretch the windows repeat after one period, so equal minimizers stand one period apart.  Each
such pair is a seed that is extended as far as words keep repeating.  The scales double, and one
of them fits any period; periods too short for them are found by comparing the text with itself
at every such lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from martkit.llm.common import words_of

#: Periods up to this are found by direct comparison.
SHORT = 8
#: Periods and words that a stretch needs at least.
MIN_REPEATS, MIN_WORDS = 4, 6


def minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash (the first, if equal) of every ``window`` neighbours; ``window`` is a power of two."""
    least = np.arange(len(hashes))
    width = 1
    while width < window:
        one, other = least[:-width], least[width:]
        least = np.where(hashes[one] <= hashes[other], one, other)
        width *= 2
    return np.unique(least)


def seeds(words: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
    """(place, period) pairs, at least one in every stretch with a period above ``SHORT``, by place within a period.

    At the scale of a period p, runs are 1 to 2 times as long as p, and equal runs in a
    stretch are then whole periods apart; windows are half a run.  So two windows one period
    apart fit into four periods.
    """
    span = 1
    while span // 2 * MIN_REPEATS < len(words):
        if span > SHORT:
            chosen = minimizers(hashes, span // 2)
            order = chosen[np.argsort(hashes[chosen], kind="stable")]
            apart = np.diff(order)
            fits = (hashes[order[1:]] == hashes[order[:-1]]) & (apart > span // 2) & (apart <= span)
            yield from sorted(zip(order[:-1][fits].tolist(), apart[fits].tolist(), strict=True))
        if len(hashes) <= span:
            return
        hashes = (hashes[:-span] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[span:] + (hashes[:-span] >> np.uint64(29)))
        span *= 2


def matching(one: np.ndarray, other: np.ndarray) -> int:
    """How many first values the arrays share, looking at growing parts of them."""
    done, step, size = 0, 64, min(len(one), len(other))
    while done < size:
        differ = np.flatnonzero(one[done : min(done + step, size)] != other[done : min(done + step, size)])
        if len(differ):
            return done + int(differ[0])
        done, step = min(done + step, size), step * 2
    return size


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of every run, by start and period.

    A run is a longest stretch with its smallest period, of at least ``MIN_REPEATS`` periods and
    ``MIN_WORDS`` words.  ``words`` holds a number for each word.
    """
    found: dict[tuple[int, int], int] = {}

    def keep(start: int, end: int, period: int) -> None:
        if end - start >= max(MIN_WORDS, MIN_REPEATS * period):
            found[start, end] = min(period, found.get((start, end), period))  # a multiple of a period is one, too

    for lag in range(1, min(SHORT, len(words) // MIN_REPEATS) + 1):
        same = np.concatenate(([False], words[lag:] == words[:-lag], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        for start, end in edges.reshape(-1, 2).tolist():
            keep(start, end + lag, lag)
    reached: dict[int, int] = {}
    if len(words) > SHORT * MIN_REPEATS:
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        for place, lag in seeds(words, mixed ^ (mixed >> np.uint64(32))):
            if place >= reached.get(lag, 0):
                end = place + lag + matching(words[place:], words[place + lag :])
                start = place - matching(words[:place][::-1], words[lag : place + lag][::-1])
                reached[lag] = end - lag
                keep(start, end, lag)
    return np.array(sorted((s, e - s, p) for (s, e), p in found.items()), np.int64).reshape(-1, 3)


def find_periods(docs: DataFrame) -> DataFrame:
    """The periodic runs of every row of ``docs``, which has ``doc_id`` and ``text``.

    Returns ``doc_id``, ``runs`` (array of ``start``, ``length`` and ``period``, counted in
    words from 0, by start and period) and ``collapsed``: the words joined by blanks, of each
    run only the first period.  A null or empty text has no runs and collapses to an empty one.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for words in batch["words"]:
                numbers, _ = pd.factorize(words)
                runs = periodic_runs(numbers)
                kept = words
                if len(runs):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                    kept = words[np.cumsum(edges[:-1]) == 0]
                rows.append(([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.tolist()], " ".join(kept)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": [r for r, _ in rows], "collapsed": [c for _, c in rows]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", words_of(docs["text"]).alias("words")).mapInPandas(
        search, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
