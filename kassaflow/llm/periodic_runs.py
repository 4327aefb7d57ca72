"""Stretches of words that start over again and again, such as a phrase a text is stuck in.

A run is a stretch whose words equal those ``period`` earlier, at least two
periods and ``LEAST`` words long, and as long as it can be.  Words are read in
order.  A lag at which they match earlier ones is a diagonal; its match grows
word by word, and when it ends and is long enough, the run is given out.

Diagonals are sparse.  One opens only where the coming words, as many as a run
of that lag needs, have occurred so many words earlier.  Places inside a
run of a shorter period open no other one among themselves, since all they could
give is that run with a multiple of its period.  So a text of one repeated word is
as light as any other.

Null, empty and blank texts have no words and no runs.  Texts are read whole,
however long.  Rows are judged by themselves, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.llm.words import CASED, hash_texts, mix, shingles, text_slices

#: Words of the shortest run, and of the shortest match that one needs.
LEAST, MATCH = 12, 6
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def diagonals(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a match with earlier words begins, and its lag, for all matches that may make a run.

    Lags are searched from ``low`` up to twice that, by the next ``size`` words of every place.
    """
    places, lags = [], []
    at, low, size = np.arange(len(words) - MATCH + 1), 1, MATCH
    key, known = shingles(words, MATCH), np.zeros(len(words), np.uint64)
    while len(at) > 1:
        order = np.argsort(key, kind="stable")
        again = key[order[1:]] == key[order[:-1]]
        order = order[np.append(again, False) | np.append(False, again)]
        if not len(order):
            break
        high, place, same = (8 if low == 1 else 2 * low), at[order], key[order]
        known[place] = same
        # occurrences this close to each other lie in one run: a block
        first = np.flatnonzero(np.append(True, (same[1:] != same[:-1]) | (np.diff(place) > size // 2)))
        last = np.append(first[1:], len(place)) - 1
        pairs = [(first[last > first] + 1, first[last > first])] if low == 1 else []
        back, block = 1, np.arange(1, len(first))
        while len(block):
            other = block - back
            near = (same[first[block]] == same[first[other]]) & (place[first[block]] - place[last[other]] < high)
            block, other = block[near], other[near]
            for a, b in ((block, other), (other, block)):  # the start of one with every place of the other
                count = last[b] - first[b] + 1
                pairs.append((np.repeat(first[a], count), np.repeat(first[b] - np.cumsum(count) + count, count) + np.arange(count.sum())))
            back += 1
            block = block[block >= back]
        for a, b in pairs:
            x, y = np.maximum(place[a], place[b]), np.minimum(place[a], place[b])
            some = (x - y >= low) & (x - y < high) & ((y == 0) | (words[x - 1] != words[y - 1]))
            x, lag = x[some], (x - y)[some]
            end = x + np.maximum(lag, LEAST - lag) - size  # the last words of the match that a run needs
            some = end + size <= len(words)
            x, lag, end = x[some], lag[some], end[some]
            some = (known[end] == known[end - lag]) & (known[end] > 0)
            places.append(x[some])
            lags.append(lag[some])
        # the next lags need longer matches, which begin where these do
        at = np.sort(place)
        at = at[at + high <= len(words)]
        head, tail = known[at], known[at + high - size]
        known[place] = 0
        at, key = at[tail > 0], mix(head * np.uint64(31) + tail)[tail > 0]
        low, size = high, high
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = np.unique(np.stack([np.concatenate(places), np.concatenate(lags)], 1), axis=0)
    return found[:, 0], found[:, 1]


def follow(words: list[int], places: list[int], lags: list[int]) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) in order, from reading the words once with the diagonals that open on the way."""
    runs, active, n, i, at = {}, {}, len(words), 0, 0
    while active or at < len(places):
        if not active:
            i = places[at]
        while at < len(places) and places[at] == i:
            active[lags[at]] = 0
            at += 1
        ended = []
        for lag in active:
            if i < n and words[i] == words[i - lag]:
                active[lag] += 1
            else:
                ended.append(lag)
        for lag in ended:
            length = active.pop(lag) + lag
            if length >= max(LEAST, 2 * lag):
                # a multiple of the period ends with it and is no run of its own
                runs[i - length, length] = min(lag, runs.get((i - length, length), lag))
        i += 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def text_runs(words: np.ndarray, bounds: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Runs of every text; text ``i`` has the words from ``bounds[i]`` on."""
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places, lags = diagonals(words + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))  # so that no text shares words with another
    cuts = np.searchsorted(places, bounds)
    out = []
    for i in range(len(bounds) - 1):
        some = slice(cuts[i], cuts[i + 1])
        own = words[bounds[i] : bounds[i + 1]].tolist() if cuts[i] < cuts[i + 1] else []
        out.append(follow(own, (places[some] - bounds[i]).tolist(), lags[some].tolist()))
    return out


def _without(texts: list[bytes], first: np.ndarray, end: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by one space."""
    b = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8).copy()
    inside = np.zeros(len(b) + 1, np.int8)
    inside[first[kept]] += 1
    inside[end[kept]] -= 1
    inside = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool)
    of = np.searchsorted(bounds, np.flatnonzero(kept), side="right")
    gaps = end[kept][:-1][of[1:] == of[:-1]]
    b[gaps], inside[gaps] = 32, True
    cuts = np.cumsum([0] + [len(t) + 1 for t in texts])
    offsets = np.concatenate([[0], np.cumsum(inside)])[cuts].astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(b[inside])]).cast(pa.binary()).cast(pa.string())


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) per row: runs of words by number from 0, and the text with one period left of each run."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in text_slices(batch, "text"):
                words, first, end, bounds = hash_texts(texts, letters=CASED)
                runs, kept = text_runs(words, bounds), np.ones(len(words), bool)
                for i in np.flatnonzero([len(r) > 0 for r in runs]):
                    for start, length, period in runs[i]:
                        kept[bounds[i] + start + period : bounds[i] + start + length] = False
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(a, b - a), pa.array([[dict(zip(("start", "length", "period"), x, strict=True)) for x in r] for r in runs], RUNS),
                    _without(texts, first, end, bounds, kept)], names=["id", "runs", "collapsed"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string").withColumnRenamed("id", id_col)
