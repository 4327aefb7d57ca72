"""Finds passages of benchmarks in texts, also when a few characters were changed.

An item of m characters that occurs with at most k edits shares at least
m - q + 1 - k * q of its runs of q characters (q-grams) with the text, and these
lie close to one diagonal.  Shared q-grams are therefore counted in overlapping
bands of diagonals; only regions that reach the bound are aligned with the item,
again within the band.

Case, punctuation and white space don't count.  Items shorter than ``SHORTEST``
characters are found where they stand unchanged, as whole words.  Null items and
those without letters or digits are ignored; null and empty texts hold nothing.  The benchmark is taken in blocks of bounded size, each
compared with all texts.  Rows that repeat a document or an item give their
findings again.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.llm.memory import thrifty
from kassaflow.llm.words import mix, text_slices

Q, EDITS, SHORTEST = 12, 0.05, 40
#: Characters of benchmark items that are compared with the texts at once.
BLOCK_CHARS = 4_000_000
PIECE = 1 << 20
SLOTS = 1 << 20

_PLAIN = np.full(256, 32, np.uint8)
for _c in range(256):
    if _c >= 128 or chr(_c).isalnum():
        _PLAIN[_c] = ord(chr(_c).lower()) if _c < 128 else _c


class Items(NamedTuple):
    """A block of the benchmark: ids, plain characters and budgets, and its q-grams in order of hash.

    Short items come last in ``ids``; ``short`` has their numbers by text, ``short_hashes`` their hashes by length.
    """

    ids: list[int]
    plain: list[np.ndarray]
    budget: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    at: np.ndarray
    known: np.ndarray
    short: dict[bytes, list[int]]
    short_hashes: dict[int, np.ndarray]


def plain_bytes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits in lower case, parted by single spaces, and the place of each byte in the text."""
    raw = np.frombuffer(text, np.uint8)
    b = _PLAIN[raw]
    latin = np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[1:] != 0x97)) + 1
    b[latin] += 0x20  # capitals with accents
    keep = np.ones(len(b), bool)
    keep[1:] = (b[1:] != 32) | (b[:-1] != 32)
    at = np.flatnonzero(keep)
    return b[at], at


def gram_hashes(b: np.ndarray, q: int = Q) -> np.ndarray:
    """Hash of every run of ``q`` bytes."""
    if len(b) < q:
        return np.zeros(0, np.uint64)
    base, h, size = 0x100000001B3, b.astype(np.uint64) + np.uint64(1), 1
    parts = {1: h}
    while size * 2 <= q:
        h = h[:-size] * np.uint64(pow(base, size, 1 << 64)) + h[size:]
        size *= 2
        parts[size] = h
    n, done, out = len(b) - q + 1, 0, np.zeros(len(b) - q + 1, np.uint64)
    for size in sorted(parts, reverse=True):
        if done + size <= q:
            out = out * np.uint64(pow(base, size, 1 << 64)) + parts[size][done : done + n]
            done += size
    return mix(out)


def make_items(rows: list[tuple[int, str]], shortest: int = 1) -> Items:
    """The items of at least ``shortest`` characters."""
    ids, plain, brief = [], [], []
    for key, text in rows:
        b = plain_bytes(text.strip().encode())[0]
        if len(b) >= max(SHORTEST, shortest):
            ids.append(key)
            plain.append(b)
        elif len(words := b.tobytes().strip()) >= max(1, shortest):
            brief.append((key, words))
    short, by_size = {}, {}
    for i, (_, words) in enumerate(brief, len(ids)):
        short.setdefault(words, []).append(i)
    for words in short:
        by_size.setdefault(len(words), []).append(gram_hashes(np.frombuffer(words, np.uint8), len(words)))
    ids += [key for key, _ in brief]
    sizes = np.array([len(b) for b in plain], np.int64)
    budget = np.floor(EDITS * sizes).astype(np.int64)
    grams = [gram_hashes(b) for b in plain]
    item = np.repeat(np.arange(len(plain)), [len(g) for g in grams])
    at = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
    grams = np.concatenate([np.zeros(0, np.uint64), *grams])
    order = np.argsort(grams, kind="stable")
    known = np.zeros(SLOTS, bool)
    known[(grams % np.uint64(SLOTS)).astype(np.int64)] = True
    return Items(ids, plain, budget, sizes - Q + 1 - Q * budget, grams[order], item[order], at[order], known, short, {n: np.concatenate(h) for n, h in by_size.items()})


def edit_distance(item: np.ndarray, text: np.ndarray, budget: int) -> int:
    """Fewest edits that turn ``item`` into a part of ``text``, which may start up to 4 * ``budget`` bytes late; budget + 1 if above it."""
    width = 4 * budget + 1  # column c of row i is the text's byte i + c
    step = np.arange(width)
    cost = np.zeros(width, np.int64)
    padded = np.concatenate([text, np.zeros(max(0, len(item) + width - len(text)), np.uint8)])
    for i, c in enumerate(item):
        change = cost + (padded[i : i + width] != c)
        drop = np.append(cost[1:], budget + 1) + 1
        best = np.minimum(change, drop)
        cost = np.minimum.accumulate(best - step) + step
        if cost.min() > budget:
            return budget + 1
    return int(min(cost.min(), budget + 1))


def find_in(b: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """(item number, start, end, edits) of the items found in plain bytes."""
    grams = gram_hashes(b)
    spots = np.flatnonzero(items.known[(grams % np.uint64(SLOTS)).astype(np.int64)])
    low, high = (np.searchsorted(items.grams, grams[spots], side) for side in ("left", "right"))
    n = high - low
    if not n.any():
        return
    spot = np.repeat(spots, n)
    entry = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
    item, diagonal = items.item[entry], spot - items.at[entry]
    half = 2 * np.maximum(items.budget[item], 1)
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for shift in (0, 1):  # bands twice as wide as the step between them, so that any run of edits lies in one
        band = (diagonal + shift * half) // (2 * half)
        order = np.lexsort((spot, band, item))
        change = np.flatnonzero(np.diff(item[order], prepend=-1) | np.diff(band[order], prepend=-(1 << 60)))
        for a, z in zip(change, np.append(change[1:], len(order)), strict=True):
            i = int(item[order[a]])
            if z - a < items.least[i]:
                continue
            k, size = int(items.budget[i]), len(items.plain[i])
            # several copies may lie in one band only when they overlap, which copies of one item don't
            first = int(np.median(diagonal[order[a:z]]))
            start = max(0, first - 2 * k)
            edits = edit_distance(items.plain[i], b[start : start + size + 4 * k + 1], k)
            if edits <= k:
                found.setdefault((i, first // max(1, size // 2)), (max(0, first), min(len(b), first + size), edits))
    for (i, _), (start, end, edits) in found.items():
        yield i, start, end, edits


def find_short(b: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """(item number, start, end, 0) of the short items that plain bytes hold as whole words."""
    padded = np.concatenate([[32], b, [32]]).astype(np.uint8)
    for begin in range(0, len(b) if items.short else 0, PIECE):
        part = padded[begin : begin + PIECE + SHORTEST + 1]
        words = np.flatnonzero(part[:PIECE] == 32) + 1
        for size, hashes in items.short_hashes.items():
            whole = words[words + size < len(part)]
            whole = whole[part[whole + size] == 32]
            for at in whole[np.isin(gram_hashes(part, size)[whole], hashes)].tolist():
                for i in items.short.get(part[at : at + size].tobytes(), ()):
                    yield i, begin + at - 1, begin + at - 1 + size, 0


def _scan(text: bytes, items: Items, longest: int) -> Iterator[tuple[int, int, int, int]]:
    """Findings in one text, which is read in pieces that overlap by more than an item."""
    b, at = plain_bytes(text)
    for i, start, end, edits in find_short(b, items):
        yield i, int(at[start]), int(at[end - 1]) + 1, edits
    seen = set()
    for begin in range(0, max(1, len(b)), PIECE):
        for i, start, end, edits in find_in(b[begin : begin + PIECE + 2 * longest], items):
            key = i, (begin + start) // max(1, (end - start) // 2)
            if key not in seen:
                seen.add(key)
                yield i, int(at[begin + start]), int(at[begin + end - 1]) + 1, edits


def _blocks(benchmark: DataFrame, shortest: int = 1) -> Iterator[Items]:
    held, size = [], 0
    for row in benchmark.toLocalIterator():
        if row[0] is not None and row[1]:
            held.append((row[0], row[1]))
            size += len(row[1])
        if size >= BLOCK_CHARS:
            yield make_items(held, shortest)
            held, size = [], 0
    yield make_items(held, shortest)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits) of every benchmark passage in ``docs``; places are code points."""
    docs = docs.select("doc_id", "text")
    kinds = {"doc_id": pa.int64(), "item_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "edits": pa.int64()}

    def compare(items: Items) -> DataFrame:
        longest = max(map(len, items.plain), default=0)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                ids = batch.column("doc_id").to_pylist()
                for first, _, texts in text_slices(batch, "text"):
                    for n, text in enumerate(texts):
                        for i, start, end, edits in _scan(text, items, longest) if items.ids else ():
                            a = len(text[:start].decode("utf-8", "ignore"))
                            out.append((ids[first + n], items.ids[i], a, a + len(text[start:end].decode("utf-8", "ignore")), edits))
                yield pa.RecordBatch.from_arrays([pa.array([o[j] for o in out], k) for j, k in enumerate(kinds.values())], names=list(kinds))

        return docs.mapInArrow(thrifty(run), ", ".join(f"{c} long" for c in kinds))

    return reduce(DataFrame.union, map(compare, _blocks(benchmark.select(F.col("item_id").cast("long"), "text"))))


def without_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage of at least ``shortest`` characters."""
    schema = docs.schema
    for items in _blocks(benchmark.select(F.col("item_id").cast("long"), "text"), shortest):
        docs = docs.mapInArrow(thrifty(_dropper(items)), schema)
    return docs


def _dropper(items: Items):
    longest = max(map(len, items.plain), default=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in text_slices(batch, "text"):
                clean = [not items.ids or next(_scan(t, items, longest), None) is None for t in texts]
                yield batch.slice(first, end - first).filter(pa.array(clean, pa.bool_()))

    return run


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
