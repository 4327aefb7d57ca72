"""Word hashes and word shingles of UTF-8 texts, computed with numpy over whole batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  ASCII letters count in lower case.  A word's 64-bit
hash depends on its bytes only, so tasks on different machines agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
#: The same with capitals as letters of their own.
CASED = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
#: Powers of the base and of its inverse for whole chunks, made once a process.
_POWERS: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    if n > _CHUNK:
        return _powers(base, n)
    if base not in _POWERS:
        _POWERS[base] = _powers(base, _CHUNK)
    return _POWERS[base][:n]


def _hash_chunk(b: np.ndarray, separator: np.ndarray, parts: tuple[int, ...], letters: np.ndarray) -> tuple[np.ndarray, ...]:
    gap = np.ones(len(b) + 2, np.int8)
    gap[1:-1] = separator[b]
    edge = np.flatnonzero(np.diff(gap))
    starts, ends = edge[::2], edge[1::2]
    total = np.zeros(len(b) + 1, np.uint64)
    np.cumsum(letters[b] * _power_table(_BASE, len(b)), out=total[1:])
    down = _power_table(_INVERSE, len(b))
    cuts = [(starts, ends), *((starts, np.minimum(starts + n, ends)) if n > 0 else (np.maximum(starts, ends + n), ends) for n in parts)]
    hashes = [mix((total[to] - total[at]) * down[at]) for at, to in cuts]
    return hashes[0] if not parts else np.stack(hashes, 1), starts, ends


def hash_words(text: bytes, separator: np.ndarray = SEPARATOR, parts: tuple[int, ...] = (),
               letters: np.ndarray = _BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word; works in chunks, so long texts stay cheap.

    With ``parts``, a row of hashes per word: the word's own and those of its first
    bytes, so many at a time, or of its last ones for numbers below zero.
    """
    b = np.frombuffer(text, np.uint8)
    found, at = [], 0
    while at < len(b):
        end = min(len(b), at + _CHUNK)
        if end < len(b):
            cut = np.flatnonzero(separator[b[at:end]])
            while not len(cut) and end < len(b):  # a word longer than a chunk
                end = min(len(b), end + _CHUNK)
                cut = np.flatnonzero(separator[b[at:end]])
            end = at + int(cut[-1]) + 1 if len(cut) and end < len(b) else end
        h, s, e = _hash_chunk(b[at:end], separator, parts, letters)
        found.append((h, s + at, e + at))
        at = end
    if not found:
        return np.zeros((0, 1 + len(parts)) if parts else 0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(p) for p in zip(*found, strict=True))


def text_slices(batch: pa.RecordBatch, column: str, size: int = 1 << 19) -> Iterator[tuple[int, int, list[bytes]]]:
    """(first row, end row, texts as bytes) for runs of rows of about ``size`` bytes; null texts are empty."""
    texts, first = batch.column(column).cast(pa.binary()), 0
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    while first < len(texts):
        held = int(ends[first - 1]) if first else 0
        end = min(len(texts), int(np.searchsorted(ends, held + size)) + 1)
        yield first, end, [x or b"" for x in texts.slice(first, end - first).to_pylist()]
        first = end


def hash_texts(texts: list[bytes], separator: np.ndarray = SEPARATOR, parts: tuple[int, ...] = (),
               letters: np.ndarray = _BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of several texts at once: hashes, starts and ends in the texts joined by one byte, and the first word of each text."""
    h, s, e = hash_words(b"\n".join(texts), separator, parts, letters)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return h, s, e, np.searchsorted(s, begins)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; fewer words than that are one run."""
    if not len(words):
        return np.zeros(0, np.uint64)
    k = min(size, len(words))
    n = len(words) - k + 1
    out = np.full(n, k, np.uint64)
    for j in range(k):
        out = out * np.uint64(_BASE) + words[j : j + n]
    return mix(out)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text."""
    return np.unique(shingles(hash_words(text)[0], size))


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values that two sorted sets share."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches that have rows."""
    return (b for b in batches if b.num_rows)
