"""Memory of Python workers, which Spark keeps for later tasks.

What a task frees stays with the worker's allocators, so a job of many steps
would hold the most that any of its steps needed, once for every worker.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system, as far as its C library can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def thrifty(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, for ``mapInArrow`` or ``mapInPandas``, with its memory given back when a task ends."""

    def rows(batches: Iterator) -> Iterator:
        yield from run(batches)
        give_back()

    return rows
