"""Keys that several rows hold, found in one pass over rows sorted by key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def shared_runs(batches: Iterator[pa.RecordBatch], columns: list[str], count: str | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For batches sorted by the first column: rows whose key occurs again, and for each the first row of its key.

    Both are arrays (columns, rows).  A row that stands for several, by ``count``,
    shares its key with itself.  Memory holds one batch, however often a key occurs.
    """
    last, lead, given = np.zeros((len(columns), 0), np.int64), None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([last, np.stack([batch.column(c).to_numpy() for c in columns])], 1)
        new = np.append(True, rows[0, 1:] != rows[0, :-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        leaders = rows[:, first]
        if lead is not None:
            leaders[:, first == 0] = lead[:, None]
        shared = ~new | np.append(~new[1:], False)
        if count:
            shared |= rows[columns.index(count)] > 1
        done = bool(shared[-1])
        if given:
            shared[0] = False  # the row carried over was given out before
        last, lead, given = rows[:, -1:], leaders[:, -1], done
        yield rows[:, shared], leaders[:, shared]
