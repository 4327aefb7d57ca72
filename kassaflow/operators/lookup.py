"""Dimension lookups in which the last sheet row of a repeated key wins.

Master sheets are small, but a lookup must not assume it: ``checked_broadcast``
measures the dimension and hints a broadcast only below a bound of rows and bytes; above it the join stays a plain equi-join that AQE plans from runtime
sizes (and splits if a key is skewed).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
#: Bytes of values, about a fifth of what they take in memory.
DEFAULT_BROADCAST_BYTES = 100 << 20

_sizes: dict[int, tuple[int, int]] = {}


def _size(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and bytes of their values."""
    width = F.lit(0)
    for field in df.schema:
        text = F.col(f"`{field.name}`").cast("string") if field.dataType.typeName() not in ("array", "map", "struct") else F.to_json(F.struct(f"`{field.name}`"))
        width = width + F.coalesce(F.octet_length(text), F.lit(0)) + 8
    n, held = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return n, held


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df`` unchanged.

    The size is taken once per distinct plan in a session (keyed by the plan's
    semantic hash), so re-reading the same sheet does not read it again for that.
    """
    key = df.semanticHash()
    if key not in _sizes:
        _sizes[key] = _size(df)
    n, held = _sizes[key]
    return F.broadcast(df) if n <= max_rows and held <= max_bytes else df


def latest_by_key(
    dim: DataFrame, keys: Sequence[str], values: Sequence[str], order_by: str | Column = "sheet_row"
) -> DataFrame:
    """One row per key with the values of the row highest in ``order_by``.

    Values come from that one row, also when they are null; a null key is one
    key of its own.  ``max_by`` keeps the partial aggregation map-side, so a
    repeated key never gathers its rows in one task.
    """
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), order).alias("_v")
    return dim.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def earliest_by_key(
    dim: DataFrame, keys: Sequence[str], values: Sequence[str], order_by: str | Column = "sheet_row"
) -> DataFrame:
    """One row per key with the values of the row lowest in ``order_by``."""
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    picked = F.min_by(F.struct(*[F.col(v) for v in values]), order).alias("_v")
    return dim.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def complete_pairs(dim: DataFrame, key: str, value: str) -> DataFrame:
    """Distinct (key, value) pairs of a sheet with both values present."""
    return dim.select(key, value).where(F.col(key).isNotNull() & F.col(value).isNotNull()).dropDuplicates()


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    values: Mapping[str, str],
    order_by: str | Column | None = "sheet_row",
    null_safe: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left lookup of ``values`` (output name -> dim column) by ``on`` (fact column -> dim column).

    A key repeated in the sheet resolves to the row highest in ``order_by``
    (ties and sheets without an order column resolve to the greatest row).
    Unmatched facts get nulls; with ``null_safe`` a null fact key matches the
    null dim key, as a dictionary lookup would.
    """
    dim_keys = list(on.values())
    dim_vals = list(dict.fromkeys(values.values()))
    if order_by is None:
        order = F.struct(*[F.col(c) for c in dim_vals])
    else:
        order = F.col(order_by) if isinstance(order_by, str) else order_by
    current = latest_by_key(dim, dim_keys, dim_vals, order)
    key_alias = {k: f"_lk{i}" for i, k in enumerate(dim_keys)}
    val_alias = {v: f"_lv{i}" for i, v in enumerate(dim_vals)}
    current = current.select(
        *[F.col(k).alias(a) for k, a in key_alias.items()],
        *[F.col(v).alias(a) for v, a in val_alias.items()],
    )
    # The columns of the sheet as read bound the size of what is looked up.
    sheet = dim.select(*dict.fromkeys([*dim_keys, *dim_vals]))
    if checked_broadcast(sheet, max_broadcast_rows) is not sheet:
        current = F.broadcast(current)
    conds = []
    for fact_col, dim_col in on.items():
        left, right = fact[fact_col], current[key_alias[dim_col]]
        conds.append(left.eqNullSafe(right) if null_safe else left == right)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = fact.join(current, cond, "left")
    out = [F.col(c) for c in fact.columns if c not in values]
    out += [F.col(val_alias[dcol]).alias(name) for name, dcol in values.items()]
    return joined.select(*out)
