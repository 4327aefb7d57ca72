"""Text columns: capitalisation, content hashes, splitting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize(c: ColumnOrName) -> Column:
    """First character upper case, the rest lower case ('OTHER COST' -> 'Other cost').

    Differs from ``initcap``, which capitalises every word.
    """
    x = _col(c)
    return F.concat(F.upper(F.left(x, F.lit(1))), F.lower(F.substring(x, 2, 1 << 30)))


def row_hash(*cols: ColumnOrName, null_text: str = "nan", sep: str = "|") -> Column:
    """Lower-case hex SHA-256 of the columns joined by ``sep``, null written as ``null_text``.

    ``concat_ws`` skips nulls, so each value is coalesced first to keep the
    field positions fixed.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_text)) for c in cols]
    return F.sha2(F.concat_ws(sep, *parts), 256)


def split_first(c: ColumnOrName, sep: str) -> tuple[Column, Column]:
    """Text before and after the first ``sep``; without ``sep`` the whole text and null."""
    x = _col(c)
    pos = F.instr(x, sep)
    head = F.when(pos > 0, F.substring(x, F.lit(1), pos - 1)).otherwise(x)
    tail = F.when(pos > 0, F.substring(x, pos + F.lit(len(sep)), F.lit(1 << 30)))
    return head, tail


def leading_digits(c: ColumnOrName) -> Column:
    """The first run of digits in the text as bigint, null when there is none."""
    return F.regexp_extract(_col(c), r"(\d+)", 1).try_cast("bigint")
