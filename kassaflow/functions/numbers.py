"""Number columns: locale text to double, currency text, rounding, number text.

All functions return Column expressions built from Spark's SQL functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def locale_number(c: ColumnOrName) -> Column:
    """Finnish-formatted number text ('1 234,5') as double; bad text gives null.

    Every space is removed and the decimal comma becomes a dot.
    """
    cleaned = F.replace(F.replace(_col(c), F.lit(" "), F.lit("")), F.lit(","), F.lit("."))
    return cleaned.try_cast("double")


def is_bad_number(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """True where non-null text did not read as a number."""
    return _col(text).isNotNull() & _col(parsed).isNull()


def round_half_even(c: ColumnOrName, digits: int = 2) -> Column:
    """Half-even rounding done as x*10^d rounded to an integer in double arithmetic.

    This is the rounding of the spreadsheet tools the invoices are checked
    against (0.125 -> 0.12); Spark's ``round`` rounds half up on the decimal
    value instead.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def amount_cell_number(c: ColumnOrName) -> Column:
    """Ledger amount cell ('€ 1 234,56') as double: euro sign and all white space removed."""
    cleaned = F.regexp_replace(F.replace(_col(c), F.lit("€"), F.lit("")), r"\s+", "")
    return F.replace(cleaned, F.lit(","), F.lit(".")).try_cast("double")


def currency_amount(c: ColumnOrName, crown_rate: float = 10.0, digits: int = 2) -> Column:
    """Vendor bill amount text as euros.

    Removes the euro sign, all white space and apostrophes, turns the decimal
    comma into a dot; text holding 'kr' is a crown amount, divided by
    ``crown_rate``.  Rounded half-even; unreadable text gives null.
    """
    text = _col(c)
    cleaned = F.regexp_replace(F.replace(text, F.lit("€"), F.lit("")), r"\s+", "")
    cleaned = F.replace(F.replace(cleaned, F.lit(","), F.lit(".")), F.lit("'"), F.lit(""))
    crowns = cleaned.contains("kr")
    value = F.replace(cleaned, F.lit("kr"), F.lit("")).try_cast("double")
    value = F.when(crowns, F.try_divide(value, F.lit(crown_rate))).otherwise(value)
    return round_half_even(value, digits)


def finite_or_zero(c: ColumnOrName) -> Column:
    """Infinite values become 0 (null stays null)."""
    x = _col(c)
    return F.when(x.isin(float("inf"), float("-inf")), F.lit(0.0)).otherwise(x)


def number_text(c: ColumnOrName, null_text: str | None = "nan", decimal_mark: str = ",") -> Column:
    """Shortest plain decimal text of a two-decimal double, at least one decimal.

    100.0 -> '100,0', 10000000.0 -> '10000000,0', 0.12 -> '0,12'.  The value
    is expected to be rounded to two decimals already.  Null gives
    ``null_text``.
    """
    x = _col(c)
    text = F.regexp_replace(x.try_cast("decimal(38,2)").cast("string"), "0$", "")
    text = F.replace(text, F.lit("."), F.lit(decimal_mark))
    if null_text is None:
        return text
    return F.coalesce(text, F.lit(null_text))
