"""Date columns: mixed-format parsing, week bounds, calendar parts, week texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_date(c: ColumnOrName) -> Column:
    """Sales report date in any of the formats seen in one column, day first.

    Only digits and dots are kept; eight digits read as yyyyMMdd (this covers
    '2024-01-05' and '20240105'), anything else as d.M.yyyy with optional
    leading zeros.  Impossible dates and other text give null.
    """
    kept = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return F.when(kept.rlike(r"^[0-9]{8}$"), F.try_to_date(kept, "yyyyMMdd")).otherwise(
        F.try_to_date(kept, "d.M.yyyy")
    )


def iso_or_day_first(c: ColumnOrName) -> Column:
    """yyyy-MM-dd, else d.M.yyyy (day first); null when neither reads."""
    text = _col(c)
    return F.coalesce(
        F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "d.M.yyyy")
    )


def day_first(c: ColumnOrName) -> Column:
    """d.M.yyyy with optional leading zeros; null when it does not read."""
    return F.try_to_date(_col(c), "d.M.yyyy")


def calendar_columns(date_col: ColumnOrName) -> dict[str, Column]:
    """ISO week, month, quarter and calendar year (not ISO year) of a date.

    2024-12-30 gives week 1 of year 2024, which is what the reports expect.
    """
    d = _col(date_col)
    return {
        "week": F.weekofyear(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "year": F.year(d),
    }


def iso_week_monday(year: ColumnOrName, week: ColumnOrName) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year`` (the week holding 4 January is week 1)."""
    jan4 = F.make_date(_col(year), F.lit(1), F.lit(4))
    return F.date_add(jan4, (_col(week) - 1) * 7 - F.weekday(jan4))


def plain_week_monday(year: ColumnOrName, week: ColumnOrName) -> Column:
    """Monday of a Monday-based week counted from the first Monday on or after 1 January."""
    first_monday = F.next_day(F.make_date(_col(year) - 1, F.lit(12), F.lit(31)), "Mon")
    return F.date_add(first_monday, (_col(week) - 1) * 7)


def day_range_text(start: ColumnOrName, end: ColumnOrName) -> Column:
    """'dd.MM-dd.MM.yyyy' from two dates."""
    return F.concat(
        F.date_format(_col(start), "dd.MM"), F.lit("-"), F.date_format(_col(end), "dd.MM.yyyy")
    )


def week_text(start: ColumnOrName, end: ColumnOrName, week: ColumnOrName) -> Column:
    """Invoice text 'dd.MM-dd.MM.yyyy - Week n' (n without leading zero)."""
    return F.concat(day_range_text(start, end), F.lit(" - Week "), _col(week).cast("string"))
