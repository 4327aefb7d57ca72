"""Column expressions used by the jobs (numbers, dates, text)."""

from kassaflow.functions.dates import (
    calendar_columns,
    day_first,
    day_range_text,
    iso_or_day_first,
    iso_week_monday,
    plain_week_monday,
    report_date,
    week_text,
)
from kassaflow.functions.numbers import (
    amount_cell_number,
    currency_amount,
    finite_or_zero,
    is_bad_number,
    locale_number,
    number_text,
    round_half_even,
)
from kassaflow.functions.text import capitalize, leading_digits, row_hash, split_first

__all__ = [
    "amount_cell_number",
    "calendar_columns",
    "capitalize",
    "currency_amount",
    "day_first",
    "day_range_text",
    "finite_or_zero",
    "is_bad_number",
    "iso_or_day_first",
    "iso_week_monday",
    "leading_digits",
    "locale_number",
    "number_text",
    "plain_week_monday",
    "report_date",
    "round_half_even",
    "row_hash",
    "split_first",
    "week_text",
]
