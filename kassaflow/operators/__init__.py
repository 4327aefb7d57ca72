"""Reusable DataFrame operators."""
from kassaflow.operators.lookup import (
    checked_broadcast,
    complete_pairs,
    earliest_by_key,
    latest_by_key,
    lookup,
)
from kassaflow.operators.reshape import (
    align_to_columns,
    date_range_days,
    pivot_with_totals,
    wide_to_long,
)
from kassaflow.operators.rules import Rule, apply_rules, computed_once

__all__ = [
    "Rule",
    "align_to_columns",
    "apply_rules",
    "checked_broadcast",
    "complete_pairs",
    "computed_once",
    "date_range_days",
    "earliest_by_key",
    "latest_by_key",
    "lookup",
    "pivot_with_totals",
    "wide_to_long",
]
