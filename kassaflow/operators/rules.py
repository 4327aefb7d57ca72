"""Ordered patch rules: dated business exceptions applied one after another.

A rule tests a predicate on the current row and then sets columns, scales
columns or drops the row.  Later rules see the results of earlier ones; a
predicate that is null counts as false.  The fold produces one projection
per rule, so the rules cost one pass over the data whatever their number.

As later rules test what earlier ones set, the expression of a column grows with
the rules.  ``computed_once`` keeps filters and projections that follow from
repeating it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One business rule: when ``when`` holds, set, scale or drop."""

    name: str
    when: Column
    set: Mapping[str, object] = field(default_factory=dict)
    scale: Mapping[str, float] = field(default_factory=dict)
    drop: bool = False


def _value(v: object) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply ``rules`` in order; each sees the columns as left by the ones before."""
    for rule in rules:
        hit = F.coalesce(rule.when, F.lit(False))
        if rule.drop:
            df = df.where(~hit)
            continue
        changes: dict[str, Column] = {}
        for name, factor in rule.scale.items():
            changes[name] = F.when(hit, F.col(name) * F.lit(factor)).otherwise(F.col(name))
        for name, v in rule.set.items():
            changes[name] = F.when(hit, _value(v)).otherwise(F.col(name))
        if changes:
            df = df.withColumns(changes)
    return df


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` with its columns as values for whatever follows.

    A filter is otherwise moved below the projections and repeats their expressions
    line by line; for long ones the code gets too large for the JVM to compile.  Rows
    are counted in passing, and neither filters nor expressions are moved past a count.
    """
    return df.observe(Observation(), F.count(F.lit(1)).alias("lines"))
