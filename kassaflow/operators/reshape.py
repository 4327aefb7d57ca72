"""Reshaping: wide sheets to long rows and back, date ranges to days, schema alignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def wide_to_long(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str
) -> DataFrame:
    """One row per input row and per column in ``columns``; null cells are kept."""
    return df.unpivot(list(ids), list(columns), name, value)


def date_range_days(start: Column, end: Column) -> Column:
    """Array of every day from ``start`` to ``end`` inclusive; empty when end is before start."""
    return F.when(end >= start, F.sequence(start, end, F.expr("interval 1 day"))).otherwise(
        F.array().cast("array<date>")
    )


def align_to_columns(
    df: DataFrame, keep: Sequence[str], target: Sequence[str], fill: float = 0.0
) -> DataFrame:
    """Project ``df`` onto ``keep`` + ``target`` columns: absent targets are ``fill``, nulls ``fill``.

    A column of ``df`` that is neither kept nor a target is an error, as
    appending it to the target table would be.
    """
    extra = [c for c in df.columns if c not in keep and c not in target]
    if extra:
        raise ValueError(f"columns not in the target table: {extra}")
    cols = [F.col(c) for c in keep]
    for c in target:
        if c in df.columns:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(fill)).alias(c))
        else:
            cols.append(F.lit(fill).cast("double").alias(c))
    return df.select(*cols)


def pivot_with_totals(
    df: DataFrame,
    row_key: Sequence[str],
    total_level: Sequence[str],
    label_col: str,
    pivot_col: str,
    pivot_values: Sequence[str],
    value: str,
    total_label: str = "Total",
) -> DataFrame:
    """Sum ``value`` by ``row_key`` x ``pivot_values`` with a Total column and Total rows.

    ``row_key`` ends in ``label_col`` (a text column such as the day); the
    Total rows sum each column over ``label_col`` within ``total_level`` and
    carry ``total_label`` there.  Missing cells are 0.  Every pivoted row goes into
    its own sum and that of its Total row, so the facts are read once.
    """
    detail = (
        df.groupBy(*row_key)
        .pivot(pivot_col, list(pivot_values))
        .agg(F.sum(value))
        .fillna(0.0, subset=list(pivot_values))
    )
    label = F.when(F.col("_total"), F.lit(total_label)).otherwise(F.col(label_col).cast(StringType()))
    both = detail.withColumn("_total", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(label_col, label)
    both = both.groupBy(*dict.fromkeys([*total_level, *row_key]), "_total").agg(*[F.sum(c).alias(c) for c in pivot_values])
    total_col = None
    for c in pivot_values:
        total_col = F.col(c) if total_col is None else total_col + F.col(c)
    return both.withColumn(total_label, total_col).select(*row_key, *pivot_values, total_label)
