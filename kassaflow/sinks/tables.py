"""Table loads: rows are written first, and a small entry written afterwards makes them count.

Every load writes its rows to a folder of its own (``<table>/load=<id>``).  Readers
only see rows that an entry names, so a load that stops halfway leaves the table
as it was, and the next attempt starts over:

* **once per file** - the ledger has one entry per target and file, also for a
  file that keeps no row.  Files in the ledger are skipped.
* **period replace** - an entry per period says which load holds its rows.  The
  newest one counts, so a period changes from its old rows to its new ones in one
  step, and a load without rows for a period empties it.

Files are not partitions: a large file spreads over many tasks, and small ones
share an output file.  A load can lay out its rows by month, in folders named by
``MONTH``; who asks for a range of months then reads the files of these alone.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: First day of the month that a folder holds.
MONTH = "month_start"
LEDGER_SCHEMA = "target string, file_name string, rows_loaded long, loaded_at timestamp, load string"


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when none was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_load(rows: DataFrame, table_path: str, month: Column | None = None) -> str:
    """Write ``rows`` as a new load, in evenly sized files, by ``month`` if given; later loads have greater names."""
    load = f"at-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_path}/load={load}"
    if month is None:
        rows.hint("rebalance").write.parquet(path)
    else:  # a month with most rows spreads over several files
        rows = rows.withColumn(MONTH, F.trunc(month, "month"))
        rows.limit(0).write.mode("overwrite").parquet(f"{table_path}-columns")  # a load without rows has no month and so no file
        rows.hint("rebalance", F.col(MONTH)).write.partitionBy(MONTH).parquet(path)
    return load


def _all_loads(spark: SparkSession, table_path: str, load: str = "") -> DataFrame:
    """The rows of all loads, or of one, counted or not."""
    path = f"{table_path}/load={load}" if load else table_path
    try:
        columns = spark.read.parquet(f"{table_path}-columns").schema
    except AnalysisException:
        return spark.read.parquet(path)
    return spark.read.schema(columns if load else columns.add("load", "string")).parquet(path)


def in_months(start: dt.date | None, end: dt.date | None) -> Column:
    """Whether a row's folder may hold days from ``start`` to ``end``, each open if not given."""
    first = F.lit(True) if start is None else F.col(MONTH) >= F.lit(start.replace(day=1))
    return first if end is None else first & (F.col(MONTH) <= F.lit(end))


def _record_files(files: DataFrame, counts: DataFrame, ledger_path: str, target: str, loaded_at: dt.datetime, load: str) -> None:
    entries = files.join(counts, "file_name", "left").select(
        F.lit(target).alias("target"),
        "file_name",
        F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        F.lit(load).alias("load"),
    )
    entries.write.mode("append").parquet(ledger_path)


def append_new_files(
    rows: DataFrame,
    files: DataFrame,
    file_col: str,
    table_path: str,
    ledger_path: str,
    target: str,
    loaded_at: dt.datetime,
    columns: Sequence[str],
    month: str | None = None,
) -> DataFrame:
    """Append the rows of files not yet in the ledger; returns (file_name, rows_added) of those files.

    With ``month``, a date among ``columns``, the rows are laid out by its month.

    ``files`` holds every delivered file in ``file_col``, so that one without rows
    to keep is recorded too.
    """
    spark = rows.sparkSession
    ledger = read_or_empty(spark, ledger_path, LEDGER_SCHEMA).where(F.col("target") == target)
    seen = ledger.select("file_name").distinct()
    fresh = rows.select(*columns, F.col(file_col).alias("_file"))
    load = write_load(fresh.join(seen.withColumnRenamed("file_name", "_file"), "_file", "left_anti"), table_path, None if month is None else F.col(month))
    counts = _all_loads(spark, table_path, load).groupBy(F.col("_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows_loaded"))
    new_files = files.select(F.col(file_col).alias("file_name")).distinct().join(seen, "file_name", "left_anti")
    _record_files(new_files, counts, ledger_path, target, loaded_at, load)
    added = read_or_empty(spark, ledger_path, LEDGER_SCHEMA).where((F.col("target") == target) & (F.col("load") == load))
    return added.select("file_name", F.col("rows_loaded").alias("rows_added"))


def loaded_rows(
    spark: SparkSession, table_path: str, ledger_path: str, target: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """The rows of every file in the ledger; of a table laid out by month, those of the months from ``start`` to ``end``."""
    named = read_or_empty(spark, ledger_path, LEDGER_SCHEMA).where(F.col("target") == target)
    named = named.groupBy(F.col("file_name").alias("_file")).agg(F.min("load").alias("load"))  # of two loads at once, the first counts
    rows = _all_loads(spark, table_path)
    if start is not None or end is not None:
        rows = rows.where(in_months(start, end))
    return rows.join(named, ["_file", "load"], "left_semi").drop("_file", "load", MONTH)


def replace_periods(
    rows: DataFrame,
    periods: DataFrame,
    files: DataFrame,
    table_path: str,
    ledger_path: str,
    target: str,
    loaded_at: dt.datetime,
    keys: Sequence[str] = ("country", "year", "month"),
) -> None:
    """Give each period in ``periods`` the ``rows`` it has, also when there are none; other periods stay.

    ``rows`` carry their file in ``source_file``; ``files`` (file_name) are recorded as loaded.
    """
    load = write_load(rows, f"{table_path}/rows", F.make_date("year", "month", F.lit(1)))
    counts = _all_loads(rows.sparkSession, f"{table_path}/rows", load).groupBy(F.col("source_file").alias("file_name"))
    periods.select(*keys, F.lit(load).alias("load")).write.mode("append").parquet(f"{table_path}/periods")
    _record_files(files.distinct(), counts.agg(F.count(F.lit(1)).alias("rows_loaded")), ledger_path, target, loaded_at, load)


def period_rows(
    spark: SparkSession, table_path: str, keys: Sequence[str] = ("country", "year", "month"), start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """The rows that each period holds now, of the months from ``start`` to ``end`` if given."""
    current = spark.read.parquet(f"{table_path}/periods").groupBy(*keys).agg(F.max("load").alias("load"))
    rows = _all_loads(spark, f"{table_path}/rows")
    if start is not None or end is not None:
        rows = rows.where(in_months(start, end))
    return rows.join(current, [*keys, "load"], "left_semi").drop("load", MONTH)
