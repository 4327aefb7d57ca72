"""Reading the raw extracts and master sheets.

Each extract arrives as one Parquet table per source in a data folder.  Raw
fact rows can arrive twice (a file delivered again); such copies share their
file name and line number.  Few files hold copies, so these are found first, by
the line keys alone.  Only their lines are shuffled to remove the copies; those of
all other files are read as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.session import tasks_for
from kassaflow.sinks.stage import stage

# Line identity of each raw extract: rows equal on these columns are copies.
LINE_KEYS = {
    "store_sales_raw": ("source_file", "line_no"),
    "sales_ee_rows": ("file_name", "row_no"),
    "delivery_sheet": ("sheet_file", "sheet_row"),
    "finance_sheet": ("file_name", "row_no"),
    "shift_rows": ("file_name", "row_no"),
    "purchase_rows": ("file_name", "row_no"),
    "vendor_invoice_rows": ("file_name", "row_no"),
    "vendor_invoice_ee_rows": ("file_name", "row_no"),
    "finance_ee_rows": ("file_name", "row_no"),
    "sheets_no_rows": ("file_name", "row_no"),
}


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The table ``name`` of ``data_dir``, optionally projected to ``columns``."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def without_copies(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``lines`` with one row per ``keys``, of which the first names the file."""
    file = F.xxhash64(keys[0])  # two files of one hash are only looked at more closely
    # dealt out before they are counted, into parts that stay apart, so that no task keeps the keys of all it reads
    counts = lines.select(file.alias("_file"), *keys[1:]).repartition(tasks_for(lines), "_file", *keys[1:]).groupBy("_file", *keys[1:]).count()
    repeated = stage(counts.where("count > 1").select("_file").distinct(), "repeated-files")
    if repeated.isEmpty():
        return lines
    same = file == F.col("_file")
    copied = lines.join(repeated, same, "left_semi").repartition(*keys).dropDuplicates(list(keys))
    return lines.join(repeated, same, "left_anti").unionByName(copied)


def read_lines(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A raw extract with repeated deliveries of the same line removed."""
    return without_copies(read_table(spark, data_dir, name, columns), LINE_KEYS[name])
