"""Delimited text exports with preamble lines, over-long lines and short lines.

Accounting and purchase systems export text files that start with a few
report-title lines, then a header line, then data.  Spark's CSV reader
cannot skip a per-file number of lines, so the file is read as text:

* each line has a row id that increases by one from line to line within a file
  split, so a file's lowest id (one small aggregate per file) tells which lines
  are its preamble and header, and data lines stay where they were read;
* every file's own header names its columns, in whatever order they come;
* a short line is padded with nulls, a line with more fields than its header is
  skipped.

Exports in other encodings than UTF-8, or with line breaks inside fields, are read
by ``kassaflow.sources.encoded``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.sinks.stage import stage


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )


def file_headers(lines: DataFrame, skip_lines: int, sep: str) -> DataFrame:
    """Per file: the id of its header line (``_head``) and the column names in it (``_names``)."""
    start = lines.where(F.col("_block") == 0)
    heads = start.groupBy("_file").agg((F.min("_id") + skip_lines).alias("_head"))
    named = start.join(heads, "_file").where(F.col("_id") == F.col("_head"))
    names = F.transform(F.split("value", F.concat(F.lit("\\Q"), F.lit(sep), F.lit("\\E"))), F.trim)
    return named.select("_file", "_head", names.alias("_names"))


def read_delimited(spark: SparkSession, path: str, sep: str, skip_lines: int = 0) -> DataFrame:
    """Data rows of every file at ``path`` as text columns named by the headers, plus ``source_path``.

    A column that a file's header lacks is null in its rows.  The different
    headers, a handful for one kind of export, come to the Spark driver.
    """
    lines = _lines(spark, path)
    heads = stage(file_headers(lines, skip_lines, sep), "headers")  # all files are read for them, so once
    kinds = [r[0] for r in heads.groupBy("_names").agg(F.min("_file").alias("_first")).orderBy("_first").select("_names").collect()]
    if not kinds:
        raise ValueError(f"no header line after {skip_lines} preamble lines in {path}")
    names = list(dict.fromkeys(n for kind in kinds for n in kind))
    width = max(len(kind) for kind in kinds)
    data = lines.join(heads, "_file").where(((F.col("_block") != 0) | (F.col("_id") > F.col("_head"))) & (F.length(F.trim("value")) > 0))
    bare = F.regexp_replace("value", '"[^"]*"', "")  # separators inside quotes part nothing
    fields = F.length(bare) - F.length(F.translate(bare, sep, "")) + 1
    schema = ", ".join(f"c{i} string" for i in range(width))
    cells = data.where(fields <= F.size("_names")).select(
        F.col("_file").alias("source_path"), "_names", F.from_csv("value", schema, {"sep": sep, "escape": '"'}).alias("_r"))
    cells = cells.withColumn("_cells", F.array(*[F.col(f"_r.c{i}") for i in range(width)]))
    place = lambda name: F.array_position("_names", F.lit(name)).cast("int") - 1
    return cells.select("source_path", *[F.when(place(n) >= 0, F.get("_cells", place(n))).alias(n) for n in names])
