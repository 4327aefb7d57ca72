"""Streaming loads of on-site sales reports and work-shift exports, and monthly sales kept up to date by them.

Each load reads files of the raw extract's shape from a landing folder and
applies the row-wise part of its batch job: on-site lines are parsed and
enriched (unreadable numbers are kept out and go to a quarantine folder),
shift rows are cleaned and mapped to locations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.plans import onsite, workforce
from kassaflow.plans.defaults import AS_OF_TIME
from kassaflow.streaming.file_ingest import read_target, run_file_stream

ONSITE_STREAM_COLUMNS = [
    "source_file", "line_no", "store", "sale_date", "gross", "quantity", "location_ns", "sales_item_id", "amount",
]

MONTH_FIGURES = ["quantity", "gross", "amount"]


def onsite_line_transform(stores: DataFrame, products: DataFrame, customers: DataFrame, quarantine_dir: str):
    """Row-wise on-site parsing and enrichment for one micro-batch."""

    def transform(raw: DataFrame, batch_id: int) -> DataFrame:
        inputs = onsite.OnsiteInputs(raw=raw, stores=stores, products=products, customers=customers)
        parsed = onsite.parse_lines(raw)
        onsite.quarantine_lines(parsed).write.mode("overwrite").parquet(f"{quarantine_dir}/_batch={batch_id}")
        return onsite.enrich_lines(parsed, inputs).select(*ONSITE_STREAM_COLUMNS)

    return transform


def load_onsite_stream(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    stores: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    raw_schema,
) -> DataFrame:
    """Process newly landed report files; returns everything loaded so far."""
    run_file_stream(
        spark,
        landing_dir,
        raw_schema,
        onsite_line_transform(stores, products, customers, f"{work_dir}/quarantine"),
        ["source_file", "line_no"],
        work_dir,
    )
    return read_target(spark, work_dir, ONSITE_STREAM_COLUMNS)


def month_sums(lines: DataFrame) -> DataFrame:
    """Per store and month of sale: lines, sums and last arrival.  Sums of sums are those of all lines."""
    dated = lines.where(F.col("sale_date").isNotNull())
    return dated.groupBy("store", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in MONTH_FIGURES],
        F.max(F.to_date("file_received_at")).alias("last_arrival"),
    )


def load_store_months(
    spark: SparkSession, landing_dir: str, work_dir: str, stores: DataFrame, products: DataFrame, customers: DataFrame, raw_schema
) -> DataFrame:
    """Take in newly landed report files; returns the monthly sales per store over all files so far.

    Every batch adds the sums of its own lines, so late lines reach their month and
    earlier files aren't counted again.
    """

    def transform(raw: DataFrame, batch_id: int) -> DataFrame:
        return month_sums(onsite.clean_lines(onsite.OnsiteInputs(raw=raw, stores=stores, products=products, customers=customers)))

    run_file_stream(spark, landing_dir, raw_schema, transform, ["source_file", "line_no"], work_dir)
    keys = ["store", "year", "month"]
    sums = read_target(spark, work_dir, [*keys, "line_count", *MONTH_FIGURES, "last_arrival"])
    return sums.groupBy(*keys).agg(
        F.sum("line_count").alias("line_count"), *[F.sum(c).alias(c) for c in MONTH_FIGURES], F.max("last_arrival").alias("last_arrival"))


def load_shift_stream(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    stores: DataFrame,
    raw_schema,
    as_of: dt.datetime = AS_OF_TIME,
) -> DataFrame:
    """Process newly landed work-shift files; returns the shift rows loaded so far."""

    def transform(raw: DataFrame, batch_id: int) -> DataFrame:
        return workforce.shift_rows(raw, stores, as_of).select(*workforce.SHIFT_COLUMNS)

    run_file_stream(
        spark,
        landing_dir,
        raw_schema,
        transform,
        ["file_name", "row_no"],
        work_dir,
    )
    return read_target(spark, work_dir, workforce.SHIFT_COLUMNS).withColumn(
        "upload_time", F.col("upload_time").cast("timestamp")
    )
