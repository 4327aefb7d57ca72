"""Finance loads: monthly profit-and-loss sheets as long rows per account and location.

A Finnish sheet has one text amount column per location (``l<n>_<name>``),
plus ``no_location`` and ``total``.  The load keeps complete rows with an
all-digit account, unpivots only the location columns (chosen by name
before the unpivot, so the helper columns are never turned into rows),
cleans the amount text and drops zero amounts.

A country's period (year, month) is replaced by each sheet loaded for it, in
file name order.  Instead of loading the sheets one after another, the load
picks the last sheet of each period up front and writes all periods at once
(see ``kassaflow.sinks.tables``): the result equals the sequential loads, and a
rerun changes nothing.

Norwegian statements replace periods likewise.  Estonian ledger sheets carry a
column per month end and no period of their own; each file is added once.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.functions.numbers import amount_cell_number, round_half_even
from kassaflow.functions.text import split_first
from kassaflow.operators.reshape import wide_to_long
from kassaflow.plans.defaults import AS_OF_TIME
from kassaflow.session import new_work_dir
from kassaflow.sinks.tables import append_new_files, loaded_rows, period_rows, replace_periods
from kassaflow.sources.tables import read_lines, read_table

# Location amount columns: 'l', one to three digits, '_', a name.
LOCATION_COLUMN = re.compile(r"^l([0-9]{1,3})_.+$")
SHEET_ID_COLUMNS = ["file_name", "row_no", "period_year", "period_month", "financial_row"]
FINANCE_COLUMNS = ["account_id", "amount", "year", "month", "location_id"]
ADJUSTMENT_RECORD_TYPE = "opening costs"

# Month-end columns of the Estonian ledger sheets, and the location of the Norwegian statements.
MONTH_END_COLUMN = re.compile(r"^d_[0-9]{2}_[0-9]{2}_[0-9]{4}$")
NO_LOCATION = 85

# Days in whose months the ledger report starts and ends by default.
FINANCE_REPORT_START = dt.date(2022, 11, 15)
FINANCE_REPORT_END = dt.date(2024, 2, 10)

# First digit of an account number and the part of the statement it belongs to.
STATEMENT_PARTS = {"sales": ["3"], "material": ["4"], "staff": ["5"], "other": ["6", "7", "8"]}
# Percent of sales above which a cost is too high.
COST_LIMITS = {"material": 35, "staff": 35, "other": 5}


def location_columns(sheet: DataFrame) -> list[tuple[str, int]]:
    """(column name, location id) of every location amount column of the sheet."""
    out = []
    for name in sheet.columns:
        m = LOCATION_COLUMN.match(name)
        if m:
            out.append((name, int(m.group(1))))
    return out


def unpivot_locations(sheet: DataFrame) -> DataFrame:
    """One row per sheet row and location column, cell text kept as it is."""
    names = [n for n, _ in location_columns(sheet)]
    return wide_to_long(sheet, SHEET_ID_COLUMNS, names, "location_column", "amount_text")


def account_of(financial_row: str = "financial_row"):
    """Trimmed text before the first ' - ' of the financial row."""
    head, _ = split_first(financial_row, " - ")
    return F.trim(head)


def finance_rows(sheet: DataFrame, negate: bool = False) -> DataFrame:
    """Long finance rows with ``file_name`` kept; ``negate`` gives the opening-cost adjustment."""
    cleaned = sheet.withColumn(
        "financial_row", F.when(F.col("financial_row") == "  ", F.lit(None)).otherwise(F.col("financial_row"))
    )
    complete = cleaned.where(F.greatest(*[F.col(c).isNull() for c in cleaned.columns]) == F.lit(False))
    with_account = complete.withColumn("_account", account_of()).where(F.col("_account").rlike(r"^[0-9]+$"))
    names = [n for n, _ in location_columns(sheet)]
    long = wide_to_long(
        with_account, ["file_name", "period_year", "period_month", "_account"], names, "location_column", "amount_text"
    )
    value = amount_cell_number("amount_text")
    if negate:
        value = F.lit(-1) * value
    long = long.withColumn("amount", round_half_even(value)).where(~F.col("amount").eqNullSafe(0.0))
    return long.select(
        "file_name",
        F.concat(F.lit("FI-"), F.col("_account").cast("bigint").cast("string")).alias("account_id"),
        "amount",
        F.col("period_year").alias("year"),
        F.col("period_month").alias("month"),
        F.regexp_extract("location_column", r"^l([0-9]{1,3})_", 1).cast("int").alias("location_id"),
    )


def last_sheet_per_period(sheet: DataFrame) -> DataFrame:
    """The file that a load in file name order leaves in each period."""
    return sheet.groupBy(F.col("period_year").alias("year"), F.col("period_month").alias("month")).agg(
        F.max("file_name").alias("file_name")
    )


def load_periods(
    rows: DataFrame, sheet: DataFrame, country: str, warehouse_dir: str, target: str = "financial_data",
    as_of: dt.datetime = AS_OF_TIME,
) -> DataFrame:
    """Replace every period the sheets carry for ``country`` with its last sheet's rows; returns the table."""
    winners = last_sheet_per_period(sheet)
    current = rows.join(winners, ["year", "month", "file_name"], "left_semi").withColumn("country", F.lit(country))
    table = f"{warehouse_dir}/{target}"
    replace_periods(
        current.withColumnRenamed("file_name", "source_file"), winners.withColumn("country", F.lit(country)),
        sheet.select("file_name"), table, f"{warehouse_dir}/ledger", target, as_of,
    )
    return period_rows(sheet.sparkSession, table)


def load_finance(sheet: DataFrame, warehouse_dir: str) -> DataFrame:
    """Load Finnish sheets into the finance table."""
    return load_periods(finance_rows(sheet), sheet, "FI", warehouse_dir)


def finance_ee_rows(sheet: DataFrame) -> DataFrame:
    """Long rows (plus ``file_name``) of Estonian ledger sheets: one per account and month end.

    An empty cell or account code reads as 0, and amounts of 0 are dropped; text
    in place of a number stays as a null amount.
    """
    months = [c for c in sheet.columns if MONTH_END_COLUMN.match(c)]
    filled = sheet.withColumn("account_id", F.concat(F.lit("EE-"), F.coalesce("account_code", F.lit("0"))))
    long = wide_to_long(filled, ["file_name", "location_id", "account_id"], months, "month_end", "amount_text").where(F.col("amount_text").isNotNull())
    day = F.to_date("month_end", "'d_'dd_MM_yyyy")
    long = long.withColumn("amount", F.col("amount_text").try_cast("double")).where(~F.col("amount").eqNullSafe(0.0))
    return long.select("file_name", "account_id", "amount", F.year(day).alias("year"), F.month(day).alias("month"), F.col("location_id").cast("int").alias("location_id"))


def finance_no_rows(sheet: DataFrame) -> DataFrame:
    """Rows (plus ``file_name``) of Norwegian income statements.

    The first four characters of a line are its account; headings and sums have
    none and are left out, as are lines without an amount or with 0.  Text in
    place of a number stays as a null amount.
    """
    lines = sheet.where(F.col("col_02").isNotNull()).withColumn("_account", F.trim(F.left("col_01", F.lit(4))))
    lines = lines.where(F.col("_account").rlike("^[0-9]+$")).withColumn("amount", F.col("col_02").try_cast("double"))
    return lines.where(~F.col("amount").eqNullSafe(0.0)).select(
        "file_name",
        F.concat(F.lit("NO-"), F.col("_account").cast("int").cast("string")).alias("account_id"),
        "amount",
        F.col("period_year").alias("year"),
        F.col("period_month").alias("month"),
        F.lit(NO_LOCATION).alias("location_id"),
    )


def month_statement(rows: DataFrame) -> DataFrame:
    """Sales, costs and profit per location and month, with their rates of sales and bands.

    Accounts outside the statement's parts are left out.  A sum without amounts is
    0; rates are null where there are no sales, and a null rate has no band.
    """
    digit = F.substring(F.substring_index("account_id", "-", -1), 1, 1)
    rows = rows.withColumn("_part", digit).where(F.col("_part").isin([d for part in STATEMENT_PARTS.values() for d in part]))
    sums = rows.groupBy(F.col("location_id").cast("bigint").alias("location_id"), "year", "month").agg(
        *[F.coalesce(F.sum(F.when(F.col("_part").isin(digits), F.col("amount"))), F.lit(0.0)).alias(name) for name, digits in STATEMENT_PARTS.items()]
    )
    sums = sums.withColumn("profit", F.expr("sales - material - staff - other"))
    figures = [*STATEMENT_PARTS, "profit"]
    sums = sums.withColumns({name: round_half_even(name) + F.lit(0.0) for name in figures})
    rates = sums.withColumns({f"{name}_rate": F.try_divide(F.lit(100.0) * F.col(name), F.col("sales")) for name in figures[1:]})
    bands = {
        f"{name}_band": F.when(F.col(f"{name}_rate") > limit, "bad").when(F.col(f"{name}_rate") > 0, "good").otherwise("none")
        for name, limit in COST_LIMITS.items()
    }
    bands["profit_band"] = F.when(F.col("profit_rate") > 0, "good").when(F.col("profit_rate") < 0, "bad").otherwise("none")
    return rates.withColumns(bands)


# ---------------------------------------------------------------- query-level jobs


def _sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "finance_sheet")


def location_column_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location amount columns of the finance sheet with their location ids (from the schema)."""
    sheet = read_table(spark, data_dir, "finance_sheet")
    return spark.createDataFrame(location_columns(sheet), "column_name string, location_id int")


def finance_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finance sheet as one row per sheet row and location column."""
    return unpivot_locations(_sheet(spark, data_dir)).select(
        "file_name", "row_no", "period_year", "period_month", "financial_row", "location_column", "amount_text"
    )


def nonzero_row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long finance rows with a non-zero account and a non-zero (or unknown) amount."""
    long = unpivot_locations(_sheet(spark, data_dir))
    head, _ = split_first("financial_row", " - ")
    with_account = long.withColumn("_account", F.trim(head)).where(F.col("_account").rlike(r"^[0-9]+$"))
    out = with_account.select(
        "file_name",
        "row_no",
        "location_column",
        F.col("_account").cast("bigint").alias("account"),
        amount_cell_number("amount_text").alias("amount"),
    )
    return out.where((F.col("account") != 0) & ~F.col("amount").eqNullSafe(0.0))


def finance_fi_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every Finnish sheet into a fresh finance table, each period holding its last sheet."""
    return load_finance(_sheet(spark, data_dir), new_work_dir(spark, "finance-warehouse")).select(*FINANCE_COLUMNS)


def finance_months(table: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Ledger rows of the chosen locations (all when not given) with the first day of their month and its quarter."""
    rows = table if ids is None else table.where(F.col("location_id").isin(ids))
    quarter = F.expr("(month - 1) div 3 + 1").cast("int")
    return rows.select("account_id", "amount", "year", "month", "location_id", F.make_date("year", "month", F.lit(1)).alias("month_start"), quarter.alias("quarter"))


def finance_report_read(
    spark: SparkSession, data_dir: str, ids: list[int] | None = None, start: dt.date = FINANCE_REPORT_START, end: dt.date = FINANCE_REPORT_END
) -> DataFrame:
    """The ledger of the chosen locations in the months from that of ``start`` to that of ``end``; only the files of these are read."""
    warehouse = new_work_dir(spark, "finance-warehouse")
    load_finance(_sheet(spark, data_dir), warehouse)
    return finance_months(period_rows(spark, f"{warehouse}/financial_data", start=start, end=end), ids)


def finance_fi_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sheets as opening-cost adjustments (negated amounts) into a fresh adjustment table."""
    sheet = _sheet(spark, data_dir)
    rows = finance_rows(sheet, negate=True).withColumn("record_type", F.lit(ADJUSTMENT_RECORD_TYPE))
    table = load_periods(rows, sheet, "FI", new_work_dir(spark, "finance-warehouse"), "financial_data_adjustment")
    return table.select(*FINANCE_COLUMNS, "record_type")


def finance_ee_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Estonian ledger sheets into a fresh finance table, each file once."""
    sheet, warehouse = read_lines(spark, data_dir, "finance_ee_rows"), new_work_dir(spark, "finance-warehouse")
    table, ledger = f"{warehouse}/financial_data_ee", f"{warehouse}/ledger"
    append_new_files(finance_ee_rows(sheet), sheet, "file_name", table, ledger, "financial_data_ee", AS_OF_TIME, FINANCE_COLUMNS)
    return loaded_rows(spark, table, ledger, "financial_data_ee").select(*FINANCE_COLUMNS)


def finance_no_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Norwegian income statements into a fresh finance table, each period holding its last one."""
    sheet = _no_statements(spark, data_dir)
    return load_periods(finance_no_rows(sheet), sheet, "NO", new_work_dir(spark, "finance-warehouse")).select(*FINANCE_COLUMNS)


def _no_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "sheets_no_rows").where(F.col("sheet_kind") == "finance")


def location_month_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly income statement per location over the sheets of all three countries."""
    rows = finance_fi_ingest(spark, data_dir).unionByName(finance_ee_ingest(spark, data_dir)).unionByName(finance_no_ingest(spark, data_dir))
    return month_statement(rows)


def period_replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sheets twice into one finance table and summarise each period's content."""
    sheet, warehouse = _sheet(spark, data_dir), new_work_dir(spark, "finance-warehouse")
    load_finance(sheet, warehouse)
    table = load_finance(sheet, warehouse)
    return table.groupBy("year", "month").agg(
        F.max("source_file").alias("source_file"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").alias("amount_total"),
    ).select("year", "month", "source_file", "row_count", "amount_total")
