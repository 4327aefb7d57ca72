"""Loads of the three countries, against results worked out by hand (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kassaflow.plans import finance, workforce
from kassaflow.plans.defaults import AS_OF_TIME
from kassaflow.sinks.tables import append_new_files, loaded_rows

DAY = dt.date(2024, 3, 5)


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_estonian_ledger_months_become_rows(spark):
    sheet = spark.createDataFrame(
        [("f", 103, "3000", "12.5", "0"), ("f", 103, None, None, "7"), ("f", 103, "4000", "puudub", "0.00")],
        "file_name string, location_id long, account_code string, d_31_01_2022 string, d_28_02_2022 string")
    assert tuples(finance.finance_ee_rows(sheet).drop("file_name")) == [
        ("EE-0", 7.0, 2022, 2, 103), ("EE-3000", 12.5, 2022, 1, 103), ("EE-4000", None, 2022, 1, 103)]


def test_norwegian_statement_lines(spark):
    lines = [("3000 Salg", "10.5"), ("400 Varer", "2"), ("Sum", "9"), (None, "1"), ("5000 Lønn", "0"), ("6000 Leie", None), ("7000 Bil", "x")]
    sheet = spark.createDataFrame([("f", 2024, 3, *x) for x in lines], "file_name string, period_year int, period_month int, col_01 string, col_02 string")
    assert tuples(finance.finance_no_rows(sheet).drop("file_name")) == [
        ("NO-3000", 10.5, 2024, 3, 85), ("NO-400", 2.0, 2024, 3, 85), ("NO-7000", None, 2024, 3, 85)]


def test_month_statement(spark):
    rows = [("FI-3000", 200.0, 1), ("FI-4002", 80.0, 1), ("FI-5000", 20.0, 1), ("EE-6100", 6.0, 1), ("NO-8050", 4.0, 1), ("NO-9000", 99.0, 1), ("FI-4000", 1.0, 2), ("FI-900", 5.0, 3)]
    out = finance.month_statement(spark.createDataFrame([(a, x, 2024, 3, i) for a, x, i in rows], "account_id string, amount double, year int, month int, location_id int"))
    assert tuples(out) == [
        (1, 2024, 3, 200.0, 80.0, 20.0, 10.0, 90.0, 40.0, 10.0, 5.0, 45.0, "bad", "good", "good", "good"),
        (2, 2024, 3, 0.0, 1.0, 0.0, 0.0, -1.0, None, None, None, None, "none", "none", "none", "none"),
    ]


def test_last_sheet_without_rows_empties_its_period_of_its_country(spark, tmp_path):
    def sheets(*names):
        return spark.createDataFrame([(n, 2024, m) for n, m in names], "file_name string, period_year int, period_month int")

    def rows(*items):
        return spark.createDataFrame([(f, "X", a, 2024, m, 1) for f, a, m in items], "file_name string, account_id string, amount double, year int, month int, location_id int")

    load = lambda r, s, country: finance.load_periods(r, s, country, str(tmp_path))
    load(rows(("a", 1.0, 1), ("b", 2.0, 2)), sheets(("a", 1), ("b", 2)), "FI")
    load(rows(("n", 5.0, 1)), sheets(("n", 1)), "NO")
    table = load(rows(), sheets(("c", 1)), "FI")
    assert tuples(table.select("country", "month", "amount")) == [("FI", 2, 2.0), ("NO", 1, 5.0)]
    assert {r.file_name for r in spark.read.parquet(f"{tmp_path}/ledger").collect()} == {"a", "b", "c", "n"}


def test_files_load_once_also_when_they_keep_no_row(spark, tmp_path):
    table, ledger = f"{tmp_path}/t", f"{tmp_path}/ledger"
    files = spark.createDataFrame([("2024",), ("2025",)], "file string")
    rows = spark.createDataFrame([("2024", 1), ("2024", 2)], "file string, x int")
    load = lambda: append_new_files(rows, files, "file", table, ledger, "t", AS_OF_TIME, ["x"])
    assert tuples(load()) == [("2024", 2), ("2025", 0)]
    assert tuples(load()) == []
    rows.select("x", F.col("file").alias("_file")).write.parquet(f"{table}/load=at-stopped")  # a load that stopped before its entry
    assert tuples(loaded_rows(spark, table, ledger, "t")) == [(1,), (2,)]


def test_estonian_bills(spark):
    bills = spark.createDataFrame(
        [("f", "Järto Kala OÜ", "1", "5.3.2024", 120.0, None), ("f", "OY Lolah Kyla AB", "2", "05.03.2024", 120.0, "Sushibar Kinieky"), ("f", None, "3", "bad", 12.0, "Kontor")],
        "file_name string, vendor string, doc_no string, tr_date string, invoice_total double, department string")
    out = workforce.vendor_invoice_ee_rows(bills).select("inv_num", "account_id", "amount", "date", "location_internal_id", "vendor_type")
    assert tuples(out) == [("1", "EE-4002", 100.0, DAY, 103, "Salmon"), ("2", "EE-4002", 120.0, DAY, 310, "GC"), ("3", "EE-4395", 10.0, None, None, "Other")]


def test_salmon_orders_join_stores_without_regard_to_case(spark):
    orders = spark.createDataFrame(
        [(DAY, "kauppa A", "LOHI pala", 2.0, 10.0), (DAY, "KAUPPA A", "Savulohi", None, 10.0), (DAY, "kauppa A", "Siika", 1.0, 1.0), (DAY, "kauppa B", "lohi", 1.0, 1.0), (None, "kauppa A", "lohi", 1.0, 1.0)],
        "date date, customer string, product string, quantity double, price double")
    stores = spark.createDataFrame([(1, "KAUPPA A", 4), (2, "Kauppa a", 5)], "sheet_row int, ketjuyksikko string, internal_id long")
    located = workforce.located_orders(orders, stores)
    bought = spark.createDataFrame([("salmon", 5, DAY, 7.5), ("rice", 6, DAY, 1.0)], "product_category string, location_internal_id long, date date, amount double")
    assert tuples(workforce.salmon_supply(bought, located)) == [(5, 2024, 3, 7.5, 20.0, 2.0, 27.5)]
    assert {r.amount for r in workforce.orders_as_purchases(located).collect()} == {20.0, None}


@pytest.mark.parametrize(("bought", "billed", "status"), [([5.0, 1.0], [6.0], "equal"), ([5.0], [4.5], "differs"), ([5.0], [], "no bill"), ([], [5.0], "no purchase")])
def test_purchases_against_bills(spark, bought, billed, status):
    side = lambda amounts: spark.createDataFrame([("V", 1, DAY, a) for a in amounts] + [(None, 1, DAY, 9.0)], "vendor string, location_internal_id long, date date, amount double")
    total = (sum(bought), sum(billed))
    assert tuples(workforce.purchases_against_bills(side(bought), side(billed).fillna("Not sure"))) == [("V", 1, 2024, 3, *total, total[0] - total[1], status)]
