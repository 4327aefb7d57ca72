"""Jobs and their operators on a few made-up rows with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kassaflow.operators.reshape import pivot_with_totals
from kassaflow.plans import finance, onsite, workforce
from kassaflow.plans.onsite_rules import settlement_rules
from kassaflow.streaming.loads import month_sums

DAY = dt.date(2024, 3, 5)


def tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


def rule_line(spark, **changes):
    line = {
        "store": "S", "sale_date": dt.date(2024, 1, 1), "item_category": "Sushi", "location_ns": "L9 X", "operating_department": "Kiosk", "department": "Kiosk",
        "customer_code_name": "C", "amount": 100.0, "unit_price": 10.0,
    } | changes
    kinds = {"sale_date": "date", "amount": "double", "unit_price": "double"}
    return spark.createDataFrame([tuple(line.values())], ", ".join(f"{k} {kinds.get(k, 'string')}" for k in line))


PLANT = "L102 Food Plant Keskus"


@pytest.mark.parametrize(("changes", "expected"), [
    ({}, (100.0, "L9 X", "Kiosk")),
    ({"store": "SUPERMAX AALHAMÄ"}, (94.44444, "L9 X", "Kiosk")),
    ({"store": "SUPERMAX AALHAMÄ", "item_category": "Poke"}, (100.0, "L9 X", "Kiosk")),
    ({"store": "SUPERMAX MELA"}, (108.8235, "L9 X", "Kiosk")),
    ({"store": "SUPERMAX MELA", "sale_date": dt.date(2023, 7, 31)}, (100.0, "L9 X", "Kiosk")),
    ({"store": "SUPERMAX MELA", "sale_date": None}, (100.0, "L9 X", "Kiosk")),
    ({"store": "MARKETTI NENLO", "sale_date": dt.date(2022, 11, 7)}, None),
    ({"store": "MARKETTI NENLO", "sale_date": dt.date(2022, 11, 6)}, (100.0, "L9 X", "Kiosk")),
    ({"store": "KULMAHALLI HALA"}, (100.0, PLANT, "Food Plant")),
    ({"operating_department": "Food Plant"}, (100.0, PLANT, "Food Plant")),
    ({"department": "Food Plant"}, (100.0, PLANT, "Food Plant")),
    ({"location_ns": "L3 Sushibar Lalo Marketti", "item_category": "Wokki"}, (100.0, "L72 Wokki Lalo", "Kiosk")),  # moved away, so its department stays
    ({"location_ns": "L3 Sushibar Lalo Marketti", "item_category": "Wokki", "sale_date": dt.date(2023, 8, 31)}, (100.0, "L3 Sushibar Lalo Marketti", "Kiosk")),
    ({"customer_code_name": "12 LAKEUDEN Osuuskauppa", "item_category": "Wokki"}, (100.0, "L2 Sushibar Pelsuoha Supermax", "Kiosk")),
])
def test_store_rules(spark, changes, expected):
    out = onsite.patch_lines(rule_line(spark, **changes), settlement_rules()).select("amount", "location_ns", "department").collect()
    assert [(round(r.amount, 6), r.location_ns, r.department) for r in out] == ([] if expected is None else [expected])


def test_shift_rows(spark):
    rows = [
        ("f", "05.03.2024", "1", "Kokki", "W1", "7,5", "Normal"), ("f", "05.03.2024", "2", "Manager", "W1", "2", "Illness of child"),
        ("f", "05.03.2024", "3", "Kokki", "W1", "0", "Normal"), ("f", "05.03.2024", "4", "Kokki", "W1", "1", "Holiday"),
        ("f", "05.03.2024", "5", "Kokki", "nowhere", "1", "Normal"), ("f", "32.03.2024", "6", "Kokki", "W1", "1", "Normal"), ("f", None, "7", "Kokki", "W1", "1", "Normal")]
    raw = spark.createDataFrame(rows, "file_name string, work_date string, employee_number string, occupational_title string, workplace string, duration string, working_hour_type string")
    stores = spark.createDataFrame([(1, "W1", 4), (2, "W1", 5), (3, "W1", None)], "sheet_row int, shift_workplace string, internal_id long")
    columns = ["employee_id", "job_title", "hour", "hour_type", "location_internal_id", "date"]
    assert tuples(workforce.shift_rows(raw, stores).select(columns)) == [("1", "Chef", 7.5, "Normal", 5, DAY), ("2", "Manager", 2.0, "Illness", 5, DAY)]
    assert [r.employee_id for r in workforce.shift_rows(raw, stores, dated=False).collect()] == ["6"]


def test_purchase_rows(spark):
    rows = [("f", "05.03.2024", "P", "V", "Fresh Fish", "1 234,125", "2", "KG"), ("f", "05.03.2024", "P", "V", "Rice", "10", "1,5", "Box"), ("f", "05.03.2024", "?", "V", "Rice", "1", "1", "kg"), ("f", "bad", "P", "V", "Rice", "1", "1", "kg")]
    raw = spark.createDataFrame(rows, "file_name string, voucher_date string, person string, supplier string, product_group string, net_amount string, item_count string, unit string")
    stores = spark.createDataFrame([(1, "P", 4)], "sheet_row int, bw_approver string, internal_id long")
    out = workforce.purchase_rows(raw, stores).select("product_category", "amount", "quantity", "unit", "location_internal_id", "date")
    assert tuples(out) == [("rice", 10.0, 1.5, "box", 4, DAY), ("salmon", 1234.12, 2.0, "kg", 4, dt.date(2024, 3, 12))]
    assert workforce.purchase_rows(raw, stores, dated=False).count() == 1


def test_finnish_bills(spark):
    rows = [("f", "05.03.2024", "1", "2000100 Aalhamä Oy", "4002 Raw", "€1 234,50", "12 Bar"), ("f", "5.3.24", "2", None, "4999 Other", "100 kr", "Bar"), ("f", "05.03.2024", "3", "2000165 Nentör Oy", "4002 Raw", "?", "7")]
    raw = spark.createDataFrame(rows, "file_name string, doc_date string, document_number string, vendor string, account string, amount_net string, location string")
    types = spark.createDataFrame([("FI-4002", "MATERIAL")], "account_id string, account_type string")
    out = workforce.vendor_invoice_rows(raw, types).select("inv_num", "account_id", "amount", "date", "vendor", "location_internal_id", "account_type", "vendor_type")
    assert tuples(out) == [
        ("1", "FI-4002", 1234.5, DAY, "2000100 Aalhamä Oy", 12, "Material", "Salmon"),
        ("2", "FI-4999", 10.0, None, "Not sure", None, None, "Other"),
        ("3", "FI-4002", None, DAY, "2000165 Nentör Oy", 7, "Material", "GC")]


def test_finnish_ledger_rows(spark):
    sheet = spark.createDataFrame(
        [("f", 1, 2024, 3, " 4000  - Materials - all", "€ 1 234,56", "0,00", "x", "x"), ("f", 2, 2024, 3, "Total costs", "1", "1", "x", "x"), ("f", 3, 2024, 3, "  ", "1", "1", "x", "x"),
         ("f", 4, 2024, 3, "5000 - Pay", "n/a", "-12,50", "x", "x"), ("f", 5, 2024, 3, "6000 - Rent", "1", "1", None, "x")],
        "file_name string, row_no int, period_year int, period_month int, financial_row string, l1_bar string, l22_shop string, no_location string, total string")
    columns = ["account_id", "amount", "year", "month", "location_id"]
    assert tuples(finance.finance_rows(sheet).select(columns)) == [("FI-4000", 1234.56, 2024, 3, 1), ("FI-5000", -12.5, 2024, 3, 22), ("FI-5000", None, 2024, 3, 1)]
    assert tuples(finance.finance_rows(sheet, negate=True).select(columns))[0] == ("FI-4000", -1234.56, 2024, 3, 1)


def test_pivot_with_totals(spark):
    rows = spark.createDataFrame([("L", "1", "a", 2.0), ("L", "1", "b", 3.0), ("L", "2", "a", 4.0), ("M", "1", "b", None)], "l string, day string, kind string, amount double")
    out = {(r.l, r.day): tuple(r)[2:] for r in pivot_with_totals(rows, ["l", "day"], ["l"], "day", "kind", ["a", "b"], "amount").collect()}
    assert out["L", "1"] == (2.0, 3.0, 5.0) and out["L", "Total"] == (6.0, 3.0, 9.0) and len(out) == 5


def test_lists_of_location_ids(spark):
    stores = spark.createDataFrame([(1, 5, "A"), (2, 5, "B"), (3, 6, "B"), (4, 5, "A"), (5, None, "C"), (6, 7, None)], "sheet_row int, internal_id long, location_ns string")
    maps = onsite.name_maps(stores)
    # the pair (5, A) counts in row 1, so B of row 2 is the last name of 5
    lists = spark.createDataFrame([([6, 5, 6],), ([],), (None,)], "ids_asked array<long>").crossJoin(maps)
    named = lists.withColumn("n", onsite.translated("ids_asked", F.col("names"), "location id"))
    assert [r.n for r in named.collect()] == [["B", "B", "B"], [], None]
    assert [r.i for r in named.select(onsite.translated("n", F.col("ids"), "name").alias("i")).collect()] == [[6, 6, 6], [], None]
    with pytest.raises(Exception, match="unknown location id: 7"):
        spark.createDataFrame([([5, 7],)], "ids_asked array<long>").crossJoin(maps).select(onsite.translated("ids_asked", F.col("names"), "location id")).collect()


def test_month_sums_add_up(spark):
    rows = [("S", DAY, 1.0, 2.0, None, dt.datetime(2024, 3, 9, 23)), ("S", dt.date(2024, 3, 30), None, 3.0, None, dt.datetime(2024, 4, 1)), ("s", None, 1.0, 1.0, 1.0, dt.datetime(2024, 4, 1))]
    lines = spark.createDataFrame(rows, "store string, sale_date date, quantity double, gross double, amount double, file_received_at timestamp")
    assert tuples(month_sums(lines)) == [("S", 2024, 3, 2, 1.0, 5.0, 0.0, dt.date(2024, 4, 1))]


def test_a_report_reads_the_files_of_its_months(spark, tmp_path):
    sheet = spark.createDataFrame([(f"f{m}", 2024, m) for m in range(1, 7)], "file_name string, period_year int, period_month int")
    rows = spark.createDataFrame([(f"f{m}", "FI-4000", float(m), 2024, m, 1) for m in range(1, 7)], "file_name string, account_id string, amount double, year int, month int, location_id int")
    finance.load_periods(rows, sheet, "FI", str(tmp_path))
    report = finance.finance_months(finance.period_rows(spark, f"{tmp_path}/financial_data", start=dt.date(2024, 3, 31), end=dt.date(2024, 4, 1)), [1])
    assert tuples(report) == [("FI-4000", 3.0, 2024, 3, 1, dt.date(2024, 3, 1), 1), ("FI-4000", 4.0, 2024, 4, 1, dt.date(2024, 4, 1), 2)]
    assert {f.split("month_start=")[1][:7] for f in report.inputFiles() if "month_start=" in f} >= {"2024-03", "2024-04"}


def test_vendor_class_sums(spark):
    bills = [("FI", DAY, 1, "GC", 30.0), ("FI", DAY, 1, "Other", 10.0), ("FI", DAY, 1, "Other", None), ("EE", DAY, 1, "GC", None), ("FI", None, 1, "GC", 5.0), ("FI", DAY, None, "GC", 5.0)]
    out = workforce.vendor_class_sums(spark.createDataFrame(bills, "country string, date date, location_internal_id long, vendor_type string, amount double"))
    assert tuples(out) == [("EE", 1, 2024, 3, "GC", 1, 0.0, None), ("FI", 1, 2024, 3, "GC", 1, 30.0, 75.0), ("FI", 1, 2024, 3, "Other", 2, 10.0, 25.0)]


def test_written_files_hold_what_is_set_aside(spark, small_dir, tmp_path):
    lines = onsite.onsite_invoice_lines(spark, small_dir, out_dir=f"{tmp_path}/a")
    written = spark.read.csv(f"{tmp_path}/a/invoice_lines", sep=";", header=True)
    assert written.count() == lines.count()
    assert written.select("source_file").distinct().count() == len(list((tmp_path / "a/invoice_lines").glob("source_file=*/*.csv")))
    assert spark.read.csv(f"{tmp_path}/a/rejects", sep=";", header=True).count() == onsite.onsite_rejects(spark, small_dir, f"{tmp_path}/b").count() > 0
    onsite.onsite_clean_lines(spark, small_dir, f"{tmp_path}/c")
    assert spark.read.csv(f"{tmp_path}/c/unreadable", sep=";", header=True).count() == onsite.onsite_quarantine(spark, small_dir).count()
