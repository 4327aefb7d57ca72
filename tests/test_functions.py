"""Column functions on built rows, including the laws the invoices rely on."""

import datetime as dt

from pyspark.sql import functions as F

from kassaflow.functions import (
    calendar_columns,
    capitalize,
    currency_amount,
    iso_week_monday,
    locale_number,
    number_text,
    plain_week_monday,
    report_date,
    round_half_even,
    row_hash,
)


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_locale_number(spark):
    rows = one_column(spark, ["1 234,5", "-5,00", "0", "n/a", None]).select(locale_number("x")).collect()
    assert [r[0] for r in rows] == [1234.5, -5.0, 0.0, None, None]


def test_currency_amount(spark):
    values = ["€1 234,50", "1'234,50", "100 kr", "12 345,00 kr", "x", None]
    rows = one_column(spark, values).select(currency_amount("x")).collect()
    assert [r[0] for r in rows] == [1234.5, 1234.5, 10.0, 1234.5, None, None]


def test_report_date(spark):
    values = ["2024-01-05", "20240105", "5.1.2024", "05.01.2024", "31.01.2024", "2024-02-30", "n/a", "32.13.2024", None]
    rows = one_column(spark, values).select(report_date("x")).collect()
    d = dt.date(2024, 1, 5)
    assert [r[0] for r in rows] == [d, d, d, d, dt.date(2024, 1, 31), None, None, None, None]


def test_half_even_and_number_text(spark):
    values = [0.125, 100.0, 1e7, 1234.5, 0.1, None]
    df = one_column(spark, values, "double").select(number_text(round_half_even("x")))
    assert [r[0] for r in df.collect()] == ["0,12", "100,0", "10000000,0", "1234,5", "0,1", "nan"]


def test_half_even_is_done_in_double_arithmetic(spark):
    # 2.675 * 100 is exactly 267.5 in doubles, which rounds to the even 268.
    df = one_column(spark, [2.675], "double").select(round_half_even("x"))
    assert df.first()[0] == 2.68


def test_week_bounds(spark):
    df = spark.createDataFrame([(2025, 5), (2024, 1)], "y int, w int")
    rows = df.select(iso_week_monday("y", "w"), plain_week_monday("y", "w")).collect()
    assert rows[0][0] == dt.date(2025, 1, 27) and rows[0][1] == dt.date(2025, 2, 3)
    assert rows[1][0] == dt.date(2024, 1, 1)


def test_calendar_columns_use_calendar_year(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),)], "d date")
    row = df.select(*[c.alias(n) for n, c in calendar_columns("d").items()]).first()
    assert (row.week, row.month, row.quarter, row.year) == (1, 12, 4, 2024)


def test_capitalize_and_hash(spark):
    df = spark.createDataFrame([("OTHER COST", None)], "a string, b string")
    row = df.select(capitalize("a"), row_hash("a", "b")).first()
    assert row[0] == "Other cost"
    import hashlib

    assert row[1] == hashlib.sha256("OTHER COST|nan".encode()).hexdigest()


def test_null_is_not_a_number_flag(spark):
    df = one_column(spark, ["1,5", "abc", None]).select(locale_number("x").alias("v"), F.col("x"))
    assert [r.v for r in df.collect()] == [1.5, None, None]
