"""Pipelines on the sample tables and on purpose-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from kassaflow.plans import finance, onsite
from kassaflow.plans.defaults import AS_OF_DATE


def test_invoice_lines_keys_and_numbering(spark, small_dir):
    lines = onsite.onsite_invoice_lines(spark, small_dir)
    rows = lines.collect()
    keys = [(r.source_file, r.line_no) for r in rows]
    assert len(keys) == len(set(keys))
    rejects = {(r.source_file, r.line_no) for r in onsite.onsite_rejects(spark, small_dir).collect()}
    assert not rejects & set(keys)
    ids = sorted({r.external_id for r in rows})
    assert ids == list(range(1, len(ids) + 1))
    # one store per invoice number within a file
    per_id = {}
    for r in rows:
        per_id.setdefault(r.external_id, set()).add((r.source_file, r.store))
    assert all(len(v) == 1 for v in per_id.values())


def test_totals_match_kept_lines(spark, small_dir):
    lines = onsite.onsite_invoice_lines(spark, small_dir).collect()
    totals = {r.source_file: r for r in onsite.onsite_total(spark, small_dir).collect()}
    for f in totals:
        mine = [r.amount for r in lines if r.source_file == f]
        assert totals[f].line_count == len(mine)
        assert abs(totals[f].total_ex_vat - sum(a for a in mine if a is not None)) < 0.01


def test_month_split_segment_and_half_week_texts(spark):
    # made-up report lines of one split customer whose week crosses a month end
    rows = [
        ("f1", 1, dt.datetime(2024, 2, 5), "S1", dt.date(2024, 1, 31), True),
        ("f1", 2, dt.datetime(2024, 2, 5), "S1", dt.date(2024, 2, 2), True),
        ("f1", 3, dt.datetime(2024, 2, 5), "S2", dt.date(2024, 2, 1), False),
        ("f1", 4, dt.datetime(2024, 2, 5), "S1", None, True),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no int, file_received_at timestamp, store string, sale_date date, split_month boolean")
    df = df.withColumns({
        "operating_department": F.lit("Food Kiosk Sushibar"), "customer_code_name": F.lit("C"),
        "location_ns": F.lit("L1 X"), "sales_item_id": F.lit(1).cast("bigint"), "amount": F.lit(1.0),
    })
    split = {r.source_file: r for r in onsite.month_split(df).collect()}["f1"]
    assert (split.month_count, split.first_month, split.second_month) == (3, None, None)
    two = df.where(F.col("sale_date").isNotNull())
    split = {r.source_file: r for r in onsite.month_split(two).collect()}["f1"]
    assert (split.month_count, split.first_month, split.second_month) == (2, 1, 2)
    kept = onsite.numbered_lines(two)
    seg = {r.line_no: (r.segment, r.position, r.external_id) for r in kept.collect()}
    assert seg[1] == (0, 0, 1) and seg[2] == (1, 0, 3) and seg[3] == (0, 0, 2)
    texts = {r.line_no: r for r in onsite.week_texts(kept, AS_OF_DATE).collect()}
    # ISO week 5 of the run year 2025 is Monday 27.01 .. Sunday 02.02
    assert texts[1].invoice_text == "27.01-31.01.2025 - Week 5"
    assert texts[2].invoice_text == "01.02-02.02.2025 - Week 5"
    assert texts[3].invoice_text == "27.01-02.02.2025 - Week 5"
    assert texts[1].first_half and not texts[2].first_half


def test_period_load_is_idempotent(spark, small_dir):
    once = finance.finance_fi_ingest(spark, small_dir).groupBy("year", "month").count().collect()
    twice = finance.period_replace_load(spark, small_dir).select("year", "month", "row_count").collect()
    assert once and sorted(map(tuple, twice)) == sorted(map(tuple, once))
