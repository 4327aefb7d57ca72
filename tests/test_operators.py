"""Operators against brute-force versions on built rows (with odd rows: nulls, ties, repeats)."""

import random
from pyspark.sql import functions as F

from kassaflow.operators import Rule, apply_rules, lookup, pivot_with_totals
from kassaflow.plans.onsite import patch_lines, placed_lines
from kassaflow.session import tasks_for
from kassaflow.sources.tables import without_copies

from compare import assert_same_rows


def test_only_files_with_copies_are_shuffled(spark):
    rows = [(f, n, f"{f}{n}") for f in ("a", "b", None) for n in (1, 2, None)]
    df = spark.createDataFrame(rows, "f string, n int, v string")
    once = without_copies(df, ["f", "n"])
    assert "Exchange" not in once._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(once.collect(), rows)
    again = df.union(df.where("f = 'b'")).union(df.where("f is null"))
    assert_same_rows(without_copies(again, ["f", "n"]).collect(), rows)


def test_rules_apply_in_order_and_null_tests_are_false(spark):
    df = spark.createDataFrame([(1, "x", 10.0), (2, None, 10.0), (3, "y", 10.0)], "id int, k string, amount double")
    rules = [
        Rule("scale", F.col("k") == "x", scale={"amount": 2.0}),
        Rule("move", F.col("amount") > 15, set={"k": "moved"}),
        Rule("never", F.col("k") == "x", set={"amount": 0.0}),
        Rule("drop", F.col("k") == "y", drop=True),
    ]
    got = apply_rules(df, rules).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "moved", 20.0), (2, None, 10.0)]


def test_lookup_last_row_wins_and_null_keys(spark):
    dim = spark.createDataFrame(
        [(1, "a", "old"), (2, "a", None), (3, None, "nullkey1"), (4, None, "nullkey2"), (5, "b", "bee")],
        "sheet_row int, k string, v string",
    )
    fact = spark.createDataFrame([("a",), ("b",), (None,), ("zz",)], "k string")
    plain = {r.k: r.v for r in lookup(fact, dim, {"k": "k"}, {"v": "v"}).collect()}
    assert plain == {"a": None, "b": "bee", None: None, "zz": None}
    safe = {r.k: r.v for r in lookup(fact, dim, {"k": "k"}, {"v": "v"}, null_safe=True).collect()}
    assert safe[None] == "nullkey2"


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filter_after_rules_does_not_repeat_them(spark):
    lines = spark.range(6).select(F.when(F.col("id") != 2, F.concat(F.lit("g"), "id")).alias("g"))
    rules = [Rule("moved", F.col("g") == "g1", set={"g": "elsewhere"}), Rule("dropped", F.col("g") == "g3", drop=True)]
    got = patch_lines(lines, rules).where(F.col("g").isNotNull())
    assert _plan(got).count("elsewhere") == 1
    assert sorted(r.g for r in got.collect()) == ["elsewhere", "g0", "g4", "g5"]


def test_pivot_reads_facts_once(spark):
    facts = spark.range(8).select((F.col("id") % 2).cast("string").alias("l"), F.when(F.col("id") > 1, "Total").alias("day"), F.lit("a").alias("kind"), F.lit(1.5).alias("x"))
    got = pivot_with_totals(facts, ["l", "day"], ["l"], "day", "kind", ["a", "b"], "x")
    assert _plan(got).count("Range (") == 1
    # a label that reads like the Total row's stays a row of its own
    assert_same_rows(got.collect(), [(l, day, x, 0.0, x) for l in "01" for day, x in ((None, 1.5), ("Total", 4.5), ("Total", 6.0))])


def test_lines_of_a_task_do_not_grow_with_the_extract(spark):
    lines = spark.range(900).selectExpr(
        "concat('f', id % 300) source_file", "int(id) line_no", "timestamp'2024-01-01' file_received_at", "'s' store", "date'2024-01-01' sale_date",
        "false split_month", "'Sushi' operating_department", "'c' customer_code_name", "'l' location_ns", "1L sales_item_id")
    placed = placed_lines(lines, [], tasks_for(lines, 50))
    held = placed.groupBy(F.spark_partition_id()).count().select(F.max("count")).first()[0]
    assert placed.count() == 900 and held < 150  # 225 and more with the session's four parts


def test_copies_are_counted_by_more_tasks_in_a_larger_extract(spark, monkeypatch):
    asked = []
    monkeypatch.setattr("kassaflow.sources.tables.tasks_for", lambda lines: asked.append(tasks_for(lines, 50)) or asked[-1])
    lines = spark.range(900).selectExpr("concat('f', id % 3) f", "id div 3 n")
    assert without_copies(lines.union(lines.where("f = 'f1'")), ["f", "n"]).count() == 900 and asked == [24]
