"""On-site sales settlement: weekly store sales reports to numbered invoice lines.

Each report file (``source_file``) is one settlement run.  The job

1. removes repeated deliveries of a line and lines missing a required cell,
2. reads Finnish numbers and mixed-format dates (unreadable numbers go to a
   quarantine set),
3. enriches lines from the store, product and customer sheets (last sheet
   row wins) and computes the commission-adjusted amount ex VAT,
4. applies the dated store rules,
5. splits a split-customer week that crosses a month end into two segments,
   numbers line positions per (file, segment, store), removes lines that
   cannot be invoiced, and gives each run of equal store an invoice number,
6. adds week texts, invoice and due dates and delivery addresses, and
7. writes the invoice lines as one semicolon CSV per report file, the
   rejects beside them, and the total per file.

Lookups are broadcast joins of size-checked sheets.  Lines are shuffled once, by
report file, and numbered within it; a small table with a row per file carries
the invoice numbers on (``kassaflow.operators.ranking``).  A dominant store is
spread over the tasks of its files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassaflow.functions.dates import calendar_columns, iso_week_monday, plain_week_monday, report_date, week_text
from kassaflow.functions.numbers import finite_or_zero, is_bad_number, locale_number, number_text, round_half_even
from kassaflow.operators.lookup import checked_broadcast, complete_pairs, latest_by_key, lookup
from kassaflow.operators.ranking import number_in_files, ordered_prefix_offsets
from kassaflow.operators.rules import Rule, apply_rules, computed_once
from kassaflow.plans.defaults import AS_OF_DATE, LAST_ID, ONSITE_VAT
from kassaflow.plans.onsite_rules import settlement_rules
from kassaflow.session import new_work_dir, tasks_for
from kassaflow.sinks.csv import write_csv_per_file, write_semicolon_csv
from kassaflow.sinks.stage import stage
from kassaflow.sources.encoded import read_encoded
from kassaflow.sources.tables import read_lines, read_table

# Cells a report line must have to be settled.
REQUIRED_CELLS = ["ean", "tuotenimi", "myyntiyksikko", "pvm", "toimipaikka", "myynti_sis_alv", "myynti_yks"]

# Store sheet attributes fetched per store name (output name -> sheet column).
STORE_ATTRIBUTES = {
    "operating_department": "operating_department",
    "customer_code_name": "customer_code_name",
    "location_ns": "location_ns",
    "po_number": "po_number",
    "invoice_message": "invoice_message",
    "commission": "commission",
}
# Product sheet attributes fetched per EAN.
PRODUCT_ATTRIBUTES = {
    "sales_item_id": "internal_id_prod",
    "item_category": "item_category",
    "department": "department",
    "item_class": "item_class",
}
# Customer sheet attributes fetched per invoiced customer.
CUSTOMER_ATTRIBUTES = {"tax_code_id": "tax_code_id", "split_month": "split_month"}

# Attributes an invoice line cannot do without, in the order a reject lists them.
REQUIRED_ATTRIBUTES = ["operating_department", "customer_code_name", "location_ns", "sales_item_id"]

# What the place of a line in its file, its invoice number and its week text come from.
PLACE_COLUMNS = ["source_file", "line_no", "file_received_at", "store", "sale_date", "split_month"]

CLEAN_COLUMNS = [
    "source_file", "line_no", "store", "ean", "product_name", "sales_unit", "sale_date", "gross",
    "quantity", "operating_department", "customer_code_name", "location_ns", "po_number",
    "invoice_message", "commission", "sales_item_id", "item_category", "department", "item_class",
    "tax_code_id", "split_month", "amount", "unit_price",
]


@dataclass
class OnsiteInputs:
    """Raw report lines (copies removed) and the three master sheets."""

    raw: DataFrame
    stores: DataFrame
    products: DataFrame
    customers: DataFrame


def read_onsite_inputs(spark: SparkSession, data_dir: str) -> OnsiteInputs:
    """The on-site extract and its master sheets from ``data_dir``."""
    return OnsiteInputs(
        raw=read_lines(spark, data_dir, "store_sales_raw"),
        stores=read_table(spark, data_dir, "store_master"),
        products=read_table(spark, data_dir, "product_master"),
        customers=read_table(spark, data_dir, "customer_master"),
    )


# ---------------------------------------------------------------- parse + enrich


def parse_lines(raw: DataFrame) -> DataFrame:
    """Complete report lines with numbers and dates read; ``bad`` marks unreadable numbers."""
    complete = raw.where(F.greatest(*[F.col(c).isNull() for c in REQUIRED_CELLS]) == F.lit(False))
    gross = locale_number("myynti_sis_alv")
    quantity = locale_number("myynti_yks")
    return complete.select(
        "source_file",
        "line_no",
        "file_received_at",
        F.col("toimipaikka").alias("store"),
        "ean",
        F.col("tuotenimi").alias("product_name"),
        F.col("myyntiyksikko").alias("sales_unit"),
        report_date("pvm").alias("sale_date"),
        gross.alias("gross"),
        quantity.alias("quantity"),
        "myynti_sis_alv",
        "myynti_yks",
        (is_bad_number("myynti_sis_alv", gross) | is_bad_number("myynti_yks", quantity)).alias("bad"),
    )


# Columns of a report file that the text report load reads.
TEXT_REPORT_SCHEMA = (
    "source_file string, line_no int, toimipaikka string, ean string, tuotenimi string, myyntiyksikko string, pvm string, "
    "myynti_sis_alv string, myynti_yks string"
)


def text_report_lines(raw: DataFrame) -> DataFrame:
    """Lines of report files in which an empty cell means 0; text that is no number or date gives null."""
    filled = lambda c: F.coalesce(F.nullif(c, F.lit("")), F.lit("0"))
    return raw.select(
        "source_file", "line_no", report_date("pvm").alias("sale_date"), filled("toimipaikka").alias("store"), filled("ean").alias("ean"),
        filled("tuotenimi").alias("product_name"), filled("myyntiyksikko").alias("sales_unit"),
        locale_number(filled("myynti_sis_alv")).alias("gross"), locale_number(filled("myynti_yks")).alias("quantity"))


def load_text_reports(spark: SparkSession, path: str, encoding: str = "UTF-16LE", skip_lines: int = 2) -> DataFrame:
    """Lines of the weekly sales reports that arrive as text files with title lines above their header."""
    return text_report_lines(read_encoded(spark, path, TEXT_REPORT_SCHEMA, encoding, skip_lines=skip_lines))


def quarantine_lines(parsed: DataFrame) -> DataFrame:
    """Lines whose amount or quantity text is not a number, with the offending texts."""
    return parsed.where("bad").select(
        "source_file", "line_no", "store", "ean", "myynti_sis_alv", "myynti_yks",
        F.concat_ws(
            ",",
            F.when(F.col("gross").isNull(), F.lit("gross")),
            F.when(F.col("quantity").isNull(), F.lit("quantity")),
        ).alias("unreadable"),
    )


def enrich_lines(parsed: DataFrame, inputs: OnsiteInputs, vat: float = ONSITE_VAT) -> DataFrame:
    """Readable lines with store, product and customer attributes, amount and unit price.

    amount = gross / vat * commission (net of VAT, less the store's share);
    unit_price = amount / quantity, null for quantity 0.
    """
    lines = parsed.where(~F.col("bad")).drop("bad", "myynti_sis_alv", "myynti_yks")
    lines = lookup(lines, inputs.stores, {"store": "ketjuyksikko"}, STORE_ATTRIBUTES)
    lines = lines.withColumn("_ean_key", F.col("ean").try_cast("bigint"))
    lines = lookup(lines, inputs.products, {"_ean_key": "ean"}, PRODUCT_ATTRIBUTES).drop("_ean_key")
    lines = lookup(lines, inputs.customers, {"customer_code_name": "customer_code_name"}, CUSTOMER_ATTRIBUTES, order_by=None)
    amount = F.col("gross") / F.lit(vat) * F.col("commission")
    return lines.withColumn("amount", amount).withColumn("unit_price", F.try_divide(F.col("amount"), F.col("quantity")))


def clean_lines(inputs: OnsiteInputs) -> DataFrame:
    """Parsed, enriched lines (``CLEAN_COLUMNS`` plus ``file_received_at``)."""
    return enrich_lines(parse_lines(inputs.raw), inputs)


def patch_lines(lines: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Lines after the ordered store rules."""
    return computed_once(apply_rules(lines, settlement_rules() if rules is None else rules))


# ---------------------------------------------------------------- split + number


def _first_seen_key() -> Column:
    """Reading order of a file: store, then sale date (nulls last), then line number."""
    return F.struct(
        F.col("store"), F.col("sale_date").isNull(), F.col("sale_date"), F.col("line_no")
    )


def split_month_stats(patched: DataFrame) -> DataFrame:
    """Per report file with split-customer lines: month count and first / second month seen.

    ``_second_key`` is the second month with 0 standing for a missing date,
    used to pick the segment-1 lines.
    """
    split = patched.where(F.col("split_month") == F.lit(True))
    months = split.groupBy("source_file", F.month("sale_date").alias("m")).agg(
        F.min(_first_seen_key()).alias("first_seen")
    )
    return months.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("month_count"),
        F.min_by("m", "first_seen").alias("_m1"),
        F.max_by("m", "first_seen").alias("_m2"),
        F.max_by(F.coalesce(F.col("m"), F.lit(0)), "first_seen").alias("_second_key"),
    )


def month_split(patched: DataFrame) -> DataFrame:
    """Per report file: distinct months of split-customer lines and their order of appearance.

    Columns: source_file, month_count (0 without split lines), first_month,
    second_month (both null unless exactly two months).
    """
    files = patched.select("source_file").distinct()
    two = F.col("month_count") == 2
    return files.join(split_month_stats(patched), "source_file", "left").select(
        "source_file",
        F.coalesce(F.col("month_count"), F.lit(0)).cast("bigint").alias("month_count"),
        F.when(two, F.col("_m1")).cast("int").alias("first_month"),
        F.when(two, F.col("_m2")).cast("int").alias("second_month"),
    )


def reject_condition() -> Column:
    return F.greatest(*[F.col(c).isNull() for c in REQUIRED_ATTRIBUTES])


def billable() -> Column:
    """Whether a patched line is invoiced here: nothing is missing and it is no delivery."""
    return ~reject_condition() & ~F.col("operating_department").eqNullSafe("Delivery")


def reject_lines(patched: DataFrame) -> DataFrame:
    """Lines that cannot be invoiced, with the missing attributes listed in fixed order."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_ATTRIBUTES])
    return patched.where(reject_condition()).select(
        "source_file", "line_no", "store", "ean", "sale_date", missing.alias("missing")
    )


def with_segments(patched: DataFrame) -> DataFrame:
    """Lines with their ``segment``: 1 for the second of exactly two months of a file's split-customer lines, else 0."""
    in_file = Window.partitionBy("source_file")
    is_split = F.col("split_month").eqNullSafe(F.lit(True))
    month = F.coalesce(F.month("sale_date"), F.lit(0))
    seen = F.when(is_split, F.struct("store", F.col("sale_date").isNull().alias("undated"), "sale_date", month.alias("m")))
    months = F.size(F.collect_set(F.when(is_split, month)).over(in_file))
    second = is_split & (months == 2) & (month != F.min(seen).over(in_file).getField("m"))
    return patched.withColumn("segment", F.when(second, F.lit(1)).otherwise(F.lit(0)))


def file_tasks(spark: SparkSession, data_dir: str) -> int:
    """How many tasks share the report files, so that the lines a task sorts don't grow with the extract."""
    return tasks_for(read_table(spark, data_dir, "store_sales_raw"))


def placed_lines(patched: DataFrame, columns: Sequence[str] | None = None, tasks: int | None = None) -> DataFrame:
    """All patched lines with segment, position, ``kept`` (whether invoiced) and ``run``, the file's count of invoices up to the line.

    With ``columns`` only these and what places a line are carried through the sort.
    With ``tasks`` the files are dealt out to so many.
    """
    lines = patched.withColumn("kept", billable())
    if columns is not None:
        lines = lines.select(*dict.fromkeys([*PLACE_COLUMNS, *columns, "kept"]))
    if tasks is not None:
        lines = lines.repartition(tasks, "source_file")
    order = [F.col("sale_date").asc_nulls_last(), F.col("line_no")]
    return number_in_files(with_segments(lines), "source_file", ["segment", "store"], "store", order, F.col("kept"))


def invoiced_lines(placed: DataFrame, last_id: int = LAST_ID) -> DataFrame:
    """The kept lines of ``placed_lines``, which are staged, with their invoice number."""
    kept = placed.where("kept").drop("kept")
    files = kept.groupBy("source_file").agg(F.min("file_received_at").alias("file_received_at"), F.max("run").alias("_runs"))
    before = ordered_prefix_offsets(files, ["file_received_at", "source_file"], F.trunc("file_received_at", "month"), "_runs", out="_before")
    before = checked_broadcast(stage(before.select("source_file", "_before"), "onsite-files"))
    number = (F.lit(last_id) + F.col("_before") + F.col("run")).cast("bigint")
    return kept.join(before, "source_file").withColumn("external_id", number).drop("_before", "run")


def numbered_lines(patched: DataFrame, last_id: int = LAST_ID) -> DataFrame:
    """Kept lines with segment, position and invoice number (all patched columns kept).

    Positions are counted before rejects are removed, so a reject leaves a
    gap.  Each maximal run of equal store inside a file, read by (segment,
    store), gets the next invoice number; files are taken by arrival time.
    """
    return invoiced_lines(stage(placed_lines(patched), "onsite-placed"), last_id)


INVOICE_LINE_COLUMNS = [
    "source_file", "line_no", "store", "segment", "position", "external_id", "amount",
    "unit_price", "tax_code_id", "sales_item_id",
]


# ---------------------------------------------------------------- texts + dates


def file_week_facts(kept: DataFrame) -> DataFrame:
    """Per file: ISO week of its last line, and how many years and months its lines hold.

    The last line is the greatest in (segment, store, sale date nulls last,
    line number); counts treat a missing date as a value of its own.
    """
    keys = ["source_file", "segment", "store", F.year("sale_date").alias("y"), F.month("sale_date").alias("m")]
    per_month = kept.groupBy(*keys).agg(F.max("sale_date").alias("sale_date"))  # lines of a month are all dated or all not
    last_key = F.struct(F.col("segment"), F.col("store"), F.col("sale_date").isNull(), F.col("sale_date"))
    return per_month.groupBy("source_file").agg(
        F.count_distinct(F.coalesce(F.col("y"), F.lit(-1))).alias("year_count"),
        F.count_distinct(F.coalesce(F.col("m"), F.lit(0))).alias("month_count"),
        F.max(last_key).getField("sale_date").alias("last_date"),
    )


def week_texts(kept: DataFrame, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Kept lines with ``invoice_text``, ``first_half`` and the week's Monday.

    The week is the ISO week of the file's last line, taken in the run's year
    (the year before when the lines span two years).  When the lines span
    two months, split-customer lines get the half of the week in their month.
    """
    facts = file_week_facts(kept)
    week = F.weekofyear("last_date")
    year = F.lit(as_of.year) - F.when(F.col("year_count") == 2, F.lit(1)).otherwise(F.lit(0))
    facts = facts.select("source_file", week.alias("_week"), iso_week_monday(year, week).alias("_mon"), (F.col("month_count") == 2).alias("_two_months"))
    facts = facts.withColumn("_sun", F.date_add("_mon", 6)).select(
        "source_file", "_mon", "_sun", "_two_months",
        week_text("_mon", "_sun", "_week").alias("_whole"),
        week_text("_mon", F.last_day("_mon"), "_week").alias("_first"),
        week_text(F.trunc("_sun", "month"), "_sun", "_week").alias("_second"),
    )
    lines = kept.join(checked_broadcast(stage(facts, "onsite-weeks")), "source_file", "left")
    split_line = F.col("_two_months") & (F.col("split_month") == F.lit(True))
    in_sun_month = split_line & (F.month("sale_date") == F.month("_sun"))
    in_mon_month = split_line & (F.month("sale_date") == F.month("_mon"))
    first_half = F.coalesce(in_mon_month & ~in_sun_month, F.lit(False))
    text = F.when(F.coalesce(in_sun_month, F.lit(False)), F.col("_second")).when(first_half, F.col("_first")).otherwise(F.col("_whole"))
    return lines.withColumn("invoice_text", text).withColumn("first_half", first_half).drop(
        "_two_months", "_sun", "_whole", "_first", "_second"
    )


def due_dates(texted: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Lines with payment ``terms``, ``invoice_date`` and ``due_date``.

    The first-half lines of a split week are invoiced on the last day of the
    week's first month; due dates always count from the run date.
    """
    with_terms = lookup(texted, customers, {"customer_code_name": "customer_code_name"}, {"terms": "terms"}, order_by=None)
    run_day = F.lit(as_of)
    return with_terms.withColumns(
        {
            "terms": F.col("terms").cast("int"),
            "invoice_date": F.when(F.col("first_half"), F.last_day("_mon")).otherwise(run_day),
            "due_date": F.date_add(run_day, F.col("terms").cast("int")),
        }
    )


def delivery_addresses(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Lines with the store's chain location id and delivery address (last sheet row wins)."""
    out = lookup(
        lines,
        stores,
        {"store": "ketjuyksikko"},
        {
            "_chain_location_id": "chain_location_id",
            "delivery_address": "delivery_address",
            "delivery_post_code": "delivery_post_code",
            "delivery_city": "delivery_city",
        },
    )
    return out.withColumn(
        "chain_location_name_id", F.concat(F.upper("store"), F.lit(" "), F.col("_chain_location_id"))
    ).drop("_chain_location_id")


def text_fields(lines: DataFrame) -> DataFrame:
    """Quantity, amount and unit price as accounting text; sale date as dd.MM.yyyy."""
    return lines.withColumns(
        {
            "quantity_text": number_text(round_half_even(finite_or_zero("quantity"))),
            "amount_text": number_text(round_half_even(finite_or_zero("amount"))),
            "unit_price_text": number_text(round_half_even(F.coalesce(finite_or_zero("unit_price"), F.lit(0.0)))),
            "sale_date_text": F.date_format("sale_date", "dd.MM.yyyy"),
        }
    )


def file_totals(kept: DataFrame) -> DataFrame:
    """Per report file: total amount ex VAT (half-even, 2 decimals) and line count."""
    return kept.groupBy("source_file").agg(
        round_half_even(F.sum("amount")).alias("total_ex_vat"), F.count(F.lit(1)).alias("line_count")
    )


# ---------------------------------------------------------------- query-level jobs


def write_quarantine(inputs: OnsiteInputs, out_dir: str) -> None:
    """Write the lines whose amount or quantity can't be read to ``out_dir/unreadable``."""
    unreadable = stage(quarantine_lines(parse_lines(inputs.raw)), "onsite-unreadable")  # sorting reads them twice
    write_semicolon_csv(unreadable, f"{out_dir}/unreadable", ["source_file", "line_no"])


def write_rejects(patched: DataFrame, out_dir: str) -> None:
    """Write the lines that can't be invoiced to ``out_dir/rejects``."""
    write_semicolon_csv(reject_lines(patched), f"{out_dir}/rejects", ["source_file", "line_no"])


def onsite_clean_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed and enriched on-site lines, one per (source_file, line_no); unreadable ones are written beside them."""
    inputs = read_onsite_inputs(spark, data_dir)
    write_quarantine(inputs, out_dir or new_work_dir(spark, "onsite-clean"))
    return clean_lines(inputs).select(*CLEAN_COLUMNS)


def locale_number_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and quantity of every report line read as numbers, with a flag for unreadable text."""
    raw = read_lines(spark, data_dir, "store_sales_raw", ["source_file", "line_no", "myynti_sis_alv", "myynti_yks"])
    gross = locale_number("myynti_sis_alv")
    quantity = locale_number("myynti_yks")
    bad = is_bad_number("myynti_sis_alv", gross) | is_bad_number("myynti_yks", quantity)
    return raw.select("source_file", "line_no", gross.alias("gross"), quantity.alias("quantity"), bad.alias("bad"))


def mixed_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale date of every report line read from its mixed-format text, day first."""
    raw = read_lines(spark, data_dir, "store_sales_raw", ["source_file", "line_no", "pvm"])
    return raw.select("source_file", "line_no", report_date("pvm").alias("sale_date"))


def onsite_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-site lines whose amount or quantity does not read as a number."""
    inputs = read_onsite_inputs(spark, data_dir)
    return quarantine_lines(parse_lines(inputs.raw))


def patched_lines(spark: SparkSession, data_dir: str) -> tuple[OnsiteInputs, DataFrame]:
    """Inputs and the rule-patched lines, staged once since every later step reads them more than once."""
    inputs = read_onsite_inputs(spark, data_dir)
    return inputs, stage(patch_lines(clean_lines(inputs)), "onsite-patched")


def kept_lines(spark: SparkSession, data_dir: str, columns: Sequence[str] = (), last_id: int = LAST_ID) -> tuple[OnsiteInputs, DataFrame]:
    """Inputs and the numbered kept lines with ``PLACE_COLUMNS`` and ``columns``."""
    inputs = read_onsite_inputs(spark, data_dir)
    placed = placed_lines(patch_lines(clean_lines(inputs)), columns, file_tasks(spark, data_dir))
    return inputs, invoiced_lines(stage(placed, "onsite-placed"), last_id)


def billable_lines(spark: SparkSession, data_dir: str) -> tuple[OnsiteInputs, DataFrame]:
    """Inputs and the kept lines without positions and invoice numbers, for totals and reports."""
    inputs = read_onsite_inputs(spark, data_dir)
    return inputs, patch_lines(clean_lines(inputs)).where(billable())


def rule_patch_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines after the dated store rules (amount, unit price, department, location)."""
    patched = patch_lines(clean_lines(read_onsite_inputs(spark, data_dir)))
    return patched.select(
        "source_file", "line_no", "amount", "unit_price", "department", "location_ns", "operating_department"
    )


def onsite_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines that cannot be invoiced and which attributes they miss; they are written too."""
    _, patched = patched_lines(spark, data_dir)
    write_rejects(patched, out_dir or new_work_dir(spark, "onsite-invoices"))
    return reject_lines(patched)


def split_month_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report file, the distinct months of split-customer lines in order of appearance."""
    _, patched = patched_lines(spark, data_dir)
    return month_split(patched)


def onsite_invoice_lines(spark: SparkSession, data_dir: str, last_id: int = LAST_ID, out_dir: str | None = None) -> DataFrame:
    """Kept on-site lines with segment, position and invoice number, written as one CSV per report file with the rejects beside them."""
    columns = ["ean", *REQUIRED_ATTRIBUTES, "amount", "unit_price", "tax_code_id"]
    tasks = file_tasks(spark, data_dir)
    placed = stage(placed_lines(patch_lines(clean_lines(read_onsite_inputs(spark, data_dir))), columns, tasks), "onsite-placed")
    kept = invoiced_lines(placed, last_id).select(*INVOICE_LINE_COLUMNS)
    out_dir = out_dir or new_work_dir(spark, "onsite-invoices")
    write_csv_per_file(kept, f"{out_dir}/invoice_lines", "source_file", ["external_id", "position"], tasks)
    write_rejects(placed, out_dir)
    return kept


def onsite_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total invoiced amount ex VAT and line count per report file."""
    _, kept = billable_lines(spark, data_dir)
    return file_totals(kept)


def onsite_week_text(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Week text of each kept line, half-week texts for split weeks across a month end."""
    _, kept = kept_lines(spark, data_dir)
    return week_texts(kept, as_of).select("source_file", "line_no", "invoice_text")


def onsite_due_dates(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Invoice and due dates of each kept line."""
    inputs, kept = kept_lines(spark, data_dir, ["customer_code_name"])
    dated = due_dates(week_texts(kept, as_of), inputs.customers, as_of)
    return dated.select("source_file", "line_no", "terms", "invoice_date", "due_date")


def onsite_address_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery address fields of each kept line by store name."""
    inputs, kept = billable_lines(spark, data_dir)
    kept = kept.select("source_file", "line_no", "store")
    return delivery_addresses(kept, inputs.stores).select(
        "source_file", "line_no", "chain_location_name_id", "delivery_address", "delivery_post_code", "delivery_city"
    )


def amount_text_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounting text of quantity, amount, unit price and sale date of each kept line."""
    _, kept = billable_lines(spark, data_dir)
    return text_fields(kept).select(
        "source_file", "line_no", "quantity_text", "amount_text", "unit_price_text", "sale_date_text"
    )


def calendar_columns_of_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO week, month, quarter and calendar year of each dated clean line."""
    lines = clean_lines(read_onsite_inputs(spark, data_dir)).where(F.col("sale_date").isNotNull())
    return lines.select("source_file", "line_no", *[c.alias(n) for n, c in calendar_columns("sale_date").items()])


def _year_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = clean_lines(read_onsite_inputs(spark, data_dir)).where(F.col("sale_date").isNotNull())
    return lines.select(F.year("sale_date").alias("year"), F.weekofyear("sale_date").alias("week")).distinct()


def week_bounds_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday and Sunday of each (calendar year, ISO week) found in the sales lines."""
    monday = iso_week_monday("year", "week")
    return _year_weeks(spark, data_dir).select("year", "week", monday.alias("monday"), F.date_add(monday, 6).alias("sunday"))


def week_bounds_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday and Sunday of the same pairs read as weeks counted from the year's first Monday."""
    monday = plain_week_monday("year", "week")
    return _year_weeks(spark, data_dir).select("year", "week", monday.alias("monday"), F.date_add(monday, 6).alias("sunday"))


def chained_customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store name seen in the reports: invoiced customer, tax code, terms and split flag."""
    inputs = read_onsite_inputs(spark, data_dir)
    stores = inputs.raw.select(F.col("toimipaikka").alias("store")).where(F.col("store").isNotNull()).distinct()
    out = lookup(stores, inputs.stores, {"store": "ketjuyksikko"}, {"customer_code_name": "customer_code_name"})
    out = lookup(
        out,
        inputs.customers,
        {"customer_code_name": "customer_code_name"},
        {"tax_code_id": "tax_code_id", "terms": "terms", "split_month": "split_month"},
        order_by=None,
    )
    return out.select("store", "customer_code_name", "tax_code_id", F.col("terms").cast("int"), "split_month")


def lookup_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current location attributes per store name of the store sheet (last row wins)."""
    stores = read_table(spark, data_dir, "store_master")
    return latest_by_key(
        stores,
        ["ketjuyksikko"],
        ["operating_department", "customer_code_name", "location_ns", "commission", "internal_id", "delivery_name"],
    )


def location_ids(stores: DataFrame) -> DataFrame:
    """Ledger location name -> location id from complete, de-duplicated sheet rows (last row wins)."""
    pairs = stores.select("location_ns", "internal_id", "sheet_row").where(
        F.col("location_ns").isNotNull() & F.col("internal_id").isNotNull()
    )
    return latest_by_key(pairs, ["location_ns"], ["internal_id"])


def id_name_translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location id of every ledger location named in the clean lines; fails on a name without id."""
    inputs = read_onsite_inputs(spark, data_dir)
    names = clean_lines(inputs).select("location_ns").where(F.col("location_ns").isNotNull()).distinct()
    mapped = names.join(location_ids(inputs.stores), "location_ns", "left")
    checked = F.when(
        F.col("internal_id").isNull(),
        F.raise_error(F.concat(F.lit("no location id for ledger location: "), F.col("location_ns"))),
    ).otherwise(F.col("internal_id"))
    return mapped.select("location_ns", checked.cast("bigint").alias("internal_id"))


#: Names that fit into one map, which travels to every task.
MOST_NAMES = 200_000


def name_maps(stores: DataFrame) -> DataFrame:
    """One row with the ledger names of location ids (``names``) and the ids of names (``ids``).

    A pair counts where the sheet names it first; of several names of an id, and of
    several ids of a name, the last holds.
    """
    pairs = stores.where("internal_id is not null and location_ns is not null").groupBy("internal_id", "location_ns").agg(F.min("sheet_row").alias("sheet_row"))
    if pairs.limit(MOST_NAMES + 1).count() > MOST_NAMES:
        raise ValueError(f"more than {MOST_NAMES} location names; join lists of this size row by row")

    def mapped(key: str, value: str) -> DataFrame:
        return latest_by_key(pairs, [key], [value]).agg(F.map_from_entries(F.collect_list(F.struct(key, value))).alias("m"))

    return mapped("internal_id", "location_ns").withColumnRenamed("m", "names").crossJoin(mapped("location_ns", "internal_id").withColumnRenamed("m", "ids"))


def translated(values: str | Column, names: str | Column, what: str) -> Column:
    """``values``, an array, looked up one by one in the map ``names``; the job stops at one that isn't there."""
    missing = lambda x: F.raise_error(F.concat(F.lit(f"unknown {what}: "), F.coalesce(x.cast("string"), F.lit("null"))))
    found = lambda x: F.when(x.isNotNull(), F.try_element_at(names, x))
    return F.transform(values, lambda x: F.coalesce(found(x), missing(x)))


def location_list_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the ids of its ledger locations, their names, and the ids of these names."""
    stores = read_table(spark, data_dir, "store_master")
    lists = stores.where("customer_code_name is not null and location_ns is not null and internal_id is not null").groupBy("customer_code_name").agg(
        F.sort_array(F.collect_set("internal_id")).alias("location_ids"))
    named = lists.crossJoin(F.broadcast(name_maps(stores))).withColumn("location_names", translated("location_ids", F.col("names"), "location id"))
    return named.select("customer_code_name", "location_ids", "location_names", translated("location_names", F.col("ids"), "location name").alias("ids_of_names"))


def distinct_sorted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger locations that received invoice lines, numbered in code-point order."""
    _, kept = billable_lines(spark, data_dir)
    names = kept.select("location_ns").where(F.col("location_ns").isNotNull()).distinct()
    # One row per ledger location (a master-sheet value), so one ordered window is small.
    from pyspark.sql import Window

    return names.select("location_ns", F.row_number().over(Window.orderBy("location_ns")).cast("int").alias("ordinal"))


def last_row_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice number, the sale date of its last line in date order (null if any line is undated)."""
    _, kept = kept_lines(spark, data_dir)
    order = F.struct(F.col("sale_date").isNull(), F.col("sale_date"), F.col("source_file"), F.col("line_no"))
    return kept.groupBy("external_id").agg(F.max_by("sale_date", order).alias("last_date"))


def first_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger location of the store sheet, the email of the first row naming it."""
    from kassaflow.operators.lookup import earliest_by_key

    stores = read_table(spark, data_dir, "store_master").where(F.col("location_ns").isNotNull())
    return earliest_by_key(stores, ["location_ns"], ["email"])


def dimension_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, distinct (location_ns, internal_id) pairs of the store sheet."""
    return complete_pairs(read_table(spark, data_dir, "store_master"), "location_ns", "internal_id")


SETTLEMENT_COLUMNS = [
    "external_id", "source_file", "line_no", "ean", "product_name", "sales_unit", "sale_date_text", "store",
    "quantity_text", "operating_department", "customer_code_name", "tax_code_id", "location_ns", "po_number",
    "invoice_message", "sales_item_id", "item_category", "department", "item_class", "amount_text",
    "unit_price_text", "position", "year", "terms", "invoice_date", "due_date", "invoice_text",
    "chain_location_name_id", "delivery_address", "delivery_post_code", "delivery_city",
]


def settle_onsite_run(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date = AS_OF_DATE, last_id: int = LAST_ID
) -> DataFrame:
    """The whole on-site job: invoice lines, rejects, quarantine and totals written under ``out_dir``.

    Invoice lines go to one semicolon CSV per report file
    (``out_dir/invoice_lines/source_file=<name>``), rejects and unreadable
    lines beside them, and the per-file totals to ``out_dir/totals``.
    Returns the written invoice lines.
    """
    inputs = read_onsite_inputs(spark, data_dir)
    # lines go to their file's task before the lookups make them wide
    tasks = file_tasks(spark, data_dir)
    by_file = replace(inputs, raw=inputs.raw.repartition(tasks, "source_file"))
    placed = stage(placed_lines(patch_lines(clean_lines(by_file))), "onsite-placed")
    kept = invoiced_lines(placed, last_id)
    lines = delivery_addresses(due_dates(week_texts(kept, as_of), inputs.customers, as_of), inputs.stores)
    lines = text_fields(lines).withColumn("year", F.year("sale_date"))
    lines = stage(lines.select(*SETTLEMENT_COLUMNS), "onsite-invoice-lines")
    day_first = {c: F.date_format(c, "dd.MM.yyyy") for c in ("invoice_date", "due_date")}
    write_csv_per_file(lines.withColumns(day_first), f"{out_dir}/invoice_lines", "source_file", ["external_id", "position", "line_no"], tasks)
    write_rejects(placed, out_dir)
    write_quarantine(inputs, out_dir)
    write_semicolon_csv(file_totals(kept), f"{out_dir}/totals", ["source_file"])
    return lines


def onsite_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole on-site job; its files go to a fresh folder under the checkpoint folder."""
    return settle_onsite_run(spark, data_dir, new_work_dir(spark, "onsite-invoices"))
