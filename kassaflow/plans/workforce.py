"""Work-shift, purchase and vendor-bill loads.

Each export is parsed with built-in functions, mapped to location ids by a
last-row-wins lookup on the store sheet, and appended to its table once per
file (see ``kassaflow.sinks.tables``).  Rows that are complete but whose date
can't be read, or whose shop is unknown, are written to ``quarantine`` beside
the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassaflow.functions.dates import calendar_columns
from kassaflow.functions.numbers import currency_amount, locale_number, round_half_even
from kassaflow.functions.text import capitalize, leading_digits
from kassaflow.operators.lookup import lookup
from kassaflow.plans.defaults import AS_OF_TIME
from kassaflow.session import new_work_dir
from kassaflow.sinks.tables import append_new_files, loaded_rows
from kassaflow.sources.tables import read_lines, read_table

# Job titles counted as chef hours.
CHEF_TITLES = [
    "Assistant Chef", "Kokki", "Kokkiapulainen", "kokkiapulainen", "Courier", "Waiter", "Warehouse assistant and chef",
]
# Hour types the shift table keeps (after 'Illness of child' becomes 'Illness').
COUNTED_HOUR_TYPES = ["Normal", "Training", "Illness"]

# Vendors whose bills are salmon purchases, and the vendor classed as GC.
SALMON_VENDORS = [
    "2000100 Aalhamä Oy", "2000113 Meki Oy", "2000126 Hala Oy", "2000139 Liomä Oy", "2000152 Mänie Oy",
]
GC_VENDOR = "2000165 Nentör Oy"
# Vendor name of bills that have none.
NO_VENDOR = "Not sure"

# Estonian vendors by class; bills of other vendors are other costs.
EE_VENDOR_TYPES = {
    "GC": ["Rantolio OÜ", "Aallah Xpress OÜ", "Kalpello Supply OÜ", "MIMIKUR OÜ", "OY Lolah Kyla AB", "Kysuo OÜ"],
    "Salmon": ["Järto Kala OÜ", "Sara-Njär OÜ", "Kalnie OÜ", "Rökilo Point OÜ", "Vumä OÜ"],
}
# Estonian bill totals include 20% VAT, but for this vendor.
EE_VAT, EE_VENDOR_WITHOUT_VAT = 1.2, "OY Lolah Kyla AB"
# Location ids of the Estonian shops; bills that name none belong to the first.
EE_SHOPS = {"Sushibar Kurlahto": 103, "Sushibar Pelsuo": 104, "Sushibar Vilokur": 105, "Sushibar Rilah": 309, "Sushibar Kinieky": 310}

# Salmon orders hold this text in their product, and appear in reports under this vendor name.
SALMON_TEXT, SALMON_ORDER_VENDOR = "lohi", "Salmon orders"

# Purchase groups containing this text are salmon; salmon is booked a week later.
FISH_TEXT = "fish"
SALMON_DELAY_DAYS = 7

SHIFT_COLUMNS = ["employee_id", "job_title", "hour", "hour_type", "location_internal_id", "date", "upload_time"]
PURCHASE_COLUMNS = ["vendor", "product_category", "amount", "quantity", "unit", "location_internal_id", "date", "upload_time"]
INVOICE_COLUMNS = ["account_id", "amount", "date", "vendor", "inv_num", "location_internal_id", "account_type", "vendor_type"]

# Date range the shift report shows by default.
SHIFT_REPORT_START = dt.date(2022, 1, 1)
SHIFT_REPORT_END = dt.date(2025, 12, 31)


def _no_nulls(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False))


def _location_pairs(stores: DataFrame, key: str) -> DataFrame:
    return stores.where(F.col(key).isNotNull() & F.col("internal_id").isNotNull())


def shift_rows(raw: DataFrame, stores: DataFrame, as_of: dt.datetime = AS_OF_TIME, dated: bool = True) -> DataFrame:
    """Shift-table rows (plus ``file_name``) from the work-shift export; with ``dated`` off, those whose date can't be read."""
    hour = round_half_even(F.replace(F.col("duration"), F.lit(","), F.lit(".")).try_cast("double"))
    rows = raw.select(
        "file_name",
        "work_date",
        F.col("employee_number").alias("employee_id"),
        F.when(F.col("occupational_title").isin(CHEF_TITLES), F.lit("Chef")).otherwise(F.col("occupational_title")).alias("job_title"),
        "workplace",
        hour.alias("hour"),
        F.when(F.col("working_hour_type") == "Illness of child", F.lit("Illness"))
        .otherwise(F.col("working_hour_type"))
        .alias("hour_type"),
    ).where(~F.col("hour").eqNullSafe(0.0))
    rows = lookup(rows, _location_pairs(stores, "shift_workplace"), {"workplace": "shift_workplace"}, {"location_internal_id": "internal_id"})
    rows = _no_nulls(rows, ["work_date", "employee_id", "job_title", "workplace", "hour", "hour_type", "location_internal_id"])
    rows = rows.where(F.col("hour_type").isin(COUNTED_HOUR_TYPES))
    rows = rows.withColumn("date", F.try_to_date("work_date", "dd.MM.yyyy")).where(F.col("date").isNotNull() == F.lit(dated))
    return rows.select("file_name", *SHIFT_COLUMNS[:-1], F.lit(as_of).cast("timestamp").alias("upload_time"))


def purchase_rows(raw: DataFrame, stores: DataFrame, as_of: dt.datetime = AS_OF_TIME, dated: bool = True) -> DataFrame:
    """Purchase-table rows (plus ``file_name``); fish groups become salmon, booked a week later.

    With ``dated`` off, the rows whose date can't be read.
    """
    rows = raw.select(
        "file_name",
        "voucher_date",
        "person",
        F.col("supplier").alias("vendor"),
        F.lower("product_group").alias("product_category"),
        round_half_even(locale_number("net_amount")).alias("amount"),
        round_half_even(locale_number("item_count")).alias("quantity"),
        F.lower("unit").alias("unit"),
    )
    rows = lookup(rows, _location_pairs(stores, "bw_approver"), {"person": "bw_approver"}, {"location_internal_id": "internal_id"})
    rows = _no_nulls(rows, ["voucher_date", "person", "vendor", "product_category", "amount", "quantity", "unit", "location_internal_id"])
    rows = rows.withColumn("date", F.try_to_date("voucher_date", "dd.MM.yyyy")).where(F.col("date").isNotNull() == F.lit(dated))
    category = F.when(F.col("product_category").contains(FISH_TEXT), F.lit("salmon")).otherwise(F.col("product_category"))
    rows = rows.withColumn("product_category", category)
    rows = rows.withColumn(
        "date",
        F.when(F.col("product_category") == "salmon", F.date_add("date", SALMON_DELAY_DAYS)).otherwise(F.col("date")),
    )
    return rows.select("file_name", *PURCHASE_COLUMNS[:-1], F.lit(as_of).cast("timestamp").alias("upload_time"))


def account_type_sheet(account_types: DataFrame) -> DataFrame:
    """Account classes with their sheet row order (the order the rows were read in)."""
    return account_types.withColumn("_row", F.monotonically_increasing_id())


def vendor_invoice_rows(raw: DataFrame, account_types: DataFrame) -> DataFrame:
    """Invoice-table rows (plus ``file_name``) from Finnish vendor bill lines."""
    rows = raw.select(
        "file_name",
        F.concat(F.lit("FI-"), F.left("account", F.lit(4))).alias("account_id"),
        currency_amount("amount_net").alias("amount"),
        F.try_to_date("doc_date", "dd.MM.yyyy").alias("date"),
        "vendor",
        F.col("document_number").alias("inv_num"),
        leading_digits("location").alias("location_internal_id"),
    )
    rows = lookup(rows, account_type_sheet(account_types), {"account_id": "account_id"}, {"account_type": "account_type"}, order_by="_row")
    vendor_type = (
        F.when(F.col("vendor").isin(SALMON_VENDORS), F.lit("Salmon"))
        .when(F.col("vendor") == GC_VENDOR, F.lit("GC"))
        .otherwise(F.lit("Other"))
    )
    return rows.select(
        "file_name",
        "account_id",
        "amount",
        "date",
        F.coalesce(F.col("vendor"), F.lit(NO_VENDOR)).alias("vendor"),
        "inv_num",
        "location_internal_id",
        capitalize("account_type").alias("account_type"),
        vendor_type.alias("vendor_type"),
    )


def vendor_invoice_ee_rows(
    raw: DataFrame, vendor_types: dict[str, list[str]] = EE_VENDOR_TYPES, shops: dict[str, int] = EE_SHOPS
) -> DataFrame:
    """Invoice-table rows (plus ``file_name``) from Estonian vendor bills; unreadable dates and unknown shops give nulls."""
    ids = F.create_map(*[F.lit(x) for pair in shops.items() for x in pair])
    shop = F.coalesce("department", F.lit(next(iter(shops))))
    rows = raw.withColumn("location_internal_id", F.try_element_at(ids, shop).cast("bigint"))
    kind = F.lit("Other")
    for name, vendors in vendor_types.items():
        kind = F.when(F.col("vendor").isin(vendors), F.lit(name)).otherwise(kind)
    rows = rows.withColumn("vendor_type", kind)
    material = F.col("vendor_type") != "Other"
    taxed = ~F.col("vendor").eqNullSafe(EE_VENDOR_WITHOUT_VAT)
    return rows.select(
        "file_name",
        F.when(material, "EE-4002").otherwise("EE-4395").alias("account_id"),
        F.when(taxed, F.col("invoice_total") / F.lit(EE_VAT)).otherwise(F.col("invoice_total")).alias("amount"),
        F.try_to_date("tr_date", "d.M.yyyy").alias("date"),
        "vendor",
        F.col("doc_no").alias("inv_num"),
        "location_internal_id",
        F.when(material, "Material").otherwise("Other cost").alias("account_type"),
        "vendor_type",
    )


def located_orders(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Dated salmon orders of known stores with ``location_internal_id``; letter case of texts doesn't matter."""
    wanted = orders.where(F.lower("product").contains(SALMON_TEXT) & F.col("date").isNotNull()).withColumn("_store", F.lower("customer"))
    known = stores.withColumn("_store", F.lower("ketjuyksikko"))
    found = lookup(wanted, known.where(F.col("_store").isNotNull()), {"_store": "_store"}, {"location_internal_id": "internal_id"})
    return found.where(F.col("location_internal_id").isNotNull()).drop("_store")


def orders_as_purchases(orders: DataFrame) -> DataFrame:
    """Located salmon orders in purchase columns."""
    return orders.select(
        F.lit(SALMON_ORDER_VENDOR).alias("vendor"),
        F.lit("salmon").alias("product_category"),
        (F.col("price") * F.col("quantity")).alias("amount"),
        "quantity",
        F.lit("kg").alias("unit"),
        "location_internal_id",
        "date",
    )


def _month_of_date() -> list:
    return [F.year("date").alias("year"), F.month("date").alias("month")]


def salmon_supply(purchases: DataFrame, orders: DataFrame) -> DataFrame:
    """Salmon per location and month: amounts of vouchers and orders, and the kilos ordered."""
    vouchers = purchases.where(F.col("product_category") == "salmon").select(
        F.col("location_internal_id").cast("bigint").alias("location_internal_id"), *_month_of_date(),
        F.col("amount").alias("voucher_amount"), F.lit(None).cast("double").alias("order_amount"), F.lit(None).cast("double").alias("order_kilos"))
    ordered = orders.select(
        F.col("location_internal_id").cast("bigint").alias("location_internal_id"), *_month_of_date(),
        F.lit(None).cast("double").alias("voucher_amount"), (F.col("price") * F.col("quantity")).alias("order_amount"), F.col("quantity").alias("order_kilos"))
    sums = vouchers.unionByName(ordered).groupBy("location_internal_id", "year", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("voucher_amount", "order_amount", "order_kilos")])
    return sums.withColumn("salmon_amount", F.col("voucher_amount") + F.col("order_amount"))


def purchases_against_bills(purchases: DataFrame, bills: DataFrame) -> DataFrame:
    """Approved purchases and received bills per vendor, location and month, and whether they agree.

    Rows without a vendor, location or date are left out on both sides.
    """
    keys = ["vendor", "location_internal_id", "date"]

    def side(df: DataFrame, name: str) -> DataFrame:
        amount = lambda n: (F.col("amount") if n == name else F.lit(None)).cast("double").alias(f"{n}_amount")
        return _no_nulls(df, keys).select(
            "vendor", F.col("location_internal_id").cast("bigint").alias("location_internal_id"), *_month_of_date(),
            amount("purchase"), amount("bill"), F.lit(name).alias("_side"))

    both = side(purchases, "purchase").unionByName(side(bills.where(F.col("vendor") != NO_VENDOR), "bill"))
    total = lambda name: (round_half_even(F.coalesce(F.sum(f"{name}_amount"), F.lit(0.0))) + F.lit(0.0)).alias(f"{name}_amount")
    sums = both.groupBy("vendor", "location_internal_id", "year", "month").agg(
        total("purchase"), total("bill"), F.min("_side").alias("_first"), F.max("_side").alias("_last"))
    difference = round_half_even(F.col("purchase_amount") - F.col("bill_amount")) + F.lit(0.0)
    status = (
        F.when(F.col("_first") == "purchase", "no bill")
        .when(F.col("_last") == "bill", "no purchase")
        .when(F.col("difference") == 0, "equal")
        .otherwise("differs")
    )
    return sums.withColumn("difference", difference).withColumn("status", status).drop("_first", "_last")


def vendor_class_sums(bills: DataFrame) -> DataFrame:
    """Number and sum of the bills of each vendor class per country, location and month, and its share of them in percent.

    Bills without a date or location are left out; a bill without an amount counts but adds nothing.
    """
    place = ["country", "location_internal_id", "year", "month"]
    located = bills.where("date is not null and location_internal_id is not null").select(
        "country", F.col("location_internal_id").cast("bigint").alias("location_internal_id"), *_month_of_date(), "vendor_type", "amount")
    sums = located.groupBy(*place, "vendor_type").agg(F.count(F.lit(1)).alias("bill_lines"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    total = F.sum("amount").over(Window.partitionBy(*place))  # a few classes each
    return sums.withColumn("share", F.try_divide(F.lit(100.0) * F.col("amount"), total))


def load_once(
    rows: DataFrame, files: DataFrame, target: str, columns: list[str], warehouse_dir: str,
    as_of: dt.datetime = AS_OF_TIME, aside: DataFrame | None = None, start: dt.date | None = None, end: dt.date | None = None,
) -> DataFrame:
    """Append the rows of each new file in ``files`` to ``target``, laid out by month.

    Returns the target table, or its months from ``start`` to ``end``.

    ``aside`` are the rows that can't be loaded; they replace ``quarantine/<target>``.
    """
    if aside is not None:
        aside.write.mode("overwrite").parquet(f"{warehouse_dir}/quarantine/{target}")
    table, ledger = f"{warehouse_dir}/{target}", f"{warehouse_dir}/ledger"
    append_new_files(rows, files, "file_name", table, ledger, target, as_of, columns, month="date")
    return loaded_rows(rows.sparkSession, table, ledger, target, start, end).select(*columns)


# ---------------------------------------------------------------- query-level jobs


def _shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shift_rows(read_lines(spark, data_dir, "shift_rows"), read_table(spark, data_dir, "store_master"))


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_rows(read_lines(spark, data_dir, "purchase_rows"), read_table(spark, data_dir, "store_master"))


def _invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_invoice_rows(read_lines(spark, data_dir, "vendor_invoice_rows"), read_table(spark, data_dir, "account_types"))


def shift_ingest(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Load the work-shift exports into a fresh shift table, each file once; with ``start`` and ``end``, only their months are read back."""
    raw, stores = read_lines(spark, data_dir, "shift_rows"), read_table(spark, data_dir, "store_master")
    return load_once(
        shift_rows(raw, stores), raw, "workshift_data", SHIFT_COLUMNS, new_work_dir(spark, "shift-warehouse"),
        aside=shift_rows(raw, stores, dated=False), start=start, end=end)


def purchase_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchase vouchers into a fresh purchase table, each file once."""
    raw, stores = read_lines(spark, data_dir, "purchase_rows"), read_table(spark, data_dir, "store_master")
    return load_once(purchase_rows(raw, stores), raw, "purchase_data", PURCHASE_COLUMNS, new_work_dir(spark, "purchase-warehouse"), aside=purchase_rows(raw, stores, dated=False))


def vendor_invoice_fi_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Finnish vendor bills into a fresh invoice table, each file once."""
    files = read_table(spark, data_dir, "vendor_invoice_rows", ["file_name"])
    return load_once(_invoices(spark, data_dir), files, "invoice_data", INVOICE_COLUMNS, new_work_dir(spark, "invoice-warehouse"))


def vendor_invoice_ee_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Estonian vendor bills into a fresh invoice table, each file once."""
    raw = read_lines(spark, data_dir, "vendor_invoice_ee_rows")
    rows = vendor_invoice_ee_rows(raw)
    usable = F.col("date").isNotNull() & F.col("location_internal_id").isNotNull()
    return load_once(rows.where(usable), raw, "invoice_data", INVOICE_COLUMNS, new_work_dir(spark, "invoice-warehouse"), aside=rows.where(~usable))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return located_orders(read_table(spark, data_dir, "salmon_orders"), read_table(spark, data_dir, "store_master"))


def salmon_month_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salmon bought per location and month, from purchase vouchers and salmon orders."""
    return salmon_supply(_purchases(spark, data_dir), _orders(spark, data_dir))


def purchase_bill_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases without a bill, bills without a purchase, and amounts that differ."""
    return purchases_against_bills(_purchases(spark, data_dir), _invoices(spark, data_dir))


def vendor_class_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each vendor class costs the Finnish and Estonian locations per month."""
    columns = ["date", "location_internal_id", "vendor_type", "amount"]
    fi = _invoices(spark, data_dir).select(F.lit("FI").alias("country"), *columns)
    ee = vendor_invoice_ee_rows(read_lines(spark, data_dir, "vendor_invoice_ee_rows")).select(F.lit("EE").alias("country"), *columns)
    return vendor_class_sums(fi.unionByName(ee))


def currency_amount_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bill amounts read as euros, one per bill line."""
    raw = read_lines(spark, data_dir, "vendor_invoice_rows")
    return raw.select("file_name", "row_no", currency_amount("amount_net").alias("amount"))


def row_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content hash of each distinct raw vendor bill line."""
    from kassaflow.functions.text import row_hash

    raw = read_table(spark, data_dir, "vendor_invoice_rows").dropDuplicates()
    cols = ["file_name", "row_no", "doc_type", "doc_date", "document_number", "vendor", "account", "amount_net", "location"]
    return raw.select("file_name", "row_no", row_hash(*cols).alias("hash"))


def invoice_report_read(spark: SparkSession, data_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Material vendor invoices of the chosen locations (all known ones when ``ids`` is None) with calendar columns."""
    rows = _invoices(spark, data_dir).where((F.col("account_type") == "Material") & F.col("location_internal_id").isNotNull())
    if ids is not None:
        rows = rows.where(F.col("location_internal_id").isin(ids))
    cols = ["account_id", "amount", "date", "vendor", "inv_num", "location_internal_id", "vendor_type"]
    return rows.select(*cols, *[c.alias(n) for n, c in calendar_columns("date").items()])


def shift_report_read(
    spark: SparkSession,
    data_dir: str,
    ids: list[int] | None = None,
    start: dt.date = SHIFT_REPORT_START,
    end: dt.date = SHIFT_REPORT_END,
) -> DataFrame:
    """Shifts of the chosen locations within [start, end] with calendar columns."""
    rows = shift_ingest(spark, data_dir, start, end).where(F.col("date").between(F.lit(start), F.lit(end)))
    if ids is not None:
        rows = rows.where(F.col("location_internal_id").isin(ids))
    cols = ["employee_id", "job_title", "hour", "hour_type", "location_internal_id", "date"]
    return rows.select(*cols, *[c.alias(n) for n, c in calendar_columns("date").items()])


def purchase_report_read(
    spark: SparkSession,
    data_dir: str,
    ids: list[int] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Purchases and salmon orders of the chosen locations and dates (all when not given), with calendar columns."""
    cols = ["vendor", "product_category", "amount", "quantity", "unit", "location_internal_id", "date"]
    rows = _purchases(spark, data_dir).select(*cols).unionByName(orders_as_purchases(_orders(spark, data_dir)))
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end))
    if ids is not None:
        rows = rows.where(F.col("location_internal_id").isin(ids))
    return rows.select(*cols, *[c.alias(n) for n, c in calendar_columns("date").items()])
