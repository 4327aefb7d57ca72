"""The dated store rules of the on-site settlement, in the order they apply.

Each rule is a business exception agreed with a store or customer: a price
correction, a store closed for invoicing, or lines moved to another ledger
location or department.  Order matters: later rules read what earlier rules
wrote, and the eighth rule can never fire because the seventh has already
moved its rows off the location it tests (kept as agreed, not "fixed").
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kassaflow.operators.rules import Rule

FOOD_PLANT_LOCATION = "L102 Food Plant Keskus"


def _on_or_after(day: str):
    return F.col("sale_date") >= F.lit(dt.date.fromisoformat(day))


def _after(day: str):
    return F.col("sale_date") > F.lit(dt.date.fromisoformat(day))


def settlement_rules() -> list[Rule]:
    """The default rule list of the on-site settlement."""
    store = F.col("store")
    category = F.col("item_category")
    wok_move_test = (
        _on_or_after("2023-09-01")
        & (F.col("location_ns") == "L3 Sushibar Lalo Marketti")
        & (category == "Wokki")
    )
    return [
        Rule("sushi_price_fix", (store == "SUPERMAX AALHAMÄ") & (category == "Sushi"), scale={"amount": 0.9444444}),
        Rule("price_fix_from_2023_08", (store == "SUPERMAX MELA") & _on_or_after("2023-08-01"), scale={"amount": 1.088235}),
        Rule("closed_store", (store == "MARKETTI NENLO") & _after("2022-11-06"), drop=True),
        Rule(
            "moved_to_food_plant",
            (store == "KULMAHALLI HALA") & _after("2022-11-06"),
            set={"location_ns": FOOD_PLANT_LOCATION, "department": "Food Plant"},
        ),
        Rule("food_plant_department", F.col("operating_department") == "Food Plant", set={"department": "Food Plant"}),
        Rule("food_plant_location", F.col("department") == "Food Plant", set={"location_ns": FOOD_PLANT_LOCATION}),
        Rule("wok_to_own_location", wok_move_test, set={"location_ns": "L72 Wokki Lalo"}),
        Rule("wok_restaurant_department", wok_move_test, set={"department": "Restaurant"}),
        Rule(
            "cooperative_wok_location",
            F.lower(F.col("customer_code_name")).contains("lakeuden osuuskauppa")
            & _on_or_after("2023-08-01")
            & (category == "Wokki"),
            set={"location_ns": "L2 Sushibar Pelsuoha Supermax"},
        ),
    ]
