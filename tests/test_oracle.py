"""Queries against their expected-result SQL (DuckDB) on the sample and odd tables."""

import os

import duckdb
import pytest

from kassaflow.plans import onsite, workforce
from kassaflow.plans.oracle import oracle_queries

from compare import assert_same_rows

QUERIES = {
    "lookup_last_wins": onsite.lookup_last_wins,
    "dimension_dedupe": onsite.dimension_dedupe,
    "first_value_per_key": onsite.first_value_per_key,
    "chained_customer_lookup": onsite.chained_customer_lookup,
    "mixed_date_parse": onsite.mixed_date_parse,
    "locale_number_parse": onsite.locale_number_parse,
    "onsite_clean_lines": onsite.onsite_clean_lines,
    "currency_amount_parse": workforce.currency_amount_parse,
    "row_key_hash": workforce.row_key_hash,
}


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    df = QUERIES[name](spark, folder)
    expected = duckdb_rows(folder, oracle_queries()[name])
    assert_same_rows([tuple(r) for r in df.collect()], expected)
