"""Queries against their DuckDB reference SQL over the same Parquet tables."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from shoplake import jobs
from shoplake.plans import oracles

TABLES = ["shop_orders", "shop_customers", "shop_products", "product_variants", "order_refunds",
          "product_margins", "ad_spend", "fx_rates"]


def _duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _counted(rows) -> Counter:
    """Rows with their number; times compare as instants."""
    return Counter(tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    got = _counted(getattr(jobs, name)(spark, path).collect())
    want = _counted(_duck(path, oracles.ORACLES[name]))
    assert got == want
