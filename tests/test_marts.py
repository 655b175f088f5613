"""Marts against plain-Python restatements over the odd and small test tables."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute
from shoplake.plans import marts, staging
from shoplake.sources import RawTables

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def store(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    raw = RawTables(spark, folder)
    raw_orders = brute.rows(f"{folder}/shop_orders.parquet")
    return {
        "o": staging.stg_orders(raw.orders),
        "l": staging.stg_order_lines(raw.orders),
        "c": staging.stg_customers(raw.customers),
        "bo": brute.stg_orders(raw_orders),
        "bl": brute.stg_order_lines(raw_orders),
        "raw": raw,
    }


def test_staging_row_counts(store):
    assert store["o"].count() == len(store["bo"])
    assert store["l"].count() == len(store["bl"])


def test_staged_orders_match_row_by_row(store):
    cols = ["order_id", "customer_id", "order_date", "order_month", "is_completed", "billing_city", "billing_country"]
    got = Counter(tuple(r) for r in store["o"].select(*cols).collect())
    want = Counter(tuple(r[c] for c in cols) for r in store["bo"])
    assert got == want


def test_staged_lines_match_row_by_row(store):
    cols = ["order_id", "product_id", "vendor", "quantity", "unit_price", "line_total"]
    got = Counter(tuple(r) for r in store["l"].select(*cols).collect())
    want = Counter(tuple(r[c] for c in cols) for r in store["bl"])
    assert got == want


def test_revenue_monthly_matches(store):
    want = brute.revenue_monthly(store["bo"], store["bl"])
    got = {r["order_month"]: r for r in marts.mart_revenue_monthly(store["o"], store["l"]).collect()}
    assert set(got) == set(want)
    for m, w in want.items():
        g = got[m]
        for k in ["total_orders", "unique_customers", "total_items_sold", "gross_revenue", "total_discounts",
                  "net_revenue", "total_tax", "avg_order_value"]:
            assert g[k] == w[k], (m, k)
        for col, counter in (("top_countries", w["countries"]), ("top_cities", w["cities"])):
            top = g[col]
            assert len(top) == min(3, len(counter))
            assert [e["count"] for e in top] == sorted(counter.values(), reverse=True)[:len(top)]
            for e in top:
                assert counter[e["value"]] == e["count"]


@pytest.mark.parametrize("fanout", [True, False])
def test_customer_ltv_matches_pairs(store, fanout):
    want = brute.customer_ltv(store["bo"], store["bl"], fanout)
    ltv = marts.customer_ltv(store["c"], store["o"], store["l"], fanout=fanout)
    rows = ltv.collect()
    assert len(rows) == store["c"].count()
    for r in rows:
        w = want.get(r["customer_id"])
        if w is None:
            assert r["total_orders"] == 0 and r["total_revenue"] == 0 and r["top_vendor"] is None
            assert r["ltv_tier"] == "No Purchase" and r["is_repeat_buyer"] is False
            continue
        for k in ["total_orders", "first_order_date", "last_order_date", "total_revenue", "avg_order_value",
                  "days_active", "total_items_bought", "unique_products_bought"]:
            assert r[k] == w[k], (r["customer_id"], k)
        assert r["top_vendor"] in w["top_vendors"]
        rev = w["total_revenue"]
        tier = ("High Value" if rev >= 200 else "Mid Value" if rev >= 80 else "Low Value" if rev > 0
                else "No Purchase")
        assert r["ltv_tier"] == tier
        assert r["is_repeat_buyer"] == (w["total_orders"] > 1)


def test_marketing_mart_reconciles_with_monthly(store):
    mk = marts.mart_marketing_performance(store["o"], store["l"])
    rev = marts.mart_revenue_monthly(store["o"], store["l"])
    sums = {r["order_month"]: r for r in mk.groupBy("order_month").agg(
        F.sum("total_orders").alias("n"), F.sum("gross_revenue").alias("g"),
        F.sum("revenue_share_pct").alias("s")).collect()}
    for r in rev.collect():
        s = sums[r["order_month"]]
        assert s["n"] == r["total_orders"]
        assert s["g"] == r["gross_revenue"]
        if r["gross_revenue"]:
            assert abs(s["s"] - 1) <= Decimal("0.00025")


def test_marketing_channel_rule(store):
    rows = marts.mart_marketing_performance(store["o"], store["l"]).collect()
    labels = {None, "Referral", "Google Shopping", "Meta Ads", "Organic / Direct", "Google Search"}
    assert {r["channel"] for r in rows} <= labels
    keys = [(r["order_month"], r["channel"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_order_rollup_matches(store):
    got = {r["order_id"]: r for r in marts.order_rollup(store["l"]).collect()}
    lines = [l for l in store["bl"] if l["is_completed"]]
    by = {}
    for l in lines:
        by.setdefault(l["order_id"], []).append(l)
    assert set(got) == set(by)
    for oid, ls in by.items():
        assert got[oid]["total_items"] == brute.sum_or_none([l["quantity"] for l in ls])
        assert got[oid]["items_total"] == brute.sum_or_none([l["line_total"] for l in ls])
        assert got[oid]["unique_products"] == len({l["product_id"] for l in ls if l["product_id"] is not None})
