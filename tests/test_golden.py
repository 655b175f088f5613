"""Hand-worked expected values on the tiny fixture store."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

import fixture
from shoplake.plans import marts, quality, staging
from shoplake.schemas import RAW_CUSTOMERS, RAW_ORDERS

D = Decimal


@pytest.fixture(scope="module")
def store(spark):
    raw_o, raw_c = fixture.frames(spark)
    o, l, c = staging.stg_orders(raw_o), staging.stg_order_lines(raw_o), staging.stg_customers(raw_c)
    return {"raw_o": raw_o, "raw_c": raw_c, "o": o, "l": l, "c": c}


def test_staging_counts_and_flags(store):
    assert store["o"].count() == 8
    assert store["o"].where("is_completed").count() == 6
    assert store["l"].count() == 5
    flags = {r["customer_id"]: (r["is_vip"], r["is_referral"]) for r in store["c"].collect()}
    assert flags == {"1": (True, False), "2": (True, True), "3": (False, False), "4": (False, False)}


def test_month_is_utc(store):
    row = store["o"].where("order_id = '11'").first()
    assert row["order_date"] == dt.date(2024, 1, 31) and row["order_month"] == dt.date(2024, 1, 1)


def test_revenue_monthly_golden(store):
    rows = marts.mart_revenue_monthly(store["o"], store["l"]).collect()
    got = [(r["order_month"].month, r["total_orders"], r["unique_customers"], r["total_items_sold"], r["gross_revenue"],
            r["total_discounts"], r["net_revenue"], r["total_tax"], r["avg_order_value"]) for r in rows]
    assert got == [(1, 3, 2, 4, D("200.01"), D("10.00"), D("190.01"), D("30.00"), D("66.67")),
                   (2, 2, 2, 3, D("60.01"), D("5.00"), D("55.01"), D("8.00"), D("30.01")),
                   (3, 1, 1, None, D("0.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00"))]
    assert rows[0]["month_label"] == "January 2024"
    assert [(e["value"], e["count"]) for e in rows[0]["top_countries"]] == [("AT", 1), ("DE", 1), (None, 1)]
    assert [(e["value"], e["count"]) for e in rows[1]["top_cities"]] == [("Berlin", 1), ("Bonn", 1)]


def test_customer_ltv_golden_shows_fanout(store):
    rows = {r["customer_id"]: r for r in marts.mart_customer_ltv(store["c"], store["o"], store["l"]).collect()}
    got = {k: (r["total_orders"], r["total_revenue"], r["avg_order_value"], r["days_active"], r["total_items_bought"],
               r["unique_products_bought"], r["top_vendor"], r["ltv_tier"], r["is_repeat_buyer"])
           for k, r in rows.items()}
    assert got == {
        "1": (2, D("250.00"), D("83.33"), 30, 6, 2, "Bolt", "High Value", True),
        "2": (1, D("80.00"), D("80.00"), 0, 1, 1, "Acme", "Mid Value", False),
        "3": (1, D("10.01"), D("10.01"), 0, 0, 0, None, "Low Value", False),
        "4": (0, D("0.00"), D("0.00"), 0, 0, 0, None, "No Purchase", False),
    }
    fixed = {r["customer_id"]: r for r in marts.customer_ltv_order_grain(store["c"], store["o"], store["l"]).collect()}
    assert (fixed["1"]["total_revenue"], fixed["1"]["avg_order_value"], fixed["1"]["ltv_tier"]) == \
        (D("150.00"), D("75.00"), "Mid Value")


def test_marketing_golden(store):
    rows = marts.mart_marketing_performance(store["o"], store["l"]).collect()
    got = [(r["order_month"].month, r["channel"], r["total_orders"], r["items_sold"], r["gross_revenue"],
            r["vip_orders"], r["referral_orders"], r["revenue_share_pct"]) for r in rows]
    assert got == [
        (1, "Referral", 2, 3, D("120.01"), 1, 0, D("0.6000")),
        (1, "Google Shopping", 1, 1, D("80.00"), 0, 1, D("0.4000")),
        (2, "Meta Ads", 1, 3, D("50.00"), 1, 0, D("0.8332")),
        (2, "Organic / Direct", 1, None, D("10.01"), 0, 0, D("0.1668")),
        (3, "Google Search", 1, None, D("0.00"), 0, 0, None),
    ]


def test_source_checks_golden(spark, store):
    empty = spark.createDataFrame([], "id long")
    tables = {"shop_orders": store["raw_o"], "shop_customers": store["raw_c"], "shop_products": empty,
              "order_refunds": empty, "product_variants": empty}
    failing = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"]
               for r in quality.source_checks(tables).collect() if not r["passed"]}
    assert failing == {("shop_orders", "id", "not_null"): 1, ("shop_customers", "id", "not_null"): 1,
                       ("shop_customers", "email", "unique"): 1}
    assert quality.key_duplicates(tables).count() == 1
    assert quality.null_key_rows(tables).count() == 2


def test_odd_json_rows(spark):
    # Made-up malformed and irregular order rows.
    items = json.dumps([{"id": 1, "quantity": "3", "price": {"amount": "5.00", "currency_code": "EUR"}},
                        {"id": 2, "quantity": 2, "price": "1.25", "title": {"x": 1}}])
    base = list(fixture.ORDERS[0])
    rows = []
    for i, (cust, li) in enumerate([('{"id": "77"}', items), ("not json", '[{"id": 3, "quantity": 1'),
                                    ('{"id": null}', "{}"), ('[1, 2]', None)]):
        r = list(base)
        r[0], r[1], r[13] = 500 + i, cust, li
        rows.append(tuple(r))
    raw = spark.createDataFrame(rows, RAW_ORDERS)
    o = {r["order_id"]: r["customer_id"] for r in staging.stg_orders(raw).collect()}
    assert o == {"500": "77", "501": None, "502": None, "503": None}
    lines = sorted((r["line_item_id"], r["quantity"], r["unit_price"], r["product_title"], r["line_total"])
                   for r in staging.stg_order_lines(raw).collect())
    assert lines == [("1", 3, None, None, None), ("2", 2, D("1.25"), None, D("2.50"))]
    reasons = {r["id"]: r["reasons"] for r in quality.order_quarantine(raw).collect()}
    assert reasons == {501: ["bad_customer_json", "bad_line_items_json"], 502: ["bad_line_items_json"],
                       503: ["bad_customer_json"]}
    bad = {(r["order_id"], r["line_index"]): r["reasons"] for r in quality.line_item_quarantine(raw).collect()}
    assert bad == {("500", 0): ["bad_price"], ("501", None): ["bad_array"], ("502", None): ["bad_array"]}


def test_non_integer_quantity_fails(spark):
    # A made-up line with a quantity that is not an integer.
    r = list(fixture.ORDERS[0])
    r[13] = json.dumps([{"id": 1, "quantity": "two", "price": "1.00"}])
    raw = spark.createDataFrame([tuple(r)], RAW_ORDERS)
    with pytest.raises(Exception) as err:
        staging.stg_order_lines(raw).collect()
    assert "not an integer quantity" in str(err.value) or isinstance(err.value, PySparkException)


def test_dotted_capital_i_is_not_vip(spark):
    c = list(fixture.CUSTOMERS[0])
    rows = []
    for i, tags in enumerate(["VİP", "ex-vip", "Non-VIP", None]):
        r = list(c)
        r[0], r[8] = 900 + i, tags
        rows.append(tuple(r))
    got = {r["customer_id"]: r["is_vip"] for r in staging.stg_customers(spark.createDataFrame(rows, RAW_CUSTOMERS))
           .select("customer_id", "is_vip").collect()}
    assert got == {"900": False, "901": True, "902": True, "903": False}
