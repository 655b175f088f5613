"""Fresh views, scalars as written and tables that are staged once, on rows made up for the test."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.functions import json_scalar, parse_json_text
from shoplake.functions.json import allow_repeated_keys, json_texts_sql
from shoplake.plans import marts
from shoplake.schemas import RAW_CUSTOMERS, RAW_ORDERS
from shoplake.sources.snapshots import bucket_count

LINE = '{"id": 7, "product_id": 1e3, "sku": 19.90, "variant_id": 123456789012345678901234567890123456789012, "title": "size 2.50, red", "quantity": 2, "price": "5.00"}'


def _orders(spark, ids, line_items=f"[{LINE}]"):
    when = dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc)
    rows = [dict(id=i, customer='{"id": 4}', created_at=when, updated_at=when, synced_at=when, financial_status="paid",
                 currency="EUR", total_price=10, line_items=line_items, billing_address="{}") for i in ids]
    return spark.createDataFrame([tuple(r.get(f.name) if f.name != "total_price" else None for f in RAW_ORDERS.fields) for r in rows], RAW_ORDERS)


@pytest.fixture
def folder(spark, tmp_path):
    _orders(spark, range(5)).write.parquet(f"{tmp_path}/shop_orders.parquet")
    spark.createDataFrame([], RAW_CUSTOMERS).write.parquet(f"{tmp_path}/shop_customers.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("text, want", [
    ('{"k": 19.90}', "19.90"), ('{"k": 1e3}', "1e3"), ('{"k": -0.0}', "-0.0"), ('{"k": "19.90"}', "19.90"), ('{"k": "a: 5, 6"}', "a: 5, 6"),
    ('{"k": 1234567890123456789012345678901234567890}', "1234567890123456789012345678901234567890"), ('{"k": 1, "k": 2}', "2"),
    ('{"k": "5\\" 6, 7"}', '5" 6, 7'), ('{"a": [1, {"k": 3}], "k": true}', "true"), ('{"k": [1]}', None), ('{"k": {"a": 1}}', None),
    ('{"k": 01}', None), ('{"k": 1.}', None), ('{1: 2, "k": 3}', None), ('{"k": 5} 6', None), ('{"k": null}', None), (None, None), ("5", None)])
def test_scalars_come_back_as_written(spark, text, want):
    allow_repeated_keys(spark)
    assert spark.createDataFrame([(text,)], "t string").select(json_scalar(parse_json_text("t"), "k")).first()[0] == want


def test_texts_of_objects_and_arrays_follow_the_scalar_rule(spark):
    allow_repeated_keys(spark)
    # Values and broken documents made up for the test.
    values = ["19.90", "1e3", "-0", "7", '"19.90"', '"{x"', "[1]", '{"k": 2}', "null", "true", "01", "NaN", "'s'", '"a: 5.0"', "1234567890123456789012345678901234567890"]
    docs = [f'{{"k": {v}}}' for v in values] + ['{"k": 1, "k": null}', '{"k": 5} 6', '{"k": 5}, {"k": 6}', '[{"k": 5}]', "5", "", None]
    rows = spark.createDataFrame([(d, None if d is None else f'[{d}, null, {{"k": "z"}}]') for d in docs], "doc string, many string")
    for doc, want, one, each in rows.select("doc", json_scalar(parse_json_text("doc"), "k"), F.expr(f"{json_texts_sql('doc', ['k'])}.k"),
                                            F.expr(f"{json_texts_sql('many', ['k'], many=True)}.k")).collect():
        assert one == want, doc
        if doc and (want is not None or doc == '{"k": null}'):
            assert each == [want, None, "z"], doc


def test_plain_documents_are_read_without_marking_numbers(spark, folder):
    plan = jobs.stg_order_lines(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan


def test_views_show_files_that_land_later(spark, folder):
    for model, before in (("stg_orders", 5), ("stg_order_lines", 5), ("stg_customers", 0)):
        assert getattr(jobs, model)(spark, folder).count() == before == spark.table(model).count()
    _orders(spark, range(5, 8), f"[{LINE}, {LINE}]").write.mode("append").parquet(f"{folder}/shop_orders.parquet")
    assert (spark.table("stg_orders").count(), spark.table("stg_order_lines").count()) == (8, 11)
    line = spark.table("stg_order_lines").first()
    assert (line["product_id"], line["sku"], line["variant_id"], line["product_title"]) == \
        ("1e3", "19.90", "123456789012345678901234567890123456789012", "size 2.50, red")


def test_repeated_keys_do_not_lose_lines(spark, folder):
    _orders(spark, [9], '[{"id":1,"id":2,"quantity":1},{"id":3}]').write.mode("append").parquet(f"{folder}/shop_orders.parquet")
    got = jobs.stg_order_lines(spark, folder).where("order_id = '9'").collect()
    assert sorted(r["line_item_id"] for r in got) == ["2", "3"]
    assert jobs.line_item_quarantine(spark, folder).where("line_item_id = '2'").first()["reasons"] == ["bad_price"]


def test_stored_marts_follow_the_landed_files(spark, folder):
    assert jobs.revenue_trend(spark, folder).first()["total_orders"] == 5
    stored = jobs._Store(spark, folder).mart("mart_revenue_monthly").inputFiles()
    assert stored == jobs._Store(spark, folder).mart("mart_revenue_monthly").inputFiles()
    _orders(spark, [50]).write.mode("append").parquet(f"{folder}/shop_orders.parquet")
    assert jobs.revenue_trend(spark, folder).first()["total_orders"] == 6


def test_orders_and_lines_meet_without_a_shuffle(spark, folder):
    store = jobs._Store(spark, folder)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = marts._orders_with_units(store.orders, store.lines)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert not re.search("parse_json", plan) and joined.agg(F.sum("units")).first()[0] == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_customer_mart_reads_the_lines_once(spark, folder):
    store = jobs._Store(spark, folder)
    lines = re.search(r"bucketed_\w+", store.lines._jdf.queryExecution().analyzed().toString()).group()
    mart = marts.mart_customer_ltv(store.customers, store.orders, store.lines)
    assert mart._jdf.queryExecution().optimizedPlan().toString().count(lines) == 1


def test_buckets_stay_small_as_tables_grow(spark):
    for size in (200 << 20, 1 << 30, 8 << 30):
        assert size / bucket_count(spark, size) <= 16 << 20
