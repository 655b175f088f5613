"""Newest-version merges and streams: results independent of batch split and reruns."""

import uuid

import pytest
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators import latest_per_key
from shoplake.plans import marts, staging
from shoplake.schemas import RAW_TABLES
from shoplake.session import table_path
from shoplake.sources import RawTables
from shoplake.sources.snapshots import Pointer, SnapshotTable
from shoplake.sources.upsert import NewestVersionTable, daily_sync_batch
from shoplake.streaming import stream_customer_ltv, stream_newest_versions, stream_revenue_monthly
from shoplake.streaming.orders import _ltv_for


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return RawTables(spark, f"{data_dir}/odd")


def _fresh(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


def test_upsert_independent_of_batch_size(spark, odd, tmp_path):
    want = _rows(latest_per_key(odd.orders, ["id"], "updated_at"), ["id", "updated_at", "financial_status"])
    for per_merge in (None, 200):
        table = NewestVersionTable(spark, _fresh(tmp_path, "orders"), "id", "updated_at", buckets=8)
        got = table.sync(odd.orders, daily_sync_batch(), per_merge)
        assert _rows(got, ["id", "updated_at", "financial_status"]) == want
        again = table.sync(odd.orders, daily_sync_batch(), per_merge)
        assert _rows(again, ["id", "updated_at", "financial_status"]) == want


def test_late_older_version_never_wins(spark, odd, tmp_path):
    table = NewestVersionTable(spark, _fresh(tmp_path, "orders"), "id", "updated_at", buckets=4)
    newest = latest_per_key(odd.orders, ["id"], "updated_at")
    table.merge(newest)
    older = odd.orders.join(newest.select("id", F.col("updated_at").alias("_u")), "id") \
        .where(F.col("updated_at") < F.col("_u")).drop("_u")
    table.merge(older)
    assert _rows(table.read(), ["id", "updated_at"]) == _rows(newest, ["id", "updated_at"])


def _land(spark, df, folder, parts):
    """Land records as several Parquet files, split by sync time."""
    df.repartitionByRange(parts, "synced_at").write.mode("overwrite").parquet(folder)


def test_stream_matches_batch_for_any_split(spark, odd, tmp_path):
    want = _rows(latest_per_key(odd.orders, ["id"], "updated_at"), ["id", "updated_at"])
    landing = _fresh(tmp_path, "landing")
    _land(spark, odd.orders, landing, 4)
    for per_trigger in (1, 3):
        table = NewestVersionTable(spark, _fresh(tmp_path, "cur"), "id", "updated_at", buckets=8)
        got = stream_newest_versions(spark, landing, "shop_orders", table, _fresh(tmp_path, "ckpt"), per_trigger)
        assert _rows(got, ["id", "updated_at"]) == want


def test_streamed_monthly_mart_matches_batch(spark, odd, tmp_path):
    landing = _fresh(tmp_path, "landing")
    _land(spark, odd.orders, landing, 3)
    table = NewestVersionTable(spark, _fresh(tmp_path, "cur"), "id", "updated_at", buckets=8)
    got = stream_revenue_monthly(spark, landing, table, _fresh(tmp_path, "mart"), _fresh(tmp_path, "ckpt"), 1)
    newest = latest_per_key(odd.orders, ["id"], "updated_at")
    want = marts.mart_revenue_monthly(staging.stg_orders(newest), staging.stg_order_lines(newest))
    cols = ["order_month", "total_orders", "unique_customers", "total_items_sold", "gross_revenue", "avg_order_value"]
    assert _rows(got, cols) == _rows(want, cols)


def test_streamed_ltv_matches_batch(spark, odd, tmp_path):
    o_land, c_land = _fresh(tmp_path, "o"), _fresh(tmp_path, "c")
    _land(spark, odd.orders, o_land, 2)
    _land(spark, odd.customers, c_land, 2)
    got = stream_customer_ltv(
        spark, o_land, c_land,
        NewestVersionTable(spark, _fresh(tmp_path, "oc"), "id", "updated_at", buckets=4),
        NewestVersionTable(spark, _fresh(tmp_path, "cc"), "id", "updated_at", buckets=4),
        NewestVersionTable(spark, _fresh(tmp_path, "ltv"), "customer_id", "customer_id", buckets=4),
        _fresh(tmp_path, "ckpt"), 1)
    no = latest_per_key(odd.orders, ["id"], "updated_at")
    nc = latest_per_key(odd.customers, ["id"], "updated_at")
    want = marts.customer_ltv_order_grain(staging.stg_customers(nc), staging.stg_orders(no), staging.stg_order_lines(no))
    cols = ["customer_id", "total_orders", "total_revenue", "avg_order_value", "total_items_bought", "ltv_tier"]
    assert _rows(got, cols) == _rows(want, cols)


def test_customers_of_a_batch_are_not_gathered_in_the_driver(spark, tmp_path):
    stored = {}
    for name in ("shop_orders", "shop_customers"):
        rows = spark.range(9).select(*("id" if f.name == "id" else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_TABLES[name].fields))
        stored[name] = NewestVersionTable(spark, _fresh(tmp_path, name), "id", "updated_at", buckets=2)
        stored[name].merge(rows)
    touched = SnapshotTable(spark, _fresh(tmp_path, "touched")).replace(spark.range(5).select(F.col("id").cast("string").alias("customer_id")))
    plan = _ltv_for(touched, *stored.values())._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rows_of_a_merged_day_that_land_later_are_merged(spark, odd, tmp_path):
    table = NewestVersionTable(spark, _fresh(tmp_path, "late"), "id", "updated_at", buckets=4)
    day = odd.orders.where(F.col("id").isNotNull()).withColumn("synced_at", F.lit("2024-05-01 08:00:00").cast("timestamp"))
    first, rest = day.where("id % 2 = 0"), day
    table.sync(first, daily_sync_batch())
    got = table.sync(rest, daily_sync_batch())
    assert got.count() == day.select("id").distinct().count()


def test_a_stop_before_the_switch_leaves_tables_as_they_were(spark, odd, tmp_path, monkeypatch):
    rows = odd.orders.where(F.col("id").isNotNull())
    merged = NewestVersionTable(spark, _fresh(tmp_path, "stop"), "id", "updated_at", buckets=4)
    mart = SnapshotTable(spark, _fresh(tmp_path, "mart"))
    merged.merge(rows.where("id % 3 = 0"))
    mart.replace(rows.where("id % 3 = 0").select("id"))
    before = merged.read().count(), mart.read().count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Pointer, "advance", stop)
        for write in (lambda: merged.merge(rows), lambda: mart.replace(rows.select("id"))):
            with pytest.raises(RuntimeError):
                write()
    assert (merged.read().count(), mart.read().count()) == before
    merged.merge(rows)
    assert merged.read().count() == rows.select("id").distinct().count()


def test_merge_rewrites_only_touched_buckets(spark, odd, tmp_path):
    table = NewestVersionTable(spark, _fresh(tmp_path, "few"), "id", "updated_at", buckets=16)
    table.merge(odd.orders)
    before = table._folders()
    table.merge(odd.orders.where(F.col("id") == odd.orders.agg(F.max("id")).first()[0]))
    assert sum(before[b] != f for b, f in table._folders().items()) == 1


def test_jobs_replace_and_resume_in_a_lasting_place(spark, data_dir, tmp_path):
    folder, root = f"{data_dir}/sf0.001", _fresh(tmp_path, "root")
    for job in (jobs.raw_orders_upsert, jobs.streaming_orders_upsert):
        assert _rows(job(spark, folder, root=root), ["id", "updated_at"]) == _rows(job(spark, folder, root=root), ["id", "updated_at"])
    jobs.daily_refresh(spark, folder, root=root).count()
    path = table_path(spark, folder, "warehouse/development/mart_revenue_monthly", root)
    first = _rows(SnapshotTable(spark, path).read(), ["order_month", "gross_revenue"])
    jobs.checked_refresh(spark, folder, root=root).count()
    assert first and _rows(SnapshotTable(spark, path).read(), ["order_month", "gross_revenue"]) == first


def test_staging_view_shows_rows_that_landed_after_publishing(spark, odd, tmp_path):
    landing = _fresh(tmp_path, "view")
    rows = odd.orders.where("id IS NOT NULL AND deleted_at IS NULL").limit(20)
    rows.write.parquet(f"{landing}/shop_orders.parquet")
    jobs.stg_orders(spark, landing)
    before = spark.table("stg_orders").count()
    rows.write.mode("append").parquet(f"{landing}/shop_orders.parquet")
    assert spark.table("stg_orders").count() == 2 * before
