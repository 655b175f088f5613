"""Sync health, the customer base, exports, schema checks and replayed batches."""

import datetime as dt
import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

import brute
from shoplake import jobs, streaming
from shoplake.plans import marts, staging
from shoplake.schemas import RAW_TABLES
from shoplake.sources.snapshots import SnapshotTable
from shoplake.sources.upsert import NewestVersionTable


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sync_health(spark, data_dir, folder):
    want = {}
    for table in ("shop_orders", "shop_customers"):
        days = defaultdict(list)
        for r in brute.rows(f"{data_dir}/{folder}/{table}.parquet"):
            days[brute.utc_day(r["synced_at"])].append(r)
        known, day, last = {}, min(days), None
        while day <= max(days):
            rows, newest = days.get(day, []), {}
            for r in rows:
                if r["id"] is not None:
                    newest[r["id"]] = max(newest.get(r["id"], r["updated_at"]), r["updated_at"])
            last = day if rows else last
            late = sum(r["synced_at"] - r["updated_at"] > dt.timedelta(hours=48) for r in rows)
            want[table, day] = (len(rows), sum(i not in known for i in newest), sum(i in known and v > known[i] for i, v in newest.items()),
                                late, (day - last).days)
            known |= {i: max(v, known.get(i, v)) for i, v in newest.items()}
            day += dt.timedelta(days=1)
    got = jobs.sync_health(spark, f"{data_dir}/{folder}").collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("window", [12, 2])
def test_customer_base_monthly(spark, data_dir, window):
    folder = f"{data_dir}/odd" if window == 12 else f"{data_dir}/sf0.01"
    months = defaultdict(set)
    for o in brute.stg_orders(brute.rows(f"{folder}/shop_orders.parquet")):
        if o["is_completed"] and o["customer_id"] is not None and o["order_month"] is not None:
            months[o["customer_id"]].add(o["order_month"].year * 12 + o["order_month"].month - 1)
    span = [m for own in months.values() for m in own]
    want, before = [], None
    for m in range(min(span), max(span) + 1):
        active = {c for c, own in months.items() if any(m - window < x <= m for x in own)}
        new = {c for c in active if min(months[c]) == m}
        lost = (before or set()) - active
        rate = (Decimal(len(lost)) / len(before)).quantize(Decimal("0.0001"), ROUND_HALF_UP) if before else None
        want.append((dt.date(m // 12, m % 12 + 1, 1), len(active), len(new), len(active - (before or set()) - new), len(lost), rate))
        before = active
    assert [tuple(r) for r in jobs.customer_base_monthly(spark, folder, window).collect()] == want


def test_batches_that_come_again_after_a_stop(spark, tmp_path, data_dir, monkeypatch):
    """The stop falls between merging an order that changes its month and updating the mart."""
    rows = spark.read.schema(RAW_TABLES["shop_orders"]).parquet(f"{data_dir}/odd/shop_orders.parquet") \
        .where("id IS NOT NULL AND deleted_at IS NULL AND financial_status = 'paid' AND created_at IS NOT NULL").dropDuplicates(["id"]).limit(6)
    moved = rows.selectExpr("* EXCEPT (created_at, updated_at)", "created_at + INTERVAL 400 DAYS AS created_at", "updated_at + INTERVAL 1 DAY AS updated_at") \
        .select(*rows.columns)
    source = f"{tmp_path}/landing"
    table = NewestVersionTable(spark, f"{tmp_path}/current", "id", "updated_at", buckets=2)

    def run():
        return streaming.stream_revenue_monthly(spark, source, table, f"{tmp_path}/mart", f"{tmp_path}/checkpoint")

    rows.write.parquet(source)
    run()
    moved.write.mode("append").parquet(source)
    replace = SnapshotTable.replace

    def stop(self, df, state=None):
        if self.path.endswith("/mart"):
            raise RuntimeError("stopped for the test")
        return replace(self, df, state)

    monkeypatch.setattr(SnapshotTable, "replace", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    monkeypatch.setattr(SnapshotTable, "replace", replace)
    got = run().select("order_month", "total_orders", "gross_revenue").collect()
    want = marts.mart_revenue_monthly(staging.stg_orders(moved), staging.stg_order_lines(moved))
    assert got == want.select("order_month", "total_orders", "gross_revenue").collect()
