"""Runnable jobs: each takes a session and the folder holding the landed raw tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.

Jobs that publish tables replace or extend them in a lasting place: under ``root`` if it is given,
else in the shared folder that ``spark.checkpoint.dir`` names. They return the table read back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import (
    approx,
    customers,
    dashboards,
    finance,
    marketing,
    marts,
    ml,
    products,
    quality,
    refresh,
    report,
    staging,
)
from shoplake import streaming
from shoplake.functions import json
from shoplake.sources.raw import RawTables, load_raw_table, load_seed_csv, utc_instant
from shoplake.sources.snapshots import BucketedTable, SnapshotTable, bucket_count, code_digest, landed_state
from shoplake.sources.upsert import NewestVersionTable, daily_sync_batch
from shoplake.session import table_path


class _Store:
    """Staged models and marts of one store, each built once for the files that have landed.

    Staged orders and lines lie in buckets by order, so plans join and roll up orders without a
    shuffle, and no JSON is parsed twice. When files land, change or go, the next use builds anew.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str | None = None):
        self.spark, self.folder, self.root = spark, folder.rstrip("/"), root
        self.raw = RawTables(spark, folder)

    @cached_property
    def _orders_state(self) -> tuple[str, int]:
        return landed_state(self.spark, f"{self.folder}/shop_orders.parquet")

    @cached_property
    def _customers_state(self) -> tuple[str, int]:
        return landed_state(self.spark, f"{self.folder}/shop_customers.parquet")

    def _staged(self, model: str, key: str, state: tuple[str, int], build: Callable[[], DataFrame]) -> DataFrame:
        files, size = state
        table = BucketedTable(self.spark, table_path(self.spark, self.folder, f"staged/{model}", self.root), key, bucket_count(self.spark, size))
        return table.current(f"{files} {code_digest(staging, json)}", build)

    @cached_property
    def orders(self) -> DataFrame:
        return self._staged("stg_orders", "order_id", self._orders_state,
                            lambda: staging.stg_orders(self.raw.orders).drop("line_items"))

    @cached_property
    def lines(self) -> DataFrame:
        return self._staged("stg_order_lines", "order_id", self._orders_state,
                            lambda: staging.stg_order_lines(self.raw.orders, extra=("currency",)))

    @cached_property
    def customers(self) -> DataFrame:
        return self._staged("stg_customers", "customer_id", self._customers_state, lambda: staging.stg_customers(self.raw.customers))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "shop_orders": self.raw.orders,
            "shop_customers": self.raw.customers,
            "shop_products": self.raw.products,
            "order_refunds": self.raw.refunds,
            "product_variants": self.raw.variants,
        }

    def mart(self, name: str, rebuild: bool = False) -> DataFrame:
        """A stored mart, built first if it is missing, older than the landed files or to be rebuilt."""
        build = {
            "mart_revenue_monthly": lambda: marts.mart_revenue_monthly(self.orders, self.lines),
            "mart_marketing_performance": lambda: marts.mart_marketing_performance(self.orders, self.lines),
            "mart_customer_ltv": lambda: marts.mart_customer_ltv(self.customers, self.orders, self.lines),
        }[name]
        table = SnapshotTable(self.spark, table_path(self.spark, self.folder, name, self.root))
        state = f"{self._orders_state[0]} {self._customers_state[0]} {code_digest(marts, staging, json)}"
        return table.replace(build(), state) if rebuild else table.current(state, build)


# Staging and marts

def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    staging.publish_view(spark, "stg_orders", folder)
    return staging.stg_orders(RawTables(spark, folder).orders)


def stg_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    staging.publish_view(spark, "stg_order_lines", folder)
    return staging.stg_order_lines(RawTables(spark, folder).orders)


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    staging.publish_view(spark, "stg_customers", folder)
    return staging.stg_customers(RawTables(spark, folder).customers)


def stg_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_refunds(RawTables(spark, folder).refunds)


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return staging.product_catalog(raw.variants, raw.products)


def order_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return marts.order_rollup(_Store(spark, folder).lines)


def mart_revenue_monthly(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _Store(spark, folder, root).mart("mart_revenue_monthly", rebuild=True).orderBy("order_month")


def mart_customer_ltv(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _Store(spark, folder, root).mart("mart_customer_ltv", rebuild=True)


def mart_marketing_performance(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _Store(spark, folder, root).mart("mart_marketing_performance", rebuild=True) \
        .orderBy("order_month", F.desc("gross_revenue"), "channel")


def customer_ltv_order_grain(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return marts.customer_ltv_order_grain(s.customers, s.orders, s.lines)


# Dashboards

def revenue_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return dashboards.revenue_scorecards(s.mart("mart_revenue_monthly"), s.orders)


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.revenue_trend(_Store(spark, folder).mart("mart_revenue_monthly"))


def ltv_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.ltv_scorecards(_Store(spark, folder).mart("mart_customer_ltv"))


def customer_value_table(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.customer_value_table(_Store(spark, folder).mart("mart_customer_ltv"))


def ltv_tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.ltv_tier_distribution(_Store(spark, folder).mart("mart_customer_ltv"))


def repeat_buyer_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.repeat_buyer_distribution(_Store(spark, folder).mart("mart_customer_ltv"))


def marketing_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return dashboards.marketing_scorecards(s.mart("mart_marketing_performance"), s.orders)


def channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.channel_revenue(_Store(spark, folder).mart("mart_marketing_performance"))


def channel_table(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.channel_table(_Store(spark, folder).mart("mart_marketing_performance"))


# Quality

def source_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_checks(_Store(spark, folder).tables())


def key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_duplicates(_Store(spark, folder).tables())


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_key_rows(_Store(spark, folder).tables())


def order_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the rows that pass and those that fail apart, after one reading, and return the failed ones."""
    tagged = quality.tag_orders(RawTables(spark, folder).orders)
    target = table_path(spark, folder, "order_quarantine", root)
    checked = SnapshotTable(spark, f"{target}/checked_orders").replace(tagged)
    SnapshotTable(spark, f"{target}/clean_orders").replace(checked.where(F.size("reasons") == 0).drop("reasons"))
    return SnapshotTable(spark, f"{target}/quarantine").replace(quality.quarantined(checked))


def line_item_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    bad = quality.line_item_quarantine(RawTables(spark, folder).orders)
    return SnapshotTable(spark, table_path(spark, folder, "line_item_quarantine", root)).replace(bad)


def accepted_values_check(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return quality.accepted_values_check(raw.orders, raw.fx_rates)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return quality.orphan_references(s.orders, s.lines, s.raw.customers, s.raw.orders, s.raw.refunds,
                                     s.raw.products, s.raw.variants)


def mart_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return quality.mart_integrity_checks(s.orders, s.customers, s.mart("mart_revenue_monthly"), s.mart("mart_marketing_performance"), s.mart("mart_customer_ltv"))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return quality.mart_reconciliation(s.mart("mart_revenue_monthly"), s.mart("mart_marketing_performance"))


def sync_health(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return quality.sync_health({"shop_orders": raw.orders, "shop_customers": raw.customers})


# Customers

def email_duplicates_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return customers.email_duplicates_normalized(RawTables(spark, folder).customers)


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_identity_resolution(RawTables(spark, folder).customers)


def customer_history_scd2(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    hist = customers.customer_history_scd2(RawTables(spark, folder).customers)
    return SnapshotTable(spark, table_path(spark, folder, "customer_history_scd2", root)).replace(hist)


def order_status_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    hist = customers.order_status_history(RawTables(spark, folder).orders)
    return SnapshotTable(spark, table_path(spark, folder, "order_status_history", root)).replace(hist)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return customers.cohort_retention(s.customers, s.orders)


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return customers.cohort_revenue(s.customers, s.orders)


def cohort_ltv_curve(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return customers.cohort_ltv_curve(s.customers, s.orders, s.raw.fx_rates)


def customer_base_monthly(spark: SparkSession, folder: str, window: int = 12) -> DataFrame:
    return customers.customer_base_monthly(_Store(spark, folder).orders, window)


def rfm_segments(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    return customers.rfm_segments(_Store(spark, folder).orders, as_of)


def new_vs_returning_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_vs_returning_monthly(_Store(spark, folder).orders)


# Money: currencies, margins, refunds

def revenue_monthly_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return finance.revenue_monthly_by_currency(_Store(spark, folder).orders)


def orders_in_eur(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return finance.orders_in_eur(s.orders, s.raw.fx_rates)


def revenue_monthly_eur(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return finance.revenue_monthly_eur(s.orders, s.raw.fx_rates)


def product_margin(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return finance.product_margin(s.lines, s.raw.fx_rates, s.raw.margins)


def monthly_margin(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return finance.monthly_margin(s.lines, s.raw.fx_rates, s.raw.margins)


def vendor_margin_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return finance.vendor_margin_monthly(s.lines, s.raw.fx_rates, s.raw.margins)


def monthly_report(spark: SparkSession, folder: str, cost_sheet: str | None = None) -> DataFrame:
    """The client report, with costs from the CSV file ``cost_sheet`` or else from the folder's sheet."""
    s = _Store(spark, folder)
    margins = load_seed_csv(spark, cost_sheet) if cost_sheet else s.raw.margins
    return report.monthly_report(s.orders, s.lines, margins, s.raw.ad_spend, s.raw.fx_rates)


def refund_adjusted_revenue(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return finance.refund_adjusted_revenue(raw.orders, raw.refunds)


def refund_status_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return finance.refund_status_mismatch(raw.orders, raw.refunds)


# Marketing

def order_channel_utm(spark: SparkSession, folder: str) -> DataFrame:
    return marketing.order_channel_utm(_Store(spark, folder).orders)


def marketing_performance_utm(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return marketing.marketing_performance_utm(s.orders, s.lines)


def ad_spend_latest(spark: SparkSession, folder: str) -> DataFrame:
    return marketing.ad_spend_latest(RawTables(spark, folder).ad_spend)


def channel_roas(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return marketing.channel_roas(s.raw.ad_spend, s.raw.fx_rates, s.mart("mart_marketing_performance"))


def campaign_roas(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return marketing.campaign_roas(s.orders, s.raw.campaign_links, s.raw.ad_spend, s.raw.fx_rates)


def campaign_customer_value(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return marketing.campaign_customer_value(raw.orders, raw.campaign_links, raw.ad_spend, raw.fx_rates)


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    return marketing.campaign_performance(RawTables(spark, folder).ad_spend)


# Products

def top_products_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_monthly(_Store(spark, folder).lines)


def vendor_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return products.vendor_revenue_monthly(_Store(spark, folder).lines)


def product_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return products.product_return_rate(raw.orders, raw.refunds)


def restock_plan(spark: SparkSession, folder: str, cutoff: str = "2025-12-01", horizon_days: int = 30) -> DataFrame:
    """Sales forecast and units to reorder per variant, as known at ``cutoff`` (UTC)."""
    raw = RawTables(spark, folder)
    return products.restock_plan(raw.orders, raw.variants, utc_instant(cutoff), horizon_days)


def also_bought_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.also_bought_products(_Store(spark, folder).lines)


# Sketches

def revenue_monthly_approx_topk(spark: SparkSession, folder: str) -> DataFrame:
    return approx.revenue_monthly_approx_topk(_Store(spark, folder).orders)


def approx_unique_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_unique_customers_monthly(_Store(spark, folder).orders)


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.order_value_quantiles(_Store(spark, folder).orders)


def customer_top_vendor_approx(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return approx.customer_top_vendor_approx(s.customers, s.orders, s.lines)


# Models

def predictive_ltv(spark: SparkSession, folder: str, cutoff: str | None = None) -> DataFrame:
    raw = RawTables(spark, folder)
    return ml.predictive_ltv(raw.orders, raw.customers, cutoff)


def repeat_purchase_propensity(spark: SparkSession, folder: str, cutoff: str | None = None) -> DataFrame:
    raw = RawTables(spark, folder)
    return ml.repeat_purchase_propensity(raw.orders, raw.customers, cutoff)


def customer_value_clusters(spark: SparkSession, folder: str) -> DataFrame:
    s = _Store(spark, folder)
    return ml.customer_value_clusters(s.orders, s.customers)


# Loads, merges and refreshes

def raw_orders_load(spark: SparkSession, folder: str, start_date: str | None = None, root: str | None = None) -> DataFrame:
    return load_raw_table(spark, f"{folder}/shop_orders.parquet", "shop_orders",
                          table_path(spark, folder, "raw_orders", root), start=start_date)


def raw_customers_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return load_raw_table(spark, f"{folder}/shop_customers.parquet", "shop_customers",
                          table_path(spark, folder, "raw_customers", root))


def raw_products_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return load_raw_table(spark, f"{folder}/shop_products.parquet", "shop_products",
                          table_path(spark, folder, "raw_products", root))


def raw_variants_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return load_raw_table(spark, f"{folder}/product_variants.parquet", "product_variants",
                          table_path(spark, folder, "raw_variants", root))


def raw_refunds_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return load_raw_table(spark, f"{folder}/order_refunds.parquet", "order_refunds",
                          table_path(spark, folder, "raw_refunds", root))


def seed_margins_load(spark: SparkSession, folder: str, sheet: str | None = None, root: str | None = None) -> DataFrame:
    """The typed seed table, from the CSV file ``sheet`` or else from the cost sheet in the folder."""
    if sheet:
        return load_seed_csv(spark, sheet, table_path(spark, folder, "seed_product_margins", root))
    return load_raw_table(spark, f"{folder}/product_margins.parquet", "product_margins",
                          table_path(spark, folder, "seed_product_margins", root))


def raw_orders_upsert(spark: SparkSession, folder: str, batches_per_merge: int | None = None, root: str | None = None) -> DataFrame:
    raw = RawTables(spark, folder)
    table = NewestVersionTable(spark, table_path(spark, folder, "raw_orders_current", root), "id", "updated_at")
    return table.sync(raw.orders, daily_sync_batch(), batches_per_merge)


def raw_customers_upsert(spark: SparkSession, folder: str, batches_per_merge: int | None = None, root: str | None = None) -> DataFrame:
    raw = RawTables(spark, folder)
    table = NewestVersionTable(spark, table_path(spark, folder, "raw_customers_current", root), "id", "updated_at")
    return table.sync(raw.customers, daily_sync_batch(), batches_per_merge)


def daily_refresh(spark: SparkSession, folder: str, target: str = "development",
                  selection: str = "all", root: str | None = None) -> DataFrame:
    return refresh.daily_refresh(_Store(spark, folder).tables(), table_path(spark, folder, "warehouse", root), target, selection, folder)


def checked_refresh(spark: SparkSession, folder: str, target: str = "development", root: str | None = None) -> DataFrame:
    return refresh.checked_refresh(_Store(spark, folder).tables(), table_path(spark, folder, "warehouse", root), target, folder)


def production_release(spark: SparkSession, folder: str, since: str = "2025-07-01", root: str | None = None) -> DataFrame:
    """What releasing the rows synced from ``since`` (UTC) on changes in production's monthly revenue."""
    tables, target = _Store(spark, folder).tables(), table_path(spark, folder, "releases", root)
    earlier = {n: t.where(F.col("synced_at") < F.lit(utc_instant(since))) if "synced_at" in t.columns else t for n, t in tables.items()}
    # Both builds select from one staged copy, so each JSON column is parsed once.
    staged = refresh.staged_copy(tables, f"{target}/staged", folder, extra=("synced_at",))
    refresh.publish(earlier, refresh.select_models(), target, "production", folder,
                    lambda model: staged(model).where(F.col("synced_at") < F.lit(utc_instant(since))))
    return refresh.release(tables, target, folder, staged)


# Streams

def streaming_orders_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    target = table_path(spark, folder, "streaming_orders", root)
    table = NewestVersionTable(spark, f"{target}/orders_current", "id", "updated_at")
    return streaming.stream_newest_versions(spark, f"{folder}/shop_orders.parquet", "shop_orders", table,
                                            f"{target}/checkpoint")


def streaming_revenue_monthly(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    target = table_path(spark, folder, "streaming_revenue", root)
    table = NewestVersionTable(spark, f"{target}/orders_current", "id", "updated_at")
    return streaming.stream_revenue_monthly(spark, f"{folder}/shop_orders.parquet", table,
                                            f"{target}/mart_revenue_monthly", f"{target}/checkpoint")


def streaming_customer_ltv(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    target = table_path(spark, folder, "streaming_ltv", root)
    orders = NewestVersionTable(spark, f"{target}/orders_current", "id", "updated_at")
    customers = NewestVersionTable(spark, f"{target}/customers_current", "id", "updated_at")
    ltv = NewestVersionTable(spark, f"{target}/customer_ltv", "customer_id", "customer_id")
    return streaming.stream_customer_ltv(spark, f"{folder}/shop_orders.parquet", f"{folder}/shop_customers.parquet",
                                         orders, customers, ltv, f"{target}/checkpoint")
