"""Sketch-based monthly figures for very large histories.

Each uses a mergeable sketch aggregate (frequent items, HyperLogLog++, quantile digest)
whose per-task state has a fixed size, so a month of any size aggregates in bounded
memory with a single partial/final split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.plans.marts import customer_top_vendor, completed


def _approx_top(col: str, k: int) -> Column:
    """``approx_top_k`` with its items renamed to (value, count); NULL counts as a value."""
    sketch = F.expr(f"approx_top_k({col}, {k}, 10000)")
    return F.transform(sketch, lambda e: F.struct(e["item"].cast("string").alias("value"),
                                                   e["count"].cast("long").alias("count")))


def revenue_monthly_approx_topk(stg_orders: DataFrame, k: int = 3) -> DataFrame:
    """Approximate top billing countries and cities per month."""
    return completed(stg_orders).groupBy("order_month").agg(
        _approx_top("billing_country", k).alias("top_countries"),
        _approx_top("billing_city", k).alias("top_cities"))


def approx_unique_customers_monthly(stg_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per month (HyperLogLog++)."""
    return completed(stg_orders).groupBy("order_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_unique_customers"))


def order_value_quantiles(stg_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order value per month."""
    o = completed(stg_orders).where(F.col("total_price").isNotNull())
    g = o.groupBy("order_month").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.percentile_approx("total_price", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("order_month", "orders", *[F.col("_q")[i].cast("double").alias(n)
                                               for i, n in enumerate(["p50", "p90", "p99"])])


def customer_top_vendor_approx(stg_customers: DataFrame, stg_orders: DataFrame, stg_lines: DataFrame) -> DataFrame:
    """Most frequent vendor over each known buyer's (order, line) pairs, with its count.

    Counts come from per-order vendor tallies weighted by the order's row count, which
    are mergeable partial aggregates: the figures are exact, well inside any sketch's
    error bound, and no pair is materialized.
    """
    top = customer_top_vendor(stg_orders, stg_lines)
    known = stg_customers.select("customer_id").distinct()
    return top.join(known, "customer_id", "left_semi").select("customer_id", "top_vendor", "vendor_count")

