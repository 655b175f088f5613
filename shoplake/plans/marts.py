"""The three marts, the order rollup and the order-grain lifetime-value variant.

Aggregation runs below joins wherever the result allows it: lines are rolled up per
order before meeting orders, and the customer mart's line fan-out is reproduced with
per-order weights instead of materializing (order row x line) pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import (
    channel_by_order_id,
    contains_ci,
    ltv_tier,
    month_label,
    round_money,
    round_share,
    safe_ratio,
    to_money,
)
from shoplake.operators import join_null_safe, most_frequent, top_k_frequent, top_value, unsent
from shoplake.plans.staging import REFERRAL_TAG, VIP_TAG

_SUM_MONEY = "decimal(20,2)"


def mean_money(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to cents; NULL when count is 0.

    The total is narrowed to decimal(20,2) so the quotient keeps 20 places and rounds once.
    """
    return round_money(F.try_divide(total.cast(_SUM_MONEY), count.cast("decimal(20,0)")))


def completed(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_completed"))


def order_units(lines: DataFrame) -> DataFrame:
    """Units per order id over completed lines (absent for orders without lines)."""
    return completed(lines).groupBy("order_id").agg(F.sum("quantity").alias("units"))


def order_rollup(lines: DataFrame) -> DataFrame:
    """Per completed order: summed line value, units and distinct products."""
    return completed(lines).groupBy("order_id").agg(
        to_money(F.sum("line_total")).alias("items_total"),
        F.sum("quantity").cast("long").alias("total_items"),
        F.count_distinct("product_id").cast("long").alias("unique_products"),
    )


def _orders_with_units(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return completed(orders).join(order_units(lines), "order_id", "left")


def mart_revenue_monthly(orders: DataFrame, lines: DataFrame, top_k: int = 3) -> DataFrame:
    """Monthly orders, customers, units, revenue, discounts, tax, average and top locations."""
    o = completed(orders)
    measures = _orders_with_units(orders, lines).groupBy("order_month").agg(
        F.count_distinct("order_id").cast("long").alias("total_orders"),
        F.count_distinct("customer_id").cast("long").alias("unique_customers"),
        F.sum("units").cast("long").alias("total_items_sold"),
        F.sum("total_price").alias("_gross"),
        F.sum("total_discounts").alias("_discounts"),
        F.sum("total_tax").alias("_tax"),
        F.count("total_price").alias("_priced"),
    )
    countries = top_k_frequent(o, ["order_month"], "billing_country", top_k, "top_countries")
    cities = top_k_frequent(o, ["order_month"], "billing_city", top_k, "top_cities")
    m = join_null_safe(join_null_safe(measures, countries, ["order_month"], "left"),
                       cities, ["order_month"], "left")
    return m.select(
        "order_month",
        month_label("order_month").alias("month_label"),
        "total_orders",
        "unique_customers",
        "total_items_sold",
        to_money(F.col("_gross")).alias("gross_revenue"),
        to_money(F.col("_discounts")).alias("total_discounts"),
        to_money(F.col("_gross") - F.col("_discounts")).alias("net_revenue"),
        to_money(F.col("_tax")).alias("total_tax"),
        mean_money(F.col("_gross"), F.col("_priced")).alias("avg_order_value"),
        "top_countries",
        "top_cities",
    ).orderBy("order_month")


def marketing_performance(orders: DataFrame, lines: DataFrame, channel: Column) -> DataFrame:
    """Measures and revenue share by (month, channel) for any channel expression over
    completed order rows."""
    j = _orders_with_units(orders, lines).withColumn("channel", channel)
    g = j.groupBy("order_month", "channel").agg(
        F.count_distinct("order_id").cast("long").alias("total_orders"),
        F.count_distinct("customer_id").cast("long").alias("unique_customers"),
        F.sum("units").cast("long").alias("items_sold"),
        to_money(F.sum("total_price")).alias("gross_revenue"),
        F.sum("total_price").alias("_gross"),
        F.count("total_price").alias("_priced"),
        to_money(F.sum("total_discounts")).alias("total_discounts"),
        F.count_if(contains_ci("tags", VIP_TAG)).cast("long").alias("vip_orders"),
        F.count_if(contains_ci("tags", REFERRAL_TAG)).cast("long").alias("referral_orders"),
    )
    month_total = F.sum("gross_revenue").over(Window.partitionBy("order_month"))
    return g.select(
        "order_month", "channel", "total_orders", "unique_customers", "items_sold", "gross_revenue",
        mean_money(F.col("_gross"), F.col("_priced")).alias("avg_order_value"),
        "total_discounts", "vip_orders", "referral_orders",
        round_share(safe_ratio(F.col("gross_revenue"), month_total)).alias("revenue_share_pct"),
    ).orderBy("order_month", F.desc("gross_revenue"), "channel")


def mart_marketing_performance(orders: DataFrame, lines: DataFrame, channel: Column | None = None) -> DataFrame:
    """Marketing mart; the channel defaults to the order-id placeholder buckets."""
    return marketing_performance(orders, lines, channel if channel is not None else channel_by_order_id("order_id"))


def _order_groups(orders: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (customer, order) aggregates of completed order rows and per (order, vendor,
    product) aggregates of completed lines."""
    o = completed(orders).where(F.col("customer_id").isNotNull())
    l = completed(lines)
    per_order = o.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("total_price").alias("_price_sum"),
        F.count("total_price").alias("_price_n"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    line_groups = l.groupBy("order_id", "vendor", "product_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_qty"))
    return per_order, line_groups


def _top_vendor(order_lines: DataFrame) -> DataFrame:
    """Most frequent vendor per customer over (order row, line) pairs: each order row
    votes once per line, and an order without lines votes once for NULL."""
    return top_value(order_lines, ["customer_id"], "vendor",
                     weight=F.col("_rows") * F.coalesce(F.col("_lines"), F.lit(1)),
                     out="top_vendor", count_out="vendor_count")


def customer_top_vendor(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(customer_id, top_vendor, vendor_count) over each buyer's (order row, line) pairs."""
    per_order, line_groups = _order_groups(orders, lines)
    order_lines = per_order.select("customer_id", "order_id", "_rows").join(unsent(line_groups), "order_id", "left")
    return _top_vendor(order_lines)


def _customer_stats(orders: DataFrame, lines: DataFrame, fanout: bool) -> DataFrame:
    """Per customer: order counts, dates, revenue, average, units, products and top vendor.

    With ``fanout`` the revenue figures repeat each order row once per line of its order,
    as a left join of orders to lines would; otherwise each order row counts once.
    Computed from per-(customer, order) and per-(order, vendor, product) aggregates, so
    no (order row x line) pair is ever materialized and every aggregate is partially
    computed before its shuffle.
    """
    per_order, line_groups = _order_groups(orders, lines)

    def revenue(times: Column) -> list[Column]:
        return [F.sum(F.col("_price_sum") * times).alias("_revenue"), F.sum(F.col("_price_n") * times).alias("_priced")]

    stats = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
        *([] if fanout else revenue(F.lit(1))),
    )
    # Every line is counted once by vendor and once by product, after a single join with the orders.
    times = F.coalesce(F.col("_lines"), F.lit(1))
    counts = per_order.join(unsent(line_groups), "order_id", "left") \
        .groupingSets([["customer_id", "vendor"], ["customer_id", "product_id"]], "customer_id", "vendor", "product_id").agg(
            (F.grouping("vendor") == 0).alias("_by_vendor"),
            F.sum(F.col("_rows") * times).alias("_count"),
            F.sum(F.col("_rows") * F.col("_qty")).alias("_items"),
            *(revenue(times) if fanout else []))

    def total(column: str) -> Column:
        return F.sum(F.when(F.col("_by_vendor"), F.col(column))).alias(column)

    bought = counts.groupBy("customer_id").agg(
        total("_items").cast("long").alias("total_items_bought"),
        F.count("product_id").cast("long").alias("unique_products_bought"),
        F.min_by("vendor", F.when(F.col("_by_vendor"), most_frequent("vendor", "_count"))).alias("top_vendor"),
        *([total("_revenue"), total("_priced")] if fanout else []))
    return stats.join(unsent(bought), "customer_id", "left").select(
        "customer_id", "total_orders", "first_order_date", "last_order_date",
        to_money(F.col("_revenue")).alias("total_revenue"),
        mean_money(F.col("_revenue"), F.col("_priced")).alias("avg_order_value"),
        F.datediff("last_order_date", "first_order_date").cast("long").alias("days_active"),
        "total_items_bought", "unique_products_bought", "top_vendor",
    )


def customer_ltv(customers: DataFrame, orders: DataFrame, lines: DataFrame, fanout: bool = True,
                 high: float = 200, mid: float = 80) -> DataFrame:
    """One row per staged customer row with lifetime measures, tier and repeat flag."""
    stats = _customer_stats(orders, lines, fanout)
    c = customers.select("customer_id", "email", "first_name", "last_name", "city", "country_code",
                         "acquisition_month", "is_vip", "is_referral", "tags")
    j = c.join(unsent(stats), "customer_id", "left")
    zero = F.lit(0)
    revenue = F.coalesce(F.col("total_revenue"), zero.cast("decimal(18,2)"))
    return j.select(
        "customer_id", "email", "first_name", "last_name", "city", "country_code",
        "acquisition_month", "is_vip", "is_referral", "tags",
        F.coalesce(F.col("total_orders"), zero.cast("long")).alias("total_orders"),
        "first_order_date", "last_order_date",
        to_money(revenue).alias("total_revenue"),
        to_money(F.coalesce(F.col("avg_order_value"), zero)).alias("avg_order_value"),
        F.coalesce(F.col("days_active"), zero.cast("long")).alias("days_active"),
        F.coalesce(F.col("total_items_bought"), zero.cast("long")).alias("total_items_bought"),
        F.coalesce(F.col("unique_products_bought"), zero.cast("long")).alias("unique_products_bought"),
        "top_vendor",
        ltv_tier(revenue, high, mid).alias("ltv_tier"),
        (F.coalesce(F.col("total_orders"), zero) > 1).alias("is_repeat_buyer"),
    )


def mart_customer_ltv(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Customer LTV with the line fan-out: an order's revenue repeats once per line of the
    order, as a left join of orders to lines gives; the fan-out also drives the tier."""
    return customer_ltv(customers, orders, lines, fanout=True)


def customer_ltv_order_grain(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Customer LTV with each order row's revenue counted once (fan-out corrected)."""
    return customer_ltv(customers, orders, lines, fanout=False)
