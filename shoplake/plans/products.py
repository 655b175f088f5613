"""Product and vendor sales reports over completed order lines."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import casefold_key, json_array, json_scalar, parse_json_text, round_share, safe_ratio, to_money
from shoplake.operators import latest_per_key
from shoplake.plans.finance import newest_refunds, sold_orders
from shoplake.plans.marts import completed
from shoplake.plans.staging import stg_order_lines, strict_bigint


def top_products_monthly(stg_lines: DataFrame, top_n: int = 10) -> DataFrame:
    """The best-selling products of each month by units (then revenue, then id).

    Lines are summed per (month, product) with partial aggregation; the rank filter runs
    as a ``WindowGroupLimit`` that keeps at most ``top_n`` rows per month in each task
    before the shuffle by month.
    """
    cells = completed(stg_lines).where(F.col("product_id").isNotNull() & F.col("order_month").isNotNull()) \
        .groupBy("order_month", "product_id").agg(
            F.sum("quantity").cast("long").alias("units"),
            to_money(F.sum("line_total")).alias("revenue"),
            F.max("product_title").alias("product_title"))
    order = Window.partitionBy("order_month").orderBy(
        F.desc("units"), F.col("revenue").desc_nulls_last(), F.asc("product_id"))
    return cells.withColumn("sales_rank", F.row_number().over(order)).where(F.col("sales_rank") <= top_n) \
        .select("order_month", F.col("sales_rank").cast("int").alias("sales_rank"), "product_id", "product_title",
                "units", "revenue")


def vendor_revenue_monthly(stg_lines: DataFrame) -> DataFrame:
    """Units, line revenue and orders per vendor (case and padding ignored) and month."""
    return completed(stg_lines).where(F.col("vendor").isNotNull()) \
        .withColumn("vendor_key", casefold_key("vendor")) \
        .groupBy("order_month", "vendor_key").agg(
            F.sum("quantity").cast("long").alias("units"),
            to_money(F.sum("line_total")).alias("revenue"),
            F.count_distinct("order_id").cast("long").alias("orders"))


def product_return_rate(raw_orders: DataFrame, raw_refunds: DataFrame) -> DataFrame:
    """Units sold and returned per product, over the newest version of each order and refund.

    A returned item belongs to the product on the order line that it names; items that name no
    line of their order count nothing, whether or not the money was paid back.
    """
    columns = ("id", "updated_at", "created_at", "deleted_at", "financial_status", "line_items")
    lines = stg_order_lines(sold_orders(raw_orders.select(*columns))).where(F.col("product_id").isNotNull()) \
        .groupBy("order_id", "line_item_id", "product_id").agg(F.sum("quantity").alias("_sold"))
    items = newest_refunds(raw_refunds, "refund_line_items") \
        .select(F.col("order_id").cast("string").alias("order_id"), F.explode(json_array(parse_json_text("refund_line_items"))).alias("_item"))
    returned = items.select("order_id", json_scalar(F.col("_item"), "line_item_id").alias("line_item_id"),
                            strict_bigint(json_scalar(F.col("_item"), "quantity"), "refund quantity").alias("_quantity")) \
        .groupBy("order_id", "line_item_id").agg(F.sum("_quantity").alias("_returned"))
    sold, back = (F.coalesce(F.sum(c), F.lit(0)).cast("long") for c in ("_sold", "_returned"))
    return lines.join(returned, ["order_id", "line_item_id"], "left").groupBy("product_id") \
        .agg(sold.alias("units_sold"), back.alias("units_returned")) \
        .withColumn("return_rate", round_share(safe_ratio(F.col("units_returned"), F.col("units_sold"))))


def also_bought_products(stg_lines: DataFrame, top_n: int = 5) -> DataFrame:
    """For each product, the ``top_n`` others that most orders hold together with it.

    Pairs are made within one order at a time, in one direction only, and counted per task before
    the shuffle. ``lift`` compares the share with how common the other product is in all orders.
    """
    baskets = completed(stg_lines).where(F.col("product_id").isNotNull()) \
        .groupBy("order_id").agg(F.collect_set("product_id").alias("_products"))
    held = baskets.select(F.explode("_products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("_held"))
    pairs = baskets.select("_products", F.explode("_products").alias("_a")) \
        .select("_a", F.explode(F.filter("_products", lambda p: p > F.col("_a"))).alias("_b")) \
        .groupBy("_a", "_b").agg(F.count("*").alias("shared_orders"))
    both = pairs.select(F.explode(F.array(F.struct(F.col("_a").alias("product_id"), F.col("_b").alias("also_bought_id")),
                                          F.struct(F.col("_b").alias("product_id"), F.col("_a").alias("also_bought_id")))).alias("_pair"),
                        "shared_orders").select("_pair.*", "shared_orders")
    order = Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "also_bought_id")
    best = both.withColumn("also_rank", F.row_number().over(order)).where(F.col("also_rank") <= top_n)
    # The number of orders is a single row.
    j = best.join(held, "product_id").join(held.select(F.col("product_id").alias("also_bought_id"), F.col("_held").alias("_other")), "also_bought_id") \
        .crossJoin(baskets.agg(F.count("*").alias("_orders")))

    def ratio(above: tuple[str, ...], below: tuple[str, ...]):
        a, b = (F.aggregate(F.array(*(F.col(c).cast("decimal(20,0)") for c in names)), F.lit(1).cast("decimal(20,0)"),
                            lambda x, y: (x * y).cast("decimal(20,0)")) for names in (above, below))
        return round_share(a / b)

    return j.select("product_id", "also_rank", "also_bought_id", "shared_orders",
                    ratio(("shared_orders",), ("_held",)).alias("share"),
                    ratio(("shared_orders", "_orders"), ("_held", "_other")).alias("lift"))


def restock_plan(raw_orders: DataFrame, variants: DataFrame, cutoff: datetime, horizon_days: int = 30, periods: int = 6) -> DataFrame:
    """Expected sales of each variant in the ``horizon_days`` from ``cutoff``, and the units to reorder.

    The forecast is the mean demand of the last ``periods`` periods of that length (fewer where the
    orders do not reach back so far), from what was known at the cutoff: paid orders in the newest
    version updated before it. Stock at hand is taken off, and missing stock added.
    """
    known = latest_per_key(raw_orders.where(F.col("updated_at") < F.lit(cutoff)), ["id"], "updated_at")
    start = cutoff - timedelta(days=horizon_days * periods)
    recent = known.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(cutoff)))
    first = known.where("financial_status = 'paid' AND deleted_at IS NULL").agg(F.min("created_at")).first()[0]
    reached = (cutoff - first.astimezone(cutoff.tzinfo)).days // horizon_days if first else 1
    demand = completed(stg_order_lines(recent)).where("variant_id IS NOT NULL").groupBy("variant_id") \
        .agg((F.sum("quantity") / F.lit(max(1, min(periods, reached)))).alias("units"))
    predicted = F.greatest(F.coalesce("units", F.lit(0.0)), F.lit(0.0))
    stock = F.coalesce("inventory_quantity", F.lit(0))
    return variants.select(F.col("id").cast("string").alias("variant_id"), "sku", "inventory_quantity").join(demand, "variant_id", "left") \
        .select("variant_id", "sku", "inventory_quantity", predicted.alias("predicted_units"),
                F.greatest(F.ceil(predicted) - stock, F.lit(0)).cast("long").alias("reorder_units"))
