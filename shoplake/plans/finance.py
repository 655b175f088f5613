"""Currency conversion, margins and refunds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import casefold_key, month_start, round_money, round_share, safe_ratio, to_money, utc_date
from shoplake.operators import asof_join, latest_per_key
from shoplake.plans.marts import completed
from shoplake.plans.staging import successful_refund_amount

HOME_CURRENCY = "EUR"


def with_eur_rate(df: DataFrame, fx_rates: DataFrame, currency: str, day: str, out: str = "fx_rate") -> DataFrame:
    """Add the rate (units of ``currency`` per euro) valid on ``day``: 1 for euros,
    otherwise the fixing of the latest rate date on or before ``day``."""
    rates = fx_rates.where(F.col("base_currency") == HOME_CURRENCY)
    j = asof_join(df, rates, currency, day, "quote_currency", "rate_date", "rate", "_asof_rate")
    rate = F.when(F.col(currency) == HOME_CURRENCY, F.lit(1).cast("decimal(18,6)")) \
        .otherwise(F.col("_asof_rate")).cast("decimal(18,6)")
    return j.withColumn(out, rate).drop("_asof_rate")


def to_eur(amount: str, rate: str = "fx_rate"):
    """Amount divided by its euro rate, rounded half away from zero to cents."""
    return round_money(F.try_divide(F.col(amount), F.col(rate)))


def completed_orders_eur(stg_orders: DataFrame, fx_rates: DataFrame, *extra: str) -> DataFrame:
    """Completed order rows with ``total_price_eur``, and the columns of ``stg_orders`` in ``extra``."""
    o = completed(stg_orders).select("order_id", "order_date", "order_month", "currency", "total_price", *extra)
    return with_eur_rate(o, fx_rates, "currency", "order_date").withColumn("total_price_eur", to_eur("total_price"))


def orders_in_eur(stg_orders: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Each completed order row's total converted to euros at its order date's rate."""
    return completed_orders_eur(stg_orders, fx_rates).select(
        "order_id", "order_date", "currency", "total_price", "fx_rate", "total_price_eur")


def revenue_monthly_eur(stg_orders: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Monthly completed revenue in euros, with orders that could not be converted."""
    return completed_orders_eur(stg_orders, fx_rates).groupBy("order_month").agg(
        F.count_distinct("order_id").cast("long").alias("total_orders"),
        to_money(F.sum("total_price_eur")).alias("gross_revenue_eur"),
        F.count_if(F.col("total_price").isNotNull() & F.col("total_price_eur").isNull())
        .cast("long").alias("unconverted_orders"),
    )


def revenue_monthly_by_currency(stg_orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per month and currency."""
    return completed(stg_orders).groupBy("order_month", "currency").agg(
        F.count_distinct("order_id").cast("long").alias("total_orders"),
        to_money(F.sum("total_price")).alias("gross_revenue"),
    )


def unit_costs(margins: DataFrame) -> DataFrame:
    """One cost per product id (sheet ids trimmed of spaces); a product whose non-NULL
    costs disagree gets none. The sheet is a hand-kept reference table."""
    return margins.groupBy(F.trim("product_id").alias("product_id")).agg(
        F.min("cogs_eur").alias("_lo"), F.max("cogs_eur").alias("_hi")) \
        .select("product_id", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("unit_cost_eur"))


def _lines_eur(lines_with_currency: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Completed lines with a line total, in euros; lines of orders without a rate are dropped."""
    l = completed(lines_with_currency).where(F.col("line_total").isNotNull()) \
        .select("order_month", "order_date", "product_id", "vendor", "quantity", "line_total", "currency")
    j = with_eur_rate(l, fx_rates, "currency", "order_date").where(F.col("fx_rate").isNotNull())
    return j.withColumn("revenue_eur", to_eur("line_total"))


def product_margin(lines_with_currency: DataFrame, fx_rates: DataFrame, margins: DataFrame) -> DataFrame:
    """Units, euro revenue, cost of goods and margin per product."""
    per_product = _lines_eur(lines_with_currency, fx_rates).where(F.col("product_id").isNotNull()) \
        .groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units"),
                                   to_money(F.sum("revenue_eur")).alias("revenue_eur"))
    j = per_product.join(unit_costs(margins), "product_id", "left")
    cost = to_money(F.col("units") * F.col("unit_cost_eur"))
    margin = to_money(F.col("revenue_eur") - cost)
    return j.select(
        "product_id", "units", "revenue_eur", "unit_cost_eur", cost.alias("cost_eur"), margin.alias("margin_eur"),
        F.when(F.col("unit_cost_eur").isNotNull(), round_share(safe_ratio(margin, F.col("revenue_eur"))))
        .alias("margin_pct"))


def _margins_by(lines_eur: DataFrame, margins: DataFrame, *by: str) -> DataFrame:
    """Units, revenue, cost of goods, margin and uncosted revenue of each group of lines."""
    cells = lines_eur.groupBy(*by, "product_id").agg(
        F.sum("quantity").alias("_units"), F.sum("revenue_eur").alias("_revenue"))
    j = cells.join(unit_costs(margins), "product_id", "left")
    costed = F.col("unit_cost_eur").isNotNull()
    g = j.groupBy(*by).agg(
        F.sum("_units").cast("long").alias("units"),
        F.sum("_revenue").alias("_revenue"),
        F.coalesce(F.sum(F.when(costed, F.col("_revenue"))), F.lit(0)).alias("_costed"),
        F.coalesce(F.sum(F.when(costed, F.col("_units") * F.col("unit_cost_eur"))), F.lit(0)).alias("_cost"))
    margin = to_money(F.col("_costed") - F.col("_cost"))
    return g.select(
        *by, "units", to_money(F.col("_revenue")).alias("revenue_eur"),
        to_money(F.col("_costed")).alias("costed_revenue_eur"), to_money(F.col("_cost")).alias("cost_eur"),
        margin.alias("margin_eur"), to_money(F.col("_revenue") - F.col("_costed")).alias("uncosted_revenue_eur"),
        round_share(safe_ratio(margin, F.col("_costed"))).alias("margin_pct"))


def monthly_margin(lines_with_currency: DataFrame, fx_rates: DataFrame, margins: DataFrame) -> DataFrame:
    """Monthly euro line revenue, cost of goods, margin and uncosted revenue."""
    return _margins_by(_lines_eur(lines_with_currency, fx_rates), margins, "order_month").drop("units")


def vendor_margin_monthly(lines_with_currency: DataFrame, fx_rates: DataFrame, margins: DataFrame) -> DataFrame:
    """The monthly margin figures per vendor (case and padding ignored); lines without a vendor
    form a group of their own, so the vendors of a month add up to the month."""
    lines = _lines_eur(lines_with_currency, fx_rates).withColumn("vendor_key", casefold_key("vendor"))
    return _margins_by(lines, margins, "order_month", "vendor_key")


# Financial statuses whose revenue counts before refunds.
REFUNDABLE_STATUSES = ("paid", "refunded", "partially_refunded")


def newest_refunds(raw_refunds: DataFrame, *extra: str) -> DataFrame:
    """One row per refund id with its successful ``amount``: the row created last, of several the
    one with the greatest order id, then amount."""
    amount = F.coalesce(successful_refund_amount("transactions"), F.lit(0))
    return latest_per_key(raw_refunds.select("id", "order_id", "created_at", amount.alias("amount"), *extra), ["id"], "created_at")


def refund_totals(raw_refunds: DataFrame) -> DataFrame:
    """Successful refunded amount per order id, each refund id counted once."""
    return newest_refunds(raw_refunds).where(F.col("order_id").isNotNull()) \
        .groupBy("order_id").agg(F.sum("amount").alias("refunded_amount"))


def newest_orders(raw_orders: DataFrame) -> DataFrame:
    """The newest version of every order id (soft-deleted ones included)."""
    return latest_per_key(raw_orders, ["id"], "updated_at")


def sold_orders(raw_orders: DataFrame) -> DataFrame:
    """The newest version of every order that is live and was paid, refunded since or not."""
    return newest_orders(raw_orders).where(F.col("deleted_at").isNull() & F.col("financial_status").isin(*REFUNDABLE_STATUSES))


def refund_adjusted_revenue(raw_orders: DataFrame, raw_refunds: DataFrame) -> DataFrame:
    """Monthly revenue of paid and refunded orders, their refunds and net revenue."""
    columns = ("id", "updated_at", "created_at", "deleted_at", "financial_status", "total_price")
    o = sold_orders(raw_orders.select(*columns)).select("id", month_start(utc_date("created_at")).alias("order_month"), "total_price")
    j = o.join(refund_totals(raw_refunds), o["id"] == F.col("order_id"), "left")
    g = j.groupBy("order_month").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("total_price").alias("_gross"),
        F.coalesce(F.sum("refunded_amount"), F.lit(0)).alias("_refunded"))
    return g.select("order_month", "orders", to_money(F.col("_gross")).alias("gross_revenue"),
                    to_money(F.col("_refunded")).alias("refunded_amount"),
                    to_money(F.col("_gross") - F.col("_refunded")).alias("net_after_refunds"))


def refund_status_mismatch(raw_orders: DataFrame, raw_refunds: DataFrame) -> DataFrame:
    """Orders whose newest status disagrees with their successful refunds."""
    o = newest_orders(raw_orders.select("id", "updated_at", "financial_status", "total_price"))
    j = o.join(refund_totals(raw_refunds), o["id"] == F.col("order_id"), "left")
    amount = F.coalesce(F.col("refunded_amount"), F.lit(0))
    status = F.col("financial_status")
    refunded = F.coalesce(status.isin("refunded", "partially_refunded"), F.lit(False))
    issue = F.when(refunded & (amount == 0), "refund_missing") \
        .when(~refunded & (amount > 0), "refund_on_unrefunded") \
        .when((status == "refunded") & (amount > 0) & ~amount.eqNullSafe(F.col("total_price")), "refund_not_full")
    return j.select(F.col("id").alias("order_id"), "financial_status", "total_price",
                    to_money(amount).alias("refunded_amount"), issue.alias("issue")).where(F.col("issue").isNotNull())
