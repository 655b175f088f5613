"""The monthly report that a client gets: revenue, margin, ad spend, profit and new customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import round_money, round_share, safe_ratio, to_money
from shoplake.plans.customers import new_vs_returning_monthly
from shoplake.plans.finance import monthly_margin, revenue_monthly_eur
from shoplake.plans.marketing import spend_eur


def monthly_report(stg_orders: DataFrame, lines_with_currency: DataFrame, margins: DataFrame, ad_spend: DataFrame,
                   fx_rates: DataFrame) -> DataFrame:
    """One row per month with an order or ad spend; figures that a month lacks are 0.

    Growth compares with the calendar month before, and is NULL if that one had no revenue.
    """
    spend = spend_eur(ad_spend, fx_rates).groupBy("order_month").agg(F.sum("_spend").alias("_spend"))
    months = revenue_monthly_eur(stg_orders, fx_rates).join(spend, "order_month", "full") \
        .join(monthly_margin(lines_with_currency, fx_rates, margins).select("order_month", "margin_eur"), "order_month", "left") \
        .join(new_vs_returning_monthly(stg_orders), "order_month", "left").where(F.col("order_month").isNotNull())

    def money(name: str):
        return to_money(F.coalesce(F.col(name), F.lit(0)))

    def count(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    figures = months.select(
        "order_month", count("total_orders").alias("orders"), money("gross_revenue_eur").alias("revenue_eur"),
        money("margin_eur").alias("margin_eur"), money("_spend").alias("ad_spend_eur"),
        to_money(money("margin_eur") - money("_spend")).alias("profit_eur"),
        count("new_customers").alias("new_customers"), count("returning_customers").alias("returning_customers"),
        round_money(safe_ratio(money("_spend"), count("new_customers"))).alias("acquisition_cost_eur"))
    # One row per month is left here, so a window over all of them stays small.
    by_month = Window.orderBy("order_month")
    before = F.when(F.lag("order_month").over(by_month) == F.add_months("order_month", -1), F.lag("revenue_eur").over(by_month))
    return figures.withColumn("_before", before) \
        .withColumn("revenue_growth", round_share(safe_ratio(F.col("revenue_eur") - F.col("_before"), F.col("_before")))).drop("_before")
