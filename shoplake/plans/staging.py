"""Staging models: clean, typed views over the raw tables.

Staging never shuffles: each model is a filter and projection (plus one ``explode`` for
line items), so filters and column pruning reach the Parquet scan. The three main models are
written in SQL over any source, so that the same text serves a DataFrame and a view that lists
its files at each use.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import json_array, json_scalar, parse_json_text, to_money, utc_date
from shoplake.functions.json import allow_repeated_keys, json_texts_sql

LIVE_ORDERS = "id IS NOT NULL AND deleted_at IS NULL"
# The calendar day of created_at in UTC, whatever the session time zone.
_DAY = "date_from_unix_date(CAST((unix_micros(created_at) - pmod(unix_micros(created_at), 86400000000)) / 86400000000 AS INT))"
_ORDER_KEYS = f"""CAST(id AS STRING) AS order_id, {_DAY} AS order_date, CAST(trunc({_DAY}, 'month') AS DATE) AS order_month,
    financial_status <=> 'paid' AS is_completed"""
LINE_ITEM_KEYS = ["id", "product_id", "variant_id", "title", "sku", "vendor", "quantity", "price", "total_discount"]
# Tag words that flag customers (matched as lower-case substrings).
VIP_TAG = "vip"
REFERRAL_TAG = "referral"


def live_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows with an id that are not soft-deleted (all versions and copies)."""
    return raw_orders.where(LIVE_ORDERS)


def _carried(extra: tuple[str, ...]) -> str:
    """SQL that takes further columns of the raw row along."""
    return "".join(f", {c}" for c in extra)


def orders_sql(source: str, extra: tuple[str, ...] = ()) -> str:
    """Live orders of every status with customer id, billing location and completion flag."""
    return f"""
SELECT order_id, customer.id AS customer_id, created_at, order_date, order_month, financial_status,
    fulfillment_status, is_completed, total_price, subtotal_price, total_discounts, total_tax, currency,
    billing.city AS billing_city, billing.country_code AS billing_country,
    line_items, tags, source_name, landing_site{_carried(extra)}
FROM (
  SELECT {_ORDER_KEYS}, {json_texts_sql("customer", ["id"])} AS customer,
      {json_texts_sql("billing_address", ["city", "country_code"])} AS billing,
      created_at, financial_status, fulfillment_status, total_price, subtotal_price, total_discounts, total_tax, currency,
      line_items, tags, source_name, landing_site{_carried(extra)}
  FROM {source} WHERE {LIVE_ORDERS})"""


def _integer_sql(text: str, what: str) -> str:
    """Integer text to bigint; text that is not an integer fails the job (in any ANSI mode)."""
    return f"""CASE WHEN {text} IS NOT NULL AND try_cast({text} AS BIGINT) IS NULL
    THEN CAST(raise_error('not an integer {what}: ' || {text}) AS BIGINT) ELSE try_cast({text} AS BIGINT) END"""


def order_lines_sql(source: str, extra: tuple[str, ...] = ()) -> str:
    """Typed line items of live orders; ``line_total`` is quantity times unit price.

    NULL, ``[]`` and text that is not a JSON array give no row. ``extra`` carries further columns
    of the order row (e.g. its currency) onto each line.
    """
    carried = _carried(extra)
    texts = ", ".join(f"item.{k}" for k in LINE_ITEM_KEYS)
    return f"""
SELECT order_id, order_date, order_month, is_completed, line_item_id, product_id, variant_id, product_title, sku, vendor,
    quantity, unit_price, total_discount, CAST(quantity * unit_price AS DECIMAL(18,2)) AS line_total{carried}
FROM (
  SELECT order_id, order_date, order_month, is_completed, id AS line_item_id, product_id, variant_id, title AS product_title,
      sku, vendor, {_integer_sql("quantity", "quantity")} AS quantity, CAST(price AS DECIMAL(18,2)) AS unit_price,
      CAST(total_discount AS DECIMAL(18,2)) AS total_discount{carried}
  FROM (
    SELECT order_id, order_date, order_month, is_completed, {texts}{carried}
    FROM (
      SELECT {_ORDER_KEYS}, explode({json_texts_sql("line_items", LINE_ITEM_KEYS, many=True)}) AS item{carried}
      FROM {source} WHERE {LIVE_ORDERS})))"""


def customers_sql(source: str, extra: tuple[str, ...] = ()) -> str:
    """Customers with an id (all versions): acquisition month, address fields, tag flags."""
    fields = ["first_name", "last_name", "city", "country_code"]
    return f"""
SELECT customer_id, email, created_at, first_seen_date, CAST(trunc(first_seen_date, 'month') AS DATE) AS acquisition_month,
    {", ".join(f"address.{k}" for k in fields)}, tags,
    coalesce(contains(lower(tags), '{VIP_TAG}'), false) AS is_vip, coalesce(contains(lower(tags), '{REFERRAL_TAG}'), false) AS is_referral{_carried(extra)}
FROM (
  SELECT CAST(id AS STRING) AS customer_id, email, created_at, {_DAY} AS first_seen_date,
      {json_texts_sql("default_address", fields)} AS address, tags{_carried(extra)}
  FROM {source} WHERE id IS NOT NULL)"""


# Raw table and SQL of each model that is published as a view.
VIEWS = {
    "stg_orders": ("shop_orders", orders_sql),
    "stg_order_lines": ("shop_orders", order_lines_sql),
    "stg_customers": ("shop_customers", customers_sql),
}


def _over(raw: DataFrame, sql: str) -> DataFrame:
    allow_repeated_keys(raw.sparkSession)
    # Braces of the text itself are doubled, as PySpark fills in {source} like str.format.
    sql = sql.replace("{", "{{").replace("}", "}}").replace("{{source}}", "{source}")
    return raw.sparkSession.sql(sql, source=raw)


def stg_orders(raw_orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staged orders over any DataFrame of raw orders, see ``orders_sql``."""
    return _over(raw_orders, orders_sql("{source}", extra))


def stg_order_lines(raw_orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staged line items over any DataFrame of raw orders, see ``order_lines_sql``."""
    return _over(raw_orders, order_lines_sql("{source}", extra))


def stg_customers(raw_customers: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staged customers over any DataFrame of raw customers, see ``customers_sql``."""
    return _over(raw_customers, customers_sql("{source}", extra))


def publish_view(spark: SparkSession, model: str, folder: str, name: str | None = None) -> DataFrame:
    """Publish a staging model over the landed files in ``folder`` as a view that is always fresh.

    The session keeps the view's text and reads it anew at each use, so files that land later are
    in it without a refresh.
    """
    table, sql = VIEWS[model]
    name = name or model
    allow_repeated_keys(spark)
    path = f"{folder.rstrip('/')}/{table}.parquet".replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql(f'parquet.`{path}`')}")
    return spark.table(name)


def strict_bigint(text: Column, what: str) -> Column:
    """Integer text to bigint; text that is not an integer fails the job (in any ANSI mode)."""
    value = text.try_cast("bigint")
    return F.when(text.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(f"not an integer {what}: "), text))).otherwise(value)


def successful_refund_amount(transactions: str) -> Column:
    """Exact sum of ``amount`` over refund transactions that succeeded; 0 when none;
    NULL when the text is not a JSON array."""
    elems = json_array(parse_json_text(transactions))
    ok = F.filter(elems, lambda t: (json_scalar(t, "kind") == "refund") & (json_scalar(t, "status") == "success"))
    amounts = F.transform(ok, lambda t: to_money(json_scalar(t, "amount")))
    total = F.aggregate(amounts, F.lit(0).cast("decimal(28,2)"), lambda acc, a: (acc + F.coalesce(a, F.lit(0))).cast("decimal(28,2)"))
    return F.when(elems.isNotNull(), to_money(total))


def _refund_currency(transactions: str) -> Column:
    elems = json_array(parse_json_text(transactions))
    ok = F.filter(elems, lambda t: (json_scalar(t, "kind") == "refund") & (json_scalar(t, "status") == "success"))
    currencies = F.array_distinct(F.transform(ok, lambda t: json_scalar(t, "currency")))
    return F.when(F.size(currencies) == 1, F.get(currencies, 0))


def stg_refunds(raw_refunds: DataFrame) -> DataFrame:
    """Refunds with an id: successful refunded amount, its currency and refunded units."""
    lines = json_array(parse_json_text("refund_line_items"))
    qty = F.aggregate(F.transform(lines, lambda e: strict_bigint(json_scalar(e, "quantity"), "refund quantity")),
                      F.lit(0).cast("bigint"), lambda acc, q: acc + F.coalesce(q, F.lit(0).cast("bigint")))
    return raw_refunds.where(F.col("id").isNotNull()).select(
        F.col("id").cast("string").alias("refund_id"),
        F.col("order_id").cast("string").alias("order_id"),
        "created_at",
        utc_date("created_at").alias("refund_date"),
        successful_refund_amount("transactions").alias("refund_amount"),
        _refund_currency("transactions").alias("currency"),
        F.when(lines.isNotNull(), qty).alias("refunded_quantity"),
    )


def product_catalog(variants: DataFrame, products: DataFrame) -> DataFrame:
    """One row per variant with its product's title, vendor, type and status (NULL when unknown)."""
    p = products.select(F.col("id").alias("_pid"), F.col("title").alias("product_title"), "vendor",
                        "product_type", F.col("status").alias("product_status"))
    v = variants.alias("v")
    return v.join(p, v["product_id"] == p["_pid"], "left").select(
        F.col("id").cast("string").alias("variant_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("title").alias("variant_title"),
        "sku", "price", "product_title", "vendor", "product_type", "product_status",
    )
