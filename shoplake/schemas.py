"""Declared schemas of the raw tables; inputs are never schema-inferred."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 6)
SHARE = T.DecimalType(18, 4)


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


RAW_ORDERS = _struct([
    ("id", T.LongType()),
    ("customer", T.StringType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
    ("deleted_at", T.TimestampType()),
    ("financial_status", T.StringType()),
    ("fulfillment_status", T.StringType()),
    ("currency", T.StringType()),
    ("total_price", MONEY),
    ("subtotal_price", MONEY),
    ("total_discounts", MONEY),
    ("total_tax", MONEY),
    ("billing_address", T.StringType()),
    ("line_items", T.StringType()),
    ("tags", T.StringType()),
    ("source_name", T.StringType()),
    ("landing_site", T.StringType()),
    ("synced_at", T.TimestampType()),
])

RAW_CUSTOMERS = _struct([
    ("id", T.LongType()),
    ("email", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("phone", T.StringType()),
    ("state", T.StringType()),
    ("verified_email", T.BooleanType()),
    ("accepts_marketing", T.BooleanType()),
    ("tags", T.StringType()),
    ("currency", T.StringType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
    ("default_address", T.StringType()),
    ("synced_at", T.TimestampType()),
])

RAW_PRODUCTS = _struct([
    ("id", T.LongType()),
    ("title", T.StringType()),
    ("vendor", T.StringType()),
    ("product_type", T.StringType()),
    ("status", T.StringType()),
    ("tags", T.StringType()),
    ("handle", T.StringType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
    ("published_at", T.TimestampType()),
])

RAW_VARIANTS = _struct([
    ("id", T.LongType()),
    ("product_id", T.LongType()),
    ("title", T.StringType()),
    ("sku", T.StringType()),
    ("price", MONEY),
    ("compare_at_price", MONEY),
    ("position", T.LongType()),
    ("inventory_quantity", T.LongType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
])

RAW_REFUNDS = _struct([
    ("id", T.LongType()),
    ("order_id", T.LongType()),
    ("created_at", T.TimestampType()),
    ("processed_at", T.TimestampType()),
    ("note", T.StringType()),
    ("restock", T.BooleanType()),
    ("refund_line_items", T.StringType()),
    ("transactions", T.StringType()),
])

PRODUCT_MARGINS = _struct([
    ("product_id", T.StringType()),
    ("product_title", T.StringType()),
    ("cogs_eur", MONEY),
    ("category", T.StringType()),
])

AD_SPEND = _struct([
    ("spend_date", T.DateType()),
    ("platform", T.StringType()),
    ("campaign_id", T.LongType()),
    ("campaign_name", T.StringType()),
    ("campaign_type", T.StringType()),
    ("currency", T.StringType()),
    ("spend", MONEY),
    ("impressions", T.LongType()),
    ("clicks", T.LongType()),
    ("fetched_at", T.TimestampType()),
])

CAMPAIGN_LINKS = _struct([
    ("utm_source", T.StringType()),
    ("utm_campaign", T.StringType()),
    ("campaign_id", T.LongType()),
])

FX_RATES = _struct([
    ("rate_date", T.DateType()),
    ("base_currency", T.StringType()),
    ("quote_currency", T.StringType()),
    ("rate", RATE),
])

# Table name -> declared schema, in the names the connector lands them under.
RAW_TABLES = {
    "shop_orders": RAW_ORDERS,
    "shop_customers": RAW_CUSTOMERS,
    "shop_products": RAW_PRODUCTS,
    "product_variants": RAW_VARIANTS,
    "order_refunds": RAW_REFUNDS,
    "product_margins": PRODUCT_MARGINS,
    "ad_spend": AD_SPEND,
    "campaign_links": CAMPAIGN_LINKS,
    "fx_rates": FX_RATES,
}
