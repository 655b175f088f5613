"""Reference SQL (DuckDB dialect) stating what some queries return, over the raw
tables registered as views under their own names. Used by the tests as independent
oracles; each constant is named for what it computes.
"""

# Completed lines rolled up per order: summed line value, units and distinct products.
ORDER_ROLLUP_SQL = """
with live as (
  select * from shop_orders where id is not null and deleted_at is null and financial_status = 'paid'
), elems as (
  select cast(o.id as varchar) as order_id, unnest(cast(o.line_items as json[])) as item
  from live o where try(json_type(o.line_items)) = 'ARRAY'
), typed as (
  select order_id,
         case when json_type(item, '$.product_id') in ('OBJECT', 'ARRAY', 'NULL') then null
              else json_extract_string(item, '$.product_id') end as product_id,
         cast(json_extract_string(item, '$.quantity') as bigint) as quantity,
         case when json_type(item, '$.price') in ('OBJECT', 'ARRAY', 'NULL') then null
              else cast(json_extract_string(item, '$.price') as decimal(18,2)) end as unit_price
  from elems
)
select order_id,
       cast(sum(cast(quantity * unit_price as decimal(18,2))) as decimal(18,2)) as items_total,
       cast(sum(quantity) as bigint) as total_items,
       cast(count(distinct product_id) as bigint) as unique_products
from typed group by order_id
"""

# The twelve declared source checks with failure counts.
SOURCE_CHECKS_SQL = """
with u as (
  select 'shop_orders' t, 'id' c, count(*) f from (select id from shop_orders where id is not null group by id having count(*) > 1)
  union all select 'shop_customers', 'id', count(*) from (select id from shop_customers where id is not null group by id having count(*) > 1)
  union all select 'shop_customers', 'email', count(*) from (select email from shop_customers where email is not null group by email having count(*) > 1)
  union all select 'shop_products', 'id', count(*) from (select id from shop_products where id is not null group by id having count(*) > 1)
  union all select 'order_refunds', 'id', count(*) from (select id from order_refunds where id is not null group by id having count(*) > 1)
  union all select 'product_variants', 'id', count(*) from (select id from product_variants where id is not null group by id having count(*) > 1)
), n as (
  select 'shop_orders' t, 'id' c, count(*) filter (where id is null) f from shop_orders
  union all select 'shop_orders', 'created_at', count(*) filter (where created_at is null) from shop_orders
  union all select 'shop_customers', 'id', count(*) filter (where id is null) from shop_customers
  union all select 'shop_products', 'id', count(*) filter (where id is null) from shop_products
  union all select 'order_refunds', 'id', count(*) filter (where id is null) from order_refunds
  union all select 'product_variants', 'id', count(*) filter (where id is null) from product_variants
)
select t as table_name, c as column_name, 'unique' as check_name, cast(f as bigint) as failures, f = 0 as passed from u
union all
select t, c, 'not_null', cast(f as bigint), f = 0 from n
"""

# Monthly completed revenue per currency.
REVENUE_MONTHLY_BY_CURRENCY_SQL = """
select cast(date_trunc('month', cast(timezone('UTC', created_at) as date)) as date) as order_month,
       currency,
       cast(count(distinct id) as bigint) as total_orders,
       cast(sum(total_price) as decimal(18,2)) as gross_revenue
from shop_orders
where id is not null and deleted_at is null and financial_status = 'paid'
group by all
"""


def _text_at(doc: str, key: str) -> str:
    """SQL for the scalar at a top-level key as text; NULL for objects and arrays."""
    return f"case when json_type({doc}, '$.{key}') not in ('OBJECT', 'ARRAY', 'NULL') then json_extract_string({doc}, '$.{key}') end"


# Common table expressions: completed orders, and their line items.
COMPLETED_ORDERS_SQL = f"""
completed as (
  select *, cast(date_trunc('month', cast(timezone('UTC', created_at) as date)) as date) as order_month,
         case when try(json_type(customer)) = 'OBJECT' then {_text_at("customer", "id")} end as customer_id
  from shop_orders where id is not null and deleted_at is null and financial_status = 'paid'
)"""
COMPLETED_LINES_SQL = f"""{COMPLETED_ORDERS_SQL}, items as (
  select id, order_month, unnest(cast(line_items as json[])) as item from completed where try(json_type(line_items)) = 'ARRAY'
), lines as (
  select id, order_month, {_text_at("item", "product_id")} as product_id, {_text_at("item", "vendor")} as vendor,
         {_text_at("item", "title")} as title, cast({_text_at("item", "quantity")} as bigint) as quantity,
         cast({_text_at("item", "price")} as decimal(18,2)) as price
  from items
)"""

# Units, revenue and orders per month and vendor, whatever the case of its name.
VENDOR_REVENUE_MONTHLY_SQL = f"""
with {COMPLETED_LINES_SQL}
select order_month, lower(regexp_replace(vendor, '^\\s+|\\s+$', '', 'g')) as vendor_key, cast(sum(quantity) as bigint) as units,
       cast(sum(quantity * price) as decimal(18,2)) as revenue, count(distinct id) as orders
from lines where vendor is not null group by all
"""

# The ten products with most units sold in each month.
TOP_PRODUCTS_MONTHLY_SQL = f"""
with {COMPLETED_LINES_SQL}, sold as (
  select order_month, product_id, max(title) as product_title, cast(sum(quantity) as bigint) as units,
         cast(sum(quantity * price) as decimal(18,2)) as revenue
  from lines where product_id is not null and order_month is not null group by order_month, product_id
)
select order_month, cast(row_number() over (partition by order_month
         order by units desc nulls last, revenue desc nulls last, product_id) as int) as sales_rank,
       product_id, product_title, units, revenue
from sold qualify sales_rank <= 10
"""

# Share of the customers of each acquisition month who buy in each later month.
COHORT_RETENTION_SQL = f"""
with {COMPLETED_ORDERS_SQL}, cohorts as (
  select cast(id as varchar) as customer_id,
         cast(date_trunc('month', cast(timezone('UTC', min(created_at)) as date)) as date) as cohort_month
  from shop_customers where id is not null group by id
), sizes as (select cohort_month, count(*) as cohort_size from cohorts group by cohort_month)
select cohort_month, date_diff('month', cohort_month, order_month) as months_since, cohort_size,
       count(distinct customer_id) as active_customers,
       cast(round(count(distinct customer_id) / cohort_size, 4) as decimal(18,4)) as retention
from completed join cohorts using (customer_id) join sizes using (cohort_month)
where order_month >= cohort_month group by cohort_month, order_month, cohort_size
"""

# Variants with the product that each belongs to.
PRODUCT_CATALOG_SQL = """
select cast(v.id as varchar) as variant_id, cast(v.product_id as varchar) as product_id, v.title as variant_title, v.sku, v.price,
       p.title as product_title, p.vendor, p.product_type, p.status as product_status
from product_variants v left join (select distinct id, title, vendor, product_type, status from shop_products) p on v.product_id = p.id
"""

# The last fetched figures of each campaign and day.
AD_SPEND_LATEST_SQL = """
select distinct spend_date, campaign_id, platform, campaign_name, campaign_type, currency, spend, impressions, clicks, fetched_at
from ad_spend qualify rank() over (partition by campaign_id, spend_date order by fetched_at desc) = 1
"""

# Order values outside their accepted sets, with the number of rows that hold them.
ACCEPTED_VALUES_CHECK_SQL = """
select 'financial_status' as column_name, financial_status as bad_value, count(*) as row_count from shop_orders
where financial_status is null or financial_status not in ('paid', 'pending', 'refunded', 'partially_refunded') group by all
union all
select 'fulfillment_status', fulfillment_status, count(*) from shop_orders
where fulfillment_status not in ('fulfilled', 'partial', 'restocked') group by all
union all
select 'currency', currency, count(*) from shop_orders
where currency is null or (currency <> 'EUR' and not exists (select 1 from fx_rates where quote_currency = currency)) group by all
"""

ORACLES = {
    "order_rollup": ORDER_ROLLUP_SQL,
    "source_checks": SOURCE_CHECKS_SQL,
    "revenue_monthly_by_currency": REVENUE_MONTHLY_BY_CURRENCY_SQL,
    "vendor_revenue_monthly": VENDOR_REVENUE_MONTHLY_SQL,
    "top_products_monthly": TOP_PRODUCTS_MONTHLY_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "product_catalog": PRODUCT_CATALOG_SQL,
    "ad_spend_latest": AD_SPEND_LATEST_SQL,
    "accepted_values_check": ACCEPTED_VALUES_CHECK_SQL,
}
