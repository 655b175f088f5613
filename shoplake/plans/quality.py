"""Data-quality checks on raw tables and marts, and quarantine of unparseable rows.

Every check is a distributed aggregate: offending values are counted per key with
map-side partial aggregation and only the per-check totals meet at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import json_array, json_is_number, json_is_object, json_scalar, parse_json_text, utc_date
from shoplake.operators import join_null_safe
from shoplake.plans.staging import live_orders

# The declared source checks: (table, column) pairs checked for uniqueness and for
# non-NULL values.
UNIQUE_CHECKS = [
    ("shop_orders", "id"),
    ("shop_customers", "id"),
    ("shop_customers", "email"),
    ("shop_products", "id"),
    ("order_refunds", "id"),
    ("product_variants", "id"),
]
NOT_NULL_CHECKS = [
    ("shop_orders", "id"),
    ("shop_orders", "created_at"),
    ("shop_customers", "id"),
    ("shop_products", "id"),
    ("order_refunds", "id"),
    ("product_variants", "id"),
]
CHECK_ORDER = [
    ("shop_orders", "id", "unique"), ("shop_orders", "id", "not_null"), ("shop_orders", "created_at", "not_null"),
    ("shop_customers", "id", "unique"), ("shop_customers", "id", "not_null"), ("shop_customers", "email", "unique"),
    ("shop_products", "id", "unique"), ("shop_products", "id", "not_null"),
    ("order_refunds", "id", "unique"), ("order_refunds", "id", "not_null"),
    ("product_variants", "id", "unique"), ("product_variants", "id", "not_null"),
]

# Values the order columns are allowed to take (exact text).
ACCEPTED_FINANCIAL_STATUS = ("paid", "pending", "refunded", "partially_refunded")
ACCEPTED_FULFILLMENT_STATUS = ("fulfilled", "partial", "restocked")
HOME_CURRENCY = "EUR"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicated_values(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value of ``col`` found in more than one row, with its row count."""
    return df.where(F.col(col).isNotNull()).groupBy(col) \
        .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def source_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The twelve declared checks, one row each, with failure counts and pass flags."""
    frames = []
    for table, col in UNIQUE_CHECKS:
        frames.append(duplicated_values(tables[table], col).agg(F.count(F.lit(1)).alias("failures"))
                      .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                              F.lit("unique").alias("check_name"), "failures"))
    by_table: dict[str, list[str]] = {}
    for table, col in NOT_NULL_CHECKS:
        by_table.setdefault(table, []).append(col)
    for table, cols in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(counts.unpivot([], cols, "column_name", "failures").select(
            F.lit(table).alias("table_name"), "column_name", F.lit("not_null").alias("check_name"), "failures"))
    report = _union(frames).withColumn("failures", F.col("failures").cast("long")) \
        .withColumn("passed", F.col("failures") == 0)
    order = F.create_map(*[x for i, (t, c, k) in enumerate(CHECK_ORDER)
                           for x in (F.lit(f"{t}.{c}.{k}"), F.lit(i))])
    rank = order[F.concat_ws(".", "table_name", "column_name", "check_name")]
    return report.orderBy(rank).select("table_name", "column_name", "check_name", "failures", "passed")


def key_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Every value breaking a uniqueness check, with how often it occurs."""
    return _union([
        duplicated_values(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("key_value"), F.col("occurrences").cast("long").alias("occurrences"))
        for t, c in UNIQUE_CHECKS])


def null_key_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw rows breaking a not-NULL check, each as a JSON object keyed by column name."""
    return _union([
        tables[t].where(F.col(c).isNull()).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.to_json(F.struct(*[F.col(x) for x in tables[t].columns]),
                      {"ignoreNullFields": "false"}).alias("record"))
        for t, c in NOT_NULL_CHECKS])


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    """Sorted distinct reason codes of the rules that hold."""
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in rules])
    return F.array_sort(F.array_distinct(F.filter(codes, lambda x: x.isNotNull())))


def _bad_json(text: str, valid: Column) -> Column:
    return F.col(text).isNotNull() & ~F.coalesce(valid, F.lit(False))


def order_rule_reasons() -> Column:
    """Reason codes for a raw order row (empty array when it passes)."""
    return _reasons([
        ("bad_billing_json", _bad_json("billing_address", json_is_object(parse_json_text("billing_address")))),
        ("bad_customer_json", _bad_json("customer", json_is_object(parse_json_text("customer")))),
        ("bad_line_items_json", _bad_json("line_items", json_array(parse_json_text("line_items")).isNotNull())),
        ("bad_status", F.col("financial_status").isNotNull()
         & ~F.col("financial_status").isin(*ACCEPTED_FINANCIAL_STATUS)),
        ("null_created_at", F.col("created_at").isNull()),
        ("null_id", F.col("id").isNull()),
    ])


def tag_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows with the ``reasons`` for which they break a rule (none: an empty array)."""
    return raw_orders.withColumn("reasons", order_rule_reasons())


def quarantined(tagged: DataFrame) -> DataFrame:
    """Tagged rows that break a source rule or cannot be parsed, with their reasons."""
    return tagged.where(F.size("reasons") > 0).select("id", "updated_at", "synced_at", "reasons")


def order_quarantine(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows that break a source rule or cannot be parsed, with reasons."""
    return quarantined(tag_orders(raw_orders))


_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def line_item_quarantine(raw_orders: DataFrame) -> DataFrame:
    """Line items of live orders that cannot be typed, with reasons.

    A non-array ``line_items`` text gives one row with a NULL index and ``bad_array``.
    """
    parsed = live_orders(raw_orders).select(
        F.col("id").cast("string").alias("order_id"), json_array(parse_json_text("line_items")).alias("_items"), "line_items")
    broken = F.col("line_items").isNotNull() & F.col("_items").isNull()
    # A broken array stands as one element without an index, so the text is parsed once.
    items = parsed.select("order_id", broken.alias("_broken"), F.posexplode(
        F.when(broken, F.array(F.lit(None).cast("variant"))).otherwise(F.col("_items"))).alias("_index", "_item"))
    item = F.col("_item")
    quantity, price = json_scalar(item, "quantity"), json_scalar(item, "price")
    price_ok = json_is_number(item, "price") | price.rlike(_DECIMAL_TEXT)
    reasons = F.when(F.col("_broken"), F.array(F.lit("bad_array"))).otherwise(_reasons([
        ("bad_price", ~F.coalesce(price_ok, F.lit(False))),
        ("bad_quantity", ~F.coalesce(quantity.rlike(_INT_TEXT), F.lit(False)))]))
    return items.select("order_id", F.when(~F.col("_broken"), F.col("_index").cast("long")).alias("line_index"),
                        json_scalar(item, "id").alias("line_item_id"), reasons.alias("reasons")).where(F.size("reasons") > 0)


def accepted_values_check(raw_orders: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Order status and currency values outside their accepted sets, with row counts.

    Values are counted first (partial aggregation), so only one row per distinct value
    meets the accepted-currency list.
    """
    fin = raw_orders.groupBy("financial_status").agg(F.count(F.lit(1)).alias("row_count")) \
        .where(~F.coalesce(F.col("financial_status").isin(*ACCEPTED_FINANCIAL_STATUS), F.lit(False))) \
        .select(F.lit("financial_status").alias("column_name"), F.col("financial_status").alias("bad_value"),
                "row_count")
    ful = raw_orders.groupBy("fulfillment_status").agg(F.count(F.lit(1)).alias("row_count")) \
        .where(F.col("fulfillment_status").isNotNull()
               & ~F.col("fulfillment_status").isin(*ACCEPTED_FULFILLMENT_STATUS)) \
        .select(F.lit("fulfillment_status").alias("column_name"), F.col("fulfillment_status").alias("bad_value"),
                "row_count")
    accepted = fx_rates.select(F.col("quote_currency").alias("currency")) \
        .unionByName(fx_rates.sparkSession.range(1).select(F.lit(HOME_CURRENCY).alias("currency"))) \
        .where(F.col("currency").isNotNull()).distinct()
    cur = raw_orders.groupBy("currency").agg(F.count(F.lit(1)).alias("row_count")) \
        .join(accepted, "currency", "left_anti") \
        .select(F.lit("currency").alias("column_name"), F.col("currency").alias("bad_value"), "row_count")
    return fin.unionByName(ful).unionByName(cur).withColumn("row_count", F.col("row_count").cast("long"))


def _orphans(name: str, refs: DataFrame, ref_col: str, targets: DataFrame, target_col: str) -> DataFrame:
    counted = refs.where(F.col(ref_col).isNotNull()).groupBy(ref_col).agg(F.count(F.lit(1)).alias("_n"))
    known = targets.select(F.col(target_col).alias(ref_col)).where(F.col(ref_col).isNotNull()).distinct()
    missing = counted.join(known, ref_col, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
                       F.count(F.lit(1)).cast("long").alias("orphan_keys")) \
        .select(F.lit(name).alias("check_name"), "orphan_rows", "orphan_keys")


def _ids_text(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").cast("string").alias("id"))


def orphan_references(stg_orders: DataFrame, stg_lines: DataFrame, customers: DataFrame,
                      raw_orders: DataFrame, refunds: DataFrame, products: DataFrame,
                      variants: DataFrame) -> DataFrame:
    """Counts of references that point at nothing, one row per kind of reference."""
    return _union([
        _orphans("order_customer", stg_orders, "customer_id", _ids_text(customers), "id"),
        _orphans("refund_order", refunds, "order_id", raw_orders, "id"),
        _orphans("variant_product", variants, "product_id", products, "id"),
        _orphans("line_product", stg_lines, "product_id", _ids_text(products), "id"),
        _orphans("line_variant", stg_lines, "variant_id", _ids_text(variants), "id"),
    ])


def mart_reconciliation(monthly: DataFrame, marketing: DataFrame) -> DataFrame:
    """Per month in either mart: orders and revenue of the monthly mart against the
    channel mart summed over channels."""
    rev = monthly.select("order_month", F.col("total_orders").alias("revenue_orders"),
                         F.col("gross_revenue").alias("revenue_gross"))
    ch = marketing.groupBy("order_month").agg(
        F.sum("total_orders").cast("long").alias("channel_orders"),
        F.sum("gross_revenue").cast("decimal(18,2)").alias("channel_gross"))
    j = join_null_safe(rev, ch, ["order_month"], "full")
    matches = F.coalesce((F.col("revenue_orders") == F.col("channel_orders"))
                         & (F.col("revenue_gross") == F.col("channel_gross")), F.lit(False))
    return j.select("order_month", "revenue_orders", "channel_orders", "revenue_gross", "channel_gross",
                    matches.alias("matches"))


SHARE_TOLERANCE = 0.00025


def mart_integrity_checks(stg_orders: DataFrame, stg_customers: DataFrame, monthly: DataFrame,
                          marketing: DataFrame, ltv: DataFrame) -> DataFrame:
    """Six checks on the built marts, one row each."""
    parity = ltv.agg(F.count(F.lit(1)).alias("a")).crossJoin(stg_customers.agg(F.count(F.lit(1)).alias("b"))) \
        .select(F.lit("ltv_row_parity").alias("check_name"), F.abs(F.col("a") - F.col("b")).alias("failures"))
    rec = mart_reconciliation(monthly, marketing)
    orders_match = rec.agg(F.count_if(~F.col("revenue_orders").eqNullSafe(F.col("channel_orders"))).alias("failures")) \
        .select(F.lit("channel_orders_match").alias("check_name"), "failures")
    revenue_match = rec.agg(F.count_if(~F.col("revenue_gross").eqNullSafe(F.col("channel_gross"))).alias("failures")) \
        .select(F.lit("channel_revenue_match").alias("check_name"), "failures")
    shares = marketing.groupBy("order_month").agg(F.sum("revenue_share_pct").alias("share_sum"))
    share_rows = join_null_safe(monthly.select("order_month", "gross_revenue"), shares, ["order_month"], "left")
    share_bad = share_rows.agg(F.count_if(
        (F.col("gross_revenue") != 0)
        & (F.abs(F.coalesce(F.col("share_sum"), F.lit(0)) - F.lit(1)) > F.lit(SHARE_TOLERANCE))).alias("failures")) \
        .select(F.lit("share_sum").alias("check_name"), "failures")
    buyers = stg_orders.where(F.col("is_completed") & F.col("customer_id").isNotNull()) \
        .select("customer_id").distinct()
    orphans = buyers.join(stg_customers.select("customer_id").distinct(), "customer_id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("failures")).select(F.lit("orphan_customers").alias("check_name"), "failures")
    status = stg_orders.agg(F.count_if(F.col("financial_status").isNotNull()
                                       & ~F.col("financial_status").isin(*ACCEPTED_FINANCIAL_STATUS)).alias("failures")) \
        .select(F.lit("accepted_status").alias("check_name"), "failures")
    return _union([parity, orders_match, revenue_match, share_bad, orphans, status]) \
        .withColumn("failures", F.col("failures").cast("long")) \
        .withColumn("passed", F.col("failures") == 0)


def sync_health(tables: dict[str, DataFrame], late_hours: int = 48) -> DataFrame:
    """Per table and calendar day: rows loaded, new and changed ids, late rows, and days of silence.

    An id changes on a day that brings a later ``updated_at`` than all days before; an old version
    that arrives late is no change. A row is late if it was loaded over ``late_hours`` after its
    update. Days without rows are listed too, with the days since the last one that had some.
    """
    return _union([_table_health(name, rows, late_hours) for name, rows in tables.items()])


def _table_health(name: str, rows: DataFrame, late_hours: int) -> DataFrame:
    dated = rows.select("id", "updated_at", "synced_at", utc_date("synced_at").alias("sync_day")).where("sync_day IS NOT NULL")
    late = F.unix_micros("synced_at") - F.unix_micros("updated_at") > F.lit(late_hours * 3_600_000_000)
    loaded = dated.groupBy("sync_day").agg(F.count("*").alias("row_count"), F.count_if(late).alias("late_rows"))
    # An id has one row per day here, however often it was loaded.
    newest = dated.where("id IS NOT NULL").groupBy("id", "sync_day").agg(F.max("updated_at").alias("newest"))
    earlier = Window.partitionBy("id").orderBy("sync_day").rowsBetween(Window.unboundedPreceding, -1)
    seen = newest.withColumns({"is_new": F.count("*").over(earlier) == 0, "known": F.max("newest").over(earlier)})
    changes = seen.groupBy("sync_day").agg(F.count_if("is_new").alias("new_ids"), F.count_if(~F.col("is_new") & (F.col("newest") > F.col("known"))).alias("changed_ids"))
    span = loaded.agg(F.min("sync_day").alias("first"), F.max("sync_day").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("sync_day"))
    # One row per calendar day from here on.
    so_far = Window.partitionBy(F.lit(0)).orderBy("sync_day")
    last = F.last(F.when(F.col("row_count") > 0, F.col("sync_day")), ignorenulls=True).over(so_far)
    return days.join(loaded, "sync_day", "left").join(changes, "sync_day", "left").na.fill(0).select(
        F.lit(name).alias("table_name"), "sync_day", "row_count", "new_ids", "changed_ids", "late_rows",
        F.datediff("sync_day", last).cast("long").alias("silent_days"))
