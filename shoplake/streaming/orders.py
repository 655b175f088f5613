"""Structured Streaming jobs over landed order and customer records.

Each stream reads landed Parquet files with the declared schema and hands every
micro-batch to ``foreachBatch``, which merges it into a bucketed newest-version table
(greatest ``updated_at`` wins) and then refreshes only the mart rows the batch touches.
Progress lives in the stream's checkpoint folder, so a restarted stream continues with
the first unprocessed batch; a batch replayed after a failure is merged again with the
same result, because newest-wins merging is idempotent and what it touched was stored before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import month_start, utc_date
from shoplake.operators import unsent
from shoplake.plans import marts, staging
from shoplake.schemas import RAW_TABLES
from shoplake.sources.snapshots import SnapshotTable
from shoplake.sources.upsert import NewestVersionTable
from shoplake.session import cut_lineage


def _read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None) -> DataFrame:
    """Stream the Parquet files landing in ``source``: a folder, a single file or a pattern."""
    reader = spark.readStream.schema(RAW_TABLES[table])
    source = source.rstrip("/")
    if not any(ch in source for ch in "*?["):
        # Only as a pattern may a stream's path name a single file; a folder is read either way.
        source = f"{source[:-1]}[{source[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def stream_newest_versions(spark: SparkSession, source: str, table: str, target: NewestVersionTable,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``target`` holding the newest version of every record landed under ``source``."""
    def merge(batch: DataFrame, _batch_id: int) -> None:
        target.merge(batch)

    _run(_read_stream(spark, source, table, max_files_per_trigger), merge, checkpoint)
    return target.read(RAW_TABLES[table])


def _months_of(rows: DataFrame) -> DataFrame:
    return rows.select(month_start(utc_date("created_at")).alias("order_month")).distinct()


def _touched(batch: DataFrame, orders: NewestVersionTable, affected: Callable[[DataFrame], DataFrame], path: str,
             batch_id: int) -> DataFrame:
    """What ``affected`` finds in a batch of orders and in the versions that it replaces.

    It is stored before the batch is merged. A batch that comes again after a stop finds its own
    versions in the table already, and still needs to know what they replaced.
    """
    def find() -> DataFrame:
        before = orders.read()
        found = affected(batch)
        if before is not None:
            replaced = before.join(unsent(batch.select("id").distinct()), "id", "left_semi").select(*batch.columns)
            found = found.unionByName(affected(replaced))
        return found.distinct()

    return SnapshotTable(batch.sparkSession, path).current(str(batch_id), find)


def stream_revenue_monthly(spark: SparkSession, source: str, orders: NewestVersionTable, mart_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the monthly revenue mart current as order versions stream in.

    Per batch: months touched are those of the batch's rows and of the versions they
    replace; only those months are recomputed from the newest-version table, and the
    mart snapshot is rewritten with the other months unchanged (a month left without a
    completed order drops out).
    """
    mart = SnapshotTable(spark, mart_path)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch.where(F.col("id").isNotNull()))
        touched = _touched(batch, orders, _months_of, f"{checkpoint}-touched", batch_id)
        orders.merge(batch)
        current = orders.read(RAW_TABLES["shop_orders"])
        months = touched.select(F.col("order_month").alias("_touched_month"))
        in_months = current.withColumn("_month", month_start(utc_date("created_at"))) \
            .join(months, F.col("_month").eqNullSafe(F.col("_touched_month")), "left_semi") \
            .drop("_month")
        fresh = marts.mart_revenue_monthly(staging.stg_orders(in_months), staging.stg_order_lines(in_months))
        old = mart.read()
        if old is not None:
            fresh = old.join(months, old["order_month"].eqNullSafe(F.col("_touched_month")), "left_anti").unionByName(fresh)
        mart.replace(fresh)

    _run(_read_stream(spark, source, "shop_orders", max_files_per_trigger), update, checkpoint)
    return mart.read().orderBy("order_month")


def _ltv_for(customer_ids: DataFrame, orders: NewestVersionTable, customers: NewestVersionTable) -> DataFrame:
    customer_ids = unsent(customer_ids)
    raw_c = customers.read(RAW_TABLES["shop_customers"])
    raw_o = orders.read(RAW_TABLES["shop_orders"])
    c = staging.stg_customers(raw_c).join(customer_ids, "customer_id", "left_semi")
    if raw_o is None:
        raw_o = c.sparkSession.createDataFrame([], RAW_TABLES["shop_orders"])
    o = staging.stg_orders(raw_o).join(customer_ids, "customer_id", "left_semi")
    ids = o.select(F.col("order_id").cast("long").alias("id")).distinct()
    l = staging.stg_order_lines(raw_o.join(unsent(ids), "id", "left_semi"))
    return marts.customer_ltv_order_grain(c, o, l)


def _customer_of_orders(rows: DataFrame) -> DataFrame:
    return staging.stg_orders(rows.withColumn("deleted_at", F.lit(None).cast("timestamp"))) \
        .select("customer_id").where(F.col("customer_id").isNotNull())


def stream_customer_ltv(spark: SparkSession, orders_source: str, customers_source: str,
                        orders: NewestVersionTable, customers: NewestVersionTable, ltv: NewestVersionTable,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep order-grain customer lifetime value current as orders and customers stream in.

    A batch touches the customers it names (customer batches) or the customers of the
    orders it changes, before and after the change (order batches); only their rows are
    recomputed from the newest-version tables and replaced in the bucketed LTV table.
    """
    def on_orders(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch.where(F.col("id").isNotNull()))
        touched = _touched(batch, orders, _customer_of_orders, f"{checkpoint}-touched", batch_id)
        orders.merge(batch)
        if customers.read() is not None:
            ltv.replace_keys(_ltv_for(touched, orders, customers), touched)

    def on_customers(batch: DataFrame, _batch_id: int) -> None:
        batch = cut_lineage(batch.where(F.col("id").isNotNull()))
        customers.merge(batch)
        touched = batch.select(F.col("id").cast("string").alias("customer_id")).distinct()
        ltv.replace_keys(_ltv_for(touched, orders, customers), touched)

    _run(_read_stream(spark, orders_source, "shop_orders", max_files_per_trigger), on_orders,
         f"{checkpoint}/orders")
    _run(_read_stream(spark, customers_source, "shop_customers", max_files_per_trigger), on_customers,
         f"{checkpoint}/customers")
    return ltv.read()
