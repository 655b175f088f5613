"""Raw tables: typed reads and full loads.

Every read uses the declared schema from :mod:`shoplake.schemas`; nothing is inferred.
Loads overwrite their target in full, so a rerun after an interrupted load leaves the
same table as one complete load.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import RAW_TABLES
from shoplake.sources.snapshots import SnapshotTable


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed table with its declared schema (``fmt`` is parquet or json)."""
    schema = RAW_TABLES[table]
    reader = spark.read.schema(schema)
    if fmt == "json":
        # A nested field declared as a string keeps the received JSON text.
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def check_landed_schema(spark: SparkSession, path: str, table: str) -> None:
    """Fail if landed Parquet files lack a declared column or hold another type there.

    Read with the declared schema, a renamed column would silently give NULLs. Spark looks at one
    file's columns; integers may be shorter than declared, and times without a zone count as UTC.
    """
    landed = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema.fields}
    same = {"int": "bigint", "smallint": "bigint", "timestamp_ntz": "timestamp"}
    faults = []
    for field in RAW_TABLES[table].fields:
        kind, want = landed.get(field.name), field.dataType.simpleString()
        if kind is None:
            faults.append(f"{field.name} is missing")
        elif want not in (kind, same.get(kind)):
            faults.append(f"{field.name} is {kind}, not {want}")
    if faults:
        raise ValueError(f"{path} does not fit the table {table}: {'; '.join(faults)}")


class RawTables:
    """The landed raw tables of one store, read lazily from ``folder/<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        check_landed_schema(self.spark, path, name)
        return read_raw(self.spark, path, name)

    def spread_table(self, name: str) -> DataFrame:
        """A table whose parsing dominates (nested JSON) with its input spread over the
        cluster's cores when the files give fewer splits than cores."""
        return spread_input(self.table(name))

    @cached_property
    def orders(self) -> DataFrame:
        return self.spread_table("shop_orders")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @cached_property
    def variants(self) -> DataFrame:
        return self.table("product_variants")

    @cached_property
    def refunds(self) -> DataFrame:
        return self.table("order_refunds")

    @cached_property
    def margins(self) -> DataFrame:
        return self.table("product_margins")

    @cached_property
    def ad_spend(self) -> DataFrame:
        return self.table("ad_spend")

    @cached_property
    def campaign_links(self) -> DataFrame:
        return self.table("campaign_links")

    @cached_property
    def fx_rates(self) -> DataFrame:
        return self.table("fx_rates")


def spread_input(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the default parallelism when the scan yields fewer
    splits than that (a few large files). A scan with enough splits is left as it is, so
    on a cluster reading many files this adds no shuffle. Filters and column pruning
    still reach the scan below the repartition."""
    target, splits = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    return df.repartition(target) if splits < target else df


def utc_instant(value: str | datetime) -> datetime:
    """An ISO timestamp (or datetime) as an aware datetime; a value without offset is UTC."""
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` in full and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_raw_table(spark: SparkSession, source_path: str, table: str, target_path: str,
                   fmt: str = "parquet", start: str | None = None) -> DataFrame:
    """Load landed records of ``table`` into the raw table at ``target_path``.

    Values are kept as received: JSON columns stay text (invalid JSON included), nothing
    is deduplicated or validated. With ``start`` (a UTC timestamp) only orders created at
    or after it are kept; rows with NULL ``created_at`` are then dropped.
    """
    df = read_raw(spark, source_path, table, fmt)
    if start is not None:
        df = df.where(F.col("created_at") >= F.lit(utc_instant(start)))
    return SnapshotTable(spark, target_path).replace(df)


def load_seed_csv(spark: SparkSession, path: str, target_path: str | None = None) -> DataFrame:
    """Load the headered product cost sheet with declared types; a malformed row fails the load."""
    df = spark.read.schema(RAW_TABLES["product_margins"]).option("header", True) \
        .option("mode", "FAILFAST").option("columnPruning", False).csv(path)
    return SnapshotTable(spark, target_path).replace(df) if target_path else df
