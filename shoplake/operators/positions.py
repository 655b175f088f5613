"""Global positions in a sort order, without sorting everything in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import cut_lineage


def range_sorted(df: DataFrame, *order) -> DataFrame:
    """``df`` sorted across tasks and materialized, with its partition in ``_part`` and its place
    there in ``_place``. What is derived from it in several branches sees the same partitions."""
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id())
    return cut_lineage(placed.withColumn("_place", F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))))


def running_start(sizes: DataFrame, part: str, size: str, out: str) -> DataFrame:
    """For each row of ``sizes`` (one per partition of a table), the total size of earlier ones."""
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(part, F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias(out))


def add_position(df: DataFrame, *order, out: str = "position") -> DataFrame:
    """``df`` with each row's 0-based position in the given order."""
    placed = range_sorted(df, *order)
    starts = running_start(placed.groupBy("_part").agg(F.count("*").alias("_rows")), "_part", "_rows", "_start")
    return placed.join(F.broadcast(starts), "_part").withColumn(out, F.col("_start") + F.col("_place")) \
        .drop("_part", "_place", "_start")
