"""Exact rank-based scores without a single-task global sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.positions import range_sorted, running_start


def _prefix_counts(values: DataFrame, col: str, descending: bool) -> DataFrame:
    """For each distinct value: how many rows hold a strictly 'better' value.

    The distinct values are range-partitioned, sorted and materialized; per-partition totals (one
    row per partition) give each partition's offset, and a running sum inside each partition
    completes the prefix. No step gathers all values into one task.
    """
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranged = range_sorted(counts, F.col(col).desc() if descending else F.col(col).asc())
    offsets = running_start(ranged.groupBy("_part").agg(F.sum("_n").alias("_part_n")), "_part", "_part_n", "_offset")
    inside = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before_local", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    return local.join(F.broadcast(offsets), "_part").select(col, (F.col("_offset") + F.col("_before_local")).alias("_before"))


def rank_score(df: DataFrame, col: str, out: str, buckets: int = 5, descending: bool = False) -> DataFrame:
    """Add ``out`` = 1 + floor(buckets * (rank - 1) / n) where rank = 1 + rows with a
    strictly smaller value (strictly larger when ``descending``); equal values share a
    score. The number of per-partition offsets broadcast is bounded by the partition count.
    ``df`` is read twice, so materialize it first where it is costly to compute.
    """
    before = _prefix_counts(df.select(col), col, descending)
    score = (F.lit(1) + F.floor(F.lit(buckets) * F.col("_before") / F.lit(df.count()))).cast("int")
    return df.join(before, col, "left").withColumn(out, score).drop("_before")
