"""Exact frequency top-k per group.

Values are counted per (group, value) with map-side partial aggregation, so a hot
group never reaches one task as raw rows. Ranking runs over the already-counted
values; Spark plans the ``rank <= k`` filter as a ``WindowGroupLimit`` that trims each
partition before the shuffle by group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_frequent(df: DataFrame, keys: list[str], value: str, k: int = 3,
                   out: str | None = None) -> DataFrame:
    """Per group of ``keys``: the ``k`` most frequent values of ``value`` as
    ``array<struct<value string, count bigint>>`` by count descending.

    NULL is counted as a value. Ties are broken by value ascending with NULL last, so the
    choice is deterministic. NULL keys form their own group.
    """
    out = out or f"top_{value}"
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))
    order = Window.partitionBy(*keys).orderBy(F.desc("_count"), F.col(value).asc_nulls_last())
    ranked = counts.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    entry = F.struct(F.col("_rank"), F.col(value).cast("string").alias("value"),
                     F.col("_count").cast("long").alias("count"))
    collected = ranked.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_top"))
    return collected.select(
        *keys,
        F.transform("_top", lambda e: F.struct(e["value"].alias("value"), e["count"].alias("count"))).alias(out),
    )


def most_frequent(value: str, count: str) -> Column:
    """Sort key whose smallest is the value with the highest count; ties go to the non-NULL, then
    alphabetically first value."""
    return F.struct(-F.col(count), F.col(value).isNull(), F.col(value))


def top_value(df: DataFrame, keys: list[str], value: str, weight: Column | None = None,
              out: str | None = None, count_out: str | None = None) -> DataFrame:
    """Per group: the single most frequent ``value`` (NULL counted as a value).

    ``weight`` lets already-aggregated rows vote with their multiplicity. Ties go to the
    non-NULL, then alphabetically first value. One aggregate with partial aggregation.
    """
    out = out or f"top_{value}"
    w = F.lit(1) if weight is None else weight
    counts = df.groupBy(*keys, value).agg(F.sum(w).cast("long").alias("_count"))
    cols = [F.min_by(F.col(value), most_frequent(value, "_count")).alias(out)]
    if count_out:
        cols.append(F.max("_count").alias(count_out))
    return counts.groupBy(*keys).agg(*cols)
