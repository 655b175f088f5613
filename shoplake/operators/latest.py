"""Newest version per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: str, drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order_by``.

    Runs as a single aggregate of ``max(struct(order_by, other columns...))``, which is
    partially aggregated on the map side: a key with millions of versions or copies is
    reduced to one row per task before the shuffle. Among rows tied on ``order_by`` the
    greatest remaining struct wins, so the result is deterministic.
    """
    if drop_null_keys:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        df = df.where(cond)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    packed = F.struct(F.col(order_by).alias("_o"), *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    ordered = [F.col(k) if k in keys else (F.col("_best._o").alias(k) if k == order_by else F.col(f"_best.{k}"))
               for k in df.columns]
    return best.select(*ordered)
