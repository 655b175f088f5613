"""Broadcast only what is proven small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast when ``df`` (a reference-side table) has at most ``max_rows`` rows.

    The row count is measured, not estimated. Beyond the bound the plan is left to the
    optimizer, which shuffles both sides (and may still broadcast at run time under
    adaptive execution when the measured size allows).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def unsent(df: DataFrame) -> DataFrame:
    """``df``, never broadcast when it is joined: for sides that grow with customers or orders.

    Spark estimates such a side from compressed files. A small estimate can stand for millions of
    rows, which a broadcast gathers in the driver's memory.
    """
    return df.hint("merge")
