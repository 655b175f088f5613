"""Type-2 history (slowly changing dimension) from a table of versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.positions import range_sorted


def type2_history(df: DataFrame, key: str, order_by: str, tracked: list[str],
                  key_out: str | None = None) -> DataFrame:
    """One row per period in which the ``tracked`` values of a key stayed the same.

    Identical versions are collapsed first (partial aggregation). A version opens a period
    when it is the key's first or any tracked value differs, NULL equal to NULL, from the
    previous version. ``valid_to`` is the next period's ``valid_from``; the last period is
    current.

    Versions are range-sorted by key and time, so those of one key may fill several partitions.
    Each partition looks at its neighbours' edge rows to continue a key from one to the next.
    """
    distinct = df.where(F.col(key).isNotNull()).select(key, order_by, *tracked).dropDuplicates([key, order_by])
    versions = range_sorted(distinct, key, order_by).drop("_place")
    place, by_time = F.struct(key, order_by), Window.partitionBy("_part", key).orderBy(order_by)

    def with_neighbour(rows: DataFrame, edge: Column, step) -> DataFrame:
        """``rows`` with the edge row of the next partition in one direction; one row per partition is broadcast."""
        edges = rows.groupBy("_part").agg(edge.alias("_edge"))
        return rows.join(F.broadcast(edges.select("_part", step("_edge").over(Window.orderBy("_part")).alias("_edge"))), "_part")

    def continued(value: Column) -> Column:
        return F.when(F.col(f"_edge.{key}") == F.col(key), value)

    values = F.struct(*tracked)
    last = F.max_by(F.struct(key, values.alias("_values")), place)
    previous = F.coalesce(F.lag(values).over(by_time), continued(F.col("_edge._values")))
    opened = with_neighbour(versions, last, F.lag).withColumn("_previous", previous) \
        .where(F.col("_previous").isNull() | ~F.col("_previous").eqNullSafe(values)).drop("_edge", "_previous")
    valid_to = F.coalesce(F.lead(order_by).over(by_time), continued(F.col(f"_edge.{order_by}")))
    return with_neighbour(opened, F.min(place), F.lead).select(
        F.col(key).alias(key_out or key),
        *tracked,
        F.col(order_by).alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
