"""Comparing the members of groups of any size, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 128


def compare_within_groups(members: DataFrame, group: str, key: str, compare: Callable[[pa.Table, int], pa.Table],
                          schema: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Run ``compare`` so that every two members of a group meet in one call.

    A group of at most ``block_rows`` members is one call. A larger one is dealt into blocks, and
    each pair of blocks is a call of its own, so no task ever holds more than two blocks.
    ``compare`` gets the members with a column ``_block``, and the number n of rows, standing
    first, whose pairs with the others it has to look at: all rows for a block with itself.
    """
    blocks = F.ceil(F.col("_members") / block_rows).cast("int")
    sizes = members.groupBy(group).agg(F.count("*").alias("_members")).where("_members > 1")
    dealt = members.join(sizes, group).withColumn("_blocks", blocks) \
        .withColumn("_block", F.pmod(F.xxhash64(key), "_blocks").cast("int")) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))) \
        .withColumn("_first", F.least("_block", "_other")).withColumn("_second", F.greatest("_block", "_other"))

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("_block", "ascending"), (key, "ascending")])
        block = rows.column("_block").to_numpy()
        first = int((block == block[0]).sum())
        alone = rows.column("_first")[0].as_py() == rows.column("_second")[0].as_py()
        return compare(rows, len(rows) if alone else first if block[0] != block[-1] else 0)

    return dealt.drop("_members", "_blocks", "_other").groupBy(group, "_first", "_second").applyInArrow(run, schema)


def join_uneven(rows: DataFrame, table: DataFrame, keys: list[str], is_large: Column) -> DataFrame:
    """``rows`` joined to ``table``, which has each of the ``keys`` once, without a hot key in one task.

    ``is_large`` marks the rows of ``table`` that match over a thousandth of ``rows`` each. There are
    fewer than a thousand, so they are sent to where the matching rows are.
    """
    large = F.broadcast(table.where(is_large))
    rest = rows.join(large.select(*keys), keys, "left_anti").join(table.where(~is_large), keys)
    return rows.join(large, keys).unionByName(rest)


def spanning_links(count: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most ``count`` - 1 links that connect the same rows as the links between ``a`` and ``b``."""
    root = np.arange(count)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            break
        root = low
    linked = np.flatnonzero(root != np.arange(count))
    return linked, root[linked]
