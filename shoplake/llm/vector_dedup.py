"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a word of random-projection signs and sorts all vectors by it, so
that near vectors tend to stand close to each other; every vector is compared with its next
neighbours. Where more vectors begin their words alike than these neighbours cover, all of them are
compared in blocks. Links found in all passes are united, then counted exactly within each component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from shoplake.llm.batches import extended
from shoplake.llm.groups import compare_within_groups, spanning_links
from shoplake.llm.vectors import dimensions, matrix, usable
from shoplake.operators import add_position, link_components
from shoplake.session import cut_lineage

WINDOW = 64
BLOCK = 1024
CROWDED_BLOCK = 512
SIGNS = 32


def signs_needed(rows: int, window: int = WINDOW) -> int:
    """Signs that split ``rows`` evenly spread vectors into groups of half a window at most."""
    return min(SIGNS, max(0, math.ceil(math.log2(max(rows, 1) * 2 / window))))


def passes_needed(signs: int, threshold: float, miss: float = 0.001) -> int:
    """Passes after which a pair at ``threshold`` has agreed in all ``signs`` but for a chance of ``miss``.

    This chance depends on the angle of the pair only, not on how other vectors are spread.
    """
    agree = (1 - math.acos(min(threshold, 1.0)) / math.pi) ** signs
    return max(1, math.ceil(math.log(miss) / math.log(1 - agree))) if agree < 1 - 1e-9 else 1


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_duplicate_vectors(df: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                           label: str = "label") -> DataFrame:
    """One row per row of ``df``: its key, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same label with a cosine of at least ``threshold`` are linked; ``n_links``
    counts the rows linked to this one, ``component_id`` is the smallest key reachable by links,
    and ``kept`` marks the row that has it. Rows without a label, and vectors that are null, zero
    or hold a null or non-finite component, are linked with nothing. Equal vectors are compared
    once and counted as often as they occur. A row without a key is never reached.
    """
    known = df.select(F.col(key).alias("_id"), F.col(vector).alias("_vector"), F.col(label).alias("_label")) \
        .where(F.col("_label").isNotNull() & usable("_vector"))
    distinct = cut_lineage(known.groupBy("_label", "_vector").agg(F.min("_id").alias("_first"), F.count("*").alias("_copies"))
                           .withColumn("_node", F.xxhash64("_label", "_vector")))
    size, most = dimensions(distinct, "_vector"), distinct.groupBy("_label").count().agg(F.max("count")).first()[0]
    signs = signs_needed(most or 0)
    passes = passes_needed(signs, threshold)
    planes = np.random.default_rng(23).standard_normal((size, passes * SIGNS))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (matrix(batch.column("_vector")) @ planes > 0).reshape(-1, passes, SIGNS)
            words = (sides * (1 << np.arange(SIGNS, dtype=np.int64)[::-1])).sum(axis=2)
            for i in range(passes):
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("_node", "_vector", "_label")),
                                                  pa.array(np.full(len(words), i, np.int32)), pa.array(words[:, i])],
                                                 names=["_node", "_vector", "_label", "_pass", "_word"])

    bare = distinct.select("_node", "_vector", "_label")
    placed = add_position(bare.mapInArrow(project, extended(bare, ("_pass", IntegerType()), ("_word", LongType()))),
                          "_pass", "_label", "_word", "_node", out="_at")
    # A block also gets the first rows of the next one, so that windows reach across the edge.
    block = F.floor(F.col("_at") / BLOCK)
    in_blocks = placed.withColumn("_block", F.explode(F.when(
        (F.col("_at") % BLOCK < WINDOW) & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))))

    def neighbours(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_at")
        units, nodes = _unit(matrix(rows.column("_vector"))), rows.column("_node").to_numpy()
        group = np.unique(np.stack([rows.column("_pass").to_numpy(), rows.column("_labels").to_numpy()]), axis=1, return_inverse=True)[1].ravel()
        a, b = [], []
        for step in range(1, min(WINDOW, len(nodes) - 1) + 1):
            near = np.einsum("ij,ij->i", units[:-step], units[step:]) >= threshold
            at = np.flatnonzero(near & (group[:-step] == group[step:]))
            a.append(at)
            b.append(at + step)
        x, y = spanning_links(len(nodes), np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, int),) * 2
        return pa.table({"a": nodes[x], "b": nodes[y]})

    def all_pairs(rows: pa.Table, first: int) -> pa.Table:
        units, nodes = _unit(matrix(rows.column("_vector"))), rows.column("_node").to_numpy()
        start = first if first < len(rows) else 0
        a, b = np.nonzero(units[:first] @ units[start:].T >= threshold)
        x, y = spanning_links(len(nodes), a, b + start)
        return pa.table({"a": nodes[x], "b": nodes[y]})

    links = in_blocks.withColumn("_labels", F.xxhash64("_label")).groupBy("_block").applyInArrow(neighbours, "a bigint, b bigint")
    # Windows cover all pairs of a group whose words begin alike only if it is no larger than they are.
    alike = placed.select("_node", F.xxhash64("_pass", "_label", F.shiftright("_word", SIGNS - signs)).alias("_alike"))
    crowded = alike.groupBy("_alike").agg(F.count("*").alias("_rows")).where(F.col("_rows") > WINDOW + 1).select("_alike")
    crowd = alike.join(crowded, "_alike").join(distinct.select("_node", "_vector"), "_node")
    links = links.unionByName(compare_within_groups(crowd, "_alike", "_node", all_pairs, "a bigint, b bigint", CROWDED_BLOCK))
    groups = link_components(links, "a", "b").withColumnRenamed("node", "_node")

    def count(rows: pa.Table, first: int) -> pa.Table:
        units, copies = _unit(matrix(rows.column("_vector"))), rows.column("_copies").to_numpy()
        near = units[:first] @ units[first if first < len(rows) else 0:].T >= threshold
        if first == len(rows):
            np.fill_diagonal(near, False)
            linked = near @ copies
        else:
            linked = np.concatenate([near @ copies[first:], near.T @ copies[:first]])
        return pa.table({"_node": rows.column("_node"), "_linked": pa.array(linked, pa.int64())})

    members = distinct.select("_node", "_vector", "_copies").join(groups, "_node")
    linked = compare_within_groups(members, "component", "_node", count, "_node bigint, _linked bigint") \
        .groupBy("_node").agg(F.sum("_linked").alias("_linked"))
    firsts = distinct.select("_node", "_first").join(groups, "_node").groupBy("component").agg(F.min("_first").alias("_reached"))
    reached = distinct.join(groups, "_node", "left").join(firsts, "component", "left").join(linked, "_node", "left").select(
        "_label", "_vector", F.coalesce("_reached", "_first").alias("_reached"),
        (F.coalesce("_linked", F.lit(0)) + F.col("_copies") - 1).alias("_linked"))
    rows_out = df.select(F.col(key).alias("_id"), F.col(vector).alias("_vector"), F.col(label).alias("_label"))
    found = rows_out.join(reached, ["_label", "_vector"], "left").withColumn("component_id", F.coalesce("_reached", "_id"))
    return found.select(F.col("_id").alias(key), F.coalesce("_linked", F.lit(0)).cast("long").alias("n_links"), "component_id",
                        F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"))
