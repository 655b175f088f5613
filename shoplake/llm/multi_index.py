"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own, so a few centroids per half name many cells.
The inner product of a query with a cell's centroids is a sum over the halves; a heap walks the
cells from the largest sum down until they hold enough entries, which are then ranked exactly.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from shoplake.llm.batches import extended
from shoplake.llm.vectors import dimensions, matrix, usable
from shoplake.session import cut_lineage

CHUNK_ROWS, QUERY_ROWS = 8192, 1024


def _centroids(points: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """k-means with distinct points of the sample as a start."""
    chosen = np.unique(points, axis=0)
    chosen = chosen[np.random.default_rng(5).permutation(len(chosen))[:count]]
    for _ in range(rounds):
        near = np.argmin((chosen**2).sum(axis=1) - 2 * points @ chosen.T, axis=1)
        chosen = np.stack([points[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(chosen)])
    return chosen


@dataclass
class MultiIndex:
    """Centroids of the first and of the second half of the vectors."""

    first: np.ndarray
    second: np.ndarray

    def _halves(self, vectors: np.ndarray):
        cut = self.first.shape[1]
        return (vectors[:, :cut], self.first), (vectors[:, cut:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector: the nearest centroid of either half."""
        a, b = (np.argmin((c**2).sum(axis=1) - 2 * half @ c.T, axis=1) for half, c in self._halves(vectors))
        return a * len(self.second) + b

    def walk(self, vectors: np.ndarray, sizes: np.ndarray, wanted: float) -> list[list[int]]:
        """For each query, the cells with the largest products, until they hold ``wanted`` entries."""
        found = []
        for a, b in zip(*(half @ c.T for half, c in self._halves(vectors))):
            by_a, by_b = np.argsort(-a), np.argsort(-b)
            heap, seen, cells, held = [(-(a[by_a[0]] + b[by_b[0]]), 0, 0)], {(0, 0)}, [], 0
            while heap and held < wanted:
                _, i, j = heapq.heappop(heap)
                cell = int(by_a[i] * len(b) + by_b[j])
                if sizes[cell]:
                    cells.append(cell)
                    held += sizes[cell]
                for x, y in ((i + 1, j), (i, j + 1)):
                    if x < len(a) and y < len(b) and (x, y) not in seen:
                        seen.add((x, y))
                        heapq.heappush(heap, (-(a[by_a[x]] + b[by_b[y]]), x, y))
            found.append(cells)
        return found


def fit_multi_index(vectors: DataFrame, vector: str, centroids: int = 8, sample_rows: int = 20_000) -> MultiIndex:
    """Quantise both halves on the ``sample_rows`` vectors with the smallest hashes."""
    drawn = vectors.select(vector).withColumn("_draw", F.xxhash64(vector)).orderBy("_draw").limit(sample_rows).toArrow()
    points = matrix(drawn.column(vector))
    cut = points.shape[1] // 2
    return MultiIndex(_centroids(points[:, :cut], centroids), _centroids(points[:, cut:], centroids))


def nearest_neighbours(df: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                       centroids: int = 8, rerank_share: float = 0.75) -> DataFrame:
    """The ``k`` largest inner products found for each row of ``df`` that meets ``is_query``.

    Returns query_id, rank (from 1), vec_id and score, ties going to the smaller key; fewer rows
    if there are fewer candidates. A row is no candidate for itself. Rows without a key, and
    vectors that are null, zero or hold a null or non-finite component, take no part.

    Each query ranks the cells that hold ``rerank_share`` of all entries, and ``k`` others at least. Vectors without any
    structure need most of them; a tenth does for well-clustered ones. Every row is indexed. Cells
    and queries are dealt into blocks, so a crowded cell is shared by many tasks.
    """
    known = df.where(F.col(key).isNotNull() & usable(vector)).select(F.col(key).alias("_id"), F.col(vector).alias("_vector"),
                                                                     F.coalesce(is_query, F.lit(False)).alias("_query"))
    schema = "query_id bigint, vec_id bigint, score double"
    if not dimensions(known, "_vector"):
        return df.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    index = fit_multi_index(known, "_vector", centroids)

    def place(batches):
        for batch in batches:
            yield batch.append_column("_cell", pa.array(index.cells(matrix(batch.column("_vector"))), pa.int32()))

    entries = cut_lineage(known.mapInArrow(place, extended(known, ("_cell", IntegerType()))))
    sizes = np.zeros(len(index.first) * len(index.second), np.int64)
    for cell, size in entries.groupBy("_cell").count().collect():
        sizes[cell] = size
    # A query's own entry is among those it finds.
    wanted, chunks = max(rerank_share * sizes.sum(), k + 1), np.maximum(1, -(-sizes // CHUNK_ROWS))
    queries = entries.where("_query").select("_id", "_vector")
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def probe(batches):
        for batch in batches:
            cells = index.walk(matrix(batch.column("_vector")), sizes, wanted)
            pairs = [[(c, chunk) for c in row for chunk in range(chunks[c])] for row in cells]
            taken = batch.take(pa.array(np.repeat(np.arange(len(batch)), [len(p) for p in pairs])))
            for name, side in (("_cell", 0), ("_chunk", 1)):
                taken = taken.append_column(name, pa.array([int(p[side]) for row in pairs for p in row], pa.int32()))
            yield taken

    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.table({c: pa.array([], t) for c, t in (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()))})
        a, b = matrix(asked.column("_vector")), matrix(held.column("_vector"))
        queries, ids = asked.column("_id").to_numpy(), held.column("_id").to_numpy()
        rough = a @ b.T
        rough[queries[:, None] == ids] = -np.inf
        most = min(k, len(ids))
        least = -np.partition(-rough, most - 1, axis=1)[:, most - 1:most]
        # Fast matrix products may differ in the last bits, so ties are settled by plain sums.
        row, at = np.nonzero((rough >= least - 1e-9 * np.abs(least)) & (rough > -np.inf))
        score = (a[row] * b[at]).sum(axis=1)
        order = np.lexsort((ids[at], -score, row))
        row, at, score = row[order], at[order], score[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        return pa.table({"query_id": queries[row[kept]], "vec_id": ids[at[kept]], "score": score[kept]})

    deal = F.element_at(F.lit([int(c) for c in chunks]), F.col("_cell") + 1)
    held = entries.select("_id", "_vector", "_cell", F.pmod(F.xxhash64("_id"), deal).cast("int").alias("_chunk"),
                          F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("_block"))
    asked = queries.mapInArrow(probe, extended(queries, ("_cell", IntegerType()), ("_chunk", IntegerType()))) \
        .withColumn("_block", F.pmod(F.xxhash64("_id"), F.lit(query_blocks)).cast("int"))
    unit = ("_cell", "_chunk", "_block")
    found = asked.groupBy(*unit).cogroup(held.groupBy(*unit)).applyInArrow(rank, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
