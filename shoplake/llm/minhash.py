"""Near-duplicate documents by circulant MinHash.

A document is the set of its five-word shingles. One permutation scatters the shingles over a
circle of places, a second one ranks the places, and turning the second by one place after the
other yields all coordinates of the signature: coordinate k is the smallest rank found k places
on from the shingles. Documents that agree in a whole band of coordinates are compared exactly.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from shoplake.llm.batches import add_columns
from shoplake.llm.groups import compare_within_groups, spanning_links
from shoplake.operators import link_components
from shoplake.session import cut_lineage

SHINGLE_WORDS = 5
BAND_ROWS = 10
PLACES = 1 << 20
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that scatters neighbouring ones."""
    values = (values ^ values >> 30) * _ODD[1]
    values = (values ^ values >> 27) * _ODD[2]
    return values ^ values >> 31


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... modulo 2**64."""
    steps = np.full(count, base % 2**64, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words; of the whole text if shorter.

    Words are separated by ASCII white space, and A-Z count as a-z.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(found) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    # Differences of running sums of byte * base**place hash any stretch of the text.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(data + _ODD[0]) * powers(int(_ODD[0]), len(data)), dtype=np.uint64)])
    hashes = mix((total[ends] - total[starts]) * powers(pow(int(_ODD[0]), -1, 2**64), len(data))[starts] + (ends - starts).astype(np.uint64))
    width = min(words, len(hashes))
    runs = sum(hashes[i:len(hashes) - width + 1 + i] * _ODD[1] ** np.uint64(i) for i in range(width))
    return np.unique(mix(runs + np.uint64(width)))


def bands_needed(similarity: float, rows: int = BAND_ROWS, miss: float = 2e-4) -> int:
    """Bands after which a pair of this similarity has agreed in one but for a chance of ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - min(similarity, 0.99)**rows))


class Signer:
    """Band keys of shingle sets, from one fixed pair of permutations."""

    def __init__(self, bands: int, rows: int = BAND_ROWS):
        self.bands, self.rows = bands, rows
        ranks = np.random.default_rng(11).permutation(PLACES).astype(np.uint32)
        self.turned = np.concatenate([ranks, ranks[:bands * rows]])
        self.band_mix = powers(int(_ODD[1]), rows)

    def band_keys(self, hashes: np.ndarray) -> np.ndarray:
        window = np.lib.stride_tricks.sliding_window_view(self.turned, self.bands * self.rows)
        places = (mix(hashes ^ _ODD[0]) >> 44).astype(np.int64)
        signature = np.min([window[places[i:i + 4096]].min(axis=0) for i in range(0, len(places), 4096)], axis=0)
        keys = (mix(signature.astype(np.uint64) + _ODD[0]).reshape(self.bands, self.rows) * self.band_mix).sum(axis=1, dtype=np.uint64)
        return mix(keys + np.arange(self.bands, dtype=np.uint64)).view(np.int64)


def _similar(rows: pa.Table, first: int, percent: int) -> pa.Table:
    """Links between rows whose shingle sets are similar enough, without those that others imply."""
    column = rows.column("_shingles").combine_chunks()
    ids, lengths = rows.column("_id").to_numpy(), np.diff(column.offsets.to_numpy())
    codes = np.unique(column.flatten().to_numpy(), return_inverse=True)[1]
    starts = np.cumsum(lengths) - lengths
    present = np.zeros(codes.max() + 1 if len(codes) else 1, np.int32)
    a, b = [], []
    for i in range(first):
        own = codes[starts[i]:starts[i] + lengths[i]]
        others = slice(i + 1, None) if first == len(rows) else slice(first, None)
        if len(lengths[others]):
            present[own] = 1
            common = np.add.reduceat(present[codes[starts[others][0]:]], starts[others] - starts[others][0])
            present[own] = 0
            near = np.flatnonzero(100 * common >= percent * (lengths[i] + lengths[others] - common))
            a.append(np.full(len(near), i))
            b.append(near + (others.start or 0))
    x, y = spanning_links(len(rows), np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, int),) * 2
    return pa.table({"a": pa.array(ids[x], pa.int64()), "b": pa.array(ids[y], pa.int64())})


def near_duplicates(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_shingles``, ``component_id`` and ``kept``.

    Documents whose shingle sets have an intersection of at least ``percent`` % of their union are
    linked, and ``component_id`` is the smallest key reachable by links; ``kept`` marks the
    document that has it. Equal sets count as one, found by a hash of the set. The others are
    grouped by shared bands, and within a group all pairs are compared on whole sets, block by
    block. Texts that are null or without words have an empty set and are linked with nothing.
    Rows with the same key are taken for one document; a row without a key is never reached.
    """
    signer = Signer(bands_needed(percent / 100))

    def sign(texts: list[str | None]) -> list[pa.Array]:
        sets = [shingles(t) for t in texts]
        return [pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([signer.band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))]

    columns = {"n_shingles": LongType(), "_set": BinaryType(), "_bands": ArrayType(LongType())}
    signed = cut_lineage(add_columns(docs.select(F.col(key).alias("_id"), text), text, columns, sign, drop=(text,)))
    sets = signed.where("_set IS NOT NULL").groupBy("_set").agg(F.min("_id").alias("_first"), F.any_value("_bands").alias("_bands"))
    sets = cut_lineage(sets)
    banded = sets.select("_first", F.explode("_bands").alias("_band"))
    shared = banded.groupBy("_band").agg(F.min("_first").alias("_low"), F.max("_first").alias("_high")).where("_low < _high")
    groups = link_components(banded.join(shared, "_band").select("_first", "_low"), "_first", "_low")

    def whole(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([shingles(t).view(np.int64) for t in texts], pa.list_(pa.int64()))]

    members = docs.select(F.col(key).alias("_id"), text).join(groups.withColumnRenamed("node", "_id"), "_id")
    members = add_columns(members, text, {"_shingles": ArrayType(LongType())}, whole, drop=(text,)).where(F.size("_shingles") > 0)
    links = compare_within_groups(members, "component", "_id", lambda rows, first: _similar(rows, first, percent), "a bigint, b bigint")
    components = link_components(links, "a", "b").withColumnRenamed("node", "_first")
    reached = sets.select("_set", "_first").join(components, "_first", "left") \
        .select("_set", F.coalesce("component", "_first").alias("component_id"))
    found = signed.join(reached, "_set", "left").withColumn("component_id", F.coalesce("component_id", "_id"))
    return found.select(F.col("_id").alias(key), "n_shingles", "component_id", F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"))
