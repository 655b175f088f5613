"""Importance resampling: draw the documents of a corpus that resemble a target collection.

Words and runs of two and three words are hashed into buckets. A bucket's gain tells how much more
frequent it is in the target than in the corpus; a document's weight is the sum of the gains of its
features. Random noise per document turns the highest scores into a weighted draw without
repetition. Scores are ranked by parallel sorting with regular samples: every task sorts a run of
its own, evenly spaced members of the runs give the bounds of segments, and each segment is merged
in one task. Counts of earlier segments make its ranks exact.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shoplake.llm.batches import add_columns, run_sums, slices
from shoplake.operators.positions import running_start
from shoplake.session import cut_lineage

BUCKETS = 10000
LONGEST_FEATURE = 3
# Evenly spaced members taken from each sorted run, and how many of all of them a segment spans.
SAMPLES = 64
SPAN = 8
# Digits, letters in lower case and all bytes beyond ASCII stay; everything else separates words.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


@functools.cache
def _zeros_table(power: int) -> np.ndarray:
    """How 2**``power`` zero bytes change a CRC-32, by value of each of its four bytes."""
    table = np.arange(256, dtype=np.uint32) << 8 * np.arange(4, dtype=np.uint32)[:, None]
    if power:
        return _apply(_zeros_table(power - 1), _apply(_zeros_table(power - 1), table))
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * np.uint32(0xEDB88320)
    return table


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def join_checksums(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from those of their parts and the bytes of the second part."""
    first = first.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> power & 1)
        first[at] = _apply(_zeros_table(power), first[at])
    return first ^ second


def feature_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all features text by text, and each text's number of features and of words.

    A text's features are its runs of one to three consecutive words, repeats included.
    """
    words = [(t or "").encode().translate(_FOLD).split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    words = [w for own in words for w in own]
    owner = np.repeat(np.arange(len(texts)), counts)
    single = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    spaced = join_checksums(np.full(len(words), zlib.crc32(b" "), np.uint32), single, lengths - 1)
    found, owners, run = [single], [owner], single
    for size in range(2, LONGEST_FEATURE + 1):
        run = join_checksums(run[:-1], spaced[size - 1:], lengths[size - 1:])
        inside = owner[size - 1:] == owner[:len(run)]
        found.append(run[inside])
        owners.append(owner[:len(run)][inside])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(found)[order] % BUCKETS, np.bincount(owners, minlength=len(texts)), counts


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task sends one row per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                total += np.bincount(feature_buckets(part.column(text).to_pylist())[0], minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "features"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in docs.select(text).mapInArrow(run, "bucket long, features long").groupBy("bucket").agg(F.sum("features")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in ``target``, rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((c + 1) * all_target)))
                     for c, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def noise(key: str, seed: int) -> Column:
    """A thousand times a Gumbel variable, rounded down, that depends on ``seed`` and the key only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def rank_highest(rows: DataFrame, score: str, key: str, percent: int) -> DataFrame:
    """``rows`` with ``rank``: 1 for the highest score and so on for ``percent`` % of them, then null.

    ``score`` and ``key`` are bigint columns. Equal scores are ranked by key, null keys last; rows
    with a null score are neither ranked nor counted. Only the segments that hold wanted ranks are
    exchanged. The driver sees 64 rows per task and no others.
    """
    order = [F.col(score).desc_nulls_last(), F.col(key).asc_nulls_last()]
    rows = rows.drop("rank")
    runs = cut_lineage(rows.select(F.struct(*rows.columns).alias("row"), score, key).sortWithinPartitions(*order)
                       .select("row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place")))
    scored = runs.where(F.col("row")[score].isNotNull())
    sizes = scored.groupBy("part").agg(F.count("*").alias("size"))
    spaced = F.col("place") % F.greatest(F.lit(1), F.ceil(F.col("size") / SAMPLES)) == 0
    kind = np.dtype([("score", np.int64), ("unkeyed", np.int8), ("key", np.int64)])

    def sort_keys(rows: pa.Array) -> np.ndarray:
        """What orders the rows, highest score first."""
        keys = np.zeros(len(rows), kind)
        keys["score"] = -rows.field(score).to_numpy(zero_copy_only=False)
        keys["unkeyed"] = rows.field(key).is_null().to_numpy(zero_copy_only=False)
        keys["key"] = rows.field(key).fill_null(0).to_numpy(zero_copy_only=False)
        return keys

    picked = scored.join(F.broadcast(sizes), "part").where(spaced).select("row").toArrow().column("row").combine_chunks()
    bounds = np.sort(sort_keys(picked))[SPAN::SPAN]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = np.searchsorted(bounds, sort_keys(batch.column("row")), side="right")
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(segment, pa.int64())], names=["row", "segment"])

    dealt = scored.select("row").mapInArrow(deal, scored.select("row").schema.add("segment", "long"))
    starts = running_start(dealt.groupBy("segment").agg(F.count("*").alias("size")), "segment", "size", "start")
    wanted = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] * percent // 100
    placed = dealt.join(F.broadcast(starts), "segment")
    merged = Window.partitionBy("segment").orderBy(F.col("row")[score].desc(), F.col("row")[key].asc_nulls_last())
    rank = F.col("start") + F.row_number().over(merged)
    nothing = F.lit(None).cast("long").alias("rank")
    near = placed.where(F.col("start") < wanted).select("row", rank.alias("rank")) \
        .select("row.*", F.when(F.col("rank") <= wanted, F.col("rank")).cast("long").alias("rank"))
    return near.unionByName(placed.where(F.col("start") >= wanted).select("row.*", nothing)) \
        .unionByName(runs.where(F.col("row")[score].isNull()).select("row.*", nothing))


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
                        key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``target`` holds the texts that drawn documents should resemble, in a column ``text`` of the
    same name. ``percent`` % of the documents with at least ``least_words`` words are drawn; their
    ranks tell the order, and all others have a null rank. Keys are integers. Null and empty texts
    have no features and weigh 0. Repeated rows are drawn one by one, with the same score.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))

    def weigh(texts: list[str | None]) -> list[pa.Array]:
        buckets, features, words = feature_buckets(texts)
        return [pa.array(features, pa.int64()), pa.array(words, pa.int64()), pa.array(run_sums(gains[buckets], features), pa.int64())]

    narrow = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    weighed = add_columns(narrow, "text", {name: LongType() for name in ("n_features", "words", "weight")}, weigh, drop=("text",)) \
        .withColumn("score", F.col("weight") + noise("key", seed)) \
        .withColumn("eligible", F.when(F.col("words") >= least_words, F.col("score")))
    return rank_highest(weighed, "eligible", "key", percent).select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
