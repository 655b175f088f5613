"""Exact duplicates by two passes over a Bloom filter.

Most texts of a corpus occur once, and these need no shuffle. The first pass sets bits for every
text and keeps, as a filter of bounded size, those that two rows have set. The second pass tests
every row against it: a row with a bit that nobody else has set is unique and goes straight to the
result. Only the others are shuffled and compared by the digest of the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.batches import unused

BITS_PER_ROW = 12
# Bits in one value of bitmap_construct_agg.
BLOCK_BITS = 32768
# The filter is sent to all executors: 256 MB at most. A table with too many rows for it has more
# rows shuffled than need be, and the same result.
MOST_BLOCKS = (1 << 31) // BLOCK_BITS
# A group with more than this share of all rows is joined without a shuffle; there are fewer than 1,000.
LARGE_SHARE = 0.001


def text_digest(text: str) -> Column:
    """SHA-256 of a text column in UTF-8 as lower-case hex; null counts as an empty text."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _places(digest: str, blocks: int) -> tuple[Column, list[Column]]:
    """A digest's block of the filter, and its bits there."""
    bits = F.xxhash64(digest, F.lit("bits"))
    return F.pmod(F.xxhash64(digest), F.lit(blocks)), \
        [F.shiftrightunsigned(bits, 15 * i).bitwiseAND(F.lit(BLOCK_BITS - 1)) for i in range(2)]


def _is_set(bitmap: str, bit: Column) -> Column:
    byte = F.substring(F.col(bitmap), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1


def filter_blocks(keys: int) -> int:
    """Blocks of a filter for so many keys."""
    return min(MOST_BLOCKS, max(1, -(-keys * BITS_PER_ROW // BLOCK_BITS)))


def key_bits(keys: DataFrame, key: str, blocks: int, least: int = 1) -> DataFrame:
    """A filter of keys: one bitmap per block, with the bits that at least ``least`` rows of ``keys`` set."""
    block, bits = _places(key, blocks)
    hits = keys.select(block.alias("block"), F.explode(F.array(*bits)).alias("bit"))
    return hits.groupBy("block", "bit").agg(F.count("*").alias("hits")).where(F.col("hits") >= least) \
        .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))


def flag_members(rows: DataFrame, key: str, found: DataFrame, blocks: int, out: str) -> DataFrame:
    """``rows`` with ``out``: false where ``key`` is null or surely not in the filter ``found``."""
    block, bitmap = unused(rows, "block"), unused(rows, "bitmap")
    at, bits = _places(key, blocks)
    hit = F.col(key).isNotNull() & _is_set(bitmap, bits[0]) & _is_set(bitmap, bits[1])
    return rows.withColumn(block, at).join(F.broadcast(found.toDF(block, bitmap)), block, "left") \
        .withColumn(out, F.coalesce(hit, F.lit(False))).drop(block, bitmap)


def mark_copies(rows: DataFrame, digest: str = "text_sha256", key: str = "doc_id") -> DataFrame:
    """``rows`` with ``keep_id``, ``group_size`` and ``kept``.

    Rows with equal digests are a group; ``group_size`` counts them, and the one with the largest
    key stays: ``keep_id`` is its key and ``kept`` marks it. A row without a digest is a group of
    its own. Rows without a key stay only if no row of their group has one, and repeated rows with
    the largest key all stay, since the key does not tell them apart. Existing columns of the three
    names are replaced, and all others are passed on.

    ``rows`` is read several times, so it should be a stored table. The driver sees none of it.
    """
    made = ("keep_id", "group_size", "kept")
    rows = rows.drop(*(c for c in made if c not in (digest, key)))
    names = list(rows.columns)
    total = rows.count()
    blocks = filter_blocks(total)
    suspect, same, last, size = (unused(rows, n) for n in ("suspect", "same", "last", "size"))
    tested = flag_members(rows, digest, key_bits(rows.where(F.col(digest).isNotNull()), digest, blocks, least=2), blocks, suspect)
    unique = tested.where(~F.col(suspect)).select(*names, F.col(key).alias(last), F.lit(1).cast("long").alias(size))

    suspects = tested.where(suspect).select(*names)
    groups = suspects.groupBy(F.col(digest).alias(same)).agg(F.max(key).alias(last), F.count("*").alias(size))
    is_large = F.col(size) > LARGE_SHARE * total
    large = F.broadcast(groups.where(is_large))
    in_large = suspects.join(large, F.col(digest) == F.col(same))
    in_small = suspects.join(large.select(same), F.col(digest) == F.col(same), "left_anti") \
        .join(groups.where(~is_large), F.col(digest) == F.col(same))
    marked = unique.unionByName(in_large.drop(same)).unionByName(in_small.drop(same))
    return marked.select(*names, F.col(last).alias("keep_id"), F.col(size).alias("group_size"),
                         F.col(key).eqNullSafe(F.col(last)).alias("kept"))


# What the marked copies of a table "documents" are, in DuckDB's SQL.
EXACT_COPIES_SQL = """
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size, doc_id = max(doc_id) over same as kept, text_sha256
from (select doc_id, sha256(coalesce(text, '')) as text_sha256 from documents)
window same as (partition by text_sha256)
"""
