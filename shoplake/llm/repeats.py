"""Removing long passages that occur more than once in a corpus.

A passage counts as repeated if a string of ``length`` bytes starts at two places. To find such
strings without holding the corpus in one place, every string picks the same short anchor inside
it wherever it stands, and only the surroundings of anchors that occur twice are looked at.

Around an anchor, rows of text stand aligned. Sorted by what follows the anchor they are a slice
of the corpus's suffix array, and the bytes before them are its Burrows-Wheeler transform. An
interval of rows with a common prefix is extended backwards by one byte at a time, all intervals
in step, splitting where the transform differs; an interval left with one row is dropped, and no
common prefix is followed beyond ``length``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, MapType, StructType

from shoplake.llm.batches import add_columns, extended, slices
from shoplake.llm.exact_dedup import filter_blocks, key_bits, flag_members
from shoplake.llm.groups import join_uneven
from shoplake.llm.minhash import mix, powers
from shoplake.session import work_path
from shoplake.sources.raw import overwrite_table

ANCHOR = 100
BASE = 0x9E3779B97F4A7C15
# Bytes that are hashed at a time; a task needs about a hundred times as many.
CHUNK = 1 << 18
# Anchors with more different surroundings than this have their strings compared by hash.
CROWDED = 256
BUNDLE_ROWS = 2000
SPAN = 20
# Columns that removal adds: the remaining bytes, the number removed, the runs they made up.
MADE = ("kept", "n_removed", "n_spans")


class Hashes:
    """64-bit hashes of any stretch of some bytes."""

    def __init__(self, data: np.ndarray):
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers(BASE, len(data)), dtype=np.uint64)])
        self.back = powers(pow(BASE, -1, 2**64), len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.back[start] + (end - start).astype(np.uint64))


def _lowest_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of the first lowest one, judged by 40 bits."""
    padded = np.full(-(-len(values) // width) * width, 2**64 - 1, np.uint64)
    padded[:len(values)] = values >> np.uint64(24) << np.uint64(24) | np.arange(len(values), dtype=np.uint64)
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    runs = len(values) - width + 1
    return (np.minimum(behind[:runs], ahead[width - 1:width - 1 + runs]) & np.uint64(2**24 - 1)).astype(np.int64)


def find_anchors(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Four rows: number of the text, place of the anchor, hash of the anchor, hash of its surroundings."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    found = []
    for start in range(0, len(data) - length + 1, CHUNK):
        low = max(0, start - length)
        part = data[low:start + CHUNK + 2 * length]
        hashes = Hashes(part)
        grams = np.arange(start - low, min(len(part), start - low + CHUNK + length - 1) - ANCHOR + 1)
        picked = _lowest_places(hashes(grams, grams + ANCHOR), length - ANCHOR + 1) + start
        string = np.arange(start, start + len(picked))
        text = np.searchsorted(ends, string, side="right")
        fits = string + length <= ends[text]
        place, at = np.unique(picked[fits], return_index=True)
        text = text[fits][at]
        first = np.maximum(place - (length - ANCHOR), ends[text] - np.array([len(t) for t in texts])[text])
        last = np.minimum(place + length, ends[text])
        around = hashes(first - low, last - low) ^ mix((place - first).astype(np.uint64))
        found.append(np.stack([text, place - (ends[text] - np.array([len(t) for t in texts])[text]),
                               hashes(place - low, place - low + ANCHOR).view(np.int64), around.view(np.int64)]))
    if not found:
        return [np.zeros(0, np.int64)] * 4
    return list(np.unique(np.concatenate(found, axis=1), axis=1))


def _padded(rows: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), np.uint8).reshape(len(rows), width),
            np.array([len(r) for r in rows]))


def repeated_offsets(anchors: np.ndarray, before: list[bytes], after: list[bytes], length: int) -> np.ndarray:
    """Whether the string that starts ``column`` bytes before the anchor of ``row`` is in another row.

    ``after`` begins with the anchor; ``before`` holds the bytes in front of it.
    """
    right, right_size = _padded(after, length)
    left, left_size = _padded([b[::-1] for b in before], length - ANCHOR)
    repeated = np.zeros((len(anchors), length - ANCHOR + 1), bool)
    order = np.array(sorted(range(len(anchors)), key=lambda i: (anchors[i], after[i])))

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of what follows the anchor in rows ``a`` and ``b``."""
        differs = right[a] != right[b]
        first = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
        return np.minimum(first, np.minimum(right_size[a], right_size[b]))

    interval = np.unique(anchors[order], return_inverse=True)[1]
    follows = np.zeros(len(order), bool)
    prefix = np.zeros(len(order), np.int64)
    follows[1:] = interval[1:] == interval[:-1]
    at = np.flatnonzero(follows)
    prefix[at] = common(order[at - 1], order[at])
    for offset in range(length - ANCHOR + 1):
        longest = np.maximum(np.where(follows, prefix, 0), np.append(np.where(follows, prefix, 0)[1:], 0))
        repeated[order[offset + longest >= length], offset] = True
        if offset == length - ANCHOR:
            break
        # Extend backwards: split each interval by the byte before it, keeping the order inside.
        alone = ~(follows | np.append(follows[1:], False))
        stays = ~alone & (left_size[order] > offset)
        earlier = np.full(len(anchors), -1)
        earlier[order[1:][follows[1:]]] = order[:-1][follows[1:]]
        known = np.zeros(len(anchors), np.int64)
        known[order] = prefix
        order, interval = order[stays], interval[stays]
        if not len(order):
            break
        split = interval * 256 + left[order, offset]
        sort = np.argsort(split, kind="stable")
        order, split = order[sort], split[sort]
        follows = np.append(False, split[1:] == split[:-1])
        interval = np.cumsum(~follows)
        prefix = known[order]
        moved = np.flatnonzero(follows)
        moved = moved[earlier[order[moved]] != order[moved - 1]]
        prefix[moved] = common(order[moved - 1], order[moved])
    return repeated


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without the bytes in ``spans``, and how many separate runs were taken out."""
    kept, at, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), runs


def cut_rows(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The fields of each ``_row`` with what is left of its ``text`` without ``_spans``, the bytes removed and their runs.

    Few texts are opened at a time, as a batch may hold thousands.
    """
    for batch in batches:
        row = batch.column("_row")
        names = [f.name for f in row.type]
        columns = pa.RecordBatch.from_arrays([row, batch.column("_spans"), row.field(text)], names=["_row", "_spans", "_text"])
        for part in slices(columns, "_text"):
            row = part.column("_row")
            data = [(t or "").encode() for t in part.column("_text").to_pylist()]
            done = [remove_spans(d, [(s["start"], min(s["end"], len(d))) for s in spans or ()]) for d, spans in zip(data, part.column("_spans").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(row.field(c) for c in names), pa.array([k for k, _ in done], pa.binary()),
                 pa.array([len(d) - len(k) for d, (k, _) in zip(data, done)], pa.int64()), pa.array([n for _, n in done], pa.int64())],
                names=[*names, *MADE])


def _crowded_offsets(near: DataFrame, length: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Like ``repeated_offsets`` for anchors with any number of surroundings, by comparing hashes.

    Offsets are taken ``SPAN`` at a time. The strings of a span have a core in common and lie in a
    hull: with the hull found twice all of them are repeated, with the core found once none is.
    Only what is left is hashed string by string. No step needs an anchor's rows in one task.
    """
    reach = length - ANCHOR
    rows = near.select("anchor", "around", F.expr("unhex(lpad(hex(length(before)), 8, '0')) || before || after").alias("_row"))

    def open_row(row: bytes) -> tuple[int, int, Hashes]:
        return int.from_bytes(row[:4], "big"), len(row) - 4, Hashes(np.frombuffer(row, np.uint8, offset=4))

    def ends(runs: list[np.ndarray]) -> pa.Array:
        return pa.array(np.cumsum([0, *map(len, runs)]).astype(np.int32))

    def spans(values: list[bytes]) -> list[pa.Array]:
        made = {"core": [], "hull": [], "low": [], "high": []}
        for place, size, hashes in map(open_row, values):
            first = np.arange(0, reach + 1, SPAN)
            last = np.minimum(first + SPAN - 1, reach)
            low, high = np.maximum(first, place + length - size), np.minimum(last, place)
            first, last, low, high = (x[low <= high] for x in (first, last, low, high))
            made["core"].append((hashes(place - first, place - last + length) ^ mix(first.astype(np.uint64))).view(np.int64))
            made["hull"].append((hashes(place - high, place - low + length) ^ mix(high.astype(np.uint64))).view(np.int64))
            made["low"].append(low.astype(np.int32))
            made["high"].append(high.astype(np.int32))
        fields = pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in made.values()], list(made))
        return [pa.ListArray.from_arrays(ends(made["low"]), fields)]

    def strings(values: list[bytes]) -> list[pa.Array]:
        offsets, hashed = [], []
        for place, size, hashes in map(open_row, values):
            start = np.arange(max(0, place - reach), min(place, size - length) + 1)
            offsets.append((place - start).astype(np.int32))
            hashed.append(hashes(start, start + length).view(np.int64))
        return [pa.MapArray.from_arrays(ends(offsets), pa.array(np.concatenate(offsets)), pa.array(np.concatenate(hashed)))]

    kind = ArrayType(StructType().add("core", "long").add("hull", "long").add("low", "integer").add("high", "integer"))
    found = stored(add_columns(rows, "_row", {"_spans": kind}, spans, drop=("_row",)).select("anchor", "around", F.inline("_spans")), "spans")
    hulls = found.groupBy("core", "hull", "low", "high").agg(F.min("around").alias("_least"), F.max("around").alias("_most"), F.first("anchor").alias("anchor"))
    whole = hulls.where("_least != _most").select("core", "hull", "low", "high")
    several = hulls.groupBy("core").agg(F.count("*").alias("_hulls")).where("_hulls > 1")
    asked = hulls.join(several, "core").groupBy("anchor", F.col("_least").alias("around")).agg(F.collect_list(F.struct("core", "hull", "low", "high")).alias("_spans"))
    hashed = add_columns(rows.join(asked, ["anchor", "around"]), "_row", {"_strings": MapType(IntegerType(), LongType())}, strings, drop=("_row",)) \
        .select("_strings", F.inline("_spans")) \
        .select("core", "hull", F.explode(F.sequence("low", "high")).alias("offset"), "_strings") \
        .select("core", "hull", "offset", F.element_at("_strings", F.col("offset")).alias("string"))
    hashed = stored(hashed, "strings")
    # At equal offsets two surroundings show two places; at others they may show the same one.
    twice = hashed.groupBy("core", "offset", "string").agg(F.min("hull").alias("_low"), F.max("hull").alias("_high")).where("_low != _high")
    in_order = Window.partitionBy("core", "hull").orderBy("offset")
    runs = hashed.join(twice, ["core", "offset", "string"]).withColumn("_run", F.col("offset") - F.row_number().over(in_order)) \
        .groupBy("core", "hull", "_run").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).drop("_run")
    return found.select("anchor", "around", "core", "hull").join(runs.unionByName(whole), ["core", "hull"]).select("anchor", "around", "low", "high")


def _repeated_strings(texts: DataFrame, length: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Spans of repeated strings in different texts: columns _a, _b (the text) and _spans.

    ``texts`` has the columns _a, _b and text, each text once. Most anchors occur once. A first pass
    tells which hashes of anchors come again, and the second one stores the places of these alone.
    """
    def anchors(rows: list[str | None]) -> list[pa.Array]:
        text, place, anchor, around = find_anchors([(t or "").encode() for t in rows], length)
        offsets = np.searchsorted(text, np.arange(len(rows) + 1)).astype(np.int32)
        fields = pa.StructArray.from_arrays([pa.array(place.astype(np.int32)), pa.array(anchor), pa.array(around)], ["place", "anchor", "around"])
        return [pa.ListArray.from_arrays(pa.array(offsets), fields)]

    kind = ArrayType(StructType().add("place", "integer").add("anchor", "long").add("around", "long"))
    every = add_columns(texts, "text", {"_found": kind}, anchors, drop=("text",))
    again = stored(every.select(F.explode("_found.anchor").alias("anchor")).groupBy("anchor").agg(F.count("*").alias("_hits"))
                   .where("_hits > 1").select("anchor"), "repeated_anchors")
    blocks = filter_blocks(again.count())
    found = stored(flag_members(every.select("_a", "_b", F.inline("_found")), "anchor", key_bits(again, "anchor", blocks), blocks, "_again")
                   .where("_again").drop("_again"), "anchors")
    spot = F.xxhash64("_a", "_b", "place")
    around = found.groupBy("anchor", "around").agg(F.min(spot).alias("_low"), F.max(spot).alias("_high"), F.count("*").alias("_places"), *(F.first(c).alias(c) for c in ("_a", "_b", "place")))
    kinds = around.groupBy("anchor").agg(F.count("*").alias("_kinds"), F.max(F.col("_low") != F.col("_high")).alias("_twice"))
    around = stored(around.join(kinds.where("_kinds > 1 OR _twice"), "anchor")
                    .select("anchor", "around", "_a", "_b", "place", "_kinds", "_places", (F.col("_low") != F.col("_high")).alias("_twice")), "surroundings")

    # The text around one occurrence of each kind of surroundings, where there are several kinds.
    reach = length - ANCHOR
    wanted = around.where("_kinds > 1").groupBy("_a", "_b").agg(F.collect_list(F.struct("place", "anchor", "around", "_kinds")).alias("_places"))
    single = texts.join(wanted, ["_a", "_b"])
    data = F.encode("text", "UTF-8")
    near = single.select(data.alias("_data"), F.inline("_places")).select(
        "anchor", "around", "_kinds",
        F.expr(f"substring(_data, greatest(place - {reach}, 0) + 1, least(place, {reach}))").alias("before"),
        F.expr(f"substring(_data, place + 1, {length})").alias("after"))
    near = stored(near, "passages")

    def expand(rows: pa.Table) -> pa.Table:
        hit = repeated_offsets(rows.column("anchor").to_numpy(), rows.column("before").to_pylist(), rows.column("after").to_pylist(), length)
        edge = np.diff(np.pad(hit, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, low), (_, high) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        return pa.table({"anchor": rows.column("anchor").take(pa.array(row)), "around": rows.column("around").take(pa.array(row)),
                         "low": pa.array(low, pa.int32()), "high": pa.array(high - 1, pa.int32())})

    bundles = max(1, near.count() // BUNDLE_ROWS)
    offsets = near.where(F.col("_kinds") <= CROWDED).withColumn("_bundle", F.pmod("anchor", F.lit(bundles))) \
        .groupBy("_bundle").applyInArrow(expand, "anchor bigint, around bigint, low int, high int")

    by_hash = _crowded_offsets(near.where(F.col("_kinds") > CROWDED), length, stored)
    # Surroundings that occur twice as a whole are repeated throughout.
    whole = around.where("_twice").select("anchor", "around", F.lit(0).alias("low"), F.lit(reach).alias("high"))
    covered = offsets.unionByName(by_hash).unionByName(whole).groupBy("anchor", "around").agg(F.collect_set(F.struct("low", "high")).alias("_runs"))
    spans = F.transform("_runs", lambda r: F.struct(F.greatest(F.col("place") - r["high"], F.lit(0)).alias("start"),
                                                    (F.col("place") - r["low"] + length).alias("end")))
    covered = stored(covered.join(around.select("anchor", "around", "_places"), ["anchor", "around"]), "covered")
    return join_uneven(found, covered, ["anchor", "around"], F.col("_places") > found.count() / 1000).select("_a", "_b", spans.alias("_spans"))


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text", spare_copies: bool = False) -> DataFrame:
    """``docs`` with ``kept``, ``n_removed`` and ``n_spans``.

    Every byte of a text that is covered by a string of ``length`` bytes which also starts at
    another place, in the same text or in any other row's, is removed. ``kept`` has the remaining
    bytes, ``n_removed`` the number of removed ones and ``n_spans`` the separate runs they made up.
    Texts are taken in UTF-8, null as empty; shorter ones are never changed. Of repeated rows
    with a long enough text nothing is kept; with ``spare_copies`` equal texts count as one, and
    all of them keep what is not repeated elsewhere. Existing columns of the three names are replaced.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR} bytes")
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return overwrite_table(df, work_path(spark, name))

    names = [c for c in docs.columns if c not in MADE]
    # Extra columns may have any names, so they travel in a struct.
    keyed = docs.select(F.struct(*names).alias("_row"), F.xxhash64(text).alias("_a"), F.xxhash64(F.lit(7), text).alias("_b"))
    long = docs.where(F.octet_length(text) >= length).select(F.xxhash64(text).alias("_a"), F.xxhash64(F.lit(7), text).alias("_b"), F.col(text).alias("text"))
    rows = long.count()
    blocks = filter_blocks(rows)
    tested = flag_members(long, "_a", key_bits(long, "_a", blocks, least=2), blocks, "_maybe")
    copies = stored(tested.where("_maybe").groupBy("_a", "_b").agg(F.any_value("text").alias("text"), F.count("*").alias("_rows")), "copies")
    texts = tested.where("NOT _maybe").select("_a", "_b", "text").unionByName(copies.select("_a", "_b", "text"))

    spans = _repeated_strings(texts, length, stored)
    if not spare_copies:
        whole = F.array(F.struct(F.lit(0).alias("start"), F.lit(2**31 - 1).alias("end")))
        spans = spans.unionByName(copies.where("_rows > 1").select("_a", "_b", whole.alias("_spans")))
    merged = stored(spans.groupBy("_a", "_b").agg(F.flatten(F.collect_set("_spans")).alias("_spans")), "spans")
    # Texts with over a thousandth of all rows each are fewer than a thousand; their rows stay where they are.
    large = copies.where(F.col("_rows") > rows / 1000).select("_a", "_b").join(merged, ["_a", "_b"], "left")
    placed = keyed.join(F.broadcast(large.withColumn("_large", F.lit(True))), ["_a", "_b"], "left")
    joined = placed.where("_large").select("_row", "_spans") \
        .unionByName(placed.where("_large IS NULL").drop("_spans").join(merged, ["_a", "_b"], "left").select("_row", "_spans"))
    schema = extended(docs.select(*names), *zip(MADE, (BinaryType(), LongType(), LongType())))

    return joined.mapInArrow(partial(cut_rows, text=text), schema)
