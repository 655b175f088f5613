"""Mixing sources by weights that change in the course of training.

A source's schedule gives its weight at points of training progress between 0 and 1, linear in
between. The integral of the schedule is the source's share of the mix. Integrated up to a point,
it tells how much of the source has been asked for by then; inverting this gives each document
the moment of training at which its words are due, and the mix is sorted by that moment.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
Schedule = Sequence[tuple[float, float]]


def word_count(text: str) -> Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def integrals(schedule: Schedule) -> list[float]:
    """The integral of a schedule from its start up to each of its points."""
    total = [0.0]
    for (x0, w0), (x1, w1) in zip(schedule, schedule[1:]):
        total.append(total[-1] + (x1 - x0) * (w0 + w1) / 2)
    return total


def share_out(total: float, sizes: Mapping, weights: Mapping, least: float, most: float) -> dict:
    """Targets that sum to ``total``, by weight, between ``least`` and ``most`` times each size.

    What a bound takes from or adds to a target is shared anew among the others by weight.
    """
    total = min(max(total, least * sum(sizes.values())), most * sum(sizes.values()))
    low, high = 0.0, max((most * sizes[s] / weights[s] for s in sizes), default=0.0)
    for _ in range(200):
        level = (low + high) / 2
        given = sum(min(max(level * weights[s], least * sizes[s]), most * sizes[s]) for s in sizes)
        low, high = (level, high) if given < total else (low, level)
    bound = {s: b * sizes[s] for s in sizes for b, out in ((least, high * weights[s] <= least * sizes[s]), (most, high * weights[s] >= most * sizes[s])) if out}
    free = sum(weights[s] for s in sizes if s not in bound)
    rest = total - sum(bound.values())
    return {s: bound[s] if s in bound else rest * weights[s] / free for s in sizes}


def plan_mixture(docs: DataFrame, schedules: Callable[[list], Mapping[str | None, Schedule]], size: Column | None = None,
                 share: float = 1.5, least: float = 0.0, most: float = 2.0, key: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with size, source_size, target, taken and positions.

    ``schedules`` gets all sources (by code point, null last) and returns a schedule for each, with
    a positive integral. The mix holds ``share`` times the words of ``docs``; a source gives between
    ``least`` and ``most`` times its own. Documents are taken whole, in an order that depends only
    on their keys, over and over until their source's target is met as closely as whole documents
    allow. ``positions`` has the training progress at which each copy is due, and ``taken`` the
    words of all copies. ``size`` defaults to the words of ``text``; null counts as 0.

    Columns of ``docs`` with one of the five names are replaced. Repeated rows are mixed one by one.
    The driver sees one row per source.
    """
    made = ("size", "source_size", "target", "taken", "positions")
    size = word_count("text") if size is None else F.coalesce(size, F.lit(0)).cast("long")
    # The columns of docs may have any names, so they travel in a struct.
    sized = docs.select(F.struct(*(c for c in docs.columns if c not in made)).alias("_row"), F.col(key).alias("_key"),
                        F.col(source).alias("_from"), size.alias("size")).withColumn("_order", F.xxhash64("_key", F.lit("mix")))
    # Running sums take two steps, over buckets and within them, so that a large source is split.
    buckets = max(1, int(docs.count() ** 0.5))
    sized = sized.withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    sums = cut_lineage(sized.groupBy("_from", "_bucket").agg(F.sum("size").alias("_sum")))
    sizes = {r[0]: r[1] for r in sums.groupBy("_from").agg(F.sum("_sum")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    curves = schedules(names)
    asked = {s: integrals(curves[s]) for s in names}
    targets = share_out(share * sum(sizes.values()), sizes, {s: asked[s][-1] for s in names}, least, most)
    rows = [(s, i, sizes[s], float(targets[s]), [(float(x), float(w), a) for (x, w), a in zip(curves[s], asked[s])])
            for i, s in enumerate(names)]
    table = docs.sparkSession.createDataFrame(
        rows, "_source string, _index int, source_size long, target double, _curve array<struct<x:double,w:double,asked:double>>")
    before = Window.partitionBy("_index").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.join(table.select("_source", "_index"), F.col("_from").eqNullSafe(F.col("_source"))) \
        .select("_index", "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_index", "_bucket").orderBy("_order", "_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.join(table, F.col("_from").eqNullSafe(F.col("_source"))).join(starts, ["_index", "_bucket"]) \
        .withColumn("_start", F.col("_start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    # A copy counts if its middle lies before the target.
    copies = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.ceil(
        (F.col("target") - F.col("_start") - F.col("size") / 2) / F.col("source_size")))).otherwise(F.lit(1)).cast("int")
    whole = F.element_at("_curve", -1)["asked"]
    due = F.transform(F.slice(F.sequence(F.lit(0), F.col("_copies")), F.lit(1), F.col("_copies")), lambda i: _progress(
        F.col("_curve"), F.least(F.lit(1.0), F.coalesce(F.try_divide(i * F.col("source_size") + F.col("_start"), "target"), F.lit(0.0))) * whole))
    return placed.withColumn("_copies", copies).withColumn("positions", due) \
        .withColumn("taken", F.col("_copies") * F.col("size")) \
        .select("_row.*", *made)


def _progress(curve: Column, asked: Column) -> Column:
    """The progress at which the integral of ``curve`` reaches ``asked``."""
    points = F.size(curve)
    i = F.least(F.size(F.filter(curve, lambda p: p["asked"] <= asked)), points - 1)
    a, b = F.element_at(curve, i), F.element_at(curve, i + 1)
    slope, rest = (b["w"] - a["w"]) / (b["x"] - a["x"]), asked - a["asked"]
    root = F.sqrt(F.greatest(F.lit(0.0), a["w"] * a["w"] + 2 * slope * rest))
    return F.least(b["x"], a["x"] + F.coalesce(F.try_divide(2 * rest, a["w"] + root), F.lit(0.0)))


def training_order(planned: DataFrame) -> DataFrame:
    """One row per copy of a document, sorted by its ``position`` in training."""
    return planned.withColumn("position", F.explode("positions")).drop("positions").orderBy("position")
