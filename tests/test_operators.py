"""Operators against brute-force versions on small rows built here, odd rows included."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.functions import json_scalar, parse_json_text
from shoplake.operators import (
    connected_components,
    latest_per_key,
    link_components,
    rank_score,
    top_k_frequent,
    type2_history,
)


def test_top_k_counts_null_and_breaks_ties(spark):
    rows = [("a", "x"), ("a", "x"), ("a", None), ("a", None), ("a", "y"), ("a", "z"), (None, "q"), (None, "q")]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r["g"]: r["top_v"] for r in top_k_frequent(df, ["g"], "v", 3).collect()}
    assert [(e["value"], e["count"]) for e in got["a"]] == [("x", 2), (None, 2), ("y", 1)]
    assert [(e["value"], e["count"]) for e in got[None]] == [("q", 2)]


def test_latest_per_key_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2, 3, None]), rng.randrange(5), f"v{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], "t").collect()}
    want = {}
    for k, t, v in rows:
        if k is not None and (k not in want or (t, v) > want[k]):
            want[k] = (t, v)
    assert got == want


def test_type2_history_opens_on_changes_only(spark):
    ts = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 7)]
    rows = [(1, ts[0], "a", None), (1, ts[1], "a", None), (1, ts[1], "a", None), (1, ts[2], "b", None),
            (1, ts[3], "b", "x"), (1, ts[4], "b", "x"), (2, ts[5], None, None), (None, ts[0], "z", None)]
    df = spark.createDataFrame(rows, "id long, updated_at timestamp, s string, f string")
    got = {(r["id"], r["s"], r["f"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["is_current"])
           for r in type2_history(df, "id", "updated_at", ["s", "f"]).collect()}
    assert got == {(1, "a", None, 1, 3, False), (1, "b", None, 3, 4, False), (1, "b", "x", 4, None, True),
                   (2, None, None, 6, None, True)}


def test_type2_history_of_a_key_that_fills_many_partitions(spark):
    rng = random.Random(4)
    rows = {(k, t): rng.choice(["a", "a", "b", None]) for k, n in ((1, 2000), (2, 40), (3, 1), (4, 900)) for t in range(n)}
    want, earlier = {}, None
    for (k, t), v in sorted(rows.items(), reverse=True):
        if t == 0 or rows[k, t - 1] != v:
            want[k, t] = (v, earlier[1] if earlier and earlier[0] == k else None)
            earlier = (k, t)
    df = spark.createDataFrame([(k, t, v) for (k, t), v in rows.items()], "id long, at long, v string").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r["id"], r["valid_from"]): (r["v"], r["valid_to"]) for r in type2_history(df, "id", "at", ["v"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == want


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(60), f"k{rng.randrange(45)}") for _ in range(80)]
    got = {r["id"]: r["component"] for r in
           connected_components(spark.createDataFrame(edges, "id long, link string"), "id", "link").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for n, k in edges:
        by_key[k].append(n)
    for ns in by_key.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n, _ in edges:
        groups[find(n)].append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    assert got == want


def test_rank_score_matches_formula(spark):
    rng = random.Random(9)
    vals = [rng.choice([1, 2, 2, 3, 5, 8, 8, 8, 13]) for _ in range(97)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v long").repartition(5)
    n = len(vals)
    for desc in (False, True):
        got = {r["id"]: r["s"] for r in rank_score(df, "v", "s", 5, descending=desc).collect()}
        for i, v in enumerate(vals):
            better = sum(1 for w in vals if (w > v if desc else w < v))
            assert got[i] == 1 + (5 * better) // n


def test_top_k_handles_many_groups(spark):
    df = spark.range(3000).select((F.col("id") % 7).alias("g"), (F.col("id") % 11).alias("v"))
    got = top_k_frequent(df, ["g"], "v", 2).collect()
    assert len(got) == 7
    for r in got:
        counts = Counter(v % 11 for v in range(3000) if v % 7 == r["g"])
        assert [e["count"] for e in r["top_v"]] == sorted(counts.values(), reverse=True)[:2]


def test_components_follow_long_chains(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r["component"]) for r in link_components(links, "a", "b").collect()} == {0}


def test_rank_score_over_many_partitions(spark):
    df = spark.range(100_000).select("id", ((F.col("id") * 7919) % 100_003).alias("v")).repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        scored = rank_score(df, "v", "s").join(
            df.select(F.col("v").alias("w"), F.rank().over(Window.orderBy("v")).alias("r")), F.col("v") == F.col("w"))
        assert scored.where(F.col("s") != 1 + F.floor(5 * (F.col("r") - 1) / 100_000)).count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_json_text_after_a_value_is_invalid_and_fractions_stay(spark):
    texts = ['{"q": 2.0, "p": 19.90}', '{"q": 2}', '{"q": 2} x', '[1], [2]', "", None]
    doc = parse_json_text("t")
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string") \
        .select("i", json_scalar(doc, "q").alias("q"), json_scalar(doc, "p").alias("p"), doc.isNotNull().alias("valid")).orderBy("i").collect()
    assert [r["q"] for r in got] == ["2.0", "2", None, None, None, None]
    assert got[0]["p"] == "19.90" and [r["valid"] for r in got] == [True, True, False, False, False, False]
