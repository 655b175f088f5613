"""Resampling, fill-in-the-middle and exact copies against plain Python, on small invented documents."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import exact_dedup, fill_middle, importance, jobs


@pytest.fixture(scope="module")
def texts():
    """Invented texts with marks, copies, long runs and characters of one to four bytes."""
    rng = random.Random(12)
    words = ["river", "Stone", "a", "été", "x7", "日本", "🙂", "don't", "LONG" * 30, "ß", "12"]
    odd = [None, "", " ", "a", "<P>", "half <S> mark", "ABC def", "é", "a\x00b", "...", "z" * 200_000, "日" * 70_000, "a." * 40_000]
    made = [" ".join(rng.choices(words, k=rng.randrange(1, 80))) for _ in range(300)]
    return odd + made + made[:40] + [made[0]] * 30 + ["river stone " * 20] * 3


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i}", i % 3, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, kept int, n string").repartition(5).cache()


def _digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_exact_copies_match_plain_groups(docs, texts):
    keyed = docs.withColumn("text_sha256", exact_dedup.text_digest("text"))
    marked = exact_dedup.mark_copies(keyed)
    assert marked.columns == ["doc_id", "text", "block", "n", "text_sha256", "keep_id", "group_size", "kept"]
    got = {r["doc_id"]: r for r in marked.collect()}
    size = Counter(t or "" for t in texts)
    last = {t or "": i for i, t in enumerate(texts)}
    assert len(got) == len(texts) == marked.count()
    for i, t in enumerate(texts):
        own = t or ""
        assert (got[i]["text"], got[i]["block"], got[i]["text_sha256"]) == (t, f"s{i}", _digest(t))
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (last[own], size[own], last[own] == i)
    assert exact_dedup.mark_copies(keyed.limit(0)).count() == 0


def test_copies_of_a_corpus_match_reference_sql(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
    want = con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert Counter(tuple(r) for r in jobs.exact_copies(spark, path).collect()) == Counter(want)


def test_only_possible_copies_are_shuffled(docs, texts):
    keyed = docs.select("doc_id", exact_dedup.text_digest("text").alias("text_sha256"))
    found = exact_dedup.key_bits(keyed, "text_sha256", 1, least=2)
    set_bits = found.select(F.sum(F.bitmap_count("bitmap"))).first()[0]
    repeated = sum(n > 1 for n in Counter(t or "" for t in texts).values())
    assert repeated < set_bits <= 2 * repeated + 12
    plan = exact_dedup.mark_copies(keyed)._jdf.queryExecution().toString()
    assert "Python" not in plan.split("== Physical Plan ==")[1].split("Scan")[0]


def test_copies_without_keys_or_digests(spark):
    rows = [(None, "a"), (None, "a"), (3, "b"), (None, "b"), (4, None), (5, None), (6, "c"), (6, "c")]
    got = exact_dedup.mark_copies(spark.createDataFrame(rows, "doc_id long, text_sha256 string")).collect()
    assert Counter((r["doc_id"], r["text_sha256"], r["keep_id"], r["group_size"], r["kept"]) for r in got) == Counter([
        (None, "a", None, 2, True), (None, "a", None, 2, True), (3, "b", 3, 2, True), (None, "b", 3, 2, False),
        (4, None, 4, 1, True), (5, None, 5, 1, True), (6, "c", 6, 2, True), (6, "c", 6, 2, True)])


@pytest.mark.parametrize("values", [
    np.arange(5), np.array([7]), np.arange(0, 200_000, 3), np.arange(0, 200_000, 5000), np.arange(60_000, 140_000),
    np.flatnonzero(np.random.default_rng(3).random(150_000) < 0.4), np.r_[0:70_000, 90_000:90_010, 200_000:260_000:2]])
def test_boundary_set_selects_every_member(values):
    assert (fill_middle.BoundarySet(values).select(np.arange(len(values))) == values).all()


def test_fill_in_middle_cuts_between_tokens(docs, texts):
    made = fill_middle.fill_in_middle(docs).withColumn("restored", fill_middle.restore_text())
    got = {r["doc_id"]: r for r in made.collect()}
    assert "block" in made.columns and {r["form"] for r in got.values()} == {"plain", "psm", "spm"}
    for i, t in enumerate(texts):
        own, r = t or "", got[i]
        tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", own)
        h = [int(hashlib.sha256(f"1:{i}".encode()).hexdigest()[8 * j:8 * j + 8], 16) for j in range(4)]
        a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
        prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
        assert r["n"] == len(tokens) and r["restored"] == own
        if not own or re.search("<[PSM]>", own) or h[2] % 100 >= 90:
            assert (r["output"], r["form"], r["prefix_chars"], r["middle_chars"]) == (own, "plain", None, None)
        else:
            want = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
            assert (r["output"], r["prefix_chars"], r["middle_chars"]) == (want, len(prefix), len(middle))
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def _features(text):
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_importance_resampling_matches_plain_python(spark, docs, texts):
    target = ["a river stone", "Stone x7 12 river", None, ""]
    counted = [Counter(zlib.crc32(f.encode()) % 10000 for t in some for f in _features(t)[1]) for some in (texts, target)]
    s, t = counted
    whole = [sum(c.values()) + 10000 for c in counted]
    gain = [math.floor(1000 * math.log((t[b] + 1) * whole[0] / ((s[b] + 1) * whole[1]))) for b in range(10000)]
    want = {}
    for i, text in enumerate(texts):
        words, features = _features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(f.encode()) % 10000] for f in features)
        want[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)]
    eligible = sorted((i for i in want if want[i][4] >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(eligible[:len(eligible) * 5 // 100], 1):
        want[i][3] = rank
    drawn = importance.importance_resample(docs, spark.createDataFrame([(x,) for x in target], "text string"))
    assert {r["doc_id"]: list(r)[1:] for r in drawn.collect()} == {i: w[:4] for i, w in want.items()}
    assert importance.importance_resample(docs.limit(0), docs.select("text")).count() == 0


def test_ranks_are_exact_with_ties_and_many_segments(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, *range(1000)]), rng.choice([None, 5, 5, 5, *range(-40, 40)]), i) for i in range(6000)]
    table = spark.createDataFrame(rows, "id long, points long, rank int").repartition(7)
    ranked = importance.rank_highest(table.withColumnRenamed("rank", "i"), "points", "id", 60).collect()
    order = sorted((r for r in rows if r[1] is not None), key=lambda r: (-r[1], r[0] is None, r[0] or 0))
    got = sorted((r for r in ranked if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, len(order) * 60 // 100 + 1)) and len(ranked) == len(rows)
    assert [(r["points"], r["id"]) for r in got] == [(p, i) for i, p, _ in order[:len(got)]]
