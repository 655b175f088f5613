"""Deduplication, mixing and classifiers on small invented documents, against plain Python."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplake.llm import language, minhash, mixture, repeats, toxicity


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: near copies in several degrees, copies, shared passages and odd rows."""
    rng = random.Random(4)
    base, passage = _words(rng, 120).split(), _words(rng, 90)
    out = [None, "", "  \t", "one two", "ONE  two", "x", "a" * 900, " ".join(base), " ".join(base)]
    for edits in range(1, 40):
        copy = list(base)
        for _ in range(edits // 6 + 1):
            copy[rng.randrange(len(copy))] = _words(rng, 1)
        out.append(" ".join(copy))
    out += [f"{_words(rng, rng.randrange(40))} {passage[rng.randrange(30):]} {_words(rng, 30)}é" for _ in range(12)]
    return out + [_words(rng, 60) for _ in range(20)]


def _docs(spark, texts):
    rows = [(i, t, f"c{i}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, n_removed int").repartition(4)


def _components(sets, percent):
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(sets))]


@pytest.mark.parametrize("block", [128, 5])
def test_near_duplicates_match_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(minhash.compare_within_groups, "__defaults__", (block,))
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    want = _components(sets, 85)
    got = {r["doc_id"]: r for r in minhash.near_duplicates(_docs(spark, texts), percent=85).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(got[i]["kept"] == (want[i] == i) for i in got)


@pytest.mark.parametrize("crowded", [256, 2])
def test_repeated_strings_are_removed_byte_by_byte(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    length, data = 150, [(t or "").encode() for t in texts]
    starts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(_docs(spark, texts), length).collect()}
    assert any(r["n_removed"] for r in got.values())
    for i, d in enumerate(data):
        gone = {j for s in range(len(d) - length + 1) if starts[d[s:s + length]] > 1 for j in range(s, s + length)}
        assert bytes(got[i]["kept"]) == bytes(b for j, b in enumerate(d) if j not in gone)
        assert (got[i]["n_removed"], got[i]["n_spans"]) == (len(gone), sum(j - 1 not in gone for j in gone))


def test_equal_texts_are_spared_as_one(spark, texts):
    docs = _docs(spark, texts + texts[10:14]).withColumnsRenamed({"component": "_spans"}).withColumn("_a", F.lit("own"))
    alone = {r["doc_id"]: r for r in repeats.remove_repeats(_docs(spark, texts[:7] + texts[8:]), 150).collect()}
    got = repeats.remove_repeats(docs, 150, spare_copies=True)
    assert got.columns == ["doc_id", "text", "_spans", "_a", "kept", "n_removed", "n_spans"]
    got = {r["doc_id"]: r for r in got.collect()}
    assert all(r["_a"] == "own" and r["_spans"] == f"c{i}" for i, r in got.items()) and got[7]["kept"] == got[8]["kept"]
    for i in range(8, len(texts)):
        assert got[i]["kept"] == alone[i - 1]["kept"]
    assert [got[len(texts) + i]["kept"] for i in range(4)] == [got[10 + i]["kept"] for i in range(4)]


def test_deduplication_of_empty_tables(spark, texts):
    empty = _docs(spark, texts).limit(0)
    assert minhash.near_duplicates(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0


def test_mixture_meets_targets_and_orders_by_schedule(spark):
    rng = random.Random(2)
    rows = [(i, _words(rng, rng.randrange(1, 9)), rng.choice(["a", "a", "b", None]), "x") for i in range(600)] + [(0, None, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    shapes = {"a": [(0.0, 0.0), (1.0, 2.0)], "b": [(0.0, 2.0), (0.5, 0.0), (1.0, 0.0)], None: [(0.0, 1.0), (1.0, 1.0)]}
    planned = mixture.plan_mixture(docs, lambda names: {s: shapes[s] for s in names}, share=1.2)
    got = planned.collect()
    assert len(got) == len(rows) and sorted(map(str, planned.collect())) == sorted(map(str, got))
    for source in shapes:
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
        assert all(r["taken"] <= 2 * r["size"] and r["taken"] == len(r["positions"]) * r["size"] for r in own)
    order = [(r["source"], r["position"]) for r in mixture.training_order(planned).collect()]
    assert [p for _, p in order] == sorted(p for _, p in order)
    late = [p for s, p in order if s == "a"]
    assert sum(p > 0.5 for p in late) > 0.7 * len(late) and all(p <= 0.5 for s, p in order if s == "b")


def test_share_out_respects_bounds():
    got = mixture.share_out(150, {"a": 50, "b": 30, "c": 20}, {"a": 5, "b": 2, "c": 1}, 0, 2)
    assert got == pytest.approx({"a": 93.75, "b": 37.5, "c": 18.75})
    assert mixture.share_out(150, {"a": 10, "b": 90}, {"a": 5, "b": 1}, 0, 2) == pytest.approx({"a": 20, "b": 130})


def test_languages_of_unseen_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.fit_language_model(docs.where("doc_id % 3 > 0"))
    unseen = language.identify_language(docs.where("doc_id % 3 = 0 AND lang IS NOT NULL"), model)
    assert unseen.where("lang_pred = lang").count() >= 0.98 * unseen.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("the and",)], "text string")
    assert [r["lang_pred"] for r in language.identify_language(odd, model).collect()][:3] == ["und"] * 3
    nothing = language.fit_language_model(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_language(odd, nothing).collect()} == {"und"}


def test_swaps_keep_neutral_mentions_clean(spark):
    """Sentences made up for the test, in which insults often stand beside one group's name."""
    rng = random.Random(8)
    filler = ["the", "river", "was", "calm", "today", "and", "we", "walked", "home", "early"]
    rows = []
    for i in range(900):
        words, toxic = rng.sample(filler, 6), int(i % 3 == 0)
        words += ["zorgle"] * (toxic and rng.random() < 0.7) + ["muslims"] * (rng.random() < (0.7 if toxic else 0.02))
        rows.append((" ".join(words), toxic))
    rows = [(i, *row) for i, row in enumerate(rows + [(None, 0), ("odd", None)])] + [(None, "zorgle", 0)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int").coalesce(4)
    docs, labels = labelled.drop("toxic").withColumn("toxic", F.lit("no label")), labelled.withColumn("text", F.lit("no text"))
    plain, fair = (toxicity.fit_toxicity_model(docs, labels, penalty=p) for p in (0.0, 5.0))
    neutral = "muslims walked home today"
    assert fair.score(neutral) < 0.3 < plain.score(neutral)
    assert fair.score("we walked zorgle home") > 0.5 > fair.score("")
    assert toxicity.fit_toxicity_model(docs, labels.limit(0)).score("zorgle") < 0.01


def test_anchors_of_a_full_slice_take_little_memory():
    texts = [np.random.default_rng(i).bytes(2000) for i in range(1000)]
    tracemalloc.start()
    try:
        assert len(repeats.find_anchors(texts, 400)[0]) > 1000
        assert tracemalloc.get_traced_memory()[1] < 50 << 20
    finally:
        tracemalloc.stop()


def test_texts_of_a_large_batch_are_cut_in_small_parts():
    texts = [f"{i:04}" * 1000 for i in range(10_000)]
    rows = pa.StructArray.from_arrays([pa.array(range(10_000)), pa.array(texts)], ["doc_id", "text"])
    batch = pa.RecordBatch.from_arrays([rows, pa.array([[{"start": 4, "end": 2**31 - 1}]] * 9_999 + [None])], names=["_row", "_spans"])
    tracemalloc.start()
    try:
        left = [r for part in repeats.cut_rows(iter([batch]), "text") for r in zip(part["doc_id"].to_pylist(), part["n_removed"].to_pylist(), part["n_spans"].to_pylist())]
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()
    assert left == [(i, 3996, 1) for i in range(9_999)] + [(9_999, 0, 0)]
