"""Vector search, vector deduplication and web archives on small rows built here."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm import multi_index, vector_dedup, warc


def _vectors(spark):
    """Random vectors with a tight group, copies, and unusable rows at the end."""
    rng = np.random.default_rng(3)
    points = rng.standard_normal((400, 16))
    points[50:250] = points[50] + 0.05 * rng.standard_normal((200, 16))
    points[300:305] = points[300]
    rows = [(i, [float(x) for x in p], i % 2 if i >= 50 else None, "x") for i, p in enumerate(points)]
    bad = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows += [(400 + i, v, 0, "x") for i, v in enumerate(bad)]
    return points, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score string")


def test_search_finds_most_neighbours_with_exact_scores(spark):
    points, df = _vectors(spark)
    found = {}
    for r in multi_index.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 400, 20))
    hits = 0
    for q, rows in found.items():
        rows.sort()
        scores = points @ points[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        hits += len({i for _, i, _ in rows} & set(best))
        assert [r for r, _, _ in rows] == list(range(1, 11)) and all(abs(s - scores[i]) < 1e-9 for _, i, s in rows)
        assert [(-s, i) for _, i, s in rows] == sorted((-s, i) for _, i, s in rows)
    assert hits >= 0.9 * 10 * len(found)
    assert multi_index.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_search_in_few_vectors_finds_all_of_them(spark):
    points = np.random.default_rng(2).standard_normal((10, 16))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in multi_index.nearest_neighbours(df, F.lit(True), k=20).collect()}
    assert found == {(a, b) for a in range(10) for b in range(10) if a != b}


def test_vector_groups_match_all_pairs(spark):
    points, df = _vectors(spark)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    label = np.array([-1 - i if i < 50 else i % 2 for i in range(400)])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    reach = np.arange(400)
    for _ in range(400):
        reach = np.array([min([reach[i], *reach[near[i]]]) for i in range(400)])
        if (reach == reach[reach]).all() and all((reach[near[i]] == reach[i]).all() for i in range(400)):
            break
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(df).collect()}
    assert len(got) == 405
    assert [got[i]["component_id"] for i in range(400)] == reach.tolist()
    assert [got[i]["n_links"] for i in range(400)] == near.sum(axis=1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(400, 405))
    assert vector_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_pairs_among_many_vectors_of_one_direction_are_linked(spark):
    rng = np.random.default_rng(7)

    def unit(x):
        return x / np.linalg.norm(x, axis=-1, keepdims=True)

    cone = unit(np.sqrt(0.85) * unit(rng.standard_normal(64)) + np.sqrt(0.15) * unit(rng.standard_normal((4000, 64))))
    cone[:400] = unit(cone[400:800] + 0.36 * unit(rng.standard_normal((400, 64))))
    near = cone @ cone.T >= 0.93
    np.fill_diagonal(near, False)
    assert near.sum() >= 600
    df = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(cone)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in vector_dedup.near_duplicate_vectors(df).collect()}
    missed = sum(got[i] != n for i, n in enumerate(near.sum(axis=1)))
    assert missed <= 0.005 * near.any(axis=1).sum()


def test_archive_round_trip(spark, tmp_path):
    html = ["<p>one</p>", None, "", "<p>one</p>", "é\r\n\r\n" * 90_000, "<p>one</p>", "small", "small"]
    pages = spark.createDataFrame([(i + 3, None if i == 2 else f"http://a.example/{i} x", h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, bundle string").repartition(3)
    folder = str(tmp_path / "archive")
    warc.write_archive(pages, folder, revisit_bytes=6)
    got = {r["page_id"]: r for r in warc.read_archive(spark, folder).collect()}
    first = {3: None, 6: 3, 8: 3}
    for i, h in enumerate(html):
        row, data = got[i + 3], (h or "").encode()
        assert (row["payload_bytes"], row["refers_to"]) == (len(data), first.get(i + 3))
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["payload"] == (data if row["record_type"] == "response" else None)
    assert [(r[0], r[6]) for r in warc.fetch_records(spark, folder, [7])] == [(7, html[4].encode())]
    warc.write_archive(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0
