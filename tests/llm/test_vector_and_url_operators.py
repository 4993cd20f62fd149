"""Vector search, vector duplicates and URL rules against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from roastery.llm import nearest_vectors as search
from roastery.llm import vector_duplicates as duplicates
from roastery.llm.nearest_vectors import nearest_vectors
from roastery.llm.url_rules import judge_urls, rule_table
from roastery.llm.vector_duplicates import vector_duplicates
from roastery.llm.vectors import directions

# Vectors that can take no part.
ODD = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15), (904, []), (905, [1.0] * 15)]


def _vectors(spark):
    chance = np.random.default_rng(4)
    base = chance.normal(size=(400, 16))
    base[300:340] = base[7] + chance.normal(scale=0.05, size=(40, 16))
    base[340:345] = base[8]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(base)]
    unit = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1, keepdims=True)
    return spark.createDataFrame(rows + ODD, "vec_id long, embedding array<float>"), unit @ unit.T


@pytest.mark.parametrize("lists", ["one list", "many lists"])
def test_nearest_vectors_have_high_recall(spark, monkeypatch, lists):
    if lists == "many lists":
        monkeypatch.setattr(search, "LIST_ROWS", 25)
        monkeypatch.setattr(search, "BLOCK_ROWS", 30)
        monkeypatch.setattr(search, "BLOCK_QUERIES", 10)
    vectors, cosines = _vectors(spark)
    found = nearest_vectors(vectors, vectors.where("vec_id % 10 = 0")).collect()
    np.fill_diagonal(cosines, -2)
    hits = sum(r.vec_id in np.lexsort((np.arange(400), -cosines[r.query_id].round(12)))[:5] for r in found)
    assert len(found) == 200 and hits >= 0.9 * 200
    assert all(abs(r.score - cosines[r.query_id, r.vec_id]) < 1e-12 for r in found)


def test_lists_grow_with_the_table_and_hold_few_of_its_rows():
    points = directions(np.random.default_rng(7).normal(size=(2_000, 8)))
    centroids = search.balanced_centroids(points, 50)
    assert len(centroids) == 64
    graph = search.CentroidGraph(centroids)
    lists = [set(x) for x in search.posting_lists(points, centroids)]
    read = [set(graph.search(p, search.search_ratio(graph, points, 5, 0.97))) for p in points[:100]]
    assert np.mean([sum(bool(x & r) for x in lists) for r in read]) < 0.6 * len(points)


@pytest.mark.parametrize("cells", ["one cell", "many cells"])
def test_vector_links_equal_brute_force(spark, monkeypatch, cells):
    if cells == "many cells":
        monkeypatch.setattr(duplicates, "cheapest_grid", lambda points, _, similarity, recall: (
            grid := duplicates.Grid(points, 6), grid.visits_for(points, similarity, recall)))
        monkeypatch.setattr(duplicates, "BLOCK_ROWS", 20)
    vectors, cosines = _vectors(spark)
    near = cosines >= 0.9
    rows = {r.vec_id: r for r in vector_duplicates(vectors).collect()}
    assert [rows[i].n_links for i in range(400)] == (near.sum(axis=1) - 1).tolist()
    assert all(rows[i].component_id == 7 for i in range(300, 340)) and rows[344].component_id == 8
    assert all(rows[i].n_links == 0 and rows[i].kept for i, _ in ODD)
    assert vector_duplicates(vectors.limit(0)).count() == 0


def test_longest_url_rule_wins(spark):
    urls = {
        "http://WWW.Example.com/en/1?x": ("www.example.com/en/", "allow"), "https://m.example.com/en/": ("example.com/en/", "block"),
        "http://example.com/fr": ("com/", "allow"), "http://example.com": (None, "allow"), "http://a.net/es/1#t": ("net/es/", "block"),
        "http://a.net/esx": (None, "allow"), "notcom/en/": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, *urls])], "page_id long, url string")
    found = judge_urls(pages, rule_table(spark)).collect()
    assert sorted((r.page_id, r.rule or "", r.verdict) for r in found) == [(i, r or "", v) for i, (r, v) in enumerate([*urls.values(), *urls.values()])]
