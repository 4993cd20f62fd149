"""Ranked search against scores computed for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from roastery.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    terms = [(i, Counter(_terms(t))) for i, t, *_ in docs]
    holding = Counter(term for _, c in terms for term in c)
    number, length = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    weight = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * n + 1))) for t, n in holding.items()}
    out = []
    for item, text in items:
        scores = []
        for doc, c in terms:
            norm = 25 + 75 * c.total() * number // length
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in _terms(text) if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


def test_search_equals_scores_of_every_document(spark):
    # Made-up documents: a few common words, rare ones, some much repeated, odd characters and repeated rows.
    chance = random.Random(6)
    word = lambda: f"w{int(chance.paretovariate(0.6)) % 4000}"
    docs = [(i, " ".join([word() for _ in range(chance.choice((3, 40, 400)))] + ["Often"] * chance.choice((0, 0, 1, 7, 90))), "x") for i in range(700)]
    docs += [(700, None, "x"), (701, "", "x"), (None, docs[3][1], "x"), (702, docs[3][1], "x"), (5, docs[5][1], "x"), (703, "Été—été, ÉTÉ_x1", "x"), (704, "?!", "x")]
    items = [(i, " ".join(word() for _ in range(chance.randint(1, 30)))) for i in range(20)]
    items += [(20, "often OFTEN often"), (21, None), (22, "unknown-word"), (23, "été x1"), (3, "w1 w2 w2"), (24, docs[3][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string, item string").repartition(3)
    asked = spark.createDataFrame(items, "item_id int, text string")
    for most in (1, 10):
        assert sorted(map(tuple, search.ranked_search(table, asked, most).collect())) == _expected(docs, items, most)


def test_items_in_blocks_and_empty_tables(spark, monkeypatch):
    docs, items = [(i, f"a b{i % 3} c{i}") for i in range(9)], [(i, f"a b{i} c{i}") for i in range(8)]
    table, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 3)
    assert sorted(map(tuple, search.ranked_search(table, asked).collect())) == _expected(docs, items, 10)
    assert search.ranked_search(table.limit(0), asked).count() == search.ranked_search(table, asked.limit(0)).count() == 0
