"""Periodic runs against a search of every period."""

from __future__ import annotations

import random
import re

import pytest

from roastery.llm.periodic_runs import periodic_runs, run_summary


def _all_runs(words: list[str], least: int, repeats: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + period >= max(least, repeats * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def _texts() -> list[str | None]:
    """Made up: nested and neighbouring repetitions, odd white space, and texts that are one long run."""
    chance = random.Random(8)
    texts = [None, "", " \n\t ", "one", "la " * 5_000, "la\x0bdi  da\n" * 900, "é中 " * 23, "é中 " * 24]
    for _ in range(250):
        words: list[str] = []
        while len(words) < 150:
            few = chance.randint(1, 3)
            unit = [f"w{chance.randrange(few)}" for _ in range(chance.randint(1, 8))]
            words += unit * chance.randint(1, 9) if chance.random() < 0.6 else [f"x{chance.randrange(999)}"]
        texts.append(" ".join(words))
    return [*texts, texts[-1]]


@pytest.mark.parametrize(("least", "repeats"), [(24, 3), (8, 4)])
def test_runs_equal_a_search_of_every_period(spark, least, repeats):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = periodic_runs(docs, least, repeats).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        expected = _all_runs(words, least, repeats) if len(words) < 2_000 else [(0, len(words), 3 if "di" in words else 1)]
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), expected)
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_the_strongest_run_is_reported(spark):
    # 24 words of period 8, 26 of period 5 and 26 of period 5 again.
    texts = [" ".join([*"abcdefgh" * 3, "x", *("ijklm" * 6)[:26], "y", *("nopqr" * 6)[:26]]), "no run", None]
    rows = {r.doc_id: r for r in run_summary(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows[0][1:6] == (3, 25, 26, 5, 5200)
    assert rows[1][1:6] == rows[2][1:6] == (0, None, None, None, None)
    assert rows[1].runs_sha256 == rows[2].collapsed_sha256 != rows[1].collapsed_sha256
    assert run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0
