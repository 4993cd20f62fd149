"""Split skewed joins return exactly the plain join's rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from roastery.operators.joins import find_hot_keys, split_skewed_join


@pytest.fixture(scope="module")
def tables(spark):
    # made-up fact and dimension rows for the test: one key holds a third of the fact,
    # some keys are listed twice in the dimension, some fact keys are NULL or unknown
    rnd = random.Random(3)
    fact = []
    for i in range(6000):
        k = "HOT" if i % 3 == 0 else (None if i % 101 == 0 else f"K{rnd.randrange(300)}")
        fact.append((i, k))
    dim = [("HOT", "h1"), ("HOT", "h2")] + [(f"K{j}", f"d{j}") for j in range(250)] + [("K7", "dup")]
    return (
        spark.createDataFrame(fact, "line long, k string").repartition(5),
        spark.createDataFrame(dim, "k string, label string"),
    )


def test_hot_keys_found(tables):
    fact, _ = tables
    assert find_hot_keys(fact, "k", hot_share=0.05) == ["HOT"]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_split_join_equals_plain_join(tables, how):
    fact, dim = tables
    plain = Counter(map(tuple, fact.join(dim, "k", how).select("line", "k", "label").collect()))
    split = split_skewed_join(fact, dim, "k", how, hot_keys=["HOT"]).select("line", "k", "label")
    assert Counter(map(tuple, split.collect())) == plain


def test_same_rows_without_any_broadcast(spark, tables):
    fact, dim = tables
    plain = Counter(map(tuple, fact.join(dim, "k", "left").select("line", "k", "label").collect()))
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "-1")
        split = split_skewed_join(fact, dim, "k", "left", hot_keys=["HOT"]).select("line", "k", "label")
        assert Counter(map(tuple, split.collect())) == plain
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_hot_rows_are_spread_and_the_fact_is_scanned_once(spark, tables, tmp_path):
    import contextlib
    import io

    fact, dim = tables
    fact.write.parquet(str(tmp_path / "fact"))
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        joined = split_skewed_join(spark.read.parquet(str(tmp_path / "fact")), dim, "k", "left", hot_keys=["HOT"], pieces=16)
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            joined.explain()
        assert buf.getvalue().count("FileScan parquet") == 1 and "k#" in buf.getvalue() and "_piece#" in buf.getvalue()
    finally:
        spark.conf.set(name, before)
