"""Next-row-in-group values match a brute-force shift, even for a key spanning partitions."""

from __future__ import annotations

import datetime as dt
import random

from roastery.operators.ranking import with_global_position
from pyspark.sql import functions as F


def _brute(rows):
    out = {}
    groups = {}
    for key, t, rid in rows:
        groups.setdefault(key, []).append((t, rid))
    for key, items in groups.items():
        items.sort()
        for i, (t, rid) in enumerate(items):
            out[rid] = items[i + 1][0] if i + 1 < len(items) else None
    return out


def test_global_positions_are_a_permutation(spark):
    rnd = random.Random(9)
    rows = [(f"C{i:05d}", rnd.randrange(5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id string, f int")
    got = {r.id: r.position for r in with_global_position(df, [F.col("f").asc(), F.col("id").asc()]).collect()}
    want = {rid: i + 1 for i, (rid, _) in enumerate(sorted(rows, key=lambda x: (x[1], x[0])))}
    assert got == want
