"""Warehouses kept up to date from changes equal those built anew."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from roastery.operators.signed import applied, difference

MIDDLE, END = dt.datetime(2024, 7, 1), dt.datetime(2050, 1, 1)


def test_signed_rows_turn_one_table_into_the_other(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "c")], "id int, name string")
    new = spark.createDataFrame([(1, "a"), (2, None), (2, None), (4, "d")], "id int, name string")
    signed = difference([old], [new])
    assert {tuple(r) for r in signed.collect()} == {(1, "a", -2), (2, None, 1), (3, "c", -1), (4, "d", 1)}
    assert Counter(map(tuple, applied(old, signed).collect())) == Counter(map(tuple, new.collect()))
