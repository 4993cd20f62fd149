"""Stored jobs resume after a stop and repeat without changing their results."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest

from roastery.plans.incremental import incremental_orders, load_since_mark
from roastery.plans.layers import Warehouse
from roastery.plans.models import MODELS
from roastery.session import new_work_dir
from roastery.sources.tables import SourceFolder

AS_OF = dt.date(2024, 12, 31)
START = dt.date(2019, 1, 1)


def _tables(wh):
    return {m.name: Counter(map(tuple, wh.read(m.layer, m.name).collect())) for m in MODELS}


def test_incremental_runs_repeat_and_resume_without_duplicates(spark, small_dir):
    lines = SourceFolder(spark, small_dir).order_lines
    wh = Warehouse(spark, new_work_dir(spark, "increments"))
    for year in (2019, 2020, 2021):
        load_since_mark(wh, lines, dt.datetime(year + 1, 1, 1))
    # the 2021 run repeated (as after a stop before its mark was stored) changes nothing
    load_since_mark(wh, lines, dt.datetime(2022, 1, 1))
    for year in (2022, 2023, 2024):
        load_since_mark(wh, lines, dt.datetime(year + 1, 1, 1))
    load_since_mark(wh, lines, dt.datetime(2099, 1, 1))
    got = Counter(map(tuple, incremental_orders(wh).select("order_id", "recorded_at", "quantity").collect()))
    want = Counter(map(tuple, lines.select("order_id", "recorded_at", "quantity").collect()))
    assert got == want
