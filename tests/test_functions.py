"""Column expressions on odd inputs built by the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from roastery.functions.codes import coffee_name, loyalty_flag, loyalty_tier, roast_name
from roastery.functions.dates import month_start, months_apart, utc_instant
from roastery.functions.keys import surrogate_key
from roastery.functions.money import as_written, round_half_away, size_text, to_cents
from roastery.functions.text import clean_lower, collapse_ws, digits_only, snake_case, split_name, strip_ws


def _one(spark, rows, schema, *exprs):
    return [tuple(r) for r in spark.createDataFrame(rows, schema).select(*exprs).collect()]


def test_strip_and_split(spark):
    rows = [("\t Ada  Park \n",), ("Solo",), (" Lee Chan",), (None,), ("Ana\tMaria Silva",), ("",)]
    first, last = split_name(F.col("n"))
    got = _one(spark, rows, "n string", strip_ws("n"), first, last, collapse_ws("n"))
    assert got == [
        ("Ada  Park", "", "Ada  Park", "Ada Park"),
        ("Solo", "", "Solo", "Solo"),
        ("Lee Chan", "", "Lee Chan", "Lee Chan"),
        (None, None, None, None),
        ("Ana\tMaria Silva", "Ana\tMaria", "Silva", "Ana Maria Silva"),
        ("", "", "", ""),
    ]


def test_codes_and_flags(spark):
    rows = [(" ARA ", "l", " yes "), ("Robusta", " D\t", "TRUE"), ("kona", "X", "0"), (None, None, None), ("exc", "m", "1")]
    got = _one(spark, rows, "c string, r string, y string", coffee_name("c"), roast_name("r"), loyalty_flag("y"),
               loyalty_tier(loyalty_flag("y")))
    assert got == [
        ("arabica", "light", True, "Loyal Customer"),
        ("robusta", "dark", True, "Loyal Customer"),
        ("kona", "x", False, "Standard"),
        (None, None, False, "Standard"),
        ("excelsa", "medium", True, "Loyal Customer"),
    ]


def test_money_rounds_as_written(spark):
    rows = [(10.655,), (1.005,), (-2.675,), (0.8954999999999999,), (None,), (31.625,), (2.5,), (0.25,), (1e-7,)]
    got = _one(spark, rows, "v double", to_cents("v"), round_half_away("v"), size_text("v"), as_written("v"))
    assert [g[0] for g in got] == [D("10.66"), D("1.01"), D("-2.68"), D("0.90"), None, D("31.63"), D("2.50"),
                                   D("0.25"), D("0.00")]
    assert [g[1] for g in got] == [11, 1, -3, 1, None, 32, 3, 0, 0]
    assert [g[2] for g in got] == ["10.655", "1.005", "-2.675", "0.8954999999999999", None, "31.625", "2.5", "0.25",
                                   "0.0000001"]
    assert got[8][3] == D("1E-7").quantize(D("0.000000001"))


def test_keys_and_dates(spark):
    rows = [("C1", dt.date(2022, 1, 31), dt.date(2022, 2, 1)), (None, dt.date(2023, 12, 31), dt.date(2022, 12, 1))]
    got = _one(spark, rows, "id string, a date, b date", surrogate_key("id"), surrogate_key("id", "a"),
               months_apart("b", "a"), month_start("a"))
    assert got[0][0] == "1a2ddc2db4693cfd16d534cde5572cc1"
    assert got[1][0] is not None and got[1][0] != got[0][0]
    assert [g[2] for g in got] == [1, -12]
    assert [g[3] for g in got] == [dt.date(2022, 1, 1), dt.date(2023, 12, 1)]


def test_clean_digits_and_headers(spark):
    got = _one(spark, [(" A@X.COM ", "+1 (555) 010-2030")], "e string, p string", clean_lower("e"), digits_only("p"))
    assert got == [("a@x.com", "15550102030")]
    assert [snake_case(h) for h in ("Customer ID", "Address Line 1", "  Loyalty-Card? ", "unit_price")] == [
        "customer_id", "address_line_1", "loyalty_card", "unit_price"]


def test_utc_instant_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(F.unix_seconds(utc_instant("2025-01-01T00:00:00"))).first()[0]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got == 1735689600
