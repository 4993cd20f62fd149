"""The watermarked daily intake finalises days and drops lines that arrive too late.

The order lines and their arrival batches are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from roastery.session import new_work_dir
from roastery.streaming.orders import ORDER_LINE_SCHEMA, read_order_stream, start_undated_intake, start_watermarked_intake

UTC = dt.timezone.utc


def _line(order_day: int, recorded_day: int, n: int):
    order = dt.datetime(2024, 1, order_day)
    recorded = dt.datetime(2024, 1, recorded_day, 12, tzinfo=UTC)
    return (f"SO-{order_day}-{n}", order, "C1", "P1", 1, None, None, None, None, None, 1.0, 9.95, 9.95, recorded)


def test_late_lines_after_the_watermark_are_dropped(spark):
    work = new_work_dir(spark, "watermark-test")
    landing = f"{work}/landing"
    batches = [
        [_line(d, d, n) for d in range(1, 11) for n in range(d)],   # days 1-10, d lines each
        [_line(20, 20, 0)],                                            # watermark moves to day 13
        [_line(2, 21, 99), _line(15, 21, 0), _line(20, 21, 1)],  # late day 2, open days 15 and 20
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ORDER_LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/arrival={i}")
        stream = read_order_stream(spark, landing, max_files_per_trigger=1)
        start_watermarked_intake(stream, f"{work}/out", f"{work}/checkpoint", delay="7 days").awaitTermination()
    got = {r.order_day: r.lines for r in spark.read.parquet(f"{work}/out").collect()}
    assert {d: n for d, n in got.items() if d.day <= 10} == {dt.date(2024, 1, d): d for d in range(1, 11)}
    assert dt.date(2024, 1, 15) not in got and dt.date(2024, 1, 20) not in got


def test_lines_dated_ahead_are_kept_apart(spark):
    work = new_work_dir(spark, "undated-test")
    rows = [_line(5, 5, 0), _line(28, 5, 1), (*_line(6, 6, 2)[:1], None, *_line(6, 6, 2)[2:])]
    spark.createDataFrame(rows, ORDER_LINE_SCHEMA).write.parquet(f"{work}/landing/arrival=0")
    stream = read_order_stream(spark, f"{work}/landing")
    start_undated_intake(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    assert {r.order_id for r in spark.read.parquet(f"{work}/out").collect()} == {"SO-28-1", "SO-6-2"}
