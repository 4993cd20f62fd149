"""Reports built on instants and dates give the same rows whatever the session time zone."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roastery.plans import change_jobs, incremental_jobs, jobs, report_jobs


def _rows(df):
    out = df
    for f in df.schema.fields:
        if f.dataType.typeName() == "timestamp":
            out = out.withColumn(f.name, F.unix_micros(F.col(f.name)))
    return Counter(map(tuple, out.collect()))


@pytest.mark.parametrize(
    "job",
    [
        report_jobs.late_line_report,
        report_jobs.data_freshness_check,
        change_jobs.order_revenue_as_of_price,
        change_jobs.product_price_history,
        jobs.agg_daily_profitability,
        incremental_jobs.incremental_order_ingest,
    ],
    ids=lambda j: j.__name__,
)
def test_same_rows_in_another_zone(spark, small_dir, job):
    utc = _rows(job(spark, small_dir))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        other = _rows(job(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert utc == other
