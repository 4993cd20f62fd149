"""The sales ledger keeps closed months as they were published."""

from __future__ import annotations

import datetime as dt

import pytest

from roastery.plans.change_jobs import sales_month_close
from roastery.plans.layers import Warehouse
from roastery.plans.month_close import LEDGER, SALES_MONTH_CLOSE_SQL, close_months
from roastery.session import new_work_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_equals_one_posting_of_all_lines(spark, data_root, folder):
    source_dir = f"{data_root}/{folder}"
    assert_same_rows(sales_month_close(spark, source_dir), source_dir, SALES_MONTH_CLOSE_SQL)


def test_closed_months_are_sealed(spark):
    # Made-up lines: one on time, one a month late, one without usable sales, one dated ahead.
    def line(day: str, recorded: str, sales: float | None):
        return ("o", dt.datetime.fromisoformat(day), 2, sales, dt.datetime.fromisoformat(recorded + "T12:00:00+00:00"))

    schema = "order_id string, order_date timestamp_ntz, quantity bigint, sales double, recorded_at timestamp"
    first = [line("2024-01-05", "2024-01-05", 10.655), line("2024-01-09", "2024-01-31", float("nan")), line("2024-05-01", "2024-01-20", 1.0)]
    late = [line("2024-01-07", "2024-02-03", 5.0)]
    wh = Warehouse(spark, new_work_dir(spark, "sealed"))
    close_months(wh, spark.createDataFrame(first, schema), dt.date(2024, 1, 1))
    sealed = wh.table(*LEDGER)["folders"]
    published = wh.read(*LEDGER).collect()
    assert [(r.sales_month.month, r.lines, str(r.sales), r.is_adjustment) for r in published] == [(1, 2, "10.66", False)]
    close_months(wh, spark.createDataFrame(first + late, schema), dt.date(2024, 1, 1))
    assert wh.table(*LEDGER)["folders"] == sealed
    close_months(wh, spark.createDataFrame(first + late, schema), dt.date(2024, 6, 1))
    assert wh.table(*LEDGER)["folders"][: len(sealed)] == sealed
    added = {(r.sales_month.month, r.posted_month.month): (str(r.sales_to_date), r.is_adjustment) for r in wh.read(*LEDGER).collect() if r not in published}
    assert added == {(1, 2): ("15.66", True), (5, 5): ("1.00", False)}
