"""The scheduled end-to-end run: ingest, refresh, quality suite, resumable by run id.

Stages run in order and each records a marker when it has committed its output.
Running again with the same run id skips finished stages and resumes the first
unfinished one; the refresh inside also resumes model by model.  Ingestion uses
overwrite mode with the run id as load id, so a repeated or resumed run leaves
exactly one copy of every source row in the raw layer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from roastery.operators.quality import suite_report
from roastery.plans.ingest import ingest_tables
from roastery.plans.layers import RAW, Warehouse
from roastery.plans.models import DEFAULT_START, MODELS
from roastery.plans.warehouse import refresh, stored_models

STAGES = "stages"
RAW_NAMES = ("customers", "products", "orders")


def quality_report_path(run_id: str) -> tuple[str, str]:
    return "quality", f"suite_report/run_id={run_id}"


def nightly_run(
    wh: Warehouse,
    sources: dict[str, DataFrame],
    run_id: str,
    run_date: dt.date,
    start: dt.date = DEFAULT_START,
    stop_after_stage: str | None = None,
) -> DataFrame:
    """Run (or resume) the nightly job; returns layer, table_name, row_count for the 15 tables."""
    finished = wh.done(run_id, STAGES)

    def stage(name: str, work) -> None:
        if name in finished:
            return
        work()
        wh.mark_done(run_id, STAGES, name)
        if stop_after_stage == name:
            raise StageStopped(f"run {run_id} stopped after {name}")

    stage("ingest", lambda: ingest_tables(wh, sources, "overwrite", load_id=run_id))
    stage("refresh", lambda: refresh(wh, run_id=run_id, start=start, as_of=run_date))
    stage(
        "quality",
        lambda: wh.replace(*quality_report_path(run_id), suite_report(stored_models(wh), run_date)),
    )

    rows = [(RAW, name, wh.row_count(RAW, name)) for name in RAW_NAMES]
    rows += [(m.layer, m.name, wh.row_count(m.layer, m.name)) for m in MODELS]
    return wh.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


class StageStopped(RuntimeError):
    """Raised when a run is asked to stop after a stage (used to rehearse restarts)."""
