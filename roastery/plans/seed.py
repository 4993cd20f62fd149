"""Seeding operational database tables from spreadsheet workbooks.

Each (sheet, table) pair is one job: read the sheet from every workbook in the
folder (decoded on executors), then drop and recreate the database table.  A sheet
no workbook has is reported as ``missing``; an error while reading or writing one
table is reported as ``failed`` with its message, and the other tables continue.
"""

from __future__ import annotations

import logging
import re
import tomllib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roastery.sources.jdbc import count_rows, replace_table
from roastery.sources.workbook import read_sheet, workbook_sheets

log = logging.getLogger(__name__)


def _message(err: Exception) -> str:
    """The error's first meaningful line, without the gateway's object ids."""
    lines = [ln.strip() for ln in str(err).splitlines() if ln.strip()]
    useful = [ln for ln in lines if not ln.startswith("An error occurred while calling")] or lines or [repr(err)]
    return re.sub(r"\bo\d+\.", "", useful[0]).lstrip(": ")[:500]


def load_seed_config(path: str) -> dict:
    """Arguments of ``seed_tables`` from a TOML file.

    ``workbooks`` is the folder, ``[database]`` holds url and JDBC properties, and every
    ``[[tables]]`` names a sheet, its table and the schema in SQL form.
    """
    with open(path, "rb") as fh:
        cfg = tomllib.load(fh)
    database = {k: str(v) for k, v in cfg["database"].items()}
    plan = [(t["sheet"], t["table"], T.StructType.fromDDL(t["schema"])) for t in cfg["tables"]]
    return {"workbook_dir": cfg["workbooks"], "plan": plan, "url": database.pop("url"), "properties": database}


def seed_tables(
    spark: SparkSession,
    workbook_dir: str,
    plan: list[tuple[str, str, T.StructType]],
    url: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Load each (sheet, table, schema) of ``plan``; returns sheet, table_name, status, rows, message."""
    present = {r["sheet"] for r in workbook_sheets(spark, workbook_dir).collect()}
    report = []
    for sheet, table, schema in plan:
        if sheet not in present:
            report.append((sheet, table, "missing", None, f"no workbook has a sheet named {sheet!r}"))
            log.warning("sheet %s missing; %s not seeded", sheet, table)
            continue
        try:
            rows = read_sheet(spark, workbook_dir, sheet, schema)
            replace_table(rows, url, table, properties)
            report.append((sheet, table, "loaded", count_rows(spark, url, table, properties), None))
        except Exception as err:  # one table's failure is reported and the others continue
            report.append((sheet, table, "failed", None, _message(err)))
            log.warning("seeding %s from sheet %s failed: %s", table, sheet, err)
    return spark.createDataFrame(
        report, "sheet string, table_name string, status string, rows bigint, message string"
    )
