"""Spreadsheet workbooks (.xlsx) read on executors.

A folder of workbooks is listed with the ``binaryFile`` source and each file is
decoded inside ``mapInPandas``, so files are read in parallel and no workbook
passes through the driver.  A workbook is a zip of XML parts; the decoder follows
the workbook's sheet list to the named sheet and reads its cells: shared strings,
inline strings, numbers, booleans, blanks, and dates given as serial day numbers
or ISO text.  The first row holds the headers; the caller's schema names the
columns to return (by header text) and their types.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def sheet_names(content: bytes) -> list[str]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        return [s.get("name") for s in wb.find("m:sheets", NS)]


def _sheet_part(zf: zipfile.ZipFile, sheet: str) -> str | None:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rid = None
    for s in wb.find("m:sheets", NS):
        if s.get("name") == sheet:
            rid = s.get(f"{{{NS['r']}}}id")
    if rid is None:
        return None
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return None


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def _cell_value(c: ET.Element, shared: list[str]):
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
    v = c.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return v.text.strip() == "1"
    if kind in ("str", "e", "d"):
        return v.text
    return float(v.text)


def read_sheet_rows(content: bytes, sheet: str) -> tuple[list[str], list[list]] | None:
    """(headers, rows) of one sheet, or None when the workbook has no such sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        part = _sheet_part(zf, sheet)
        if part is None:
            return None
        shared = _shared_strings(zf)
        root = ET.fromstring(zf.read(part))
    grid: list[list] = []
    for row in root.iter(f"{{{NS['m']}}}row"):
        cells: dict[int, object] = {}
        for c in row.findall("m:c", NS):
            cells[_column_index(c.get("r"))] = _cell_value(c, shared)
        width = max(cells) + 1 if cells else 0
        grid.append([cells.get(i) for i in range(width)])
    if not grid:
        return [], []
    headers = [str(h) if h is not None else "" for h in grid[0]]
    return headers, grid[1:]


def _convert(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        if isinstance(value, float):
            return repr(int(value)) if value.is_integer() else repr(value)
        if isinstance(value, bool):
            return "TRUE" if value else "FALSE"
        return value
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        if isinstance(value, float):
            when = EXCEL_EPOCH + dt.timedelta(days=value)
        else:
            when = dt.datetime.fromisoformat(str(value))
        if isinstance(dtype, T.DateType):
            return when.date()
        if isinstance(dtype, T.TimestampType) and when.tzinfo is None:
            when = when.replace(tzinfo=dt.timezone.utc)
        return when
    if isinstance(dtype, T.BooleanType):
        return bool(value) if not isinstance(value, str) else value.strip().lower() in ("true", "1", "yes")
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return int(float(value))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        out = float(value)
        return None if math.isnan(out) else out
    return value


def read_sheet(spark: SparkSession, path: str, sheet: str, schema: T.StructType) -> DataFrame:
    """The rows of ``sheet`` in every workbook under ``path``, typed by ``schema`` (matched by header)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("content")
    fields = list(schema.fields)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for content in pdf["content"]:
                found = read_sheet_rows(bytes(content), sheet)
                if found is None:
                    continue
                headers, rows = found
                where = {h: i for i, h in enumerate(headers)}
                missing = [f.name for f in fields if f.name not in where]
                if missing:
                    raise ValueError(f"sheet {sheet!r} lacks columns {missing}")
                out = {
                    f.name: [_convert(r[where[f.name]] if where[f.name] < len(r) else None, f.dataType) for r in rows]
                    for f in fields
                }
                yield pd.DataFrame(out, columns=[f.name for f in fields])

    return files.mapInPandas(decode, schema)


def workbook_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Distinct sheet names across the workbooks under ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("content")

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [n for content in pdf["content"] for n in sheet_names(bytes(content))]
            yield pd.DataFrame({"sheet": found}, columns=["sheet"])

    return files.mapInPandas(names, "sheet string").distinct()
