"""Source, sink and ingestion behaviours on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid
import zipfile

import pytest
from pyspark.sql import types as T
from roastery.operators.raw import  stamp_lineage
from roastery.plans.layers import RAW, SchemaConflict, Warehouse
from roastery.session import new_work_dir
from roastery.sources import workbook


def _url():
    return f"jdbc:derby:memory:t_{uuid.uuid4().hex[:10]};create=true"


def test_workbook_cells_decode(spark, tmp_path):
    # a made-up workbook for the test, with shared strings, inline strings, numbers, booleans and blanks
    path = tmp_path / "book.xlsx"
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                    '<sheets><sheet name="Orders" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>Order ID</t></si><si><t>Qty</t></si><si><t>Day</t></si>'
                    '<si><t>Paid</t></si><si><t>SO-1</t></si></sst>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>'
                    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>'
                    '<row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2"><v>3</v></c><c r="C2"><v>45292</v></c><c r="D2" t="b"><v>1</v></c></row>'
                    '<row r="3"><c r="A3" t="inlineStr"><is><t>SO-2</t></is></c><c r="D3" t="b"><v>0</v></c></row>'
                    '</sheetData></worksheet>')
    parsed = T.StructType([
        T.StructField("Order ID", T.StringType()), T.StructField("Qty", T.LongType()),
        T.StructField("Day", T.DateType()), T.StructField("Paid", T.BooleanType()),
    ])
    rows = workbook.read_sheet(spark, str(tmp_path), "Orders", parsed).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [("SO-1", 3, dt.date(2024, 1, 1), True), ("SO-2", None, None, False)], key=repr)
    names = [r.sheet for r in workbook.workbook_sheets(spark, str(tmp_path)).collect()]
    assert names == ["Orders"]
    assert os.path.exists(path)


def test_an_unfinished_write_leaves_the_table_readable(spark):
    wh = Warehouse(spark, new_work_dir(spark, "unfinished"))
    wh.replace(RAW, "people", spark.createDataFrame([(1, "a")], "id bigint, name string"))
    failing = spark.range(5).selectExpr("id", "raise_error('stopped') name")
    with pytest.raises(Exception):
        wh.replace(RAW, "people", failing)
    wh.write(RAW, "people", spark.range(9).selectExpr("id", "'b' name"))  # written, but never published
    assert wh.read(RAW, "people").collect() == [(1, "a")]


def test_an_appended_load_widens_the_stored_schema(spark):
    wh = Warehouse(spark, new_work_dir(spark, "widened"))
    wh.append(RAW, "people", spark.createDataFrame([(1, "a")], "id bigint, name string"))
    wh.append(RAW, "people", spark.createDataFrame([("b", 7)], "name string, age int"))
    assert wh.read(RAW, "people").columns == ["id", "name", "age"]
    assert sorted(wh.read(RAW, "people").collect(), key=str) == [(1, "a", None), (None, "b", 7)]
    with pytest.raises(SchemaConflict):
        wh.append(RAW, "people", spark.createDataFrame([("x",)], "age string"))


def test_date_cells_keep_their_text():
    from xml.etree import ElementTree as ET

    # a made-up cell for the test
    cell = ET.fromstring(f'<c xmlns="{workbook.NS["m"]}" r="A1" t="d"><v>2024-03-05T00:00:00</v></c>')
    assert workbook._convert(workbook._cell_value(cell, []), T.DateType()) == dt.date(2024, 3, 5)


def test_profile_lists_columns_of_empty_tables(spark):
    from roastery.operators.analytics import column_profile

    empty = spark.createDataFrame([], "id bigint, name string")
    rows = {tuple(r) for r in column_profile({"people": empty}).collect()}
    assert rows == {("people", "id", 0, 0, 0, None, None, None), ("people", "name", 0, 0, 0, None, None, 0)}


def test_stored_tables_take_less_room_than_plain_parquet(spark):
    wh = Warehouse(spark, new_work_dir(spark, "compact"))
    rows = stamp_lineage(spark.range(0, 100_000, 1, 2), "5f0c" * 8, "orders")
    rows.write.parquet(f"{wh.root}/plain")

    def size(folder: str) -> int:
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(f"{wh.root}/{folder}".removeprefix("file:")) for f in files if f.endswith(".parquet"))

    for name, parts in (("whole", 1), ("parted", 2)):
        wh.replace(RAW, name, rows, "id", parts)
        assert wh.row_count(RAW, name) == 100_000
        assert size(f"{RAW}/{name}") < 0.7 * size("plain")
