"""Layered Parquet tables under one warehouse root.

The root is a shared folder (HDFS, object store or a cluster file system) passed by the
caller.  Every write of a table goes to a new ``load=`` folder below
``<root>/<layer>/<name>``, so other tools can read a table that was only appended to as it
lies.  Which folders make up a table, and its schema, stands in the list of tables, a small
numbered file below ``<root>/_tables``.  Readers see the newest list, so they switch to
finished folders in one step, for one table or for several at once, and a write that stops
half way leaves the old tables readable.  One job at a time may publish to a warehouse.

Tables can be cut into parts by a key.  Then a change rewrites only the parts that it
touches, and the others keep their files.

Run bookkeeping (which stages and models a run id has finished) is kept as small marker
files under ``<root>/_runs/<run_id>``, written only after the data they describe.
"""

from __future__ import annotations

import json
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RAW = "raw"
LAYERS = ("raw", "staging", "intermediate", "marts")
PART = "_part"
TABLE_LIST = "_tables"

# Packs the long row and order ids, which differ little from row to row, better than Spark's default.
COMPRESSION = "zstd"


class SchemaConflict(ValueError):
    """An appended load changes the type of an existing column."""


class SharedFiles:
    """Small text files in any file system that Spark reaches."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        place = self.jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.conf), place

    def names(self, folder: str) -> list[str]:
        files, place = self._at(folder)
        return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []

    def read(self, path: str) -> str:
        files, place = self._at(path)
        stream = files.open(place)
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(self, path: str, text: str) -> None:
        """Write a file that appears under its name only when it is whole."""
        folder, name = path.rsplit("/", 1)
        files, place = self._at(f"{folder}/.{name}.{uuid.uuid4().hex[:8]}")
        stream = files.create(place)
        stream.write(bytearray(text.encode()))
        stream.close()
        if not files.rename(place, self._at(path)[1]):
            raise OSError(f"cannot write {path}")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = SharedFiles(spark)
        self._publishing = threading.Lock()

    # --- the list of tables -----------------------------------------------------

    def listing(self) -> dict:
        """The newest list: ``tables`` by layer and name, and the ``marks`` of the jobs that published them."""
        versions = [n for n in self.files.names(f"{self.root}/{TABLE_LIST}") if n.endswith(".json")]
        if not versions:
            return {"version": 0, "tables": {}, "marks": {}}
        return json.loads(self.files.read(f"{self.root}/{TABLE_LIST}/{versions[-1]}"))

    def publish(self, tables: dict[tuple[str, str], dict], **marks: str) -> None:
        """Let readers see these written tables from now on, all at once."""
        with self._publishing:
            listing = self.listing()
            listing["tables"] |= {f"{layer}/{name}": table for (layer, name), table in tables.items()}
            listing["marks"] |= marks
            self._write_listing(listing)

    def _write_listing(self, listing: dict) -> None:
        listing["version"] += 1
        self.files.write(f"{self.root}/{TABLE_LIST}/{listing['version']:010d}.json", json.dumps(listing))

    # --- tables -------------------------------------------------------------

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str) -> dict | None:
        """What the list says about a table: schema, key, number of parts and (part, folder) pairs."""
        return self.listing()["tables"].get(f"{layer}/{name}")

    def exists(self, layer: str, name: str) -> bool:
        return self.table(layer, name) is not None

    def rows_of(self, table: dict, parts: set[int] | None = None) -> DataFrame:
        """The rows of a written table, or of some of its parts, whether it is published yet or not.

        Columns that came with a later load read as NULL in earlier files.
        """
        schema = StructType.fromJson(table["schema"])
        folders = [f"{self.root}/{folder}" for part, folder in table["folders"] if parts is None or part in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, layer: str, name: str) -> DataFrame:
        """A stored table."""
        table = self.table(layer, name)
        if table is None:
            raise LookupError(f"no table {layer}.{name} in {self.root}")
        return self.rows_of(table)

    def write(self, layer: str, name: str, df: DataFrame, key: str | None = None, parts: int = 1) -> dict:
        """Write a table's rows to a new folder; readers see them once the returned entry is published."""
        folder = f"{layer}/{name}/load={uuid.uuid4().hex[:12]}"
        table = {"schema": df.schema.jsonValue(), "key": key, "parts": parts}
        if parts == 1:
            df.write.parquet(f"{self.root}/{folder}", compression=COMPRESSION)
            return table | {"folders": [[0, folder]]}
        parted = df.withColumn(PART, part_of(key, parts))
        # Rows of a part come together, in several tasks if there are many.
        parted.hint("rebalance", F.col(PART)).write.partitionBy(PART).parquet(f"{self.root}/{folder}", compression=COMPRESSION)
        found = [n for n in self.files.names(f"{self.root}/{folder}") if n.startswith(f"{PART}=")]
        return table | {"folders": [[int(n.split("=")[1]), f"{folder}/{n}"] for n in found]}

    def replace(self, layer: str, name: str, df: DataFrame, key: str | None = None, parts: int = 1) -> None:
        """Fully replace a table: readers see nothing from an earlier write any more."""
        self.publish({(layer, name): self.write(layer, name, df, key, parts)})

    def extended(self, layer: str, name: str, df: DataFrame) -> dict:
        """Write a load and return the table with it, widened by columns that the load brings.

        A load that changes an existing column's type is rejected before anything is written.
        """
        table = self.table(layer, name)
        if table is None:
            return self.write(layer, name, df)
        fields = {f.name: f for f in StructType.fromJson(table["schema"]).fields}
        for f in df.schema.fields:
            if f.name in fields and fields[f.name].dataType != f.dataType:
                raise SchemaConflict(f"{layer}.{name}.{f.name}: {fields[f.name].dataType.simpleString()} -> {f.dataType.simpleString()}")
        added = self.write(layer, name, df, table["key"], table["parts"])
        schema = StructType([*fields.values(), *(f for f in df.schema.fields if f.name not in fields)])
        return table | {"schema": schema.jsonValue(), "folders": table["folders"] + added["folders"]}

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        """Append a load, widening the table when the load brings new columns."""
        self.publish({(layer, name): self.extended(layer, name, df)})

    def clear_unlisted(self) -> None:
        """Empty every table folder that the newest list no longer names, so that no earlier copy of a row stays in storage.

        Only folders that earlier lists or writes of this warehouse made are looked at; they
        are overwritten by empty tables.  Readers of an earlier list lose their rows.
        """
        listing = self.listing()
        listed = {folder for table in listing["tables"].values() for _, folder in table["folders"]}
        known = listed | set(listing.get("cleared", []))
        loads = [f"{name}/{load}" for name in listing["tables"] for load in self.files.names(f"{self.root}/{name}")]
        inner = {load: [f"{load}/{n}" for n in self.files.names(f"{self.root}/{load}") if n.startswith(f"{PART}=")] for load in loads}
        stale = [folder for load in loads for folder in inner[load] or [load] if folder not in known]
        with ThreadPoolExecutor(max_workers=16) as pool:
            list(pool.map(lambda folder: self.spark.range(0, 0, 1, 1).write.mode("overwrite").parquet(f"{self.root}/{folder}"), stale))
        with self._publishing:
            self._write_listing(self.listing() | {"cleared": sorted(known - listed | set(stale))})

    def row_count(self, layer: str, name: str) -> int:
        return self.read(layer, name).count()

    # --- run bookkeeping ------------------------------------------------------

    def mark_done(self, run_id: str, kind: str, item: str, **details) -> None:
        """Record that ``item`` of ``kind`` finished in ``run_id`` (after its data is committed)."""
        record = json.dumps({"item": item, **{k: str(v) for k, v in details.items()}})
        if item not in self.done(run_id, kind):
            self.files.write(f"{self.root}/_runs/{run_id}/{kind}/{item}", record)

    def done(self, run_id: str, kind: str) -> set[str]:
        """Items of ``kind`` recorded as finished in ``run_id``."""
        return {n for n in self.files.names(f"{self.root}/_runs/{run_id}/{kind}") if not n.startswith(".")}


def part_of(key: str, parts: int) -> Column:
    """The part of a table that holds the rows of a key."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
