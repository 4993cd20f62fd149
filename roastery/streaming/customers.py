"""Customer change feed applied as a stream.

Each micro-batch of changes is merged into the stored customer table, kept as the
base table plus change rows written per batch (see ``CustomerUpserts``).  A batch
writes its change rows as version n, then records n with the highest change_id it
applied.  The batch merge (``merge_feed``) uses the same store, applying only
changes above that mark.  A replayed batch reads only earlier versions and
overwrites its own, and changes already reflected in the state lose to it, so
redeliveries and restarts change nothing.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roastery.operators import history

BATCH = "_batch"

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        *[T.StructField(c, T.StringType()) for c in history.CUSTOMER_ATTRIBUTES],
    ]
)


class CustomerUpserts:
    """The customer table kept as a base table plus per-batch change rows (merge-on-read).

    Batch n writes, as version n, only the rows of customers whose winning change in
    the batch beats the version already applied: the new record, or a tombstone for
    a delete.  Readers take, per customer, the newest change row, and the base rows
    of customers never changed.  A batch costs work in proportion to its changes
    and the customers they touch, not to the size of the customer table.
    """

    def __init__(self, spark: SparkSession, base: DataFrame, root: str):
        self.spark = spark
        self.base = base
        self.root = root.rstrip("/")

    @property
    def _deltas_dir(self) -> str:
        return f"{self.root}/changes"

    def _delta_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField("customer_id", T.StringType())]
            + [T.StructField(c, T.StringType()) for c in history.CUSTOMER_ATTRIBUTES]
            + [
                T.StructField(history.VERSION_AT, T.TimestampType()),
                T.StructField(history.VERSION_ID, T.LongType()),
                T.StructField(history.DELETED, T.BooleanType()),
                T.StructField(BATCH, T.LongType()),
            ]
        )

    def _commits(self) -> list[dict]:
        try:
            rows = self.spark.read.text(f"{self.root}/commits/*").collect()
        except AnalysisException:
            return []
        return sorted((json.loads(r["value"]) for r in rows), key=lambda c: c["version"])

    def _committed(self) -> list[int]:
        return [c["version"] for c in self._commits()]

    def applied_change_id(self) -> int | None:
        """The highest change_id merged into the stored state so far."""
        ids = [c["max_change_id"] for c in self._commits() if c.get("max_change_id") is not None]
        return max(ids) if ids else None

    def next_version(self) -> int:
        versions = self._committed()
        return versions[-1] + 1 if versions else 0

    def _deltas(self, before: int | None = None) -> DataFrame | None:
        versions = [v for v in self._committed() if before is None or v < before]
        if not versions:
            return None
        try:
            deltas = self.spark.read.schema(self._delta_schema()).parquet(self._deltas_dir)
        except AnalysisException:
            return None
        return deltas.where(F.col(BATCH).isin(*versions))

    def process(self, changes: DataFrame, batch_id: int) -> None:
        winners = history.winning_changes(changes)
        prior = self._deltas(before=batch_id)
        if prior is None:
            applied = winners.select("customer_id").where(F.lit(False)).withColumn(
                "v", F.struct(F.lit(None).cast("timestamp").alias(history.VERSION_AT),
                              F.lit(None).cast("bigint").alias(history.VERSION_ID))
            )
        else:
            touched = prior.join(winners.select("customer_id"), "customer_id", "left_semi")
            applied = touched.groupBy("customer_id").agg(
                F.max(F.struct(history.VERSION_AT, history.VERSION_ID)).alias("v")
            )
        rows = history.change_rows(history.newer_changes(winners, applied)).withColumn(BATCH, F.lit(batch_id))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(
            self._deltas_dir
        )
        top = changes.select(F.max("change_id")).first()[0]
        record = json.dumps({"version": batch_id, "max_change_id": None if top is None else int(top)})
        marker = self.spark.range(0, 1, 1, 1).select(F.lit(record).alias("value"))
        marker.write.mode("overwrite").text(f"{self.root}/commits/v={batch_id}")

    def merge_feed(self, changes: DataFrame) -> DataFrame:
        """Merge the changes not yet applied (change_id above the stored mark) as the next version.

        The feed is delivered in change_id order, so the mark is where a stopped or
        repeated run resumes; redelivered copies of applied changes are skipped.
        """
        mark = self.applied_change_id()
        pending = changes if mark is None else changes.where(F.col("change_id") > F.lit(mark))
        self.process(pending, self.next_version())
        return self.current()

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def current(self) -> DataFrame:
        """The customer table after every committed batch."""
        base = history.customer_state(self.base)
        deltas = self._deltas()
        if deltas is None:
            return history.current_customers(base)
        newest = deltas.groupBy("customer_id").agg(
            F.max_by(F.struct(*history.CUSTOMER_ATTRIBUTES, history.DELETED),
                     F.struct(history.VERSION_AT, history.VERSION_ID)).alias("r")
        ).select("customer_id", "r.*")
        changed = newest.where(~F.col(history.DELETED)).select(*history.CUSTOMER_COLUMNS)
        untouched = base.join(newest.select("customer_id"), "customer_id", "left_anti").select(*history.CUSTOMER_COLUMNS)
        return untouched.unionByName(changed)


def read_change_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir).select(*CHANGE_SCHEMA.names)
