"""Structured Streaming over order lines landing as files.

Order-line files land in a folder as the source system exports them, roughly in
``recorded_at`` order.  The jobs here read that folder as a stream:

* ``start_raw_ingest``  -- typed lines into the raw layer through the Parquet file sink,
  whose commit log makes each micro-batch's files visible exactly once, across restarts.
* ``IncrementalMart``   -- keeps a mart (daily profitability or monthly roast sales)
  equal to its batch definition over all lines so far.  Each micro-batch adds its
  own sums to the keys it touched and counts only order ids not counted before,
  reading just the stored order ids of the months it touches; late lines, however
  late, update their own day or month, and distinct counts stay exact across
  micro-batches.  Storage is merge-on-read and replays are idempotent.
* ``watermarked_daily_counts`` -- an event-time aggregation with a watermark that
  finalises days and drops lines that arrive too late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roastery.functions.dates import month_start
from roastery.operators import marts, staging
from roastery.operators.raw import ORDER_HINTS, apply_type_hints

ORDER_LINE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("coffee_type", T.StringType()),
        T.StructField("roast_type", T.StringType()),
        T.StructField("size", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

BATCH = "_batch"
PERIOD = "_period"


def read_order_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir).select(*ORDER_LINE_SCHEMA.names)


def start_raw_ingest(stream: DataFrame, raw_dir: str, checkpoint: str) -> StreamingQuery:
    """Typed order lines into a raw Parquet table; drains what has landed, then stops."""
    typed = apply_type_hints(stream, ORDER_HINTS)
    return (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(raw_dir)
    )


def _any_of(col: F.Column, values: set) -> F.Column:
    """``col`` is one of ``values``, NULL included when ``values`` holds None."""
    known = [v for v in values if v is not None]
    cond = col.isin(*known) if known else F.lit(False)
    return cond | col.isNull() if None in values else cond


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


@dataclass(frozen=True)
class MartSpec:
    """What an incrementally kept mart computes from enriched order lines.

    ``keys``: output key columns and their expressions; ``sums``: measure columns,
    the expression summed and the published type; ``distinct``: the column counting
    distinct order ids per key.
    """

    keys: tuple[tuple[str, Callable[[], F.Column]], ...]
    sums: tuple[tuple[str, Callable[[], F.Column], str], ...]
    distinct: str
    schema: T.StructType


class IncrementalMart:
    """A mart kept equal to its batch definition over all lines seen, one batch at a time.

    A batch contributes its own sums; NULL-aware addition (``sum`` skips NULLs and is
    NULL only when every input is) keeps them exact.  Distinct order counts stay
    exact through a store of the (key, order_id) pairs already counted: only pairs
    not yet stored add to the count.  The pair store is partitioned by order month
    and batch, so a batch reads just the months it touches.

    Storage is merge-on-read: each batch writes the new rows of the keys it touched as
    one version (a partition keyed by batch id) and readers take each key's newest
    version.  Keys a batch did not touch are never rewritten.  A replayed batch reads
    only versions and pairs of earlier batches and overwrites its own partitions, so
    replays after a failure neither lose nor double anything.
    """

    def __init__(self, spark: SparkSession, stg_products: DataFrame, root: str, spec: MartSpec):
        self.spark = spark
        self.stg_products = stg_products
        self.pairs_dir = f"{root}/counted_orders"
        self.mart_dir = f"{root}/versions"
        self.spec = spec

    @property
    def key_names(self) -> list[str]:
        return [k for k, _ in self.spec.keys]

    def _pairs_schema(self) -> T.StructType:
        key_fields = [self.spec.schema[k] for k in self.key_names]
        return T.StructType(
            [*key_fields, T.StructField("order_id", T.StringType()), T.StructField(PERIOD, T.DateType()),
             T.StructField(BATCH, T.LongType())]
        )

    def _versions(self) -> DataFrame:
        schema = T.StructType(self.spec.schema.fields + [T.StructField(BATCH, T.LongType())])
        return self.spark.read.schema(schema).parquet(self.mart_dir)

    def _newest(self, versions: DataFrame) -> DataFrame:
        ranked = versions.withColumn("_newest", F.max(BATCH).over(Window.partitionBy(*self.key_names)))
        return ranked.where(F.col(BATCH) == F.col("_newest")).drop("_newest")

    def _same_keys(self, left: DataFrame, right: DataFrame) -> F.Column:
        cond = None
        for k in self.key_names:
            term = left[k].eqNullSafe(right[k])
            cond = term if cond is None else cond & term
        return cond

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = marts.int_orders_enriched(staging.stg_orders(apply_type_hints(batch, ORDER_HINTS)), self.stg_products)
        keyed = lines.select(
            *[expr().alias(k) for k, expr in self.spec.keys],
            "order_id",
            *[expr().alias(name) for name, expr, _ in self.spec.sums],
            month_start("order_date").alias(PERIOD),
        )
        months = [r[PERIOD] for r in keyed.select(PERIOD).distinct().collect()]
        if not months:
            return
        batch_sums = keyed.groupBy(*self.key_names).agg(*[F.sum(n).alias(n) for n, _, _ in self.spec.sums])
        pairs = keyed.where(F.col("order_id").isNotNull()).select(*self.key_names, "order_id", PERIOD).distinct()
        if self._has(self.pairs_dir):
            counted = self.spark.read.schema(self._pairs_schema()).parquet(self.pairs_dir).where(
                _any_of(F.col(PERIOD), set(months)) & (F.col(BATCH) < batch_id)
            )
            cond = self._same_keys(pairs, counted) & (pairs["order_id"] == counted["order_id"])
            pairs = pairs.join(counted, cond, "left_anti")
        _overwrite_partitions(pairs.withColumn(BATCH, F.lit(batch_id)), self.pairs_dir, PERIOD, BATCH)
        new_orders = (
            self.spark.read.schema(self._pairs_schema()).parquet(self.pairs_dir)
            .where(_any_of(F.col(PERIOD), set(months)) & (F.col(BATCH) == batch_id))
            .groupBy(*self.key_names).agg(F.count(F.lit(1)).alias(self.spec.distinct))
        )
        parts = [batch_sums, new_orders]
        if self._has(self.mart_dir):
            prior = self._newest(self._versions().where(F.col(BATCH) < batch_id)).drop(BATCH)
            touched = batch_sums.select(*self.key_names)
            parts.append(prior.join(touched, self._same_keys(prior, touched), "left_semi"))
        stacked = parts[0]
        for part in parts[1:]:
            stacked = stacked.unionByName(part, allowMissingColumns=True)
        merged = stacked.groupBy(*self.key_names).agg(
            *[F.sum(n).cast(t).alias(n) for n, _, t in self.spec.sums],
            F.coalesce(F.sum(self.spec.distinct), F.lit(0)).cast("bigint").alias(self.spec.distinct),
        )
        out = merged.select(*self.spec.schema.names).withColumn(BATCH, F.lit(batch_id))
        _overwrite_partitions(out.coalesce(1), self.mart_dir, BATCH)

    def _has(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path)
            return True
        except AnalysisException:
            return False

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def read(self) -> DataFrame:
        """The mart: each key's newest version, columns in their published order."""
        return self._newest(self._versions()).select(*self.spec.schema.names)

    def compact(self, target: str) -> None:
        """Write the current mart as one snapshot (for readers that cannot merge versions)."""
        self.read().write.mode("errorifexists").parquet(target)


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("total_daily_sales", T.DecimalType(38, 2)),
        T.StructField("total_daily_quantity", T.LongType()),
        T.StructField("total_daily_profit", T.DecimalType(38, 2)),
        T.StructField("total_daily_orders", T.LongType()),
    ]
)
MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("sales_month", T.DateType()),
        T.StructField("roast_type", T.StringType()),
        T.StructField("number_of_orders", T.LongType()),
        T.StructField("total_quantity_sold", T.LongType()),
        T.StructField("total_monthly_sales", T.DecimalType(38, 2)),
    ]
)

DAILY_SPEC = MartSpec(
    keys=(("order_date", lambda: F.col("order_date")),),
    sums=(
        ("total_daily_sales", lambda: F.col("total_sales"), "decimal(38,2)"),
        ("total_daily_quantity", lambda: F.col("quantity"), "bigint"),
        ("total_daily_profit", lambda: F.col("profit"), "decimal(38,2)"),
    ),
    distinct="total_daily_orders",
    schema=DAILY_SCHEMA,
)
MONTHLY_SPEC = MartSpec(
    keys=(("sales_month", lambda: month_start("order_date")), ("roast_type", lambda: F.col("roast_type"))),
    sums=(
        ("total_quantity_sold", lambda: F.col("quantity"), "bigint"),
        ("total_monthly_sales", lambda: F.col("total_sales"), "decimal(38,2)"),
    ),
    distinct="number_of_orders",
    schema=MONTHLY_SCHEMA,
)


def daily_sales_mart(spark: SparkSession, stg_products: DataFrame, root: str) -> IncrementalMart:
    """Daily profitability kept incrementally (per-line profit, as the batch mart)."""
    return IncrementalMart(spark, stg_products, root, DAILY_SPEC)


def monthly_roast_mart(spark: SparkSession, stg_products: DataFrame, root: str) -> IncrementalMart:
    """Monthly sales per roast kept incrementally."""
    return IncrementalMart(spark, stg_products, root, MONTHLY_SPEC)


def _event_time(order_date: F.Column) -> F.Column:
    """The order's wall-clock time read as UTC, as a timestamp."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), order_date)
    return F.timestamp_micros(micros)


def _plausible() -> F.Column:
    """False for lines without a date and for those dated over a day after they were recorded."""
    latest = F.col("recorded_at") + F.expr("INTERVAL 1 DAY")
    return F.coalesce(_event_time(F.col("order_date")) <= latest, F.lit(False))


def watermarked_daily_counts(stream: DataFrame, delay: str = "7 days") -> DataFrame:
    """Lines per order day, emitted once the watermark passes the day; later lines are dropped.

    Lines dated after the moment they were recorded cannot be real orders (mistyped
    future years); they are left out before the watermark so that one of them cannot
    push event time years ahead and finalise every open day at once.
    ``start_undated_intake`` keeps them in a table of their own.
    """
    plausible = stream.where(_plausible()).withColumn("event_time", _event_time(F.col("order_date")))
    counted = plausible.withWatermark("event_time", delay).groupBy(F.window("event_time", "1 day")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    day = F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    return counted.select(day.alias("order_day"), "lines")


def start_watermarked_intake(stream: DataFrame, out_dir: str, checkpoint: str, delay: str = "7 days") -> StreamingQuery:
    return (
        watermarked_daily_counts(stream, delay)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_dir)
    )


def start_undated_intake(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep the lines that no day counts, because their date is missing or lies ahead, for correction at the source."""
    return (
        stream.where(~_plausible())
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_dir)
    )
