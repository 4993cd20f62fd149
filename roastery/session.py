"""Session helpers: shared work folders and lineage cuts.

Everything that must survive the loss of an executor is written below the shared
folder named by the session's checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``).  Library code never falls back to a
machine-local temporary folder; callers that run locally (tests, command line)
set a checkpoint directory first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Raises ``RuntimeError`` when the session has none, since writing intermediate
    state to a local disk would not survive executor loss on a cluster.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir() or found
    if not found:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return found.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint directory, setting ``fallback`` only when none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        sc.setCheckpointDir(configured or fallback)
    return checkpoint_dir(spark)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint directory for one run of a job."""
    return f"{checkpoint_dir(spark)}/roastery/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    Used where a plan is consumed more than once and must give the same rows each
    time (for example after a sampled range partitioning), or where iterative jobs
    would otherwise grow an unbounded lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scale_settings(
    input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20, max_partitions: int = 100_000
) -> dict[str, str]:
    """Session settings sized for a given input volume and cluster.

    Shuffle partitions start at one per ``target_partition_bytes`` of input (at least
    twice the cores, at most ``max_partitions`` to keep map-output bookkeeping small),
    so shuffle partitions fit in executor memory even before aggregation shrinks the
    data; adaptive execution then coalesces small ones and splits skewed ones at run
    time.  Scan splits use the same target size.  For 100 TB on 1000 executors of 8
    cores this starts from the 100,000 cap.
    """
    partitions = min(max_partitions, max(2 * cores, -(-input_bytes // target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes * 2),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
    }


def build_session(
    app_name: str = "roastery",
    master: str | None = None,
    checkpoint: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs are designed around.

    Adaptive execution re-plans joins at run time: a side whose measured size is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold`` is broadcast, larger ones stay
    sort-merge joins, and skewed partitions (the house-blend product, the wholesale
    customer) are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (settings or {}).items():
        builder = builder.config(key, value)
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    spark = builder.getOrCreate()
    if checkpoint and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint)
    return spark
