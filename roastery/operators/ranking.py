"""Exact global positions without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.  Here the
rows are range-partitioned on the sort key instead (partition i holds only keys
below partition i+1's), sorted within partitions and checkpointed so the partition
contents are fixed.  Partition sizes (one number per partition) give each partition's
offset, and a vectorised pass over each partition adds the running position.  The
only data leaving the executors is the list of partition sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastery.session import cut_lineage

_PART = "_range_part"


def with_global_position(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based position in the total order ``order_by`` (which should be unique)."""
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn(_PART, F.spark_partition_id())
    ranged = cut_lineage(ranged)
    sizes = {r[_PART]: r["n"] for r in ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets: dict[int, int] = {}
    running = 0
    for part in sorted(sizes):
        offsets[part] = running
        running += sizes[part]

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = 0
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{name: pd.Series([], dtype="int64")})
                continue
            base = offsets[int(pdf[_PART].iloc[0])]
            pos = base + seen + np.arange(1, len(pdf) + 1, dtype="int64")
            seen += len(pdf)
            yield pdf.assign(**{name: pos})

    schema = T.StructType(ranged.schema.fields + [T.StructField(name, T.LongType(), False)])
    return ranged.mapInPandas(number, schema).drop(_PART)
