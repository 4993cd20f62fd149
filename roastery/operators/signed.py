"""Changes of a table as rows with signed counts.

A signed row says how many copies of it a table gains (a positive count) or loses.
Repeated rows and NULLs count like any others, so applying the difference of two tables
to the first gives exactly the second.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"


def _net(rows: DataFrame) -> DataFrame:
    columns = [c for c in rows.columns if c != COPIES]
    return rows.groupBy(*columns).agg(F.sum(COPIES).alias(COPIES))


def _repeated(rows: DataFrame) -> DataFrame:
    """Each row as often as its count says."""
    columns = [c for c in rows.columns if c != COPIES]
    return rows.select(*columns, F.explode(F.sequence(F.lit(1), F.col(COPIES))).alias(COPIES)).drop(COPIES)


def difference(removed: list[DataFrame], added: list[DataFrame]) -> DataFrame:
    """The signed rows that remain when rows removed and added again cancel out."""
    counted = [df.withColumn(COPIES, F.lit(sign).cast("long")) for sign, dfs in ((-1, removed), (1, added)) for df in dfs]
    return _net(reduce(DataFrame.unionByName, counted)).where(F.col(COPIES) != 0)


def gained(signed: DataFrame) -> DataFrame:
    return _repeated(signed.where(F.col(COPIES) > 0))


def lost(signed: DataFrame) -> DataFrame:
    return _repeated(signed.where(F.col(COPIES) < 0).withColumn(COPIES, -F.col(COPIES)))


def applied(rows: DataFrame, signed: DataFrame) -> DataFrame:
    """``rows`` with their signed changes."""
    return _repeated(_net(rows.withColumn(COPIES, F.lit(1).cast("long")).unionByName(signed)).where(F.col(COPIES) > 0))


def matching(rows: DataFrame, keys: DataFrame, column: Column | str) -> DataFrame:
    """Rows whose ``column`` is among the one-column ``keys``; NULL matches NULL."""
    wanted = keys.toDF("_key").distinct()
    own = F.col(column) if isinstance(column, str) else column
    return rows.join(wanted, own.eqNullSafe(F.col("_key")), "left_semi")
