"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roastery.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder every executor can read, and return a DataFrame reading it.

    Costly steps that several later steps use run once this way, and a lost executor
    takes none of their result with it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, more: str) -> StructType:
    """The columns of ``df`` followed by others in DDL form."""
    return StructType(df.schema.fields + StructType.fromDDL(more).fields)
