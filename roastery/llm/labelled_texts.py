"""Bounded samples of labelled documents that classifiers learn from."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for documents kept for testing: every fifth by the CRC-32 of the id's digits; null ids are not."""
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == 0, F.lit(False))


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, longest: int = 200_000
) -> pa.Table:
    """(text, label) of up to ``per_class`` learning documents of each class.

    The sample is fixed by the ids' hashes.  Held-out ids, null ids and labels, ids
    labelled both ways and texts over ``longest`` characters are not learned from.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .select("doc_id", "label")
    )
    order = F.xxhash64("doc_id")
    chosen = known.where("label = 1").orderBy(order, "doc_id").limit(per_class).unionByName(
        known.where("label = 0").orderBy(order, "doc_id").limit(per_class)
    )
    texts = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # 2 * per_class rows at most
        .where(F.col("text").isNotNull() & (F.length("text") <= longest))
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.first("label").alias("label"))
    )
    return texts.select("doc_id", "text", "label").toArrow().sort_by("doc_id").select(["text", "label"])
