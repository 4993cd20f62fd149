"""Prepares a document corpus for language-model training, from raw texts to packed sequences.

Each stage takes ``(spark, docs, source_dir)``, works on every row that the stage before
kept, and returns documents again; the last returns the places of their tokens in training
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm.near_duplicates import near_duplicates
from roastery.llm.packing import pack_documents
from roastery.llm.repeated_passages import remove_repeated_passages
from roastery.llm.storage import stored
from roastery.llm.surrogates import session_key, with_surrogates
from roastery.llm.toxicity import toxicity_scores
from roastery.sources.tables import read_source


def _whole(docs: DataFrame) -> DataFrame:
    """doc_id, text and the whole row as ``document``, so that no column can clash with an operator's."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity network, learned from the folder's labelled documents, doesn't reject.

    Null and empty texts are judged like any others; without labels of both classes all stay.
    """
    scored = toxicity_scores(_whole(docs), read_source(spark, source_dir, "labels"), keep=("doc_id", "document"))
    return scored.where("predicted = 0").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id.

    Texts that share a doc_id are documents of their own; all but one of them are compared
    under a number made from their hash, so that none is dropped for another's copies.
    Repeated rows are copies too; null texts and documents without doc_id stay.
    """
    content, whole = F.xxhash64("text"), _whole(docs)
    known = whole.where("doc_id is not null")
    texts = known.groupBy("doc_id").agg(F.min(content).alias("first"), F.max(content).alias("last"))
    shared = stored(texts.where("first < last").select("doc_id", "first"), "shared-ids")
    # Made numbers lie above 2^62, so the smallest id of a class stays a given one where there is any.
    made = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    number = F.when(content != F.col("first"), made).otherwise(F.col("doc_id").cast("long"))
    numbered = known.join(shared, "doc_id", "left").withColumn("number", number)
    gone = near_duplicates(numbered.select(F.col("number").alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias("number")).distinct()
    with_id = numbered.join(gone, "number", "left_anti").dropDuplicates(["doc_id", "text"])
    return with_id.select("document.*").unionByName(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of 50 words from earlier ones; those left without any word go.

    Null and short texts and documents without doc_id stay as they are.
    """
    kept = remove_repeated_passages(_whole(docs), keep=("document",)).where("n_removed = 0 or kept_text != ''")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.select(*[
        F.when(F.col("n_removed") > 0, changed[c]).otherwise(F.col("document")[c]).alias(c) if c in changed else F.col("document")[c].alias(c)
        for c in docs.columns
    ])


def replace_private_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with surrogates for personal data, under the key that the session sets or else a random one; null texts stay null."""
    others = F.struct([c for c in docs.columns if c != "text"]).alias("rest")
    replaced = with_surrogates(docs.select("text", others), session_key(spark), keep=("rest",))
    return replaced.select("text", "rest.*").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 tokens: their ids and where they stand."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeated_passages),
    ("personal data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's documents, each stage's result written and read again.

    Columns beyond those of documents are kept up to the last stage, whatever their names.
    An empty table gives an empty result.
    """
    docs = read_source(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, source_dir), f"corpus-stage-{number}")
    return docs
