"""The language-model data operators over a folder of Parquet tables.

Each job takes ``(spark, source_dir)`` and applies its operator to the whole table with
production parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm import near_duplicates as near
from roastery.llm import nearest_vectors as search
from roastery.llm import packing, piece_codes, quality, surrogates, token_files, toxicity, url_rules
from roastery.llm import ranked_search as lexical
from roastery.llm import repeated_passages as passages
from roastery.llm import vector_duplicates as duplicates
from roastery.session import new_work_dir
from roastery.sources.tables import read_source


def piece_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    encoded = piece_codes.encode_pieces(read_source(spark, source_dir, "documents"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def sequence_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    return packing.pack_documents(read_source(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deciding rule and the verdict for every page's url."""
    return url_rules.judge_urls(read_source(spark, source_dir, "pages"), url_rules.rule_table(spark))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and prediction of every document."""
    return quality.quality_scores(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    return toxicity.toxicity_scores(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other embeddings of every embedding whose id is divisible by 50."""
    vectors = read_source(spark, source_dir, "embeddings")
    return search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def vector_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.9 or more."""
    return duplicates.vector_duplicates(read_source(spark, source_dir, "embeddings"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that remain without passages of 50 words from earlier documents."""
    kept = passages.remove_repeated_passages(read_source(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near.near_duplicates(read_source(spark, source_dir, "documents"))


def private_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal data replaced under the session's key; fails if two entities share a surrogate."""
    replaced = surrogates.with_surrogates(read_source(spark, source_dir, "documents"), surrogates.session_key(spark))
    if not surrogates.clashes(replaced).isEmpty():
        raise RuntimeError("two entities have the same surrogate")
    return replaced.select("doc_id", F.size("entities").alias("n_entities"), "text", "entities")


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files and check them off from there."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_source(spark, source_dir, "documents"), path)
    return token_files.read_token_files(spark, path, with_ids=False)


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    return lexical.ranked_search(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))
