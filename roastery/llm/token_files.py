"""Token-id files of a whole corpus, compressed by a grammar per shard.

A folder of token files holds two Parquet tables.  ``shards`` has a row for each run of
documents in order, about four megabytes of text each: the documents' ids and token counts
and the grammar of their token ids.  ``parts`` says how many tokens come before each part,
so that every token of the corpus has a number.  Any stretch of a shard can be decoded
without the rest, since the lengths of all expansions are stored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm.grammar_codes import Grammar, compress, expand, expand_between
from roastery.llm.token_pieces import default_tokenizer, text_tokenizer
from roastery.llm.word_arrays import text_slices

SHARDS = (
    "part int, shard int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "first_rule long, rules binary, rule_tokens binary, symbols binary"
)


def _planes(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers as all lowest bytes, then all second ones, and so on; the last planes compress to almost nothing."""
    return np.ascontiguousarray(values.astype("<u4").reshape(-1, 1).view(np.uint8).T).tobytes()


def _integers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _grammar(shard: dict) -> Grammar:
    return Grammar(_integers(shard["symbols"]), shard["first_rule"], _integers(shard["rules"]).reshape(-1, 2), _integers(shard["rule_tokens"]))


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2) -> None:
    """Write the token ids of all documents to a new folder, in ascending order of doc_id.

    Each document is its byte-level BPE ids and ``end_id``; a null or empty text is the end
    id alone.  Null ids come first.  Rows that share a doc_id are written each, in the order
    of their texts' hashes.  An empty table gives files without shards.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()
    end = np.uint32(end_id).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, part, start, shard = text_tokenizer(tokenizer_file), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for slice_ in text_slices(batch):
                texts = [ids + end for ids in tokenizer.encode(slice_.column("text"))]
                counts = [len(ids) // 4 for ids in texts]
                grammar = compress(np.frombuffer(b"".join(texts), dtype="<u4"))
                row = {
                    "part": part, "shard": shard, "start": start, "n_tokens": sum(counts),
                    "doc_ids": slice_.column("doc_id").to_pylist(), "doc_tokens": counts,
                    "first_rule": grammar.first_rule, "rules": _planes(grammar.rules.ravel()),
                    "rule_tokens": _planes(grammar.lengths), "symbols": _planes(grammar.symbols),
                }
                yield pa.RecordBatch.from_pylist([row], schema=_SHARD_TYPES)
                start, shard = start + row["n_tokens"], shard + 1

    order = [F.col("doc_id"), F.xxhash64("text")]
    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chosen.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, SHARDS).write.parquet(f"{path}/shards")
    spark = documents.sparkSession
    # One row per part, so no more than the write had tasks.
    totals = spark.read.schema(SHARDS).parquet(f"{path}/shards").groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = np.cumsum([0, *(r.n for r in totals)]).tolist()
    parts = [(r.part, n) for r, n in zip(totals, before, strict=False)]
    spark.createDataFrame(parts, "part int, before long").coalesce(1).write.parquet(f"{path}/parts")


_SHARD_TYPES = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("first_rule", pa.int64()),
    ("rules", pa.binary()), ("rule_tokens", pa.binary()), ("symbols", pa.binary()),
])
_DOCUMENT_TYPES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None, with_ids: bool = True) -> DataFrame:
    """Documents decoded from their files: doc_id, start, n_tokens, ids_crc32 and ids.

    ``start`` is the number of tokens of all documents before this one, ``ids`` are
    little-endian unsigned 32-bit integers and ``ids_crc32`` is their checksum.  With
    ``doc_ids``, a short list, only shards that hold one of them are read, and only those
    documents' stretches are decoded.  ``with_ids=False`` leaves the ids out.
    """
    shards = spark.read.schema(SHARDS).parquet(f"{path}/shards")
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        shards = shards.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, sorted(wanted))).cast("array<long>")))
    parts = spark.read.schema("part int, before long").parquet(f"{path}/parts")
    placed = shards.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))  # one row per writing task

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = batch.slice(i, 1).to_pylist()[0]
                grammar, rows, stop = _grammar(shard), [], 0
                ids = None if wanted else memoryview(expand(grammar).tobytes())
                for doc, count in zip(shard["doc_ids"], shard["doc_tokens"], strict=True):
                    start, stop = stop, stop + count
                    if wanted is None or doc in wanted:
                        own = ids[4 * start : 4 * stop] if ids is not None else expand_between(grammar, start, stop).tobytes()
                        rows.append((doc, shard["start"] + start, count, zlib.crc32(own), bytes(own) if with_ids else None))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _DOCUMENT_TYPES.types, strict=True)], schema=_DOCUMENT_TYPES)

    columns = "start", "doc_ids", "doc_tokens", "first_rule", "rules", "rule_tokens", "symbols"
    found = placed.select(*columns).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    return found if with_ids else found.drop("ids")
