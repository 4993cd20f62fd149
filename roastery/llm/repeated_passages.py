"""Removal of passages that an earlier document already has.

Documents are parsed relative to all others in the manner of Lempel and Ziv.  Each text is
cut into overlapping phrases at content-chosen anchors (the smallest hash of ten words
within every window), so equal passages are cut alike wherever they stand and the phrases
of all documents form the reference.  A phrase that an earlier document has whole is a
copied factor.  Where a passage begins or ends its phrases differ, and there every single
window is compared.  Copied factors and windows together are the duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.storage import schema_with, stored
from roastery.llm.word_arrays import mix, run_hashes, signed, split_words, text_slices
from roastery.operators.joins import split_skewed_join

ANCHOR = 10
HOT_SHARE = 0.005
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, number: int) -> np.ndarray:
    out = np.full(number, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in every run of ``width`` values, the first among equals."""
    at, span = np.arange(len(values)), 1
    pick = lambda a, b: np.where(values[b] < values[a], b, a)
    while 2 * span <= width:
        at = pick(at[: len(at) - span], at[span:])
        span *= 2
    rest = width - span
    return pick(at[: len(at) - rest], at[rest:]) if rest else at


def phrases(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """(text, anchor hash, phrase hash, first window, last window) of every phrase.

    A phrase is the words of all neighbouring windows that share their anchor.
    """
    words = split_words(texts)
    hashes = words.hashes()
    none = np.empty(0, dtype=np.int64)
    if len(hashes) < window:
        return none, none, none, none, none
    grams = run_hashes(hashes, ANCHOR)
    anchors = _least(grams, window - ANCHOR + 1)
    text = np.repeat(np.arange(len(texts)), words.counts)
    starts = np.flatnonzero(text[: len(text) - window + 1] == text[window - 1 :])
    chosen = anchors[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[starts[1:]] != text[starts[:-1]])
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * _powers(_BASE, len(hashes)))])
    whole = (sums[last + window] - sums[first]) * _powers(_INVERSE, len(hashes))[first]
    anchor = chosen[new]
    shape = (anchor - first).astype(np.uint64) * np.uint64(1 << 20) + (last - first).astype(np.uint64)
    owner, base = text[first], words.first[text[first]]
    return owner, signed(grams[anchor]), signed(mix(whole ^ mix(shape + np.uint64(1)))), first - base, last - base


def _phrase_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                owner, anchor, phrase, first, last = phrases(part.column("text"), window)
                ids, keys = (part.column(c).to_numpy()[owner] for c in ("doc_id", "key"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(keys), pa.array(anchor), pa.array(phrase), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    names=["doc_id", "key", "anchor", "phrase", "first", "last"],
                )

    return rows


def _window_rows(window: int):
    """Hashes of the single windows in the given ranges of each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                runs = run_hashes(words.hashes(), window)
                ranges = part.column("ranges")
                owner = np.repeat(np.arange(part.num_rows), pc.list_value_length(ranges).to_numpy())
                first, last = (ranges.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
                sizes = last - first + 1
                start = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
                owner = np.repeat(owner, sizes)
                ids, keys = (part.column(c).to_numpy()[owner] for c in ("doc_id", "key"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(keys), pa.array(start.astype(np.int32)), pa.array(signed(runs[words.first[owner] + start]))],
                    names=["doc_id", "key", "start", "hash"],
                )

    return rows


def _joined(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, of which ``found`` has one row each with the number ``n`` of its rows; keys with many are spread over all tasks."""
    often = found.where(F.col("n") >= HOT_SHARE * rows.count()).select(key).collect()  # 1 / HOT_SHARE keys at most
    return split_skewed_join(rows, found.drop("n"), key, "inner", [r[key] for r in often])


def repeated_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, key, spans) of documents with words to remove.

    ``key`` is the text's hash, which tells rows of one doc_id apart; ``spans`` are
    (start, stop) word positions, which may overlap.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    texts = texts.withColumn("key", F.xxhash64("text"))
    parsed = stored(
        texts.mapInArrow(_phrase_rows(window), "doc_id long, key long, anchor long, phrase long, first int, last int"), "phrases"
    )
    anchors = stored(
        parsed.groupBy("anchor").agg(
            F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), (F.min("phrase") != F.max("phrase")).alias("varied"), F.count("*").alias("n")
        ).where("least < most"),
        "anchors",
    )
    common = stored(_joined(parsed, anchors.select("anchor", "varied", "n"), "anchor"), "shared-phrases")
    common = common.withColumn("pair", F.xxhash64("anchor", "phrase"))
    owners = stored(common.groupBy("pair").agg(F.min("doc_id").alias("owner"), F.count("*").alias("n")), "phrase-owners")
    judged = _joined(common, owners, "pair")
    copied = judged.where("owner < doc_id").select("doc_id", "key", F.struct(F.col("first").alias("start"), (F.col("last") + window).alias("stop")).alias("span"))
    edges = judged.where("owner = doc_id and varied").groupBy("doc_id", "key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    windows = stored(
        texts.join(edges, ["doc_id", "key"]).mapInArrow(_window_rows(window), "doc_id long, key long, start int, hash long"),
        "edge-windows",
    )
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("most")).where("owner < most").select("hash", "owner")
    single = windows.join(earliest, "hash").where("owner < doc_id").select(
        "doc_id", "key", F.struct("start", (F.col("start") + window).alias("stop")).alias("span")
    )
    return copied.unionByName(single).groupBy("doc_id", "key").agg(F.collect_list("span").alias("spans"))


def remove_repeated_passages(documents: DataFrame, window: int = 50, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, n_words, n_removed and kept_text of every document.

    A word goes if some ``window`` consecutive words around it also stand in a document
    with a smaller doc_id; ``kept_text`` is the other words, joined by single spaces.
    Words are runs of anything but ASCII white space.  Null and empty texts have no words.
    Documents without doc_id neither lose words nor take any from others; rows that share
    a doc_id take none from each other.
    """
    spans = repeated_spans(documents, window)
    marked = documents.select(*keep, F.col("text").alias("_text"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_key")).join(
        spans.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), F.col("spans").alias("_spans")), ["_id", "_key"], "left"
    ).select(*keep, "_text", "_spans")
    schema = schema_with(marked.drop("_text", "_spans"), "n_words long, n_removed long, kept_text string")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                counts, removed, kept = [], [], []
                for text, spans in zip(part.column("_text").to_pylist(), part.column("_spans"), strict=True):
                    words = (text or "").encode().split()
                    counts.append(len(words))
                    if spans.is_valid:
                        marks = np.zeros(len(words) + 1, dtype=np.int64)
                        np.add.at(marks, spans.values.field(0).to_numpy(), 1)
                        np.add.at(marks, spans.values.field(1).to_numpy(), -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(marks[:-1]) == 0).tolist()]
                    removed.append(counts[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], *columns], names=schema.names)

    return marked.mapInArrow(remove, schema)
