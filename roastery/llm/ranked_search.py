"""Ranked lexical search over bit-sliced Bloom signatures.

An index holds a Bloom signature of every document's terms, with further entries for terms
that occur 2, 3, 5, ... times.  Signatures of documents of one size stand side by side, so
that each bit is a bitmap over documents.  The bitmaps of a term's bits, put together,
mark every document that has it and a few others.  Sums of these marks, weighted by the
terms, bound each document's score from above.  The documents with the highest bounds are
scored first; then every document whose bound reaches the scores found is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from roastery.llm.storage import stored
from roastery.llm.word_arrays import Words, mix, split_words, text_slices

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
PROBES = 5
ENTRY_BITS = 8  # bits of a signature for each of its entries, at least
# A term that occurs TIMES[i] times or more has i + 1 entries in a signature.
TIMES = np.array([1, 2, 3, 5, 9, 17, 33, 65, 129, 1025])
MOST_TIMES = np.append(TIMES[1:] - 1, 1 << 40)
ITEMS_AT_ONCE = 500
INDEX = "ids array<long>, contents array<long>, terms array<long>, bits int, slices binary"
_INDEX_TYPES = pa.schema([(n, pa.list_(pa.int64())) for n in ("ids", "contents", "terms")] + [("bits", pa.int32()), ("slices", pa.binary())])


def _terms(texts: pa.Array) -> Words:
    return split_words(texts, lower=True, gaps=_GAPS)


def _places(entries: np.ndarray, times: int, bits: int) -> np.ndarray:
    """The bits of terms' entries for occurring TIMES[times] times, one row per probe.  Only 48 bits of a term's hash count."""
    found = mix((entries >> np.uint64(16)) + np.uint64(times * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
    step = (found >> np.uint64(32)) | np.uint64(1)
    return np.stack([((found + np.uint64(i) * step) & np.uint64(bits - 1)).astype(np.intp) for i in range(PROBES)])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of documents: one for all documents of a slice whose signatures have the same number of bits."""
    for batch in batches:
        for part in text_slices(batch, size=16 << 20):
            words = _terms(part.column("text"))
            counts = words.counts
            for low in range(0, part.num_rows, 1 << 16):
                high = min(low + (1 << 16), part.num_rows)
                hashes = words.hashes()[words.first[low] : words.first[high]]
                owner = np.repeat(np.arange(high - low, dtype=np.uint64), counts[low:high])
                keys, times = np.unique(owner << np.uint64(48) | hashes >> np.uint64(16), return_counts=True)
                levels = np.searchsorted(TIMES, times, side="right")
                rows = (keys >> np.uint64(48)).astype(np.int64)
                entries = np.bincount(rows, weights=levels, minlength=high - low)
                sizes = np.ceil(np.log2(np.maximum(entries, 8) * ENTRY_BITS)).astype(np.int64)
                for size in np.unique(sizes[counts[low:high] > 0]).tolist():
                    members = np.flatnonzero((sizes == size) & (counts[low:high] > 0))
                    column = np.full(high - low, -1)
                    column[members] = np.arange(len(members))
                    marks = np.zeros((1 << size, len(members)), dtype=bool)
                    own = column[rows] >= 0
                    for level in range(int(levels[own].max())):
                        some = np.flatnonzero(own & (levels > level))
                        marks[_places(keys[some] << np.uint64(16), level, 1 << size), column[rows[some]]] = True
                    ids, contents = (part.column(c).to_numpy(zero_copy_only=False)[low + members].tolist() for c in ("doc_id", "content"))
                    row = {"ids": ids, "contents": contents, "terms": counts[low + members].tolist(), "bits": 1 << size, "slices": np.packbits(marks, axis=1).tobytes()}
                    yield pa.RecordBatch.from_pylist([row], schema=_INDEX_TYPES)


def index_documents(documents: DataFrame) -> DataFrame:
    """The stored index of all documents that have an id and a term."""
    return stored(_keyed(documents).where("doc_id is not null").mapInArrow(_signatures, INDEX), "term-signatures")


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null").withColumn("content", F.xxhash64("text"))


@dataclass
class Queries:
    """Items as numbers of terms: item ``i`` has ``terms[first[i]:first[i + 1]]``, repeats included."""

    hashes: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))
    documents: int = 0
    length: int = 1

    @staticmethod
    def of(texts: list[str | None]) -> Queries:
        words = _terms(pa.array(texts, pa.string()))
        hashes, terms = np.unique(words.hashes(), return_inverse=True)
        return Queries(hashes, terms, words.first)

    def found(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words are terms of the items: (place, term)."""
        near = np.zeros(1 << 16, dtype=bool)
        near[(self.hashes >> np.uint64(48)).astype(np.intp)] = True
        at = np.flatnonzero(near[(hashes >> np.uint64(48)).astype(np.intp)])
        term = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[term] == hashes[at]
        return at[same], term[same]

    def share(self, times: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """What a term that occurs ``times`` times in a document of ``terms`` terms adds to its score, before weighting."""
        norm = 25 + 75 * terms * self.documents // self.length
        return 1_000_000_000 * times // (1000 * times + 8 * norm)


def _with_statistics(documents: DataFrame, queries: Queries) -> Queries:
    """The queries with their terms' weights, from counts over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, some, every = np.zeros(len(queries.hashes), dtype=np.int64), 0, 0
        for batch in batches:
            for part in text_slices(batch):
                words = _terms(part.column("text"))
                at, term = queries.found(words.hashes())
                owner = np.searchsorted(words.first, at, side="right") - 1
                holding += np.bincount(np.unique(owner * len(holding) + term) % len(holding), minlength=len(holding))
                some, every = some + int((words.counts > 0).sum()), every + int(words.counts.sum())
        numbers = np.append(np.flatnonzero(holding), [-1, -2])
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(np.append(holding[holding > 0], [some, every]))], names=["term", "n"])

    totals = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r.term: r.n for r in totals.collect()}  # one row per term of the items
    number, holding = found.get(-1, 0), np.array([found.get(t, 0) for t in range(len(queries.hashes))])
    weights = np.floor(1000 * np.log((2 * number + 2) / (2 * holding + 1))).astype(np.int64)
    return Queries(queries.hashes, queries.terms, queries.first, weights, number, max(1, found.get(-2, 0)))


def _bounds(queries: Queries, block: dict, matrix: np.ndarray) -> np.ndarray:
    """Upper bounds of all items' scores (rows) for the documents of an index row (columns)."""
    sizes = np.array(block["terms"])
    slices = np.frombuffer(block["slices"], dtype=np.uint8).reshape(block["bits"], -1)
    terms, bounds, before = np.arange(len(queries.hashes)), np.zeros((len(matrix), len(sizes))), 0
    marks = np.full((len(terms), slices.shape[1]), 255, dtype=np.uint8)
    for level, most in enumerate(MOST_TIMES.tolist()):
        for places in _places(queries.hashes[terms], level, block["bits"]):
            marks &= slices[places]
        some = marks.any(axis=1)
        terms, marks = terms[some], marks[some]
        if not len(terms):
            break
        share = queries.share(np.minimum(most, sizes), sizes)
        # Weights of an item add up to less than 2**24, so single precision holds them exactly.
        bounds += (matrix[:, terms] @ np.unpackbits(marks, axis=1, count=len(sizes)).astype(np.float32)) * (share - before)
        before = share
    return bounds


def _candidates(index: DataFrame, queries: Queries, least: np.ndarray | None, most: int) -> DataFrame:
    """(item, bound, doc_id, content): with ``least``, all documents whose bound reaches it, else each task's ``most`` highest."""
    matrix = np.zeros((len(queries.first) - 1, len(queries.hashes)), dtype=np.float32)
    np.add.at(matrix, (np.repeat(np.arange(len(matrix)), np.diff(queries.first)), queries.terms), queries.weights[queries.terms])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.ones(len(matrix)) if least is None else np.maximum(least, 1)
        best = [np.empty((0, 4), dtype=np.int64)]
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                bounds = _bounds(queries, block, matrix)
                item, column = np.nonzero(bounds >= floor[:, None])
                rows = np.stack([item, bounds[item, column].astype(np.int64), np.array(block["ids"])[column], np.array(block["contents"])[column]], axis=1)
                if least is not None:
                    yield _pairs(rows)
                    continue
                rows = np.concatenate([*best, rows])
                rows = rows[np.lexsort((-rows[:, 1], rows[:, 0]))]
                place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
                best = [rows[place < most]]
                full = rows[place == most - 1]
                floor[full[:, 0]] = full[:, 1]
        if least is None:
            yield _pairs(best[0])

    return index.mapInArrow(search, "item int, bound long, doc_id long, content long")


def _pairs(rows: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(rows[:, 0].astype(np.int32)), *(pa.array(rows[:, i]) for i in (1, 2, 3))]
    return pa.RecordBatch.from_arrays(columns, names=["item", "bound", "doc_id", "content"])


def _scores(documents: DataFrame, pairs: DataFrame, queries: Queries) -> DataFrame:
    """(item, doc_id, score) of the given documents, exactly; scores of 0 are left out."""
    # Stored, so that Spark knows its size and broadcasts it if that is small instead of shuffling the texts.
    wanted = stored(pairs.groupBy("doc_id", "content").agg(F.collect_set("item").alias("items")), "search-candidates")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = _terms(part.column("text"))
                at, term = queries.found(words.hashes())
                owner = np.searchsorted(words.first, at, side="right") - 1
                held, times = np.unique(owner * len(queries.hashes) + term, return_counts=True)
                items = part.column("items")
                row = np.repeat(np.arange(part.num_rows), np.diff(items.offsets.to_numpy()))
                item = items.flatten().to_numpy()
                sizes = np.diff(queries.first)[item]
                pair = np.repeat(np.arange(len(item)), sizes)
                terms = queries.terms[np.arange(len(pair)) + np.repeat(queries.first[item] - np.cumsum(sizes) + sizes, sizes)]
                key = row[pair] * len(queries.hashes) + terms
                place = np.minimum(np.searchsorted(held, key), max(0, len(held) - 1))
                has = np.flatnonzero(held[place] == key) if len(held) else np.empty(0, dtype=np.int64)
                add = np.zeros(len(item), dtype=np.int64)
                shares = queries.share(times[place[has]], words.counts[row[pair[has]]])
                np.add.at(add, pair[has], queries.weights[terms[has]] * shares)
                above = np.flatnonzero(add > 0)
                ids = part.column("doc_id").to_numpy()[row[above]]
                yield pa.RecordBatch.from_arrays([pa.array(item[above]), pa.array(ids), pa.array(add[above])], names=["item", "doc_id", "score"])

    chosen = _keyed(documents).join(wanted, ["doc_id", "content"]).select("doc_id", "text", "items")
    return chosen.mapInArrow(score, "item int, doc_id long, score long")


def _search(documents: DataFrame, index: DataFrame, items: list[Row], most: int) -> DataFrame:
    spark = documents.sparkSession
    queries = Queries.of([r.text for r in items])
    if not len(queries.hashes):
        return spark.createDataFrame([], "number int, rank int, doc_id long, score long")
    queries = _with_statistics(documents, queries)
    order = Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id")
    first = _candidates(index, queries, None, 2 * most).withColumn("place", F.row_number().over(order)).where(F.col("place") <= 2 * most)
    known = _ranked(_scores(documents, first, queries), most).where(F.col("rank") == most)
    least = np.zeros(len(items))
    for row in known.collect():  # one row per item
        least[row.item] = row.score
    return _ranked(_scores(documents, _candidates(index, queries, least, most), queries), most).withColumnRenamed("item", "number")


def _ranked(scores: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item", "rank", "doc_id", "score")


def ranked_search(documents: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents for the text of every item: item_id, rank, doc_id, score.

    Terms are weighted by how few documents have them; more occurrences in a shorter
    document count more.  Equal scores rank by doc_id.  Only scores above 0 count, so an
    item without known terms (or with a null text) has no rows.  Documents without an id
    count in the statistics but are not found.  Repeated rows are documents of their own, and
    so are repeated items.  Items are searched for in blocks of about ``ITEMS_AT_ONCE``.
    """
    index = index_documents(documents)
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for number in range(blocks):
        rows = items.where(block == number).select("item_id", "text").collect()
        names = documents.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"number int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(_search(documents, index, rows, most).join(F.broadcast(names), "number").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)
