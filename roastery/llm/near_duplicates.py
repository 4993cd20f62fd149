"""Near-duplicate documents by ProbMinHash.

A document is its runs of five words, each weighted by how often it occurs.  Every
weighted run is a Poisson process whose arrivals fall on random registers of the
signature; a register keeps the run that arrives first, and a process ends once it is too
late for all registers.  Two signatures agree on a register with the probability Jaccard
similarity of the documents.  Signatures are cut into bands; documents that share a band
are candidates, and the exact similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.storage import stored
from roastery.llm.word_arrays import mix, run_hashes, signed, split_words, text_slices
from roastery.operators.components import component_labels

SHINGLE = 5
BANDS, ROWS = 24, 5
LIKELIEST = 2
BLOCK_TEXTS, BLOCK_SHINGLES = 1_000, 500_000
_STEP = np.uint64(0xD6E8FEB86659FD93)


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, occurrences) in order of text and shingle; shorter texts are one shingle, empty ones none."""
    words = split_words(texts, lower=True)
    hashes, counts = words.hashes(), words.counts
    text = np.repeat(np.arange(len(counts)), counts)
    runs = run_hashes(hashes, SHINGLE)
    inside = text[: len(runs)] == text[SHINGLE - 1 :] if len(runs) else np.empty(0, dtype=bool)
    owners, found = [text[: len(runs)][inside]], [runs[inside]]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        if len(short):
            owners.append(short)
            found.append(run_hashes(hashes, size)[words.first[short]])
    owner, shingle = np.concatenate(owners), np.concatenate(found)
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    at = np.flatnonzero(new)
    return owner[at], shingle[at], np.diff(np.append(at, len(owner)))


def signatures(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int = BANDS * ROWS) -> np.ndarray:
    """The shingle that arrives first at each register of each text; texts without shingles keep zeros."""
    first = np.full(texts * registers, np.inf)
    holder = np.zeros(texts * registers, dtype=np.uint64)
    time = np.zeros(len(owner))
    seed = shingle
    while len(owner):
        seed = mix(seed + _STEP)
        time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weight
        place = owner * registers + (mix(seed ^ _STEP) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        holder[place[won]] = shingle[won]
        going = time < first.reshape(texts, registers).max(axis=1)[owner]
        owner, shingle, weight, time, seed = owner[going], shingle[going], weight[going], time[going], seed[going]
    return holder.reshape(texts, registers)


def probability_jaccard(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Exact similarity of two weighted sets (sorted elements a, b with weights x, y)."""
    common, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    own, other = x[i].astype(float), y[j].astype(float)
    order = np.argsort(other / own, kind="stable")
    own, other = own[order], other[order]
    ratio = other / own
    # Elements with a larger ratio count by their weight in the second set, others by that in the first.
    below = np.searchsorted(ratio, ratio, side="right")
    first = np.append(0, np.cumsum(own))[below] + (x.sum() - own.sum())
    second = other.sum() - np.append(0, np.cumsum(other))[below] + (y.sum() - other.sum())
    return float((1 / (first / own + second / other)).sum())


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            owner, shingle, weight = weighted_shingles(part.column("text"))
            table = signatures(owner, shingle, weight, part.num_rows)
            bands = np.zeros((part.num_rows, BANDS), dtype=np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for row in range(ROWS):
                bands = mix(bands * _STEP + table[:, row::ROWS])
            filled = np.bincount(owner, minlength=part.num_rows) > 0
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("content"), pa.array([signed(b) if ok else None for b, ok in zip(bands, filled, strict=True)], pa.list_(pa.int64()))],
                names=["doc_id", "content", "bands"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            owner, shingle, weight = weighted_shingles(part.column("text"))
            offsets = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32))
            columns = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (signed(shingle), weight.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["id", "shingles", "weights"])


def _confirm(similarity: float):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [batch.column(c) for c in ("shingles_a", "weights_a", "shingles_b", "weights_b")]
            near = []
            for i in range(batch.num_rows):
                a, x, b, y = (c[i].values.to_numpy() for c in sets)
                near.append(probability_jaccard(a.view(np.uint64), x, b.view(np.uint64), y) >= similarity - 1e-12)
            yield batch.select(["src_label", "dst_label"]).filter(pa.array(near, pa.bool_()))

    return confirm


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(src_label, dst_label) of the pairs (src, dst) of documents whose exact similarity suffices."""
    side = lambda name, end: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"shingles_{end}"), F.col("weights").alias(f"weights_{end}"))
    both = pairs.join(side("src", "a"), "src").join(side("dst", "b"), "dst")
    return both.mapInArrow(_confirm(similarity), "src_label long, dst_label long")


def _across(labelled: DataFrame) -> DataFrame:
    """(src, dst, src_label, dst_label, shared) from each document to the ends of other classes in its bands.

    Of the classes that meet in a band, the one with the smallest label offers its
    smallest id and the one with the largest label its largest; ``shared`` counts the bands.
    """
    end = F.struct("label", "id")
    ends = labelled.groupBy("band").agg(F.min(end).alias("low"), F.max(end).alias("high")).where("low.label < high.label")
    offers = labelled.join(ends, "band").select("id", "label", F.explode(F.array("low", "high")).alias("end")).where("end.label != label")
    return offers.groupBy(F.col("id").alias("src"), F.col("end.id").alias("dst")).agg(
        F.min("label").alias("src_label"), F.min("end.label").alias("dst_label"), F.count("*").alias("shared")
    )


def _join_classes(labelled: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``labelled`` (band, id, label) with the labels of similar classes joined.

    Each document is first compared with the likeliest ends of other classes, then with
    all, until no classes join.
    """
    tried = None
    while True:
        pairs = _across(labelled)
        if tried is None:
            likeliest = Window.partitionBy("src").orderBy(F.desc("shared"), "dst")
            pairs = pairs.withColumn("place", F.row_number().over(likeliest)).where(F.col("place") <= LIKELIEST)
        else:
            pairs = pairs.join(tried, ["src", "dst"], "left_anti")
        pairs = stored(pairs.select("src", "dst", "src_label", "dst_label"), "candidate-pairs")
        found = stored(_confirmed(pairs, sets, similarity), "near-pairs")
        if tried is not None and found.isEmpty():
            return labelled
        # Only the classes that meet are labelled anew, not all their members' links.
        joined = component_labels(found.select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst")))
        joined = joined.select(F.col("id").alias("label"), F.col("label").alias("joined"))
        labelled = stored(labelled.join(joined, "label", "left").select("band", "id", F.coalesce("joined", "label").alias("label")), "shared-bands")
        tried = pairs.select("src", "dst") if tried is None else tried.unionByName(pairs.select("src", "dst"))


def _block_links(table: pa.Table, similarity: float) -> pa.Table:
    """(src, dst) labels of the classes that similar documents join, from all pairs of the parts ``low`` and ``high`` of a band."""
    labels, part = table.column("label").to_numpy(), table.column("part").to_numpy()
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    lists = [table.column(c).combine_chunks() for c in ("shingles", "weights")]
    shingle, weight = lists[0].flatten().to_numpy().view(np.uint64), lists[1].flatten().to_numpy()
    stops = np.cumsum(lists[0].value_lengths().to_numpy())
    starts = np.append(0, stops[:-1])
    share = weight / np.repeat(np.add.reduceat(weight, starts), stops - starts)
    place = np.unique(shingle, return_inverse=True)[1]
    own, joined, found = np.zeros(len(shingle)), labels.copy(), []
    for i in np.flatnonzero(part == low):
        span = slice(starts[i], stops[i])
        own[place[span]] = share[span]
        # The similarity never exceeds the overlap of the relative weights.
        overlap = np.add.reduceat(np.minimum(own[place], share), starts)
        own[place[span]] = 0
        for j in np.flatnonzero((part == high) & (joined != joined[i]) & (overlap >= similarity - 1e-9)):
            other = slice(starts[j], stops[j])
            if joined[i] != joined[j] and probability_jaccard(shingle[span], weight[span], shingle[other], weight[other]) >= similarity - 1e-12:
                found.append((labels[i], labels[j]))
                joined[joined == joined[j]] = joined[i]
    return pa.table({"src": pa.array([a for a, _ in found], pa.int64()), "dst": pa.array([b for _, b in found], pa.int64())})


def _remaining_links(labelled: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(src, dst) labels of the classes joined by any two similar documents that share a band.

    Bands are cut into parts of bounded size, and every two parts meet in a task of their own.
    """
    sized = labelled.join(sets.select("id", F.size("shingles").alias("size")), "id")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).alias("parts")
    same = [F.count("*").alias("texts"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("members")]
    mixed = sized.groupBy("band").agg(parts, *same, F.min("label").alias("first"), F.max("label").alias("last")).where("first < last")
    # Bands with the same documents are compared once.
    mixed = mixed.groupBy("texts", "least", "members").agg(F.min(F.struct("band", "parts")).alias("one")).select("one.*")
    placed = labelled.join(mixed, "band").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    blocks = placed.select("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id", "label")
    return blocks.join(sets, "id").groupBy("band", "low", "high").applyInArrow(lambda table: _block_links(table, similarity), "src long, dst long")


def near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id, class_id and kept for every document.

    Documents whose weighted runs of five words (A-Z folded) have a probability Jaccard
    similarity of ``similarity`` or more are linked; a class is all that links join, named
    by its smallest doc_id, which is kept.  Texts of fewer than five words are one run;
    null texts and texts without words are alone in their class, and documents without
    doc_id have no class and are kept.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where("doc_id is not null and text is not null")
    signed_texts = stored(
        known.withColumn("content", F.sha2("text", 256)).mapInArrow(_sign, "doc_id long, content string, bands array<long>"), "signatures"
    )
    # Equal texts are one class from the start; only its smallest id goes on.
    classes = stored(
        signed_texts.where("bands is not null").groupBy("content").agg(F.min(F.struct("doc_id", "bands")).alias("least"))
        .select("content", F.col("least.doc_id").alias("id"), F.col("least.bands").alias("bands")),
        "text-classes",
    )
    members = classes.select("id", F.explode("bands").alias("band"))
    common = members.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("band")
    banded = stored(members.join(common, "band"), "shared-bands")
    # Texts move once, at every size, to those that may have partners.
    needed = banded.select(F.col("id").alias("doc_id")).distinct().hint("merge")
    sets = stored(known.join(needed, "doc_id", "left_semi").mapInArrow(_shingle_sets, "id long, shingles array<long>, weights array<int>"), "shingle-sets")
    labelled = _join_classes(banded.withColumn("label", F.col("id")), sets, similarity)
    # Where many classes share a band, its ends may hide similar documents between them.
    links = stored(_remaining_links(labelled, sets, similarity), "remaining-links")
    joined = component_labels(links).select(F.col("id").alias("label"), F.col("label").alias("joined"))
    labelled = labelled.select("id", "label").distinct().join(joined, "label", "left").select("id", F.coalesce("joined", "label").alias("label"))
    named = classes.join(labelled, "id", "left").select("content", F.coalesce("label", "id").alias("label"))
    found = signed_texts.join(named, "content", "left").select("doc_id", F.coalesce("label", "doc_id").alias("class_id"))
    rest = texts.where("doc_id is null or text is null").select("doc_id", F.col("doc_id").alias("class_id"))
    return found.unionByName(rest).select("doc_id", "class_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept"))
