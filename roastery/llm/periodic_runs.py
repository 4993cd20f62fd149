"""Periodic runs of words inside documents, such as a passage that a crawler or a model repeated over and over.

A run with period ``q`` is a stretch whose words equal those ``q`` places on.  Its words
without the last ``q`` stand twice in the text, ``q`` places apart, and can't be extended
on either side: a maximal pair.  So runs are found by listing maximal pairs.  Suffixes of
the repeating documents are sorted, and the tree of their common prefixes is built from
its leaves up.  Every node keeps the places where its prefix stands in text order.  Where
nodes meet, neighbouring places whose left words differ form the maximal pairs, and those
near enough to each other for their length are runs as they are.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.storage import schema_with
from roastery.llm.word_arrays import mix, run_hashes, split_words, text_slices


def _repeating(hashes: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Documents in which some ``length`` consecutive words occur twice."""
    grams = run_hashes(hashes, length)
    bucket = (grams >> np.uint64(42)).astype(np.intp)  # 4 million buckets rule out most grams without sorting
    often = np.flatnonzero(np.bincount(bucket, minlength=1 << 22)[bucket] > 1)
    order = often[np.argsort(grams[often], kind="stable")]
    return np.unique(owner[order[1:][grams[order[1:]] == grams[order[:-1]]]])


def _suffixes(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes, and how many words each shares with the one before it.

    Ranks of stretches of 1, 2, 4, ... words come from those of half their length.  They are
    kept, since they also tell how far two suffixes agree.
    """
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    ranks, span, size = [rank], 1, len(words)
    while True:
        key = rank * (size + 2)
        key[: size - span] += rank[span:]
        order = np.argsort(key, kind="stable")
        new = np.ones(size, dtype=np.int64)
        new[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty(size, dtype=np.int64)
        rank[order] = np.cumsum(new)
        if new.all() or span >= longest:
            break
        span *= 2
        ranks.append(rank)
    shared = np.zeros(size, dtype=np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(a, b) < size)
        agree = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        a[agree] += 1 << level
        b[agree] += 1 << level
    shared[1:] = a - order[:-1]
    return order, shared


def _maximal_pairs(order: list[int], shared: list[int], left: list[int], least: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of the runs among one group of suffixes, whose neighbours share ``shared`` words.

    The stack holds the nodes on the path to the last leaf; a node joins its sibling once
    no later suffix shares as much.  Places of the smaller node are put into the larger.
    """
    nodes: list[list[int]] = []
    joints: list[int] = []
    for place, depth in zip([*order, -1], [*shared, 0], strict=True):
        while len(nodes) > 1 and joints[-1] >= depth:
            common, small, large = joints.pop(), nodes.pop(), nodes.pop()
            if len(small) > len(large):
                small, large = large, small
            reach = common // (repeats - 1)
            for x in small:
                at = bisect_left(large, x)
                for y in large[max(0, at - 1) : at + 1]:
                    period = abs(x - y)
                    if period <= reach and period + common >= least and left[x] != left[y]:
                        yield min(x, y), period + common, period
            if len(small) * 16 < len(large):
                for x in small:
                    insort(large, x)
            else:
                large += small
                large.sort()
            nodes.append(large)
        joints.append(depth)
        nodes.append([place])


def find_runs(hashes: np.ndarray, counts: np.ndarray, least: int, repeats: int) -> dict[int, list[tuple[int, int, int]]]:
    """Each document's runs as (start, length, period), sorted, from the hashes of all words and each document's number of them."""
    # A run's words without its last period stand twice, which are at least this many.
    twice = least - least // repeats
    owner = np.repeat(np.arange(len(counts)), counts)
    own = mix(hashes + owner.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))  # words of two documents never agree
    chosen = _repeating(own, owner, twice)
    if not len(chosen):
        return {}
    part = np.flatnonzero(np.isin(owner, chosen))
    words, owner = own[part], owner[part]
    order, shared = _suffixes(words, int(counts[chosen].max()))
    first = np.searchsorted(owner, chosen)
    left = np.concatenate([[np.uint64(0)], words[:-1]])
    left[first] = 0
    places = left.tolist()
    deep = shared >= twice
    begins = np.flatnonzero(deep[1:] & ~deep[:-1])  # a group is a suffix and those after it that share enough
    ends = np.flatnonzero(np.append(deep[:-1] & ~deep[1:], deep[-1])) + 1
    found: dict[int, dict[tuple[int, int], int]] = {}
    for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
        for start, length, period in _maximal_pairs(order[a:b].tolist(), [0, *shared[a + 1 : b].tolist()], places, least, repeats):
            document = int(owner[start])
            spans = found.setdefault(document, {})
            span = (start - int(first[np.searchsorted(chosen, document)]), length)
            spans[span] = min(period, spans.get(span, period))  # others are multiples of the smallest
    return {doc: sorted((s, n, p) for (s, n), p in spans.items()) for doc, spans in found.items()}


def periodic_runs(documents: DataFrame, least: int = 24, repeats: int = 3, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, n_words, runs and collapsed_text of every document.

    A run is a stretch of words with smallest period ``period``, at least ``least`` words
    and ``repeats`` periods long, that neither neighbouring word extends; ``runs`` holds
    their start (word number), length and period, sorted.  ``collapsed_text`` has the words
    that no run contains after its first period, joined by single spaces.  Words are runs
    of anything but ASCII white space.  Null and empty texts have no words.  Rows are
    independent, so repeated rows and null ids stay as they are.
    """
    if repeats < 3:
        raise ValueError("runs need at least three periods")
    chosen = documents.select(*keep, F.col("text").alias("_text"))
    schema = schema_with(chosen.drop("_text"), "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                words = split_words(part.column("_text"))
                runs = find_runs(words.hashes(), words.counts, least, repeats)
                collapsed = []
                for i, text in enumerate(part.column("_text").to_pylist()):
                    kept = (text or "").encode().split()
                    if i in runs:
                        stays = np.ones(len(kept), dtype=bool)
                        for start, length, period in runs[i]:
                            stays[start + period : start + length] = False
                        kept = [kept[k] for k in np.flatnonzero(stays).tolist()]
                    collapsed.append(b" ".join(kept).decode())
                rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in runs.get(i, ())] for i in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(words.counts, pa.int64()), pa.array(rows, kind), pa.array(collapsed, pa.string())], names=schema.names
                )

    return chosen.mapInArrow(search, schema)


def run_summary(documents: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its strongest run and digests of all runs and of the collapsed text.

    The strongest run repeats its period most often, exactly compared; ties go to the
    smallest start, then the smallest period.  Its columns are null without a run.
    """
    found = periodic_runs(documents)
    # Of two runs, the one with more repeats has the larger length * other period.
    stronger = lambda a, b: (b.length * a.period > a.length * b.period) | (
        (b.length * a.period == a.length * b.period) & ((b.start < a.start) | ((b.start == a.start) & (b.period < a.period)))
    )
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(stronger(a, b), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed_text")).alias("collapsed_sha256"),
    )
