"""Approximate nearest neighbours from balanced posting lists.

A bounded sample is halved again and again, evenly, until the parts are small; their means
are the centroids of the posting lists.  Every vector joins its nearest list, and one near
a boundary also the next ones.  A query searches the centroids through an in-memory graph
of neighbouring centroids and reads the lists whose distance is within a ratio of the
nearest one's.  The ratio is the smallest that reaches the target recall on the sample.
The number of lists grows with the table.  Long lists and their queries are cut into
blocks, so no task holds a whole one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.storage import schema_with
from roastery.llm.vector_duplicates import distances
from roastery.llm.vectors import common_length, directions, matrix, sample, usable

SAMPLE = 20_000
LIST_ROWS = 1_000
LEAST_SAMPLED = 8  # sampled vectors of a list; with more rows than the sample can tell apart, lists grow
COPIES = 4
BOUNDARY = 1.15
BLOCK_ROWS = 4_000
BLOCK_QUERIES = 4_000


def balanced_centroids(points: np.ndarray, size: int) -> np.ndarray:
    """Means of equal parts of the points, none larger than ``size``."""
    if len(points) <= size:
        return points.mean(axis=0, keepdims=True)
    ends = points[[0, int(distances(points, points[:1]).argmax())]]
    for _ in range(6):
        lean = np.diff(distances(points, ends), axis=1)[:, 0]
        order = lean.argsort(kind="stable")
        halves = points[order[: len(order) // 2]], points[order[len(order) // 2 :]]
        ends = np.stack([halves[1].mean(axis=0), halves[0].mean(axis=0)])
    return np.concatenate([balanced_centroids(half, size) for half in halves])


class CentroidGraph:
    """Centroids linked to their nearest neighbours."""

    def __init__(self, centroids: np.ndarray, degree: int = 24):
        self.centroids = centroids
        apart = distances(centroids, centroids)
        near = apart.argsort(axis=1)[:, : degree + 1]
        self.links = [set(row.tolist()) for row in near]
        for i, row in enumerate(near.tolist()):
            for j in row:
                self.links[j].add(i)
        for i in range(1, len(centroids)):  # a path through all keeps the graph in one part
            self.links[i].add(i - 1)
            self.links[i - 1].add(i)
        self.links = [np.array(sorted(x)) for x in self.links]
        self.entry = int(apart.sum(axis=1).argmin())

    def search(self, point: np.ndarray, ratio: float, slack: float = 1.1) -> list[int]:
        """Lists within ``ratio`` of the nearest centroid's distance, found by walking from near to nearer."""
        away = lambda rows: np.sqrt(np.maximum(((self.centroids[rows] - point) ** 2).sum(axis=1), 0))
        first = float(away([self.entry])[0])
        seen, ahead, best, found = {self.entry}, [(first, self.entry)], first, {self.entry: first}
        while ahead:
            distance, at = heapq.heappop(ahead)
            if distance > best * ratio * slack:
                break
            fresh = [j for j in self.links[at].tolist() if j not in seen]
            if fresh:
                seen.update(fresh)
                for d, j in zip(away(fresh).tolist(), fresh, strict=True):
                    found[j], best = d, min(best, d)
                    heapq.heappush(ahead, (d, j))
        return [j for j, d in found.items() if d <= best * ratio]


def posting_lists(points: np.ndarray, centroids: np.ndarray) -> list[list[int]]:
    """Each point's lists: the nearest, and up to ``COPIES`` in all within ``BOUNDARY`` of its distance."""
    lists: list[list[int]] = []
    for at in range(0, len(points), 1_000):
        away = np.sqrt(np.maximum(distances(points[at : at + 1_000], centroids), 0))
        near = away.argsort(axis=1, kind="stable")[:, :COPIES]
        apart = np.take_along_axis(away, near, axis=1)
        lists += [row[: max(1, n)].tolist() for row, n in zip(near, (apart <= BOUNDARY * apart[:, :1]).sum(axis=1), strict=True)]
    return lists


def search_ratio(graph: CentroidGraph, points: np.ndarray, neighbours: int, recall: float, queries: int = 300) -> float:
    """The smallest distance ratio that finds this share of the sample's true neighbours."""
    queries = min(queries, len(points))
    closeness = points[:queries] @ points.T
    closeness[np.arange(queries), np.arange(queries)] = -2
    true = np.argsort(-closeness, axis=1)[:, : min(neighbours, len(points) - 1)]
    lists = posting_lists(points, graph.centroids)
    away = np.sqrt(np.maximum(distances(points[:queries], graph.centroids), 0))
    needed = [min(away[q, lists[n]]) / max(away[q].min(), 1e-9) for q in range(queries) for n in true[q]]
    return max(1.0, float(np.quantile(needed, recall, method="higher"))) + 1e-6 if needed else 1.0


def _block_nearest(table: pa.Table, neighbours: int) -> pa.Table:
    """The nearest rows of one block for each of its queries."""
    asks = table.column("asks").to_numpy()
    vectors, ids = matrix(table.column("embedding")), table.column("vec_id").to_numpy()
    lengths = np.linalg.norm(vectors, axis=1)
    queries, rows = np.flatnonzero(asks), np.flatnonzero(~asks)
    out: list[tuple[int, int, float]] = []
    for at in range(0, len(queries) if len(rows) else 0, 256):
        part = queries[at : at + 256]
        rough = (vectors[part] / lengths[part, None]) @ (vectors[rows] / lengths[rows, None]).T
        rough[ids[part][:, None] == ids[rows]] = -3
        kth = np.partition(rough, max(0, len(rows) - neighbours), axis=1)[:, max(0, len(rows) - neighbours)]
        for q, line, least in zip(part, rough, kth, strict=True):
            near = rows[np.flatnonzero((line >= least - 1e-9) & (line > -2))]
            # Summed row by row, equal vectors score equally wherever they stand.
            exact = (vectors[near] * vectors[q]).sum(axis=1) / (lengths[near] * lengths[q])
            for i in np.lexsort((ids[near], -exact))[:neighbours]:
                out.append((ids[q], ids[near[i]], exact[i]))
    columns = zip(*out, strict=True) if out else ((), (), ())
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, recall: float = 0.97) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the nearest found rows of ``vectors`` for each query.

    Both tables have vec_id and embedding.  A query's own vec_id is no candidate.  Nearness is
    the largest cosine, ties go to the smaller vec_id.  Rows without vec_id and vectors that
    are null, empty, zero, of another length than most or hold null or non-finite components
    take no part; repeated ids count once.
    """
    length = common_length(vectors)
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        usable() & F.col("vec_id").isNotNull() & (F.size("embedding") == length)
    )
    vectors, queries = clean(vectors), clean(queries)
    points = sample(vectors, SAMPLE)
    size = max(LEAST_SAMPLED, len(points) * LIST_ROWS // max(1, vectors.count()))
    graph = CentroidGraph(balanced_centroids(points, size)) if len(points) else None
    ratio = search_ratio(graph, points, neighbours, recall) if graph else 1.0

    def listed(choose):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    lists = choose(directions(matrix(batch.column("embedding"))))
                    yield batch.append_column("lists", pa.array(lists, pa.list_(pa.int64())))

        return place

    schema = schema_with(vectors, "lists array<long>")
    rows = vectors.mapInArrow(listed(lambda p: posting_lists(p, graph.centroids)), schema).select("vec_id", "embedding", F.explode("lists").alias("list"))
    asked = queries.mapInArrow(listed(lambda p: [graph.search(x, ratio) for x in p]), schema).select("vec_id", "embedding", F.explode("lists").alias("list"))
    number = lambda df, most, name: df.groupBy("list").agg(F.ceil(F.count("*") / most).alias(name))
    blocks = number(rows, BLOCK_ROWS, "row_blocks").join(number(asked, BLOCK_QUERIES, "query_blocks"), "list")
    own, every = lambda n: F.pmod(F.xxhash64("vec_id"), n), lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    held = rows.join(blocks, "list").select("list", own("row_blocks").alias("r"), every("query_blocks").alias("q"), F.lit(False).alias("asks"), "vec_id", "embedding")
    asked = asked.join(blocks, "list").select("list", every("row_blocks").alias("r"), own("query_blocks").alias("q"), F.lit(True).alias("asks"), "vec_id", "embedding")
    found = held.unionByName(asked).groupBy("list", "r", "q").applyInArrow(lambda t: _block_nearest(t, neighbours), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
