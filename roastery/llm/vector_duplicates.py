"""Near-duplicate embeddings through an inverted multi-index.

Each half of the vectors has a codebook of its own, and the pairs of codewords form a grid
of cells.  A vector lies in one cell and visits the nearest ones in the order of the
summed distances of its halves (a multi-sequence traversal), as many as reach the target
recall for partners right at the similarity threshold.  In each visited cell the exact
cosines decide.  Equal vectors are one class with a count; large cells are cut into
blocks, and a block returns counts and a spanning forest of its links, never the pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.storage import schema_with, stored
from roastery.llm.vectors import common_length, directions, matrix, sample, usable
from roastery.operators.components import component_labels

SAMPLE = 20_000
CELL_ROWS = 2_000
BLOCK_ROWS = 16_000
# Taking a vector to one more cell costs about as much as comparing it with this many others.
VISIT_COST = 2_000


def codebook(points: np.ndarray, size: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """Centres of ``size`` groups by k-means."""
    centres = points[np.random.default_rng(seed).choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


class Grid:
    """Two codebooks, one for each half of the vectors."""

    def __init__(self, points: np.ndarray, size: int):
        self.half = points.shape[1] // 2
        self.books = [codebook(points[:, : self.half], size), codebook(points[:, self.half :], size)]
        self.size = len(self.books[0])

    def _sides(self, points: np.ndarray) -> list[np.ndarray]:
        return [distances(points[:, : self.half], self.books[0]), distances(points[:, self.half :], self.books[1])]

    def cells(self, points: np.ndarray) -> np.ndarray:
        first, second = self._sides(points)
        return first.argmin(axis=1) * self.size + second.argmin(axis=1)

    def _traverse(self, first: np.ndarray, second: np.ndarray) -> Iterator[int]:
        """All cells by the summed distances of their halves, nearest first."""
        i, j = first.argsort(), second.argsort()
        a, b = first[i].tolist(), second[j].tolist()
        ahead = [(a[0] + b[0], 0, 0)]
        while ahead:
            _, x, y = heapq.heappop(ahead)
            yield int(i[x]) * self.size + int(j[y])
            if y + 1 < len(b):
                heapq.heappush(ahead, (a[x] + b[y + 1], x, y + 1))
            if y == 0 and x + 1 < len(a):
                heapq.heappush(ahead, (a[x + 1] + b[0], x + 1, 0))

    def visits(self, points: np.ndarray, number: int) -> list[list[int]]:
        """The ``number`` cells nearest to each point, nearest first."""
        return [list(islice(self._traverse(a, b), number)) for a, b in zip(*self._sides(points), strict=True)]

    def visits_for(self, points: np.ndarray, similarity: float, recall: float, seed: int = 2) -> int:
        """How many cells to visit so that partners at exactly this similarity are found in the given share of cases."""
        points = points[:1000]
        noise = np.random.default_rng(seed).normal(size=points.shape)
        noise = directions(noise - (noise * points).sum(axis=1, keepdims=True) * points)
        partners = self.cells(similarity * points + (1 - similarity**2) ** 0.5 * noise).tolist()
        # Each traversal ends at the partner's cell.
        ranks = [next(n for n, cell in enumerate(self._traverse(a, b), 1) if cell == p) for a, b, p in zip(*self._sides(points), partners, strict=True)]
        return int(np.quantile(ranks, recall, method="higher"))


def cheapest_grid(points: np.ndarray, count: int, similarity: float, recall: float) -> tuple[Grid, int]:
    """The grid, and the cells to visit in it, that need the least work for ``count`` vectors.

    Smaller cells hold fewer vectors, but more of them must be visited.
    """
    best, least, size = None, np.inf, 1
    while True:
        grid = Grid(points, size)
        number = grid.visits_for(points, similarity, recall)
        cost = number * (VISIT_COST + count / grid.size**2)
        if cost < least:
            best, least = (grid, number), cost
        if size**2 * CELL_ROWS >= count or cost > 4 * least:
            return best
        size *= 2


def _forest(left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each vertex the smallest id that the links (left, right) join it to."""
    labels = ids.copy()
    while True:
        low = np.minimum(labels[left], labels[right])
        before = labels.copy()
        np.minimum.at(labels, left, low)
        np.minimum.at(labels, right, low)
        if (labels == before).all():
            return labels


def _block_links(table: pa.Table, similarity: float) -> pa.Table:
    """Counts and component of every linked vector of one block of members and visitors."""
    inside = table.column("member").to_numpy()
    points = directions(matrix(table.column("embedding")))
    keys, reps, copies = (table.column(c).to_numpy() for c in ("key", "rep", "copies"))
    cells, visits = table.column("own").to_numpy(), matrix(table.column("visits")).astype(np.int64)
    members, visitors = np.flatnonzero(inside), np.flatnonzero(~inside)
    links, found = np.zeros(len(table), dtype=np.int64), []
    for at in range(0, len(visitors), 512):
        part = visitors[at : at + 512]
        a, b = np.nonzero(points[part] @ points[members].T >= similarity)
        a, b = part[a], members[b]
        a, b = a[keys[a] != keys[b]], b[keys[a] != keys[b]]
        np.add.at(links, a, copies[b])
        # A member that visits the visitor's own cell counts the link there.
        unseen = np.ones(len(a), dtype=bool)
        for k in range(visits.shape[1]):
            unseen &= visits[b, k] != cells[a]
        np.add.at(links, b[unseen], copies[a[unseen]])
        found.append((a, b))
    left, right = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, int),) * 2
    labels = _forest(left, right, reps)
    linked = np.zeros(len(table), dtype=bool)
    linked[left] = linked[right] = True
    return pa.table({"key": keys[linked], "rep": reps[linked], "links": links[linked], "label": labels[linked]})


def vector_duplicates(vectors: DataFrame, similarity: float = 0.9, recall: float = 0.999) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Links join rows whose cosine reaches ``similarity``; a component is named by its
    smallest vec_id, whose row is kept.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, and so do rows without vec_id, which are not
    kept.  Repeated rows are linked like other equal vectors.  Vectors must have one length;
    others than the most frequent length link with nothing.
    """
    fits = usable() & F.col("vec_id").isNotNull() & (F.size("embedding") == common_length(vectors))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(fits, F.col("embedding")).alias("embedding"))
    classes = stored(
        rows.where("embedding is not null").groupBy("embedding")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
        .withColumn("key", F.xxhash64("embedding")),
        "vector-classes",
    )
    count = classes.count()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    points = sample(classes, SAMPLE)
    grid, number = cheapest_grid(points, count, similarity, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = directions(matrix(batch.column("embedding")))
                visits = pa.array(grid.visits(own, number), pa.list_(pa.int64()))
                yield batch.append_column("own", pa.array(grid.cells(own))).append_column("visits", visits)

    placed = stored(classes.mapInArrow(place, schema_with(classes, "own long, visits array<long>")), "vector-cells")
    # Cells and their visitors are cut into blocks of bounded size.
    members = placed.groupBy(F.col("own").alias("cell")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("member_parts"))
    guests = placed.select(F.explode("visits").alias("cell")).groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("guest_parts"))
    parts = members.join(guests, "cell")
    guest = placed.withColumn("cell", F.explode("visits")).join(parts, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("member_parts") - 1)).alias("m"), F.pmod("key", "guest_parts").alias("g"), F.lit(False).alias("member"), *placed.columns
    )
    member = placed.join(parts, placed["own"] == parts["cell"]).select(
        "cell", F.pmod("key", "member_parts").alias("m"), F.explode(F.sequence(F.lit(0), F.col("guest_parts") - 1)).alias("g"), F.lit(True).alias("member"), *placed.columns
    )
    links = stored(
        guest.unionByName(member).groupBy("cell", "m", "g")
        .applyInArrow(lambda table: _block_links(table, similarity), "key long, rep long, links long, label long"),
        "vector-links",
    )
    labels = component_labels(links.select(F.col("rep").alias("src"), F.col("label").alias("dst")))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    known = classes.join(counts, "key", "left").join(labels, F.col("rep") == F.col("id"), "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("label", "rep").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
