"""Hard negatives for contrastive training, mined exactly through an inverted multi-index.

An anchor's positives are its nearest rows of the same label.  For each, the
hard negatives are the best rows of other labels that score a little below the
positive, so that they are hard to tell apart but not mislabelled copies.

Each half of the vectors has a codebook, and a row's two nearest half centres
name its cell.  A task indexes the rows it holds by cell, with each half
centre's radius, so the two halves' best possible scores add up to a bound for
every row of a cell.  A heap visits cells by falling bounds (the multi-sequence
order), and a search ends when the next bound cannot change any of its windows,
so what it returns is exact.  Anchors are broadcast in blocks of a fixed size, and
each task sends back only its own best rows for each window.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.components import Scratch

POSITIVES = NEGATIVES = 5
#: Negatives score from so many hundredths of their positive's score up to all of it.
LEAST_PERCENT = 80
STEPS = 256
#: Rows that codebooks are fitted on, centres of each half, anchors broadcast at once, rows indexed at once.
SAMPLE, CENTRES, ANCHORS, INDEXED = 10_000, 12, 20_000, 50_000

#: The best rows found for one window: (score, -id) in falling order, at most as many as asked for.
Best = list[tuple[int, int]]


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, dims, x) of complete, finite, labelled rows; ``x`` in whole steps of 1/256."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * STEPS).cast("long"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
    return rows.where(finite).select("vec_id", F.col("label").cast("string").alias("label"), F.size("embedding").alias("dims"), x.alias("x"))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), dims)


def fit_codebooks(rows: DataFrame) -> dict[int, list[np.ndarray]]:
    """For each number of dimensions, the centres of both halves, fitted on at most ``SAMPLE`` rows in the order of a hash."""
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("dims", "x").toPandas()
    books = {}
    for dims, group in sample.groupby("dims"):
        points = np.stack(group["x"].to_numpy()).astype(np.float64).reshape(len(group), dims)
        books[dims] = [centres(half) for half in (points[:, : dims // 2], points[:, dims // 2 :])]
    return books


def centres(points: np.ndarray) -> np.ndarray:
    chosen = points[:CENTRES].copy()
    for _ in range(5):
        own = nearest(points, chosen)
        for c in np.unique(own):
            chosen[c] = points[own == c].mean(axis=0)
    return chosen


def nearest(points: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    return ((chosen**2).sum(axis=1) - 2 * points @ chosen.T).argmin(axis=1)


class MultiIndex:
    """Rows by cell, a cell being a pair of half centres."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, books: list[np.ndarray]):
        half, self.books = x.shape[1] // 2, books
        halves = x[:, :half].astype(np.float64), x[:, half:].astype(np.float64)
        own = [nearest(points, book) for points, book in zip(halves, books)]
        #: By half and centre: how far its rows lie from it at most.
        self.radii = [np.zeros(len(book)) for book in books]
        for radii, points, book, c in zip(self.radii, halves, books, own):
            np.maximum.at(radii, c, np.sqrt(((points - book[c]) ** 2).sum(axis=1)))
        cells = own[0] * len(books[1]) + own[1]
        order = np.lexsort((ids, cells))
        self.ids, self.labels = ids[order], labels[order]
        # Products of whole numbers are exact in floating point up to 2**53, and faster there.
        largest = float(np.abs(x.astype(np.float64)).max(initial=0))
        self.x = x[order].astype(np.float64 if largest**2 * x.shape[1] < 2**53 else np.int64)
        self.begins = np.searchsorted(cells[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def cells(self, q: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Every cell that has rows, with a bound that no row's score exceeds, by falling bounds."""
        half, bounds = len(q) // 2, []
        for part, book, radii in zip((q[:half], q[half:]), self.books, self.radii):
            part = part.astype(np.float64)
            bounds.append(book @ part + np.sqrt(part @ part) * radii)
        first, second = (np.argsort(-b) for b in bounds)
        slack = 1 + 1e-9 * sum(np.abs(b).max() for b in bounds)
        best = lambda i, j: (-(bounds[0][first[i]] + bounds[1][second[j]]), i, j)
        heap = [best(0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, best(i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, best(i + 1, 0))
            cell = first[i] * len(second) + second[j]
            if self.begins[cell] < self.begins[cell + 1]:
                yield slack - bound, slice(self.begins[cell], self.begins[cell + 1])

    def search(self, q: np.ndarray, wanted: Callable[[slice], np.ndarray], windows: list[tuple[int, int]], k: int) -> list[Best]:
        """For each window of scores (least, most), the ``k`` best wanted rows in it; equal scores go by id."""
        found: list[Best] = [[] for _ in windows]
        q = q.astype(self.x.dtype)
        for bound, cell in self.cells(q):
            # A window is certified once it is full, or has its least score, above all that is left.
            if all(bound < (best[-1][0] if len(best) == k else least) for (least, _), best in zip(windows, found)):
                break
            use = wanted(cell)
            scores, ids = (self.x[cell] @ q)[use], self.ids[cell][use]
            for n, (least, most) in enumerate(windows):
                floor = max(least, found[n][-1][0]) if len(found[n]) == k else least
                inside = np.flatnonzero((scores >= floor) & (scores <= most))
                if len(inside):
                    inside = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
                    new = zip(scores[inside].astype(np.int64).tolist(), (-ids[inside]).tolist())
                    found[n] = sorted([*found[n], *new], reverse=True)[:k]
        return found


def searched(rows: DataFrame, anchors: DataFrame, books: dict[int, list[np.ndarray]], k: int, negatives: bool) -> DataFrame:
    """(anchor, label, dims, q, positive, bar, id, score): each task's ``k`` best rows for each of ``anchors``.

    Without ``negatives``, these are rows of the anchor's label.  With them, they are
    rows of other labels within the window below each positive's score, ``bar``.
    """
    asked = anchors.toPandas()
    grouped = {dims: list(g.groupby("anchor", sort=False)) for dims, g in asked.groupby("dims")}
    shared = rows.sparkSession.sparkContext.broadcast((grouped, books))

    def ask(dims: int, index: MultiIndex) -> Iterator[tuple]:
        for anchor, windows in shared.value[0].get(dims, ()):
            q, label = np.array(windows["x"].iloc[0]), windows["label"].iloc[0]
            if negatives:
                bars = windows["bar"].tolist()
                ranges = [(-(-LEAST_PERCENT * bar // 100), bar) for bar in bars]
                best = index.search(q, lambda cell: index.labels[cell] != label, ranges, k)
                for positive, bar, found in zip(windows["positive"].tolist(), bars, best):
                    yield from ((anchor, positive, bar, -i, score) for score, i in found)
            else:
                same = lambda cell: (index.labels[cell] == label) & (index.ids[cell] != anchor)
                (found,) = index.search(q, same, [(-(2**63), 2**63 - 1)], k)
                yield from ((anchor, None, None, -i, score) for score, i in found)

    names = ["anchor", "positive", "bar", "id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches):
            all_dims = batch.column("dims").to_numpy()
            for dims in np.unique(all_dims).tolist():
                part = batch.take(pa.array(np.flatnonzero(all_dims == dims)))
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy(zero_copy_only=False)
                index = MultiIndex(ids, labels, matrix(part.column("x"), dims), shared.value[1][dims])
                if found := list(ask(dims, index)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=names)

    return rows.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Record batches joined up to about ``INDEXED`` rows."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size >= INDEXED:
            yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            waiting, size = [], 0
    if size:
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of all tasks for each of ``keys``, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, anchors_at_once: int = ANCHORS
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from ``vectors`` (vec_id, embedding, label).

    A score is the inner product of two vectors in whole steps of 1/256, so ranks
    don't depend on rounding; equal scores go by the smaller vec_id.  Rows without
    id or label, and vectors that are null or hold null or non-finite components,
    take no part; vectors of different length aren't compared.  Rows that share a
    vec_id are never each other's positives.  An anchor without other rows of its
    label, and a positive without a row of another label in its window, give no
    rows, nor does an empty table.  Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    rows = scratch.store(usable(vectors), "rows")
    asked = scratch.store(rows.where(is_anchor).select(F.col("vec_id").alias("anchor"), "label", "dims", "x").dropDuplicates(["anchor"]), "anchors")
    books, parts = fit_codebooks(rows), asked.count() // anchors_at_once + 1
    out = None
    for i in range(parts):
        anchors = asked.where(F.pmod(F.xxhash64("anchor"), F.lit(parts)) == i)
        near = ranked(searched(rows, anchors, books, positives, negatives=False), ["anchor"], positives)
        near = near.select("anchor", F.col("id").alias("positive"), F.col("score").alias("bar"))
        pairs = scratch.store(near.join(anchors, "anchor"), f"positives-{i}")
        hard = ranked(searched(rows, pairs, books, negatives, negatives=True), ["anchor", "positive"], negatives)
        hard = scratch.store(hard, f"negatives-{i}")
        out = hard if out is None else out.unionByName(hard)
    return out.select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        F.col("bar").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
