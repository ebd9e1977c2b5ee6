"""Hard negatives for contrastive training, found through an inverted multi-index.

An anchor's positives are the rows of its label with the highest inner products.
For each positive, the hard negatives are the highest scoring rows of other
labels whose score is 0.3 to 0.9 times that of the positive: near enough to teach
something, and not so near that they are probably positives with a wrong label.
Vectors are scaled to whole numbers, so scores are exact on every machine.

Both searches go through the same index. Each half of the vector space has a
codebook, and a pair of half-space codes is a cell. The inner product with a row
of a cell is at most the sum of two half scores, each that of the centroid plus
the anchor's length times the cell's radius. A heap over the two sorted lists of
half scores gives the cells by falling bound. The search ends as soon as no cell
left can hold a better row of the wanted window, so results are exact; the
codebooks, fitted to a sample of at most ``SAMPLE`` rows, only decide how early.

Rows are dealt into parts with an index each and anchors into blocks, and one
task takes one block through one part. A row of equal vectors costs no more than
any other.

Rows without ``vec_id`` or ``label``, and vectors that are null or have a null or
non-finite component, take no part. Of rows that share a ``vec_id`` the one with
the smallest label and vector takes part. A shorter vector counts as filled up
with zeros. Vectors so long that scores pass ``LONGEST`` raise an error.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantstar.session import fresh_dir

SCALE = 256
ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 10
LEAST_PERCENT, MOST_PERCENT = 30, 90

CODES = 8
SAMPLE = 8192
ROUNDS = 8
PART_ROWS = 4096
BLOCK_ANCHORS = 4096
#: A score and a row's place in its part together make one exact double.
PLACES = 1 << 14
LONGEST = 1 << 38

HIT_NAMES = ["anchor_id", "positive_id", "found_id", "score"]
HIT = ", ".join(f"{name} long" for name in HIT_NAMES)


def _written(frame: DataFrame, label: str) -> DataFrame:
    table = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(table)
    return frame.sparkSession.read.parquet(table)


def _scaled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The usable rows, with each vector as packed 32-bit integers."""
    for batch in batches:
        vectors = batch.column("embedding")
        values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        sizes = vectors.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(sizes)
        bad = np.concatenate(([0], np.cumsum(~np.isfinite(values))))
        usable = (bad[ends] == bad[ends - sizes]) & vectors.is_valid().to_numpy(zero_copy_only=False)
        whole = np.floor(SCALE * np.nan_to_num(values, posinf=0, neginf=0))
        if np.abs(whole).max(initial=0) >= 1 << 31:
            raise ValueError(f"a vector has a component beyond {(1 << 31) // SCALE}")
        packed = whole.astype("<i4").tobytes()
        cut = [packed[4 * (b - n):4 * b] for b, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(cut, pa.binary())],
                                         ["vec_id", "label", "vector"]).filter(pa.array(usable))


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of every row that takes part, each ``vec_id`` once."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                          F.col("embedding").cast("array<double>")).where("vec_id is not null and label is not null")
    rows = rows.mapInArrow(_scaled, "vec_id long, label long, vector binary")
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("least")).select("vec_id", "least.*")


def matrix(vectors: Iterable[bytes], width: int = 0) -> np.ndarray:
    """Packed vectors as rows of a matrix of at least ``width`` columns."""
    vectors = list(vectors)
    size = max([4 * width, *map(len, vectors)])
    packed = b"".join(v.ljust(size, b"\0") for v in vectors)
    return np.frombuffer(packed, "<i4").reshape(len(vectors), size // 4).astype(float)


def codebook(points: np.ndarray) -> np.ndarray:
    """Up to ``CODES`` centroids by k-means, starting from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(CODES, len(points))).astype(int)]
    for _ in range(ROUNDS):
        code = nearest(points, centres)
        filled = np.unique(code)
        centres[filled] = [points[code == k].mean(0) for k in filled]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, 1)


@dataclass
class Searches:
    """The searches of one block: who asks, and which scores of which labels are wanted."""

    anchor: np.ndarray  # Row of the block's matrix.
    positive: np.ndarray  # The positive whose negatives are wanted; the anchor itself where positives are.
    own: np.ndarray  # vec_id that is never an answer.
    label: np.ndarray
    same: bool  # Whether answers have that label or any other.
    low: np.ndarray
    high: np.ndarray
    most: int


class MultiIndex:
    """The rows of one part by cells, a cell being a pair of half-space codes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.cut = books[0].shape[1]
        order = np.argsort(ids)
        ids, labels, rows = ids[order], labels[order], rows[order]
        self.ids = ids
        halves = rows[:, :self.cut], rows[:, self.cut:]
        self.books, self.radius, codes = [], [], []
        for half, book in zip(halves, books, strict=True):
            book = np.pad(book, ((0, 0), (0, half.shape[1] - book.shape[1])))
            code = nearest(half, book)
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
            self.books.append(book)
            self.radius.append(radius)
            codes.append(code)
        cell = codes[0] * len(books[1]) + codes[1]
        self.place = np.argsort(cell, kind="stable")
        self.rows, self.labels = rows[self.place], labels[self.place]
        self.starts = np.searchsorted(cell[self.place], np.arange(len(books[0]) * len(books[1]) + 1))

    def half_scores(self, anchors: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each anchor and code of a half: the score of the centroid, and how far a row's may be from it."""
        halves = anchors[:, :self.cut], anchors[:, self.cut:]
        return ([half @ book.T for half, book in zip(halves, self.books, strict=True)],
                [np.linalg.norm(half, axis=1)[:, None] * radius + 1e-3
                 for half, radius in zip(halves, self.radius, strict=True)])

    def search(self, anchors: np.ndarray, want: Searches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best rows of each window: the number of the search, ``vec_id`` and score."""
        score, spread = self.half_scores(anchors)
        best = np.full((len(want.anchor), want.most), -np.inf)  # Score and place as one number, worst first.
        upper = [(s + r).max(0) for s, r in zip(score, spread, strict=True)]
        for one, two, bound in falling_cells(*upper):
            worst = np.maximum(np.floor(best[:, 0] / PLACES), want.low)
            if bound < worst.min():
                break  # No cell that is left reaches any window.
            here = slice(*self.starts[[one * len(upper[1]) + two, one * len(upper[1]) + two + 1]])
            if here.start == here.stop:
                continue
            middle, reach = score[0][:, one] + score[1][:, two], spread[0][:, one] + spread[1][:, two]
            asks = np.flatnonzero(((middle + reach)[want.anchor] >= worst) & ((middle - reach)[want.anchor] <= want.high))
            who, back = np.unique(want.anchor[asks], return_inverse=True)
            found = (anchors[who] @ self.rows[here].T)[back]
            fits = (self.labels[here] == want.label[asks, None]) == want.same
            fits &= (found >= worst[asks, None]) & (found <= want.high[asks, None])
            fits &= self.ids[self.place[here]] != want.own[asks, None]
            some = fits.any(1)
            keys = np.where(fits, found * PLACES + (PLACES - 1 - self.place[here]), -np.inf)[some]
            merged = np.concatenate((best[asks[some]], keys), axis=1)
            merged.partition(merged.shape[1] - want.most, axis=1)
            best[asks[some]] = np.sort(merged[:, -want.most:], axis=1)
        asked, at = np.nonzero(np.isfinite(best))
        value = np.floor(best[asked, at] / PLACES)
        place = PLACES - 1 - (best[asked, at] - value * PLACES)
        return asked, self.ids[place.astype(np.int64)], value.astype(np.int64)


def falling_cells(one: np.ndarray, two: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Pairs of codes by falling sum of their half scores, from a heap that holds only the frontier."""
    first, second = np.argsort(-one), np.argsort(-two)
    heap, seen = [(-(one[first[0]] + two[second[0]]), 0, 0)], {(0, 0)}
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield int(first[i]), int(second[j]), -bound
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(first) and b < len(second) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (-(one[first[a]] + two[second[b]]), a, b))


def for_positives(asks: pa.Table) -> Searches:
    """The best rows of each anchor's own label."""
    ids, everything = asks.column("vec_id").to_numpy(), np.full(len(asks), np.inf)
    return Searches(np.arange(len(asks)), ids, ids, asks.column("label").to_numpy(), True, -everything, everything, POSITIVES)


def for_negatives(asks: pa.Table) -> Searches:
    """The best rows of other labels in the window below each positive."""
    found = asks.column("positives").combine_chunks()
    anchor = np.repeat(np.arange(len(asks)), found.value_lengths().to_numpy())
    positive, score = (found.flatten().field(c).to_numpy() for c in ("found_id", "score"))
    low, high = -(-LEAST_PERCENT * score // 100), MOST_PERCENT * score // 100
    some = low <= high
    anchor = anchor[some]
    ids, labels = (asks.column(c).to_numpy()[anchor] for c in ("vec_id", "label"))
    return Searches(anchor, positive[some], ids, labels, False, low[some].astype(float), high[some].astype(float), NEGATIVES)


def _searcher(books: tuple[np.ndarray, np.ndarray], wanted: Callable[[pa.Table], Searches]) -> Callable:
    """A function that takes a block of anchors through a part of the rows."""
    def run(rows: pa.Table, asks: pa.Table) -> pa.Table:
        want = wanted(asks) if len(rows) and len(asks) else None
        if want is None or not len(want.anchor):
            return pa.table([pa.array([], pa.int64())] * 4, HIT_NAMES)
        width = sum(book.shape[1] for book in books)
        width = max([width, *(len(v) // 4 for t in (rows, asks) for v in t.column("vector").to_pylist())])
        table, anchors = (matrix(t.column("vector").to_pylist(), width) for t in (rows, asks))
        if np.linalg.norm(table, axis=1).max() * np.linalg.norm(anchors, axis=1).max() >= LONGEST:
            raise ValueError(f"vectors are too long: inner products of their whole numbers pass {LONGEST}")
        index = MultiIndex(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), table, books)
        asked, found, score = index.search(anchors, want)
        anchor_ids = asks.column("vec_id").to_numpy()[want.anchor[asked]]
        return pa.table([pa.array(x) for x in (anchor_ids, want.positive[asked], found, score)], HIT_NAMES)

    return run


def _searched(rows: DataFrame, anchors: DataFrame, parts: int, blocks: int, run: Callable, most: int) -> DataFrame:
    """The best ``most`` answers to each search, with their ``rank``, over all parts of the rows."""
    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    rows = rows.select("*", dealt(parts).alias("part"), numbers(blocks).alias("block"))
    # The aliases tell the anchors' columns from those of the rows that they come from.
    asks = anchors.select(*(F.col(c).alias(c) for c in anchors.columns), dealt(blocks).alias("block"),
                          numbers(parts).alias("part"))
    hits = rows.groupBy("part", "block").cogroup(asks.groupBy("part", "block")).applyInArrow(run, HIT)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, every: int = ANCHOR_EVERY) -> DataFrame:
    """For each anchor (a ``vec_id`` divisible by ``every``) and each of its positives, up to ten hard negatives.

    ``rank`` counts from 1; of equal scores the smaller ``vec_id`` comes first.
    """
    rows = _written(scaled_vectors(vectors), "scaled-vectors")
    anchors = rows.where(F.col("vec_id") % every == 0)
    sample = [r["vector"] for r in rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").collect()]
    points = matrix(sample or [b""], 2)
    cut = points.shape[1] // 2
    books = codebook(points[:, :cut]), codebook(points[:, cut:])
    parts, blocks = rows.count() // PART_ROWS + 1, anchors.count() // BLOCK_ANCHORS + 1
    positives = _searched(rows, anchors, parts, blocks, _searcher(books, for_positives), POSITIVES)
    # At most POSITIVES rows an anchor.
    positives = _written(positives.groupBy("anchor_id").agg(F.collect_list(F.struct("found_id", "score")).alias("positives")),
                         "positives")
    asks = anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    negatives = _searched(rows, asks, parts, blocks, _searcher(books, for_negatives), NEGATIVES)
    scores = positives.select("anchor_id", F.inline("positives")).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
