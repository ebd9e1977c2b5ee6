"""Near-duplicate documents by BagMinHash signatures and a check of the shared words.

A text is the multiset of its runs of ``WORDS`` words. BagMinHash draws, for
each distinct run, points of a Poisson process in time: levels up to the run's
count take part, the levels lie in octaves that are drawn one by one, and each
point falls on one register of the signature. A register keeps its earliest
point, so two texts agree in a register as often as their multisets overlap
(the weighted Jaccard similarity). Later points can change nothing, which ends
each process early.

Texts with equal multisets form one class before anything is compared. Classes
that agree in a whole band of registers share a bucket, and buckets that share
classes form a neighbourhood. Within a neighbourhood every class is compared
with every other by the exact overlap of their texts, and linked classes form a
group. A large neighbourhood is dealt into tiles of bounded size; one task
compares two tiles as a product of matrices and returns only as many links as
tie its groups together.

Texts of fewer than ``WORDS`` words have one run, the whole text. Texts without
words (null, empty or white space) are never duplicates. Rows that share a
``doc_id`` share a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm.blocks import TextBlock, mix, text_slices, windows
from plantstar.session import fresh_dir

WORDS = 5
SIMILAR = 0.8
BANDS = 25
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
TILE_BYTES = 2 << 20
ROW_BYTES = 4 << 10  # What a row of a tile costs besides its text.
MATRIX_COLUMNS = 4 << 10


def word_runs(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every distinct run of words, in order of rows."""
    hashes, rows, n = block.word_hashes, block.words[2], np.diff(block.word_offsets)
    found = [windows(hashes, rows, WORDS)[1:]]
    for short in range(1, WORDS):
        own = n[rows] == short
        found.append(windows(hashes[own], rows[own], short)[1:])
    row, run = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((run, row))
    row, run = row[order], run[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (run[1:] != run[:-1]))[:len(row)])
    return row[first], run[first], np.diff(np.append(first, len(row)))


def signatures(row: np.ndarray, run: np.ndarray, count: np.ndarray, rows: int) -> np.ndarray:
    """The earliest point on each register for every row; infinite for rows without runs."""
    octaves = np.ceil(np.log2(count)).astype(np.int64) + 1
    which = np.repeat(np.arange(len(row)), octaves)
    octave = np.arange(len(which)) - np.repeat(np.cumsum(octaves) - octaves, octaves)
    below = np.where(octave > 0, 1 << np.maximum(octave - 1, 0), 0)
    width = np.maximum(below, 1)
    seed, limit, row = mix(run[which] + octave.astype(np.uint64), 2), count[which], row[which]
    time, earliest = np.zeros(len(which)), np.full(rows * REGISTERS, np.inf)
    step = 0
    while len(row):
        step += 1
        draw = mix(seed, 2 * step + 1)
        time = time - np.log1p(-(draw >> np.uint64(11)).astype(float) * 2.0**-53) / width
        draw = mix(draw, 4)
        register = ((draw >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
        level = below + 1 + ((draw & np.uint64(0xFFFFFFFF)) * width.astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        place = row * REGISTERS + register
        valid = (level <= limit) & (time < earliest[place])
        np.minimum.at(earliest, place[valid], time[valid])
        going = time < earliest.reshape(rows, REGISTERS).max(1)[row]
        seed, limit, row, below, width, time = (x[going] for x in (seed, limit, row, below, width, time))
    return earliest.reshape(rows, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of registers, different between bands."""
    parts = signature.view(np.uint64).reshape(len(signature), BANDS, BAND_REGISTERS)
    total = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for k in range(BAND_REGISTERS):
        total = mix(total + parts[:, :, k], 5)
    return total


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``bag`` (a 128-bit digest of the multiset of runs) and its band keys; null without words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            block = TextBlock(batch.column("text"))
            row, hashes, count = word_runs(block)
            keys = band_keys(signatures(row, hashes, count, block.rows)).view(np.int64)
            filled, first = np.unique(row, return_index=True)
            bags: list[bytes | None] = [None] * block.rows
            bands: list[np.ndarray | None] = [None] * block.rows
            if len(filled):
                item = hashes + mix(count.astype(np.uint64), 6)
                sums = np.column_stack([np.add.reduceat(mix(item, salt), first) for salt in (7, 8)])
                for k, total in zip(filled.tolist(), sums, strict=True):
                    bags[k], bands[k] = total.tobytes(), keys[k]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bags, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "bag", "bands"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, bag binary, bands array<long>")


def runs_of_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word_runs`` of many texts, of which only a slice is taken apart at a time."""
    parts, at = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
    for part in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
        row, run, count = word_runs(TextBlock(part.column("text")))
        parts.append((row + at, run, count))
        at += part.num_rows
    row, run, count = map(np.concatenate, zip(*parts, strict=True))
    return row, run, count


def overlaps(texts: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the runs of words, for each row of ``left`` with each row of ``right``."""
    row, run, count = runs_of_texts(texts)
    each = np.repeat(np.arange(len(row)), count)
    nth = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
    row = row[each]
    size = np.bincount(row, minlength=len(texts))
    _, first, item, times = np.unique(mix(run[each] + mix(nth.astype(np.uint64), 9), 10), return_index=True,
                                      return_inverse=True, return_counts=True)
    # Columns are the items of several rows. Those of one text lie together, so a slice of them touches few rows.
    column = np.cumsum((times > 1)[np.argsort(first)]) - 1
    column = column[np.argsort(np.argsort(first))][item]
    common = times[item] > 1
    row, column = row[common], column[common]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        here = slice(*np.searchsorted(column, (at, at + MATRIX_COLUMNS)))
        matrix = np.zeros((len(texts), MATRIX_COLUMNS), np.float32)
        matrix[row[here], column[here] - at] = 1
        used = np.bincount(row[here], minlength=len(texts)) > 0
        a, b = np.flatnonzero(used[left]), np.flatnonzero(used[right])
        shared[np.ix_(a, b)] += matrix[left[a]] @ matrix[right[b]].T
    return shared / np.maximum(size[left][:, None] + size[right] - shared.astype(float), 1)


def spanning_links(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of each group of linked rows, with each other row of that group, from a symmetric matrix."""
    waiting = similar.any(1)
    roots, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while waiting.any():
        root = int(np.argmax(waiting))
        waiting[root] = False
        front = np.array([root])
        while len(front):
            front = np.flatnonzero(similar[front].any(0) & waiting)
            waiting[front] = False
            roots.append(np.full(len(front), root))
            others.append(front)
    return np.concatenate(roots), np.concatenate(others)


def tile_links(table: pa.Table) -> pa.Table:
    """Links (a, b) between the similar texts of two tiles, or of one with itself."""
    tile, low, high = (table.column(c).to_numpy() for c in ("tile", "low", "high"))
    left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
    similar = np.zeros((len(tile), len(tile)), bool)
    similar[np.ix_(left, right)] = overlaps(table.column("text").combine_chunks(), left, right) >= SIMILAR
    np.fill_diagonal(similar, False)
    ids = table.column("class_id").to_numpy()
    a, b = (ids[x] for x in spanning_links(similar | similar.T))
    return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)}).filter(pa.array(a != b))


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, from edges (a, b).

    Every round ties each node's larger neighbours to its smallest one, then
    its smaller neighbours, until nothing changes; long chains shorten quickly.
    """
    state = None
    while True:
        edges = _written(edges, "links")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        edges = (larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .where("a > b").distinct())


def _written(frame: DataFrame, label: str) -> DataFrame:
    table = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(table)
    return frame.sparkSession.read.parquet(table)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest ``doc_id`` of its group of near duplicates (its own if it has none)."""
    sketches = _written(sketch(docs), "text-sketches")
    classes = sketches.where("bag is not null").groupBy("bag").agg(F.min("doc_id").alias("class_id"))
    firsts = sketches.join(classes, (sketches.bag == classes.bag) & (sketches.doc_id == classes.class_id))
    groups = connected(_links(docs, _neighbourhoods(firsts.select("class_id", F.explode("bands").alias("key")))))
    return (sketches.select("doc_id", "bag").join(classes, "bag", "left")
            .join(groups, F.col("class_id") == F.col("node"), "left")
            .select("doc_id", F.coalesce("component", "class_id", "doc_id").alias("group_id")))


def _neighbourhoods(buckets: DataFrame) -> DataFrame:
    """``class_id`` and ``area`` of the classes that are tied to others by shared buckets."""
    shared = buckets.groupBy("key").agg(F.min("class_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    tied = connected(buckets.join(shared, "key").where("class_id > b").select(F.col("class_id").alias("a"), "b").distinct())
    return (tied.select(F.explode(F.array("node", "component")).alias("class_id"), F.col("component").alias("area"))
            .distinct())


def _links(docs: DataFrame, areas: DataFrame) -> DataFrame:
    """Links (a, b) that tie together the similar texts of each neighbourhood."""
    texts = _written(docs.select(F.col("doc_id").cast("long").alias("class_id"), F.col("text").cast("string"))
                     .join(areas, "class_id"), "shared-texts")
    weight = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
    large = texts.groupBy("area").agg(F.ceil(weight / TILE_BYTES).alias("tiles")).where("tiles > 1")
    dealt = texts.join(large, "area", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64("class_id"), "tiles"))
    met = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other")).select(
        "area", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "class_id", "text")
    return met.groupBy("area", "low", "high").applyInArrow(tile_links, "a long, b long")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, without those that have a near duplicate of smaller ``doc_id``.

    Of rows that share ``doc_id`` and text, one is kept.
    """
    repeats = near_duplicates(docs).where(F.col("group_id") < F.col("doc_id")).select("doc_id")
    kept = docs.join(repeats, "doc_id", "left_anti").select(docs.columns)
    # Only rows that share a doc_id are compared by their text, so the others are not shuffled for it.
    shared = _written(docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id"), "shared-ids")
    if shared.isEmpty():
        return kept
    same = F.col("doc_id").eqNullSafe(F.col("shared_id"))
    shared = shared.withColumnRenamed("doc_id", "shared_id")
    return kept.join(shared, same, "left_anti").unionByName(
        kept.join(shared, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
