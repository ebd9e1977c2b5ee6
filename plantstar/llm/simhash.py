"""Near-duplicate documents by 64-bit SimHash fingerprints and BK-trees.

A text in small ASCII letters is taken as its runs of three words, repeats
included. Each run has an XXH64 hash, and a bit of the fingerprint is 1 if it is
1 in more than half of the hashes. Texts whose fingerprints differ in at most
``RADIUS`` bits are linked, and linked texts form a component.

Documents with one fingerprint form a class, so exact copies cost nothing more.
Two fingerprints that differ in three bits agree in at least one of four parts
of their bits; the value of such a part names a shard, and every fingerprint goes
to its four shards. A shard that holds more than ``SHARD`` fingerprints is split
by the same rule over the bits that its members need not share, so it stays
small however alike the texts are. In each shard the fingerprints form a BK-tree:
the children of a node are keyed by their distance from it, and a search follows
only the edges that can lead to a fingerprint within the radius.

A text of fewer than three words is one run. Texts without words (null, empty or
white space) have fingerprint zero and are linked like any other. Rows that share
a ``doc_id`` each keep their own fingerprint and component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm.blocks import text_slices
from plantstar.llm.near_dedup import connected
from plantstar.session import fresh_dir

WORDS = 3
SEED = 42
RADIUS = 3
SHARD = 2048
#: After this many splits a shard shares at least 52 of its 64 bits, so it has at most 2**12 members.
SPLITS = 5
#: Fingerprints whose trees are built together, and how many of them search at a time.
FOREST = 32_768
SEARCHES = 4096
#: Copies of a class when it meets its documents, so that a class of very many documents is spread over tasks.
SPREAD = 16
COUNTED_BITS = 1 << 16


def _hashes(text: bytes) -> Iterator[int]:
    """XXH64 of every run of words."""
    words = text.lower().split()
    if 0 < len(words) < WORDS:
        words = [b" ".join(words)]
        return (xxhash.xxh64_intdigest(w, SEED) for w in words)
    runs = map(b" ".join, zip(*(words[k:] for k in range(WORDS)), strict=False))
    return (xxhash.xxh64_intdigest(run, SEED) for run in runs)


def fingerprint(text: bytes) -> int:
    """The SimHash of one text."""
    hashes = np.fromiter(_hashes(text), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_BITS):
        bits = np.unpackbits(hashes[at:at + COUNTED_BITS].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py() or b"") for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits of each pair."""
    return np.bitwise_count(a ^ b).astype(np.int64)


class Forest:
    """One BK-tree for every shard; the members of a shard lie side by side."""

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        self.prints = prints
        self.child = np.full((len(prints), 65), -1, np.int32)
        group = np.cumsum(np.append(False, shard[1:] != shard[:-1]))
        members = np.arange(len(prints))
        self.root = np.searchsorted(group, group)
        while len(members):
            # The first member of each group is its node; the others go below it by their distance.
            first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            parent = np.repeat(members[first], np.diff(np.append(first, len(group))))
            below = members != parent
            members, parent, group = members[below], parent[below], group[below]
            apart = distance(prints[members], prints[parent])
            order = np.lexsort((members, apart, group))
            members, parent, apart, group = members[order], parent[order], apart[order], group[order]
            new = np.append(True, (group[1:] != group[:-1]) | (apart[1:] != apart[:-1]))[:len(group)]
            self.child[parent[new], apart[new]] = members[new]
            group = np.cumsum(new)

    def search(self, who: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a member of ``who`` and an earlier member of its shard within the radius."""
        node, found = self.root[who], []
        while len(who):
            apart = distance(self.prints[who], self.prints[node])
            near = (apart <= radius) & (node < who)
            found.append((who[near], node[near]))
            edge = apart[:, None] + np.arange(-radius, radius + 1)
            child = np.where((edge >= 0) & (edge <= 64), self.child[node[:, None], np.clip(edge, 0, 64)], -1)
            at, _ = np.nonzero(child >= 0)
            who, node = who[at], child[child >= 0].astype(np.int64)
        a, b = zip(*found, strict=True) if found else ([np.zeros(0, np.int64)],) * 2
        return np.concatenate(a), np.concatenate(b)


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the items that the links tie together the smallest label among them."""
    while True:
        high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        apart = high != low
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label != label[label]).any():
            label[:] = label[label]


def shard_links(shard: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b), a > b, that tie together the near fingerprints of every shard."""
    forest, label = Forest(shard, prints), np.arange(len(prints))
    for at in range(0, len(prints), SEARCHES):
        unite(label, *forest.search(np.arange(at, min(at + SEARCHES, len(prints))), RADIUS))
    tied = np.flatnonzero(label != np.arange(len(label)))
    a, b = ids[tied], ids[label[tied]]
    return np.maximum(a, b), np.minimum(a, b)


def _search_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the shards of a sorted partition; a shard may reach over several batches."""
    waiting: list[np.ndarray] = []

    def links(rows: np.ndarray) -> pa.RecordBatch:
        change = np.any(rows[1:, :2] != rows[:-1, :2], axis=1)
        shard = np.cumsum(np.append(0, change))
        pair = np.bincount(shard)[shard] > 1
        a, b = shard_links(shard[pair], rows[pair, 2].copy().view(np.uint64), rows[pair, 3])
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        waiting.append(np.column_stack([c.to_numpy() for c in batch.columns]))
        if sum(map(len, waiting)) >= FOREST:
            rows = np.concatenate(waiting)
            open_from = int(np.argmax(np.all(rows[:, :2] == rows[-1, :2], axis=1)))
            waiting = [rows[open_from:]]
            if open_from:
                yield links(rows[:open_from])
    if sum(map(len, waiting)):
        yield links(np.concatenate(waiting))


def _parts(mask: int) -> list[int]:
    """Masks that share the bits outside ``mask`` among ``RADIUS`` + 1 parts, each with the bits of ``mask``."""
    free = [k for k in range(64) if not mask >> k & 1]
    cuts = [len(free) * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return [mask | sum(1 << k for k in free[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _named(rows: DataFrame) -> DataFrame:
    """The rows with the bits that name their shard."""
    return rows.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"), "fingerprint", "class_id")


def _written(frame: DataFrame, label: str) -> DataFrame:
    table = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(table)
    return frame.sparkSession.read.parquet(table)


def shards(classes: DataFrame) -> DataFrame:
    """``mask``, ``shared`` (the bits that name the shard), ``fingerprint`` and ``class_id``, one row per shard of each."""
    masks, ready = _parts(0), []
    rows = _named(classes.withColumn("mask", F.explode(F.array(*(F.lit(_signed(m)) for m in masks)))))
    for _ in range(SPLITS):
        large = _written(rows.groupBy("mask", "shared").count().where(F.col("count") > SHARD), "large-shards")
        if large.isEmpty():
            break
        ready.append(rows.join(large, ["mask", "shared"], "left_anti"))
        # One row for each mask and part, 4**6 at most.
        parts = classes.sparkSession.createDataFrame([(_signed(m), _signed(part)) for m in masks for part in _parts(m)],
                                                     "mask long, part long")
        split = rows.join(large, ["mask", "shared"], "left_semi").join(F.broadcast(parts), "mask")
        rows = _named(split.select(F.col("part").alias("mask"), "fingerprint", "class_id"))
        masks = [part for m in masks for part in _parts(m)]
    return reduce(DataFrame.unionByName, [*ready, rows])


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that links lead to (its own included)."""
    prints = _written(fingerprints(docs), "fingerprints")
    classes = _written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))
                       .where("class_id is not null"), "fingerprint-classes")
    sorted_shards = shards(classes).repartition("mask", "shared").sortWithinPartitions("mask", "shared")
    groups = connected(sorted_shards.mapInArrow(_search_sorted, "a long, b long").distinct())
    named = (classes.join(groups, F.col("class_id") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "class_id").alias("component_id"),
                     F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")))
    dealt = prints.withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)), F.lit(0)).cast("int"))
    return dealt.join(named, ["fingerprint", "part"], "left").select("doc_id", "fingerprint", "component_id")


def near_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (in hexadecimal) and component of every document."""
    groups = fingerprint_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
