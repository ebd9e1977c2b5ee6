"""Passages that occur more than once in a corpus, found without comparing documents with each other.

Every window of ``width`` symbols (words or bytes) is represented by the
smallest hash among the shorter grams inside it, its anchor. Equal windows have
the same anchor at the same place, so only windows with equal anchors need to
be compared. Consecutive windows with one anchor form a segment, which is what
travels; a segment whose whole content occurs elsewhere needs no closer look.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantstar.llm.blocks import TextBlock, mix, prefix_hashes, repeated, span_hashes, text_slices
from plantstar.session import fresh_dir

#: Different contents around one anchor that are compared in one task; more are compared in blocks.
BLOCK = 4096

SEGMENT = "anchor long, content long, doc_id long, start long, windows long"
SPAN = "doc_id long, start long, end long"


@dataclass(frozen=True)
class Unit:
    """What a text is made of (``words`` or bytes), how long a repeated window is, and the length of its anchors."""

    words: bool
    width: int
    gram: int

    def symbols(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """A number for every symbol, and where each row's symbols begin."""
        return (block.word_hashes, block.word_offsets) if self.words else (block.data, block.offsets)


def segments(block: TextBlock, unit: Unit) -> tuple[np.ndarray, ...]:
    """Row, start within the row, windows, anchor hash, content hash and place of the anchor of every segment."""
    symbols, offsets = unit.symbols(block)
    n = len(symbols) - unit.width + 1
    if n <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.int64))
    prefix = prefix_hashes(symbols)
    at = np.arange(len(symbols) - unit.gram + 1)
    grams = mix(span_hashes(prefix, at, at + unit.gram))
    # The place breaks ties, so equal grams give the first of them.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    choices, reach = unit.width - unit.gram + 1, 1
    while 2 * reach <= choices:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[choices - reach:choices - reach + n])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.searchsorted(offsets, np.arange(n), "right") - 1
    inside = np.arange(n) + unit.width <= offsets[row + 1]
    begins = inside.copy()
    begins[1:] &= (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
    first = np.flatnonzero(begins)
    windows = np.add.reduceat(inside, first, dtype=np.int64) if len(first) else first
    content = mix(span_hashes(prefix, first, first + windows + unit.width - 1) + windows.astype(np.uint64), 1)
    return row[first], first - offsets[row[first]], windows, grams[anchor[first]], content, anchor[first] - first


def _joined(row: np.ndarray, start: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments that follow each other without a gap as one."""
    if not len(row):
        return row, start, windows
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + windows[:-1])))
    return row[first], start[first], np.add.reduceat(windows, first)


def repeated_segments(docs: DataFrame, unit: Unit, every: bool) -> DataFrame:
    """Segments whose anchor occurs more than once, written to the shared folder.

    ``first`` marks the earliest segment of each content, ``more`` that others
    follow, and ``contents`` is how many contents the anchor has. ``later``
    marks those at another place than the earliest; a repeated row of a
    document has its segments at the same places.

    What a document repeats of itself is found where it is read, so a text of
    one phrase over and over sends each segment once. Its repeats come as long
    segments marked ``own``: all of them with ``every``, else all but the first.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            row, start, windows, anchor, content, _ = segments(TextBlock(batch.column("text")), unit)
            again, later = repeated(row, content)
            own_row, own_start, own_windows = _joined(*(x[again if every else later] for x in (row, start, windows)))
            row, start, windows, anchor, content = (x[~later] for x in (row, start, windows, anchor, content))
            docs = batch.column("doc_id").take(pa.array(np.concatenate((row, own_row))))
            # Own repeats meet no other segment; their place spreads them over the tasks.
            spread = mix(mix(own_start.astype(np.uint64), 2) + docs[len(row):].fill_null(0).to_numpy().astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((anchor, spread)).view(np.int64)),
                 pa.array(np.append(content.view(np.int64), np.zeros_like(own_row)),
                          mask=np.arange(len(docs)) >= len(row)),
                 docs, pa.array(np.concatenate((start, own_start))), pa.array(np.concatenate((windows, own_windows)))],
                ["anchor", "content", "doc_id", "start", "windows"])

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, SEGMENT)
    ordered = Window.partitionBy("anchor").orderBy("content", "doc_id", "start")
    before, after = F.lag("content").over(ordered), F.lead("content").over(ordered)
    marked = (found.select("*", before.alias("before"), after.alias("after"))
              .where("before is not null or after is not null or content is null"))
    own = F.col("content").isNull()
    marked = marked.select("anchor", "content", "doc_id", "start", "windows", own.alias("own"),
                           (~own & ~F.col("content").eqNullSafe(F.col("before"))).alias("first"),
                           (~own & F.col("content").eqNullSafe(F.col("after"))).alias("more"))
    place = F.struct("doc_id", "start")
    earliest = F.last(F.when(F.col("first"), place), ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = marked.withColumn("later", place != earliest)
    marked = marked.withColumn("contents", F.sum(F.col("first").cast("long")).over(Window.partitionBy("anchor")))
    table = fresh_dir(docs.sparkSession, "repeated-segments")
    marked.write.parquet(table)
    return docs.sparkSession.read.parquet(table)


def with_texts(docs: DataFrame, chosen: DataFrame, unit: Unit) -> DataFrame:
    """``group``, ``doc_id``, ``start``, ``windows`` and ``text`` of the chosen segments.

    A group holds the segments to compare. Anchors with more than BLOCK
    contents have a group for every two blocks of them, so that no task gets
    all and every two contents still meet.
    """
    blocks = F.ceil(F.col("contents") / BLOCK)
    own = F.pmod(F.col("content"), blocks)
    groups = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                         lambda other: F.xxhash64("anchor", F.least(own, other), F.greatest(own, other)))
    wanted = (chosen.select("doc_id", F.struct("start", "windows", groups.alias("groups")).alias("segment"))
              .groupBy("doc_id").agg(F.collect_list("segment").alias("segments")))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(wanted, "doc_id")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            block = TextBlock(batch.column("text"))
            data, rows = block.data.tobytes(), []
            offsets = block.word_offsets if unit.words else block.offsets
            for row, (doc, wanted) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "segments")),
                                                    strict=True)):
                for s in wanted:
                    first = int(offsets[row]) + s["start"]
                    last = first + s["windows"] + unit.width - 2
                    text = data[block.words[0][first]:block.words[1][last]] if unit.words else data[first:last + 1]
                    rows += [(group, doc, s["start"], s["windows"], text) for group in s["groups"]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)],
                                                 ["group", "doc_id", "start", "windows", "text"])

    return texts.mapInArrow(cut, "group long, doc_id long, start long, windows long, text binary")


def compare_groups(texts: DataFrame, compare: Callable[[pa.Table], list[np.ndarray]], size: int = 1 << 20) -> DataFrame:
    """Spans (doc_id, start, end) that ``compare`` finds in tables of whole groups, in order of doc_id and start."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, size):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in compare(table)],
                                             ["doc_id", "start", "end"])

    return texts.repartition("group").sortWithinPartitions("group", "doc_id", "start").mapInArrow(run, SPAN)


def _whole_groups(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The sorted rows in tables of about ``size`` bytes that end where a group ends."""
    waiting: list[pa.RecordBatch] = []
    for batch in text_slices(batches, limit=size):
        group = batch.column("group").to_numpy()
        changes = np.flatnonzero(group[1:] != group[:-1])
        if waiting and waiting[-1].column("group")[-1].as_py() != group[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        if len(changes):
            cut = int(changes[-1]) + 1
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = [batch.slice(cut)]
        else:
            waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def remove_spans(docs: DataFrame, spans: DataFrame, unit: Unit) -> DataFrame:
    """Per document: symbols, symbols inside a span, maximal removed runs, and the text that is left.

    Words that are left are joined by one space. Documents without spans are kept whole.
    """
    collected = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(collected, "doc_id", "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            block = TextBlock(batch.column("text"))
            offsets = block.word_offsets if unit.words else block.offsets
            spans = batch.column("spans")
            flat, sizes = spans.flatten(), spans.value_lengths().fill_null(0).to_numpy()
            base = np.repeat(offsets[:-1], sizes)
            edge = np.zeros(offsets[-1] + 1, np.int64)
            np.add.at(edge, base + flat.field("start").to_numpy(), 1)
            np.add.at(edge, base + flat.field("end").to_numpy(), -1)
            removed = np.cumsum(edge[:-1]) > 0
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            begins[offsets[:-1][offsets[:-1] < len(removed)]] = removed[offsets[:-1][offsets[:-1] < len(removed)]]
            count = [np.concatenate(([0], np.cumsum(x)))[offsets] for x in (removed, begins)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), *(pa.array(np.diff(x)) for x in count),
                 pa.array(_left(block, offsets, removed, unit), pa.binary())], ["doc_id", "n", "n_removed", "n_spans", "kept"])

    return texts.mapInArrow(cut, "doc_id long, n long, n_removed long, n_spans long, kept binary")


def _left(block: TextBlock, offsets: np.ndarray, removed: np.ndarray, unit: Unit) -> list[bytes]:
    if not unit.words:
        return [block.data[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    data, gone = block.data.tobytes(), removed.tolist()
    texts = [data[a:b].split() for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
    return [b" ".join(w for w, out in zip(words, gone[a:a + len(words)], strict=True) if not out)
            for words, a in zip(texts, offsets[:-1].tolist(), strict=True)]
