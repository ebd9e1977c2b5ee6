"""Find benchmark items in documents, also where a few characters were changed.

If a region of a text differs from an item by at most k edits, the two share a
minimum number of character q-grams, and these lie on neighbouring diagonals
(position in the text less position in the item). Counting shared q-grams in
overlapping bands of diagonals therefore leaves few regions, and a banded
alignment decides about those.

ASCII letters compare without regard to case. Items shorter than Q characters,
empty ones and nulls are never reported, and null texts hold nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm.blocks import TextBlock, mix, prefix_hashes, span_hashes, text_slices

Q = 12
EDIT_SHARE = 0.05
#: Longer items are looked for in parts of this many characters, each overlapping half of the next.
PART_CHARS = 400
#: Characters of benchmark text that one pass over the documents carries to every task.
SHARD_CHARS = 4_000_000
#: Shared q-grams that are counted at a time.
HITS = 1 << 20
#: No character has this code point.
OUTSIDE = 0xFFFFFFFF
FOUND = "doc_id long, item_id long, start long, end long, edits long"


@dataclass(frozen=True)
class Part:
    """A stretch of an item, the edits it may differ by, and the q-grams that leaves in common at least."""

    item_id: int
    letters: np.ndarray
    edits: int

    @property
    def shared(self) -> int:
        return len(self.letters) + 1 - Q - self.edits * Q


def item_parts(item_id: int, text: str | None) -> list[Part]:
    """The parts by which an item is looked for."""
    letters = code_points((text or "").encode())
    starts = range(0, max(1, len(letters) - PART_CHARS // 2), PART_CHARS // 2) if len(letters) > PART_CHARS else (0,)
    parts = [letters[at:at + PART_CHARS] for at in starts]
    return [Part(item_id, p, min(int(EDIT_SHARE * len(p)), (len(p) - Q) // Q)) for p in parts if len(p) >= Q]


def code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.lower().decode().encode("utf-32-le"), "<u4")


class PartIndex:
    """Every q-gram of the parts, sorted by hash, behind a bit table that turns most other q-grams away."""

    def __init__(self, parts: list[Part]):
        self.parts = parts
        lengths = [len(p.letters) - Q + 1 for p in parts]
        hashes = np.concatenate([gram_hashes(p.letters) for p in parts])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.part = np.repeat(np.arange(len(parts)), lengths)[order]
        self.position = np.concatenate([np.arange(n) for n in lengths])[order]
        self.bits = np.zeros(1 << 22, bool)
        self.bits[self.hashes >> np.uint64(42)] = True
        self.width = np.array([p.edits + 1 for p in parts])
        self.shared = np.array([p.shared for p in parts])

    def candidates(self, letters: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(part, first diagonal, row) of every band with enough shared q-grams in one row."""
        grams = gram_hashes(letters)
        at = np.flatnonzero(self.bits[grams >> np.uint64(42)])
        at = at[rows[at] == rows[at + Q - 1]]
        first, last = (np.searchsorted(self.hashes, grams[at], side) for side in ("left", "right"))
        times = last - first
        known = times > 0
        at, first, times = at[known], first[known], times[known]
        # Every band of every part and row has a number of its own.
        n_rows, n_bands = int(rows[-1]) + 1 if len(rows) else 1, len(letters) + 2 * PART_CHARS
        bands, shared = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        # Repeated characters share q-grams at every place, so the hits are counted in steps of bounded size.
        for step in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(times) // HITS)) + 1):
            n = times[step]
            hit = np.repeat(first[step] - np.cumsum(n) + n, n) + np.arange(n.sum())
            place, part = np.repeat(at[step], n), self.part[hit]
            band = (place - self.position[hit]) // self.width[part] + PART_CHARS
            number = (part * n_bands + band) * n_rows + rows[place]
            # A band is two widths wide and starts at every width, so each hit lies in two.
            found, count = np.unique(np.concatenate((number, number - n_rows)), return_counts=True)
            bands.append(found)
            shared.append(count)
        found, which = np.unique(np.concatenate(bands), return_inverse=True)
        part = found // n_rows // n_bands
        enough = np.bincount(which, np.concatenate(shared), len(found)) >= self.shared[part]
        found, part = found[enough], part[enough]
        diagonal = (found // n_rows % n_bands - PART_CHARS) * self.width[part]
        return zip(part.tolist(), diagonal.tolist(), (found % n_rows).tolist(), strict=True)


def gram_hashes(letters: np.ndarray) -> np.ndarray:
    at = np.arange(max(0, len(letters) - Q + 1))
    return mix(span_hashes(prefix_hashes(letters), at, at + Q))


def surroundings(text: np.ndarray, start: int, end: int) -> np.ndarray:
    """The letters from ``start`` to ``end``, with a mark that equals none at places outside the text."""
    inside = text[max(start, 0):max(end, 0)]
    before = min(max(-start, 0), end - start)
    return np.pad(inside, (before, end - start - before - len(inside)), constant_values=OUTSIDE)


def align(part: np.ndarray, near: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits between the part and any stretch of the letters ``near`` it, with that stretch's start and end.

    ``near`` is longer than the part by the number of diagonals, and only their
    cells are filled. A cell holds edits * SCALE + the diagonal it began on.
    """
    scale = 1 << 40
    diagonals = len(near) - len(part)
    steps = np.arange(diagonals) * scale
    cells = np.arange(diagonals)
    for k, letter in enumerate(part):
        skipped = np.append(cells[1:], scale << 20) + scale
        cells = np.minimum(cells + (near[k:k + diagonals] != letter) * scale, skipped)
        cells = np.minimum.accumulate(cells - steps) + steps
    best = int(np.argmin(cells))
    edits, began = divmod(int(cells[best]), scale)
    return edits, began, best + len(part)


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Regions of documents that equal an item (or a part of a long one) but for few edits.

    Per region: ``doc_id``, ``item_id``, start and end in characters, and the
    edits. The items go to every task in shards of bounded size, with one pass
    over the documents for each.
    """
    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(F.length("text") >= Q)
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = -(-chars // SHARD_CHARS) or 1
    found = None
    for shard in range(shards):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        part = _find_parts(docs, [p for r in rows for p in item_parts(r["item_id"], r["text"])])
        found = part if found is None else found.unionByName(part)
    return found


def _find_parts(docs: DataFrame, parts: list[Part]) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if not parts:
        return docs.sparkSession.createDataFrame([], FOUND)
    shared = docs.sparkSession.sparkContext.broadcast(parts)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PartIndex(shared.value)
        for batch in text_slices(batches):
            block = TextBlock(batch.column("text"))
            letters = code_points(block.data.tobytes())
            sizes = block.count((block.data & 0xC0) != 0x80)
            ends = np.cumsum(sizes)
            ids = batch.column("doc_id").to_pylist()
            regions: dict[tuple, tuple] = {}
            # Repeated text looks the same at many places and is aligned once.
            aligned: dict[tuple[int, bytes], tuple[int, int, int]] = {}
            for number, diagonal, row in index.candidates(letters, np.repeat(np.arange(block.rows), sizes)):
                part, before = index.parts[number], int(ends[row] - sizes[row])
                width, size = part.edits + 1, int(sizes[row])
                # One width on either side of the band, whose ends both count.
                first = diagonal - before - width
                near = surroundings(letters[before:ends[row]], first, first + 3 * width + 1 + len(part.letters))
                look = number, near.tobytes()
                if look not in aligned:
                    aligned[look] = align(part.letters, near)
                edits, start, end = aligned[look]
                if edits <= part.edits:
                    region = edits, max(0, first + start), min(size, first + end)
                    # Overlapping bands find the same region.
                    key = (row, part.item_id, number, region[2] // len(part.letters))
                    regions[key] = min(regions.get(key, region), region)
            found = [(ids[row], item, start, end, edits) for (row, item, *_), (edits, start, end) in regions.items()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)],
                                                 ["doc_id", "item_id", "start", "end", "edits"])

    return texts.mapInArrow(scan, FOUND)


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.join(find_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every region of a document that repeats a benchmark item."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
