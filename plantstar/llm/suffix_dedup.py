"""Remove every byte that lies in a string occurring twice or more, by sorting suffixes.

A byte is removed if a string of ``BYTES`` bytes that covers it also starts
anywhere else in the corpus. Strings never run across documents, and all
occurrences go, the first included.

Sorted suffixes bring equal strings together. They are sorted by a few bytes at
a time, over all groups of suffixes at once; what tied suffixes have in common
is skipped, and binary search finds its length with prefix hashes. Neighbours
that agree by hash are compared byte by byte before anything is removed. Only
suffixes that can match are sorted together (see ``passages``).

A null or empty text has no bytes and loses nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm.blocks import TextBlock, prefix_hashes, span_hashes
from plantstar.llm.passages import Unit, compare_groups, remove_spans, repeated_segments, segments, with_texts

BYTES = Unit(words=False, width=200, gram=32)
#: Bytes by which suffixes are sorted at a time.
KEY = 8


class Suffixes:
    """Suffixes of one text, each compared by its first ``width`` bytes."""

    def __init__(self, data: np.ndarray, width: int):
        self.data, self.width, self.prefix = data, width, prefix_hashes(data)

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        return span_hashes(self.prefix, a, a + length) == span_hashes(self.prefix, b, b + length)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common extension of each pair, by binary search over prefix hashes."""
        low, high = np.zeros_like(a), np.full_like(a, self.width)
        whole = self.same(a, b, high)
        low[whole] = self.width
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_] + 1) // 2
            same = self.same(a[open_], b[open_], middle)
            low[open_[same]], high[open_[~same]] = middle[same], middle[~same] - 1
        return low

    def sort(self, suffix: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes by bucket, then by text, and their buckets.

        Each round sorts the undecided suffixes of all buckets by eight bytes.
        Those that still tie continue behind what all of them have in common.
        """
        order = np.argsort(bucket, kind="stable")
        suffix, bucket = suffix[order], bucket[order]
        eight = np.lib.stride_tricks.sliding_window_view(self.data, KEY)
        place, tie, depth = np.arange(len(suffix)), bucket, np.zeros_like(suffix)
        while place.size:
            own = suffix[place]
            key = eight[own + depth].view(">u8").ravel().astype(np.uint64)
            order = np.lexsort((key, tie))
            own, key = own[order], key[order]
            suffix[place] = own
            begins = np.append(True, (tie[1:] != tie[:-1]) | (key[1:] != key[:-1]))
            tied = ~begins | ~np.append(begins[1:], True)
            place, own, first = place[tied], own[tied], np.flatnonzero(begins[tied])
            if not len(first):
                break
            sizes = np.diff(np.append(first, len(own)))
            common = np.minimum.reduceat(self.common(np.repeat(own[first], sizes), own), first)
            tie, common = np.repeat(first, sizes), np.repeat(common, sizes)
            differ = common < self.width
            place, tie, depth = place[differ], tie[differ], np.minimum(common[differ], self.width - KEY)
        return suffix, bucket

    def equal(self, a: np.ndarray, b: np.ndarray, step: int = 1 << 15) -> np.ndarray:
        """Whether each pair agrees in all its bytes, which guards against equal hashes of different strings."""
        views = np.lib.stride_tricks.sliding_window_view(self.data, self.width)
        return np.concatenate([np.zeros(0, bool), *((views[a[k:k + step]] == views[b[k:k + step]]).all(1)
                                                    for k in range(0, len(a), step))])


def repeated_strings(table: pa.Table) -> list[np.ndarray]:
    """Spans of bytes of the given segments that also occur in another segment of their group."""
    block = TextBlock(table.column("text"))
    group, doc, start, windows = (table.column(c).to_numpy() for c in ("group", "doc_id", "start", "windows"))
    segment = np.repeat(np.arange(len(windows)), windows)
    nth = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    anchor = segments(block, BYTES)[-1]
    # Equal windows have their anchor at the same place, so only such windows are sorted together.
    _, number = np.unique(group, return_inverse=True)
    bucket = number[segment] * BYTES.width + anchor[segment] - nth
    _, which, times = np.unique(bucket, return_inverse=True, return_counts=True)
    several = times[which] > 1
    suffixes = Suffixes(block.data, BYTES.width)
    place = block.offsets[segment] + nth
    ordered, bucket = suffixes.sort(place[several], bucket[several])
    a, b = ordered[:-1], ordered[1:]
    pair = np.flatnonzero((bucket[1:] == bucket[:-1]) & suffixes.same(a, b, np.full(len(a), BYTES.width)))
    pair = pair[suffixes.equal(a[pair], b[pair])]
    found = np.unique(np.concatenate((a[pair], b[pair])))
    row = block.row_of(found)
    begin = start[row] + found - block.offsets[row]
    return _joined(doc[row], begin, begin + BYTES.width)


def _joined(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Spans of consecutive starts as one span each."""
    begins = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))[:len(doc)]
    first = np.flatnonzero(begins)
    last = np.append(first, len(doc))[1:] - 1
    return [doc[first], start[first], end[last]]


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Per document: ``n`` bytes, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the bytes left."""
    repeated = repeated_segments(docs, BYTES, every=True)
    copies = repeated.where("own or more or not first").select(
        "doc_id", "start", (F.col("start") + F.col("windows") + BYTES.width - 1).alias("end"))
    to_compare = with_texts(docs, repeated.where(F.col("first") & (F.col("contents") > 1)), BYTES)
    return remove_spans(docs, copies.unionByName(compare_groups(to_compare, repeated_strings)), BYTES)


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes every document loses to strings that occur twice, and a digest of what is left."""
    result = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return result.select("doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans",
                         F.sha2("kept", 256).alias("kept_sha256"))
