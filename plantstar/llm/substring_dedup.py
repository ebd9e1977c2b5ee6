"""Remove passages that already occurred earlier in the corpus, by matching against suffix automata.

Documents are ordered by ``doc_id``. A word is removed if a run of ``WORDS``
consecutive words that covers it also starts earlier: in an earlier document or
earlier in the same one.

A suffix automaton accepts every substring of its reference texts, and a text
that streams through it knows at each word how long a match ends there. The
corpus is its own reference, too large to share with every task; so references
are sharded by anchor (see ``passages``), and a text meets only those shards
that can hold a match. A null or empty text has no words and loses nothing.

Rows that repeat a ``doc_id`` with its text are one document: none of them is an
earlier passage of another, and each loses the same words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm.passages import Unit, compare_groups, remove_spans, repeated_segments, with_texts

WORDS = Unit(words=True, width=20, gram=6)


class SuffixAutomaton:
    """All substrings of the texts added so far, as sequences of words."""

    def __init__(self) -> None:
        self.edges: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _new(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for the word after ``state``'s longest string alone, cloned from a longer one if need be."""
        after = self.edges[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        clone = self._new(self.length[state] + 1, dict(self.edges[after]), self.link[after])
        self.link[after] = clone
        while state != -1 and self.edges[state].get(word) == after:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.edges[last]:
                last = self._split(last, word)
                continue
            state, last = last, self._new(self.length[last] + 1, {}, 0)
            while state != -1 and word not in self.edges[state]:
                self.edges[state][word] = last
                state = self.link[state]
            if state != -1:
                self.link[last] = self._split(state, word)

    def matches(self, words: list[bytes]) -> list[int]:
        """For every word, the length of the longest known string that ends there."""
        state, length, result = 0, 0, []
        for word in words:
            while state and word not in self.edges[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.edges[state]:
                state, length = self.edges[state][word], length + 1
            result.append(length)
        return result


def earlier_matches(table: pa.Table) -> list[np.ndarray]:
    """Spans of words in which each text repeats an earlier text of its group."""
    spans, before, automaton = [], (None, None, None), SuffixAutomaton()
    for key, doc, start, text in zip(*(table.column(c).to_pylist() for c in ("group", "doc_id", "start", "text")),
                                     strict=True):
        if (key, doc, start) == before:
            continue  # The same passage, from a repeated row.
        words = text.split()
        if key != before[0]:
            automaton = SuffixAutomaton()
        else:
            spans += [(doc, start + k + 1 - WORDS.width, start + k + 1)
                      for k, length in enumerate(automaton.matches(words)) if length >= WORDS.width]
        automaton.add(words)
        before = key, doc, start
    return list(np.array(spans, np.int64).reshape(-1, 3).T)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``n`` words, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the words left as UTF-8."""
    repeated = repeated_segments(docs, WORDS, every=False)
    copies = repeated.where("own or later").select(
        "doc_id", "start", (F.col("start") + F.col("windows") + WORDS.width - 1).alias("end"))
    to_compare = with_texts(docs, repeated.where(F.col("first") & (F.col("contents") > 1)), WORDS)
    return remove_spans(docs, copies.unionByName(compare_groups(to_compare, earlier_matches)), WORDS)


def deduplicated_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to earlier passages, and a digest of what is left."""
    result = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return result.select("doc_id", F.col("n").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
