"""Word-piece token counts by greedy longest match, without building the pieces.

A trie of the vocabulary gets a failure link per node: where matching goes on
when the next letter has no edge, and how many pieces are complete by then.
One pass over a word's letters then gives the number of pieces that greedy
longest-match-first segmentation would cut, in time linear in the word.

A word that cannot be cut into pieces counts as one unknown token. A null or
empty text has no words and no tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm.blocks import TextBlock, text_slices

WORD_START = "▁"
START, INSIDE, STUCK = 0, 1, -1


class LongestMatchAutomaton:
    """Counts the pieces of a word; pieces that begin with ``WORD_START`` fit only at its start."""

    def __init__(self, pieces: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        complete = {}
        for piece in pieces:
            node = START if piece.startswith(WORD_START) else INSIDE
            for letter in piece:
                if letter not in self.edges[node]:
                    self.edges[node][letter] = len(self.edges)
                    self.edges.append({})
                node = self.edges[node][letter]
            complete[node] = True
        self.link = [STUCK] * len(self.edges)
        self.popped = [0] * len(self.edges)
        level = [START, INSIDE]
        while level:
            below = []
            for parent in level:
                for letter, node in self.edges[parent].items():
                    below.append(node)
                    if node in complete:
                        self.link[node], self.popped[node] = INSIDE, 1
                    elif self.link[parent] != STUCK:
                        at, popped = self._follow(self.link[parent], letter)
                        if at != STUCK:
                            self.link[node], self.popped[node] = at, self.popped[parent] + popped
            level = below

    def _follow(self, node: int, letter: str) -> tuple[int, int]:
        """The node after ``letter``, and the pieces completed on the way; STUCK where none fits."""
        popped = 0
        while letter not in self.edges[node]:
            popped += self.popped[node]
            node = self.link[node]
            if node == STUCK:
                return STUCK, 0
        return self.edges[node][letter], popped

    def count(self, word: str) -> int:
        """Number of pieces of the word, 0 if the vocabulary cannot spell it."""
        edges, node, total = self.edges, START, 0
        for letter in WORD_START + word:
            after = edges[node].get(letter)
            if after is None:
                after, popped = self._follow(node, letter)
                if after == STUCK:
                    return 0
                total += popped
            node = after
        while node != INSIDE:
            total += self.popped[node]
            node = self.link[node]
            if node == STUCK:
                return 0
        return total


@lru_cache(maxsize=2)
def _automaton(pieces: tuple[str, ...]) -> LongestMatchAutomaton:
    return LongestMatchAutomaton(pieces)


def sentencepiece_vocabulary(path: str) -> tuple[str, ...]:
    """The ordinary pieces of a sentencepiece model file, without its control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return tuple(model.id_to_piece(k) for k in range(model.get_piece_size())
                 if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k)))


def count_tokens(docs: DataFrame, vocabulary: tuple[str, ...]) -> DataFrame:
    """Per document: ``n_words``, ``n_tokens`` and ``n_unknown`` (words that count as one unknown token)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value)
        for batch in text_slices(batches):
            block = TextBlock(batch.column("text"))
            start, end, rows = block.words
            _, first, which = np.unique(block.word_hashes, return_index=True, return_inverse=True)
            data = block.data.tobytes()
            pieces = np.array([automaton.count(data[a:b].decode()) for a, b in
                               zip(start[first].tolist(), end[first].tolist(), strict=True)], np.int64)[which]
            unknown = block.tally(rows[pieces == 0])
            tokens = np.bincount(rows, pieces, block.rows).astype(np.int64) + unknown
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (block.tally(rows), tokens, unknown))],
                ["doc_id", "n_words", "n_tokens", "n_unknown"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(count, "doc_id long, n_words long, n_tokens long, n_unknown long")


def corpus_token_counts(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts of every document; the vocabulary defaults to the 32k pieces in TOKENIZER_DIR."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), sentencepiece_vocabulary(path))
