"""Document quality from a linear-chain conditional random field over lines.

Each line of a text is good or bad. What a line looks like, and what the lines
before and after it look like, speaks for one or the other, and neighbouring
lines tend to agree. The forward-backward pass gives each line's probability of
being good; a document's score is their mean, weighted by the lines' lengths.

A text without words (null, empty or white space) has no good line and scores 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm.blocks import TextBlock, repeated, text_slices, windows

#: Fitting reads at most so many labelled documents, and of each at most so many chains of so many lines.
SAMPLE_DOCUMENTS = 3000
SAMPLE_CHAINS = 8
CHAIN_LINES = 32
ACCEPT = 0.3

BYTE_KINDS = [np.isin(np.arange(256), list(kind)) for kind in (
    b"#*$%&|<>", b"!?", range(65, 91), range(48, 58), b".,;:", [*range(97, 123), *range(0xC3, 0xF5)], b"{}[]()=/\\_@~^+")]
OWN = len(BYTE_KINDS) + 5
FEATURES = 3 * OWN + 1


@dataclass(frozen=True)
class LineModel:
    """Log-odds weights of the features and log potentials of (state, next state); state 1 is good."""

    weights: np.ndarray
    links: np.ndarray


@dataclass(frozen=True)
class Chains:
    """Lines of many texts in order: features and bytes by line, first line and number of lines by text."""

    features: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    lengths: np.ndarray


def line_features(block: TextBlock) -> Chains:
    """Features of every line with a word: its own, those of the lines before and after it, and a constant."""
    start, end, rows = block.lines
    word_start, _, word_rows = block.words
    words_until = np.searchsorted(word_start, np.concatenate((start, end))).reshape(2, -1)
    n_words = words_until[1] - words_until[0]
    start, end, rows, words_until, n_words = (x[..., n_words > 0] for x in (start, end, rows, words_until, n_words))
    size = end - start
    columns = []
    for kind in BYTE_KINDS:
        total = np.concatenate(([0], np.cumsum(kind[block.data])))
        columns.append(np.sqrt((total[end] - total[start]) / size))
    first, shingle_rows, hashes = windows(block.word_hashes, word_rows, 3)
    again = np.zeros(len(word_rows) + 1, np.int64)
    for k in range(3):
        again[first[repeated(shingle_rows, hashes)[0]] + k + 1] = 1
    again = np.cumsum(again)
    doubled = np.zeros(len(word_rows) + 1, np.int64)
    doubled[2:] = block.word_hashes[1:] == block.word_hashes[:-1]
    doubled = np.cumsum(doubled)
    columns += [(again[words_until[1]] - again[words_until[0]]) / n_words,
                (doubled[words_until[1]] - doubled[words_until[0]]) / n_words,
                repeated(rows, block.run_hashes(start, end))[0], np.log1p(n_words) / 5, size / n_words / 10]
    own = np.column_stack(columns) if len(size) else np.zeros((0, OWN))
    lengths = block.tally(rows)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = rows[1:] == rows[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return Chains(np.column_stack((own, before, after, np.ones(len(own)))), size, np.cumsum(lengths) - lengths, lengths)


def forward_backward(model: LineModel, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each (state, next state).

    All chains advance together, the longest first, so a step is one array operation.
    """
    seen = np.ones((len(chains.features), 2))
    seen[:, 1] = np.exp(np.clip(chains.features @ model.weights, -30, 30))
    step = np.exp(model.links)
    order = np.argsort(-chains.lengths, kind="stable")
    first, lengths = chains.first[order], chains.lengths[order]
    ahead, behind = seen / seen.sum(1, keepdims=True), np.full_like(seen, 0.5)
    going = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), "right")
    for t in range(1, len(going)):
        at = first[:going[t]] + t
        state = ahead[at - 1] @ step * seen[at]
        ahead[at] = state / state.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(going) - 1, 0, -1):
        at = first[:going[t]] + t
        coming = behind[at] * seen[at]
        joint = ahead[at - 1][:, :, None] * step * coming[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        state = coming @ step.T
        behind[at - 1] = state / state.sum(1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(1), pairs


def fit_chains(chains: Chains, good: np.ndarray, rounds: int = 400, decay: float = 1e-5) -> LineModel:
    """Maximum-likelihood weights for lines labelled ``good`` (0 or 1), by gradient ascent with momentum."""
    n = max(1, len(good))
    inner = np.ones(len(good), bool)
    inner[chains.first[chains.lengths > 0]] = False
    to = np.flatnonzero(inner)
    observed = np.zeros((2, 2))
    np.add.at(observed, (good[to - 1], good[to]), 1)
    value = np.zeros(FEATURES + 4)
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for t in range(1, rounds + 1):
        model = LineModel(value[:FEATURES], value[FEATURES:].reshape(2, 2))
        chance, pairs = forward_backward(model, chains)
        slope = np.concatenate((chains.features.T @ (good - chance), (observed - pairs).ravel())) / n - decay * value
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value = value + 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return LineModel(value[:FEATURES], value[FEATURES:].reshape(2, 2))


def fit(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> LineModel:
    """Fit on (doc_id, text, good) rows; a line takes its document's label.

    Reads at most ``documents`` rows, the first by a hash of ``doc_id``. Texts
    of more than SAMPLE_CHAINS * CHAIN_LINES lines give chains spread evenly
    over the text. Without labelled rows every document scores one half.
    """
    def chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines, good = line_features(TextBlock(batch.column("text"))), batch.column("good").to_pylist()
            out = []
            for label, first, length in zip(good, lines.first, lines.lengths, strict=True):
                starts = np.arange(0, length, CHAIN_LINES)
                for at in starts[::-(-len(starts) // SAMPLE_CHAINS) or 1]:
                    part = lines.features[first + at:first + min(at + CHAIN_LINES, length)]
                    out.append((int(label), part.astype("<f4").tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], ["good", "lines"])

    sample = labelled.select("text", F.col("good").cast("long"), F.xxhash64("doc_id").alias("order"))
    sample = sample.orderBy("order", "text").limit(documents).select("text", "good")
    rows = sample.mapInArrow(chains, "good long, lines binary").collect()
    parts = [np.frombuffer(r["lines"], "<f4").reshape(-1, FEATURES) for r in rows]
    if not parts:
        return LineModel(np.zeros(FEATURES), np.zeros((2, 2)))
    lengths = np.array([len(p) for p in parts])
    joined = Chains(np.concatenate(parts).astype(float), np.ones(lengths.sum()), np.cumsum(lengths) - lengths, lengths)
    return fit_chains(joined, np.repeat([r["good"] for r in rows], lengths))


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score``: the share of a document's text that lies in good lines, as expected by the model."""
    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            block = TextBlock(batch.column("text"))
            chains = line_features(block)
            good, _ = forward_backward(model, chains)
            row = np.repeat(np.arange(block.rows), chains.lengths)
            total = np.bincount(row, chains.sizes, block.rows)
            share = np.bincount(row, good * chains.sizes, block.rows) / np.maximum(total, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.clip(share, 0, 1))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rate, "doc_id long, score double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels of the four fifths that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = (spark.read.parquet(f"{folder}/labels.parquet").where(~held_out & F.col("quality").isNotNull())
              .select("doc_id", F.col("quality").alias("good"))
              .orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS))
    # The sample has a fixed number of rows.
    model = fit(docs.join(F.broadcast(labels), "doc_id"))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
