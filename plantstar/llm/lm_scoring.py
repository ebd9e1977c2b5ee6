"""Language-model scores: prediction by partial matching over byte contexts, beside a smoothed word model.

A text is read in small letters as its words, each followed by a space, and an
end mark. The model predicts every byte from the longest known context of up to
``CONTEXT`` bytes. Where a byte was never seen after that context, it pays an
escape (as likely as the number of different bytes seen there suggests) and
looks at the next shorter one, leaving out the bytes already ruled out. The
last resort is an even chance for all bytes never seen at all.

All training texts are counted, and every count takes part in the scores. Grams
(a byte with its context) and words that make up at least one in 2**20 of what
was counted are shared with every task, so what is broadcast has a fixed bound
at any corpus size. The others are looked up in the full counts by a join.

Words are told apart by 64-bit hashes. A null or empty text is one end mark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm.blocks import TextBlock, text_slices
from plantstar.session import fresh_dir

CONTEXT = 4
SHORT = 2  # Grams with so many bytes of context are few enough to share them all.
SHARE = 2.0**-20
END_MARK = 10
END_WORD = 0
WORDS = -1


def sorted_counts(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs (or the sum of its ``n``)."""
    if n is None:
        return np.unique(keys, return_counts=True)
    distinct, which = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(which, n, len(distinct)).astype(np.int64)


def find(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, -1 where it is missing."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def byte_grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """For every byte to predict: itself with the CONTEXT bytes before it as one number, and its row."""
    in_word = ~block.spaces
    at = np.flatnonzero(in_word)
    start, end, rows = block.words
    lengths = end - start
    word = np.repeat(np.arange(len(start)), lengths)
    margin = CONTEXT * (np.arange(block.rows) + 1) + np.arange(block.rows)
    letters_before = np.concatenate(([0], np.cumsum(in_word)))[block.offsets]
    text = np.full(len(at) + len(start) + block.rows * (CONTEXT + 1), END_MARK, np.uint8)
    text[np.arange(len(at)) + word + margin[rows[word]]] = block.data[at]
    text[np.cumsum(lengths) + np.arange(len(start)) + margin[rows]] = 32
    ends = letters_before[1:] + block.word_offsets[1:] + margin
    sizes = np.diff(np.concatenate(([0], ends + 1))) - CONTEXT
    row = np.repeat(np.arange(block.rows), sizes)
    position = np.arange(len(row)) + CONTEXT * (row + 1)
    grams = np.zeros(len(row), np.uint64)
    for back in range(CONTEXT, -1, -1):
        grams = (grams << np.uint64(8)) | text[position - back]
    return grams, row


def count_corpus(docs: DataFrame) -> DataFrame:
    """How often each byte gram (``kind`` is its context length) and each word (``kind`` WORDS) occurs in ``docs``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams = [], []
        for batch in text_slices(batches):
            block = TextBlock(batch.column("text"), small_letters=True)
            words.append(sorted_counts(np.concatenate((block.word_hashes, np.full(block.rows, END_WORD, np.uint64)))))
            grams.append(sorted_counts(byte_grams(block)[0]))
        for kind, parts in ((WORDS, words), (CONTEXT, grams)):
            if parts:
                keys, n = sorted_counts(*map(np.concatenate, zip(*parts, strict=True)))
                for at in range(0, len(keys), 100_000):
                    part = slice(at, at + 100_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys[part]), kind)), pa.array(keys[part].view(np.int64)), pa.array(n[part])],
                        ["kind", "key", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "kind long, key long, n long")
    return counts.groupBy("kind", "key").agg(F.sum("n").alias("n"))


class ByteModel:
    """Log probabilities of byte grams from the counts of grams with 0, 1, 2 ... bytes of context.

    ``shorter`` is a model of the first orders, which ``counts`` continues. For
    the contexts that are asked for, the counts must be complete.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]], shorter: ByteModel | None = None):
        self.orders = list(shorter.orders) if shorter else []
        for order, (grams, n) in enumerate(counts, len(self.orders)):
            contexts, first = np.unique(grams >> np.uint64(8), return_index=True)
            kinds = np.diff(np.append(first, len(grams)))
            total = np.add.reduceat(n, first) if len(first) else n
            shorter = np.zeros(len(contexts))
            if order and len(first):
                grams_below, n_below, *_ = self.orders[-1]
                shorter = np.add.reduceat(n_below[find(grams & _mask(order - 1), grams_below)], first)
            self.orders.append((grams, n, contexts, kinds, total, shorter))

    def log10(self, grams: np.ndarray) -> np.ndarray:
        result, ruled_out, kinds_out = (np.zeros(len(grams)) for _ in range(3))
        waiting = np.arange(len(grams))
        for order in range(len(self.orders) - 1, -1, -1):
            table, n, contexts, kinds, total, shorter = self.orders[order]
            gram = grams[waiting] & _mask(order)
            context = find(gram >> np.uint64(8), contexts)
            known, context = waiting[context >= 0], context[context >= 0]
            at = find(grams[known] & _mask(order), table)
            left, escapes = total[context] - ruled_out[known], kinds[context] - kinds_out[known]
            hit = at >= 0
            result[known[hit]] += np.log10(n[at[hit]] / (left + escapes)[hit])
            may_escape = ~hit & (escapes > 0)
            result[known[may_escape]] += np.log10((escapes / np.maximum(left + escapes, 1))[may_escape])
            ruled_out[known], kinds_out[known] = shorter[context], kinds[context]
            waiting = np.setdiff1d(waiting, known[hit], assume_unique=True)
        result[waiting] -= np.log10(256 - kinds_out[waiting])
        return result


def _mask(order: int) -> np.uint64:
    return np.uint64((1 << 8 * (order + 1)) - 1)


def _grams(counts: DataFrame, order: int) -> DataFrame:
    """``gram`` and ``n`` of all grams with ``order`` bytes of context."""
    grams = counts.where(F.col("kind") == CONTEXT)
    if order == CONTEXT:
        return grams.select(F.col("key").alias("gram"), "n")
    return grams.groupBy(F.col("key").bitwiseAND(int(_mask(order))).alias("gram")).agg(F.sum("n").alias("n"))


def _by_context(counts: DataFrame, order: int) -> DataFrame:
    """``context`` and ``grams``, its at most 256 continuations (gram, n)."""
    return (_grams(counts, order).groupBy(F.shiftright("gram", 8).alias("context"))
            .agg(F.collect_list(F.struct("gram", "n")).alias("grams")))


def byte_model(counts: DataFrame, longest: int = CONTEXT) -> ByteModel:
    """The model of a table from ``count_corpus`` with contexts of up to ``longest`` bytes, held in memory as a whole."""
    tables = []
    for order in range(longest + 1):
        table = _grams(counts, order).toArrow()
        grams, n = table["gram"].to_numpy().astype(np.uint64), table["n"].to_numpy()
        tables.append((np.sort(grams), n[np.argsort(grams)]))
    return ByteModel(tables)


def known_chances(counts: DataFrame) -> DataFrame:
    """``key``, ``n`` and log10 ``chance`` of every gram that was counted: its context predicts it without an escape."""
    size = F.aggregate("grams", F.lit(0).cast("long"), lambda total, g: total + g.n + 1)
    return (_by_context(counts, CONTEXT).select(size.alias("size"), F.inline("grams"))
            .select(F.col("gram").alias("key"), "n", F.log10(F.col("n") / F.col("size")).alias("chance")))


def new_chances(keys: DataFrame, counts: DataFrame) -> DataFrame:
    """``key`` and log10 ``chance`` of grams that were never counted, from all continuations of their contexts."""
    orders = range(SHORT + 1, CONTEXT + 1)
    for order in orders:
        found = _by_context(counts, order).withColumnRenamed("grams", f"grams_{order}")
        context = F.shiftright("key", 8).bitwiseAND(int(_mask(order - 1)))
        keys = keys.join(found, context == F.col("context"), "left").drop("context")
    shared = keys.sparkSession.sparkContext.broadcast(byte_model(counts, SHORT))

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = []
            for order in orders:
                found = batch.column(f"grams_{order}").flatten()
                grams, first = np.unique(found.field("gram").to_numpy().astype(np.uint64), return_index=True)
                tables.append((grams, found.field("n").to_numpy()[first]))
            chance = ByteModel(tables, shared.value).log10(batch.column("key").to_numpy().astype(np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(chance)], ["key", "chance"])

    return keys.mapInArrow(rate, "key long, chance double")


def _shared(frequent: pa.Table, value: str) -> tuple[np.ndarray, np.ndarray]:
    keys = frequent["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], frequent[value].to_numpy()[order]


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Per document of ``docs``: tokens, those known from ``training``, and the log10 probability by either model."""
    spark = docs.sparkSession
    table = fresh_dir(spark, "corpus-counts")
    count_corpus(training).write.partitionBy("kind").parquet(table)
    counts = spark.read.schema("key long, n long, kind long").parquet(table)
    words = counts.where(F.col("kind") == WORDS).select("key", "n")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_bytes = counts.where(F.col("kind") == CONTEXT).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    grams = known_chances(counts)
    # At most 1 / SHARE words have this share of all tokens, and as many grams of all bytes.
    shared = spark.sparkContext.broadcast((
        *_shared(grams.where(F.col("n") >= n_bytes * SHARE).toArrow(), "chance"),
        *_shared(words.where(F.col("n") >= n_tokens * SHARE).toArrow(), "n")))

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_grams, chances, common, common_n = shared.value
        number = TaskContext.get().partitionId() << 40

        def lists(keys: np.ndarray, rows: np.ndarray, block: TextBlock) -> pa.Array:
            ends = np.concatenate(([0], np.cumsum(block.tally(rows)))).astype(np.int32)
            return pa.ListArray.from_arrays(ends, keys[np.argsort(rows, kind="stable")].view(np.int64))

        for batch in text_slices(batches):
            block = TextBlock(batch.column("text"), small_letters=True)
            grams, gram_rows = byte_grams(block)
            distinct, which = np.unique(grams, return_inverse=True)
            at = find(distinct, common_grams)[which]
            usual = at >= 0
            chance = np.bincount(gram_rows[usual], chances[at[usual]], block.rows)
            tokens = np.concatenate((block.word_hashes, np.full(block.rows, END_WORD, np.uint64)))
            rows = np.concatenate((block.words[2], np.arange(block.rows)))
            at = find(tokens, common)
            known = at >= 0
            logs = np.bincount(rows[known], np.log10(common_n[at[known]] + 1.0), block.rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(number + np.arange(block.rows)), batch.column("doc_id"), pa.array(block.tally(rows)),
                 pa.array(block.tally(rows[known])), pa.array(logs, pa.float64()), pa.array(chance, pa.float64()),
                 lists(tokens[~known], rows[~known], block), lists(grams[~usual], gram_rows[~usual], block)],
                ["row", "doc_id", "n_tokens", "n_common", "common_logs", "common_chance", "others", "other_grams"])
            number += block.rows

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rated_table = fresh_dir(spark, "rated-documents")
    texts.mapInArrow(rate, "row long, doc_id long, n_tokens long, n_common long, common_logs double, common_chance double, "
                           "others array<long>, other_grams array<long>").write.parquet(rated_table)
    rated = spark.read.parquet(rated_table)
    rare_words = (rated.select("row", F.explode("others").alias("key"))
                  .join(words.where(F.col("n") < n_tokens * SHARE), "key")
                  .select("row", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("logs"), F.lit(0.0).alias("chance")))
    other_grams = rated.select("row", F.explode("other_grams").alias("key"))
    rare = grams.where(F.col("n") < n_bytes * SHARE).select("key", "chance")
    new = other_grams.select("key").distinct().join(rare, "key", "left_anti")
    rare_grams = (other_grams.join(rare.unionByName(new_chances(new, counts)), "key")
                  .select("row", F.lit(0).alias("known"), F.lit(0.0).alias("logs"), "chance"))
    others = rare_words.unionByName(rare_grams).groupBy("row").agg(
        F.sum("known").alias("n_rare"), F.sum("logs").alias("rare_logs"), F.sum("chance").alias("rare_chance"))
    each = float(np.log10(n_tokens + n_words + 1))
    return rated.join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(each)).alias("base_score"),
        (F.col("common_chance") + F.coalesce("rare_chance", F.lit(0.0))).alias("score"))


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learnt from the six sevenths of documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                     "train_tokens", "base_score", "score")
