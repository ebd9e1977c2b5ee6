"""Quality rules as a ledger of failure bits, with versioned policies and ablations.

Every rule is evaluated once. The ledger keeps a document's measurements and
one bit per failed rule, so a policy (a named set of rules) is a bit mask: to
change the policy or to ask what a single rule removes needs no second look at
the texts.

A null text counts as an empty one, and an empty text fails ``few_words``.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstar.llm.blocks import TextBlock, repeated, text_slices, windows

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals"]
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), list(range(65, 91)))
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)])

POLICIES: dict[str, tuple[str, ...]] = {
    "v1": ("few_words", "repeated_words"),
    "v2": ("few_words", "repeated_words", "symbols", "repeated_lines", "capitals", "word_length", "few_letters"),
}
CURRENT = "v2"


def rules(measured: str) -> dict[str, Column]:
    """The condition under which a document fails each rule, given the column that holds its measurements.

    A rule's place here is its bit in stored ledgers: add new rules at the end.
    """
    def c(name: str) -> Column:
        return F.col(f"{measured}.{name}")

    return {
        "few_words": c("n_words") < 50,
        "repeated_words": 100 * c("n_repeat_words") > 50 * c("n_words"),
        "symbols": 10 * c("n_symbols") > c("n_words"),
        "repeated_lines": 2 * c("n_dup_lines") > c("n_lines"),
        "capitals": 2 * c("n_capitals") > c("n_letters"),
        "word_length": (c("word_chars") < 2 * c("n_words")) | (c("word_chars") > 15 * c("n_words")),
        "few_letters": 2 * c("n_letters") < c("word_chars"),
    }


def measures(text: str) -> Column:
    """The measurements of a column of texts, as a struct.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the
    text, ``n_repeat_words`` the words inside any three-word sequence that the
    text holds at least twice.
    """
    return F.arrow_udf(_measure, T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))(F.col(text).cast("string"))


def _measure(texts: pa.Array) -> pa.Array:
    parts = [_measure_block(TextBlock(part.column("text")))
             for part in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])])]
    return pa.concat_arrays([pa.StructArray.from_arrays([pa.array([], pa.int64())] * len(MEASURES), MEASURES), *parts])


def _measure_block(block: TextBlock) -> pa.StructArray:
    _, _, word_rows = block.words
    in_word = ~block.spaces
    start, end, line_rows = block.lines
    words_before = np.concatenate(([0], np.cumsum(in_word)))
    with_word = words_before[end] > words_before[start]
    start, end, line_rows = start[with_word], end[with_word], line_rows[with_word]
    _, later = repeated(line_rows, block.run_hashes(start, end))
    first, rows, hashes = windows(block.word_hashes, word_rows, 3)
    first = first[repeated(rows, hashes)[0]]
    covered = np.zeros(len(word_rows), bool)
    for k in range(3):
        covered[first + k] = True
    columns = [block.tally(word_rows), block.count(in_word & ((block.data & 0xC0) != 0x80)),
               block.count(SYMBOLS[block.data]), block.tally(line_rows[later]), block.tally(word_rows[covered]),
               block.tally(line_rows), block.count(LETTERS[block.data]), block.count(CAPITALS[block.data])]
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], MEASURES)


def failures(measured: str) -> Column:
    """A long with one bit for each rule that the document fails."""
    bits = [F.when(failed, F.lit(1 << k)).otherwise(F.lit(0)) for k, failed in enumerate(rules(measured).values())]
    return reduce(Column.bitwiseOR, bits).cast("long")


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements, and the bits of the failed rules as ``failures``."""
    rows = docs.select(F.col("doc_id").cast("long"), measures("text").alias("measured"))
    return rows.select("doc_id", "measured.*", failures("measured").alias("failures"))


def mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    order = list(rules("measured"))
    return sum(1 << order.index(name) for name in names)


def passes(policy: str, failed: Column) -> Column:
    """Whether none of the failed rules belongs to the policy."""
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy removes: documents that fail it, and those that only it removes.

    The ledger is first counted per combination of failed rules, so only that
    small table (at most two to the number of rules) meets the list of rules.
    """
    chosen = mask(POLICIES[policy])
    combinations = entries.groupBy(F.col("failures").bitwiseAND(F.lit(chosen)).alias("failed")).count()
    bits = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(mask((name,))).cast("long").alias("bit"))
                     for name in POLICIES[policy]))
    return (combinations.select("failed", "count", F.inline(bits))
            .groupBy("rule").agg(
                F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("fails"),
                F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("removed_by_it_alone")))


def keep_good(docs: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The documents that pass a policy, with all their columns; only their texts go to the workers."""
    measured = "measured"
    while measured in docs.columns:
        measured += "_"
    return docs.withColumn(measured, measures("text")).where(passes(policy, failures(measured))).drop(measured)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with its measurements and the current policy's verdict."""
    base = ~passes("v1", F.col("failures"))
    return ledger(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & passes(CURRENT, F.col("failures"))).alias("kept"), "failures")
