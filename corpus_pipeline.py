"""Prepare a folder of documents for training: reject, deduplicate, decontaminate, redact and pack.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is
written before the next stage reads it, so a stage that is lost with an
executor starts again from a table. All stages but the last keep the columns of
the documents. ``run`` applies them in order to ``<folder>/documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantstar.llm.decontamination import without_benchmark
from plantstar.llm.near_dedup import keep_one_of_each
from plantstar.llm.packing import pack_documents
from plantstar.llm.quality_rules import keep_good
from plantstar.llm.secrets import redact
from plantstar.session import fresh_dir, in_small_batches


@in_small_batches
def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that fail a quality rule."""
    return keep_good(docs)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest ``doc_id``."""
    return keep_one_of_each(docs)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that hold an item of ``<folder>/benchmark.parquet``."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


@in_small_batches
def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return redact(docs)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document among the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        table = fresh_dir(spark, "corpus-stage")
        stage(spark, docs, folder).write.parquet(table)
        docs = spark.read.parquet(table)
    return docs
