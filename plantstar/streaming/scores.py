"""Failure models that are stored once and score readings as they arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from plantstar.operators import models
from plantstar.plans.reports import FAILURE_MODELS, failure_model
from plantstar.plans.warehouse import Warehouse
from plantstar.streaming.loads import writer_name

SCORES = "failure_scores"
SCORE_COLUMNS = ["source_system", "time_key", "label_binary"]


def store_models(known: DataFrame, folder: str) -> None:
    """Learn a failure model per source from labelled readings and write it below ``folder``."""
    for source in FAILURE_MODELS:
        failure_model(known, source).write().overwrite().save(f"{folder}/{source}")


def score_stream(spark: SparkSession, arrivals: str, model_folder: str, wh: Warehouse, checkpoint: str,
                 files_per_batch: int = 1, trigger: dict | None = None):
    """Append the failure probability of every unified reading that arrives in ``arrivals`` to ``failure_scores``.

    The models are read from ``model_folder``. A batch replaces its own rows when
    it is repeated after a restart. By default everything available is scored
    and the stream stops; with e.g. ``{"processingTime": "1 minute"}`` it keeps running.
    """
    stored = {source: PipelineModel.load(f"{model_folder}/{source}") for source in FAILURE_MODELS}
    schema = spark.read.parquet(arrivals).schema

    def write_scores(batch: DataFrame, batch_id: int) -> None:
        scored = reduce(DataFrame.unionByName, [
            models.score(model, batch.where(batch["source_system"] == source), SCORE_COLUMNS)
            for source, model in stored.items()])
        wh.write_part(SCORES, scored, writer_name(checkpoint), batch_id)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals)
    query = (stream.writeStream.foreachBatch(write_scores).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    if trigger is None:
        query.awaitTermination()
    return query
