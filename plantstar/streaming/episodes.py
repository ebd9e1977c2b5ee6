"""Pump failure episodes tracked over a stream of pump reading files.

Readings have no time of their own: as in the pump load, they lie one minute
apart in file order, files in name order. Files may arrive in any order,
though, so a reading's time is known only once all files before it are there.
Each micro-batch therefore stores what does not depend on other files:

- ``pump_files``: the rows of each file;
- ``pump_runs``: each pump's runs of failing readings within a file, by row, and
  whether a run holds the pump's first or last reading of the file. A pump
  without failing readings has one row without readings, as it ends an episode.

``current_episodes`` puts the files in order and joins the runs that continue
across them. It reads runs, not readings. Every batch replaces its own folders,
so a batch replayed after a restart gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstar.config import SYNTHETIC_START
from plantstar.functions.columns import synthetic_time, to_flag
from plantstar.operators.sequences import prefix_max, runs, with_blocks, with_previous
from plantstar.plans.warehouse import Warehouse
from plantstar.session import fresh_dir
from plantstar.streaming.loads import read_stream

EPISODE_SCHEMA = "pump_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, readings long"
EPISODE_COLUMNS = ["pump_id", "start_ts", "end_ts", "readings"]


def store_runs(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Store the files of one micro-batch of raw pump rows (with ``_file`` and ``_row``) and their failing runs."""
    rows = batch.select("_file", "_row", "pump_id", to_flag("maintenance_flag").alias("_failing")).persist()
    pump = ["_file", "pump_id"]
    bounds = rows.groupBy(*pump).agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"))
    found = bounds.join(runs(rows, pump, "_row", "_failing"), pump, "left").select(
        *pump, F.coalesce("start", "_first").alias("first_row"), F.coalesce("end", "_first").alias("last_row"),
        F.coalesce("length", F.lit(0)).alias("readings"),
        F.coalesce(F.col("start") == F.col("_first"), F.lit(False)).alias("from_first"),
        F.coalesce(F.col("end") == F.col("_last"), F.lit(False)).alias("to_last"))
    found.write.mode("overwrite").parquet(f"{wh.path('pump_runs')}/batch={batch_id}")
    # Written last: a file counts once its runs are stored.
    (rows.groupBy("_file").agg(F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").parquet(f"{wh.path('pump_files')}/batch={batch_id}"))
    rows.unpersist()


def _episodes(wh: Warehouse) -> DataFrame:
    """All episodes so far; ``is_open`` where the pump's latest reading still fails."""
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    files = wh.read_batches("pump_files").select("_file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_off"))
    stored = wh.read_batches("pump_runs").join(files, "_file").select(
        "pump_id", (F.col("_off") + F.col("first_row")).alias("start"), (F.col("_off") + F.col("last_row")).alias("end"),
        "readings", "from_first", "to_last")
    linked = with_previous(with_blocks(stored, ["pump_id"], ["start"]), ["pump_id"], "start", ["to_last"])
    continues = F.col("from_first") & F.coalesce("prev_to_last", F.lit(False))
    marked = prefix_max(linked, ["pump_id"], "start", F.when(~continues, F.col("start")), "_episode")
    latest = stored.groupBy("pump_id").agg(F.max("start").alias("_latest"))
    episodes = marked.where(F.col("readings") > 0).groupBy("pump_id", "_episode").agg(
        F.max("start").alias("_last_run"), F.max("end").alias("_end"), F.sum("readings").alias("readings"),
        F.max_by("to_last", "start").alias("_to_last"))
    return episodes.join(latest, "pump_id").select(
        "pump_id", synthetic_time("_episode", "MINUTE", SYNTHETIC_START).alias("start_ts"),
        synthetic_time("_end", "MINUTE", SYNTHETIC_START).alias("end_ts"), "readings",
        (F.col("_to_last") & (F.col("_last_run") == F.col("_latest"))).alias("is_open"))


def current_episodes(wh: Warehouse) -> DataFrame:
    """Closed episodes plus the ones still open after the files that have arrived."""
    if not wh.exists("pump_files"):
        return wh.spark.createDataFrame([], EPISODE_SCHEMA)
    return _episodes(wh).select(*EPISODE_COLUMNS)


def publish_episodes(wh: Warehouse) -> None:
    """Write the closed episodes to the table ``pump_episodes``."""
    if wh.exists("pump_files"):
        wh.overwrite("pump_episodes", _episodes(wh).where(~F.col("is_open")).select(*EPISODE_COLUMNS))


def episode_stream(spark: SparkSession, folder: str, wh: Warehouse, checkpoint: str, files_per_batch: int | None = None,
                   trigger: dict | None = None):
    """Track the pump files arriving in ``folder``.

    By default it processes everything available, publishes the closed episodes
    and stops. With e.g. ``{"processingTime": "1 minute"}`` it keeps running;
    call ``publish_episodes`` as often as the table should be brought up to date.
    """
    stream = read_stream(spark, folder, "pump_readings", files_per_batch)
    query = (stream.writeStream.foreachBatch(lambda df, bid: store_runs(wh, df, bid))
             .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
    if trigger is None:
        query.awaitTermination()
        publish_episodes(wh)
    return query


def stream_pump_failure_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Pump failure episodes tracked over the pump reading stream."""
    wh = Warehouse.fresh(spark, "stream-episodes")
    episode_stream(spark, root, wh, fresh_dir(spark, "stream-episodes-checkpoint"))
    return current_episodes(wh)
