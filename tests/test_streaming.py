"""Streaming jobs against their batch definitions, over files that arrive in several batches."""

import os
import random
import time

from pyspark.sql import functions as F

from plantstar.operators.sequences import runs
from plantstar.plans.warehouse import Warehouse
from plantstar.sources.raw import RAW_SCHEMAS
from plantstar.streaming import episodes


def _pump_files(folder, first, count, rnd):
    """Made-up pump readings, one parquet file per part, named and timed in arrival order."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    schema = pa.schema([("pump_id", pa.int64()), ("temperature", pa.float64()), ("vibration", pa.float64()),
                        ("pressure", pa.float64()), ("flow_rate", pa.float64()), ("rpm", pa.float64()),
                        ("operational_hours", pa.float64()), ("maintenance_flag", pa.int64())])
    all_rows = []
    for i in range(first, first + count):
        rows = [(1 if rnd.random() < 0.5 else rnd.randint(2, 4), 50.0, 1.0, 100.0, 5.0, 1000.0, 1.0,
                 None if rnd.random() < 0.05 else int(rnd.random() < 0.45)) for _ in range(40)]
        all_rows += rows
        path = f"{folder}/pump_readings-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
    return all_rows


def _expected(spark, rows):
    df = spark.createDataFrame([(r[0], i, r[7]) for i, r in enumerate(rows)], "pump_id long, pos long, flag long")
    df = df.select("pump_id", F.timestamp_add("MINUTE", F.col("pos"), F.lit("2024-01-01").cast("timestamp_ntz"))
                   .alias("event_ts"), (F.col("flag") != 0).alias("is_failing"))
    return sorted(tuple(r) for r in runs(df, ["pump_id"], "event_ts", "is_failing").collect())


def test_pump_episodes_across_batches_and_restart(spark, tmp_path):
    rnd = random.Random(11)
    folder = str(tmp_path / "in")
    os.makedirs(folder)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ck = str(tmp_path / "ck")
    rows = _pump_files(folder, 0, 2, rnd)
    episodes.episode_stream(spark, folder, wh, ck)
    assert sorted(tuple(r) for r in episodes.current_episodes(wh).collect()) == _expected(spark, rows)
    # More files arrive; the stream restarts from its checkpoint and continues.
    rows += _pump_files(folder, 2, 3, rnd)
    episodes.episode_stream(spark, folder, wh, ck)
    assert sorted(tuple(r) for r in episodes.current_episodes(wh).collect()) == _expected(spark, rows)


def test_pump_files_may_arrive_in_any_order(spark, tmp_path):
    folder, late = str(tmp_path / "in"), str(tmp_path / "late")
    os.makedirs(folder)
    os.makedirs(late)
    rnd = random.Random(5)
    rows = _pump_files(late, 0, 1, rnd) + _pump_files(folder, 1, 2, rnd)
    # The second of the two files is the older one.
    os.utime(f"{folder}/pump_readings-002.parquet", (1_000_000, 1_000_000))
    wh, ck = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "ck")
    episodes.episode_stream(spark, folder, wh, ck)
    # The first file arrives last and moves all times.
    os.rename(f"{late}/pump_readings-000.parquet", f"{folder}/pump_readings-000.parquet")
    episodes.episode_stream(spark, folder, wh, ck)
    want = _expected(spark, rows)
    assert sorted(tuple(r) for r in episodes.current_episodes(wh).collect()) == want
    last = {r[0]: i for i, r in enumerate(rows)}
    minute = F.timestamp_diff("MINUTE", F.lit("2024-01-01").cast("timestamp_ntz"), F.col("end_ts"))
    closed = {tuple(r)[:4] for r in wh.read("pump_episodes").collect()}
    still_open = {tuple(r)[:4] for r in episodes.current_episodes(wh).withColumn("at", minute).collect()
                  if last[r["pump_id"]] == r["at"]}
    assert still_open and closed == set(want) - still_open


def _small_files(spark, tmp_path, table, key):
    """Five files of made-up rows that hold the keys 0 to 19 twice each."""
    rows = spark.range(40).repartition(5).select((F.col("id") % 20).alias(key))
    rows.write.parquet(f"{tmp_path}/in/{table}.parquet")
    wh = Warehouse(spark, f"{tmp_path}/wh")
    wh.overwrite("dim_equipment", spark.createDataFrame([], RAW_SCHEMAS["asset_registry"]))
    return f"{tmp_path}/in", wh, f"{tmp_path}/ck"


def _batches(query):
    return sum(p["numInputRows"] > 0 for p in query.recentProgress)
