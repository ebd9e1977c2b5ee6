"""Stored failure models on made-up readings that arrive in files, with a restart in between."""

import random

from pyspark.sql import functions as F

from plantstar.plans.unify import MEASURES
from plantstar.plans.warehouse import Warehouse
from plantstar.streaming import scores


def _readings(spark, count, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(count):
        failing = rnd.random() < 0.4
        value = rnd.gauss(3.0 if failing else 0.0, 1.0)
        rows.append((rnd.choice(["AI4I", "MetroPT3", "Pump"]), i, int(failing), float(failing),
                     *[value if rnd.random() < 0.9 else None for _ in MEASURES]))
    columns = ", ".join(f"{m} double" for m in MEASURES)
    return spark.createDataFrame(rows, f"source_system string, time_key int, label_binary int, label double, {columns}")


def test_every_arrival_is_scored_once_and_by_the_stored_model(spark, tmp_path):
    folder, wh = str(tmp_path / "in"), Warehouse(spark, str(tmp_path / "wh"))
    scores.store_models(_readings(spark, 300, 1), str(tmp_path / "models"))
    first = _readings(spark, 60, 2)
    # Copies, and a row whose label is not known.
    first.union(first.limit(1)).withColumn("label_binary", F.when(F.col("time_key") != 5, F.col("label_binary"))).repartition(
        2).write.parquet(folder)

    def run():
        scores.score_stream(spark, folder, str(tmp_path / "models"), wh, str(tmp_path / "ck"))
        return sorted(map(repr, wh.read(scores.SCORES).collect()))

    before = run()
    assert len(before) == 61 and run() == before
    first.coalesce(1).write.mode("append").parquet(folder)
    assert len(run()) == 121
    result = wh.read(scores.SCORES)
    assert result.where(F.col("probability").isNull()).isEmpty()
    # Equal readings get equal scores, whenever they arrive.
    assert result.groupBy("time_key").agg(F.count_distinct("probability").alias("n")).where("n > 1").isEmpty()
    assert result.where("label_binary = 1").agg(F.avg("probability")).first()[0] > 0.6
