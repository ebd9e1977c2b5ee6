"""Jobs without an exact expected result, checked by held-out accuracy, error bounds or round trips."""

import json

import numpy as np
from pyspark.sql import functions as F

from plantstar.operators import labels
from plantstar.plans import jobs
from plantstar.sources.raw import read_positioned, read_raw


def _auc(y, s):
    y = np.asarray(y, bool)
    s = np.asarray(s, float)
    pos, neg = s[y], s[~y]
    return ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))


def test_pump_classifier_auc(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = jobs.pump_failure_classifier(spark, root)
    truth = read_positioned(spark, root, "pump_readings").select("position", "maintenance_flag")
    pdf = scored.join(truth, "position").toPandas()
    assert pdf.probability.between(0, 1).all()
    assert _auc(pdf.maintenance_flag == 1, pdf.probability) >= 0.9


def test_mill_classifier_auc(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scored = jobs.mill_failure_classifier(spark, root)
    truth = read_raw(spark, root, "mill_readings").select("udi", "machine_failure").distinct()
    pdf = scored.join(truth, "udi").toPandas()
    assert scored.count() == read_raw(spark, root, "mill_readings").where(F.col("udi") % 5 == 0).select(
        "udi").distinct().count()
    assert _auc(pdf.machine_failure == 1, pdf.probability) >= 0.85


def test_anomaly_scores_separate_incidents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scores = jobs.compressor_anomaly_scores(spark, root).where(F.col("unit_id") == "TU-0001-A")
    rows = (scores.withColumn("unit_key", F.upper(F.trim("unit_id"))).withColumn("_rid", F.monotonically_increasing_id())
            .withColumn("label_status", F.lit("unknown")))
    marked = labels.label_incidents(rows, labels.incident_intervals(read_raw(spark, root, "unit_incidents")))
    pdf = marked.toPandas()
    assert pdf.score.notna().all()
    assert _auc(pdf.label_status == "failure", pdf.score) >= 0.8


def test_distinct_estimates_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = {r["split"]: r["approx_vehicles"] for r in jobs.approx_distinct_vehicles(spark, root).collect()}
    readouts = read_raw(spark, root, "fleet_readouts")
    exact = {r[0]: r[1] for r in readouts.groupBy("split").agg(F.count_distinct("vehicle_id")).collect()}
    exact["all"] = readouts.select(F.count_distinct("vehicle_id")).collect()[0][0]
    for split, n in exact.items():
        assert got[split] == n if n <= 10 else abs(got[split] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r["table_name"], r["column_name"]): r for r in jobs.approx_sensor_quantiles(spark, root).collect()}
    pdf = read_raw(spark, root, "pump_readings").toPandas()
    for col in ["temperature", "vibration", "rpm"]:
        values = np.sort(pdf[col].dropna().values)
        row = got[("pump_readings", col)]
        assert row["n"] == len(values)
        for q, name in [(0.01, "p01"), (0.5, "p50"), (0.99, "p99")]:
            ranks = np.nonzero(values == row[name])[0]
            assert len(ranks) and np.min(np.abs(ranks - q * len(values))) <= 0.01 * len(values) + 1


def test_sensor_json_round_trip(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    exported = jobs.export_sensor_bags_json(spark, root).collect()
    assert len(exported) == read_raw(spark, root, "fleet_readouts").count()
    from plantstar.plans import loads
    maps = loads.fleet_readings(read_positioned(spark, root, "fleet_readouts"), read_raw(spark, root, "fleet_labels"),
                                read_raw(spark, root, "fleet_tte")).select("sensor_readings").collect()
    parsed = sorted(json.dumps(json.loads(r["sensor_json"]), sort_keys=True) for r in exported)
    direct = sorted(json.dumps(dict(r["sensor_readings"]), sort_keys=True) for r in maps)
    assert parsed == direct
    assert all(len(json.loads(r["sensor_json"])) == 14 for r in exported)


def test_heavy_units_rules(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = {r["unit_id"]: r["approx_share"] for r in jobs.approx_heavy_units(spark, root).collect()}
    units = read_raw(spark, root, "compressor_readings").select(F.trim("unit_id").alias("u"))
    total = units.count()
    exact = {r["u"]: r["count"] / total for r in units.groupBy("u").count().collect()}
    assert all(u in got for u, s in exact.items() if s >= 0.05)
    assert all(exact[u] >= 0.045 and abs(got[u] - exact[u]) <= 0.005 for u in got)


def test_vehicle_sample_laws(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    readouts = read_raw(spark, root, "fleet_readouts")
    sample = jobs.sample_fleet_vehicles(spark, root)
    chosen = sample.groupBy("vehicle_id").count()
    full = readouts.groupBy("vehicle_id").count().withColumnRenamed("count", "all_rows")
    assert chosen.join(full, "vehicle_id").where(F.col("count") != F.col("all_rows")).count() == 0
    vehicles = full.count()
    picked = chosen.count()
    assert abs(picked - 0.1 * vehicles) <= 3 * (vehicles * 0.1 * 0.9) ** 0.5 + 1
    again = {r[0] for r in jobs.sample_fleet_vehicles(spark, root).select("vehicle_id").distinct().collect()}
    assert again == {r[0] for r in chosen.select("vehicle_id").collect()}
