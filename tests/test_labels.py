import datetime as dt

from pyspark.sql import functions as F

from plantstar.operators import labels as L


def test_outcomes_by_split(spark):
    labels = spark.createDataFrame([(1, "test", 0), (2, "test", 3), (3, "test", 2), (3, "test", 4), (4, "test", 0),
                                    (4, "test", 1), (5, "validation", 1)],
                                   "vehicle_id long, split string, class_label long")
    tte = spark.createDataFrame([(1, 100.0, 1.0), (9, 50.0, 0.0)],
                                "vehicle_id long, length_of_study_time_step double, in_study_repair double")
    got = {(r[0], r[1]): r[2] for r in L.vehicle_outcomes(labels, tte).collect()}
    assert got[(1, "test")] is False and got[(2, "test")] is True and got[(3, "test")] is True
    assert got[(4, "test")] is None and got[(1, "train")] is True and got[(9, "train")] is False
    readouts = spark.createDataFrame([(5, "test"), (5, "validation"), (7, "train")], "vehicle_id long, split string")
    joined = {(r[0], r[1]): r[2] for r in L.attach_outcomes(readouts, L.vehicle_outcomes(labels, tte)).collect()}
    assert joined == {(5, "test"): None, (5, "validation"): True, (7, "train"): None}


def test_incident_labels_no_multiplication(spark):
    t = dt.datetime
    incidents = spark.createDataFrame(
        [(1, " tu-1 ", t(2024, 1, 5), t(2024, 1, 6, 12), "Air_Leak", "x"),
         (2, "TU-1", t(2024, 1, 7), t(2024, 1, 6), "air leak", "y"),
         (3, "TU-1", t(2024, 1, 20, 10), None, "Oil_Leak", "z")],
        "incident_id long, unit_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, failure_kind string, "
        "report_text string")
    readings = spark.createDataFrame(
        [(1, "TU-1", t(2024, 1, 6, 12)), (2, "TU-1", t(2024, 1, 6, 6)), (3, "TU-1", t(2024, 1, 10)),
         (4, "TU-1", t(2025, 1, 1)), (5, "TU-2", t(2024, 1, 6))], "_rid long, unit_id string, event_ts timestamp_ntz")
    readings = readings.withColumn("unit_key", F.upper(F.trim("unit_id"))).withColumn("label_status", F.lit("unknown"))
    out = L.label_incidents(readings, L.incident_intervals(incidents))
    got = {r["_rid"]: r["label_status"] for r in out.collect()}
    assert out.count() == 5
    assert got == {1: "failure", 2: "failure", 3: "unknown", 4: "failure", 5: "unknown"}
    merged = L.merge_intervals(L.incident_intervals(incidents)).collect()
    assert sorted((r["incidents"], r["period_end"] is None) for r in merged) == [(1, True), (2, False)]
