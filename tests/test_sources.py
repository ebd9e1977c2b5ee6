"""Files whose columns moved, changed or vanished: read by name, profiled as stored, or refused."""

import pytest
from pyspark.sql import functions as F

from plantstar.operators.profiling import sensor_columns, type_counts
from plantstar.sources.csv import read_csv, read_family
from plantstar.sources.raw import RAW_SCHEMAS, read_raw, read_stored


@pytest.fixture
def pumps(spark, data_dir):
    return read_raw(spark, f"{data_dir}/sf0.001", "pump_readings")


def test_renamed_column_is_refused(spark, pumps, tmp_path):
    pumps.withColumnRenamed("vibration", "vibrations").write.parquet(f"{tmp_path}/pump_readings.parquet")
    with pytest.raises(ValueError, match=r"vibration \(missing for double\)"):
        read_raw(spark, str(tmp_path), "pump_readings")


def test_retyped_column_is_refused(spark, pumps, tmp_path):
    pumps.withColumn("rpm", F.col("rpm").cast("string")).write.parquet(f"{tmp_path}/pump_readings.parquet")
    with pytest.raises(ValueError, match=r"rpm \(string for double\)"):
        read_raw(spark, str(tmp_path), "pump_readings")


def test_added_and_reordered_columns_are_read_by_name(spark, pumps, tmp_path):
    moved = pumps.select(F.lit("x").alias("note"), *reversed(pumps.columns))
    moved.write.parquet(f"{tmp_path}/pump_readings.parquet")
    again = read_raw(spark, str(tmp_path), "pump_readings")
    assert again.columns == pumps.columns
    assert again.exceptAll(pumps).isEmpty() and again.count() == pumps.count()
    types = {r["data_type"]: r["column_count"]
             for r in type_counts({"pumps": read_stored(spark, str(tmp_path), "pump_readings")}).collect()}
    assert types == {"string": 1, "bigint": 2, "double": 6}


def test_sensor_columns_follow_the_stored_order(spark):
    df = spark.createDataFrame([], "sensor_b double, id long, sensor_a double")
    assert [tuple(r) for r in sensor_columns(df, None).collect()] == [(1, "b"), (2, "a")]
    assert sensor_columns(df, 0).count() == 0


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    (tmp_path / "validation_labels.csv").write_text("class_label,vehicle_id\n3,17\nx,18\n")
    (tmp_path / "test_LABELS.csv").write_text("vehicle_id,class_label\n19,4\n")
    (tmp_path / "train_tte.csv").write_text("vehicle_id\n1\n")
    schema = type(RAW_SCHEMAS["fleet_labels"])([f for f in RAW_SCHEMAS["fleet_labels"] if f.name != "split"])
    rows = read_family(spark, str(tmp_path), "labels", schema).collect()
    assert {(r["vehicle_id"], r["class_label"], r["split"]) for r in rows} == {
        (17, 3, "validation"), (18, None, "validation"), (19, 4, "test")}
    with pytest.raises(ValueError, match="class_label"):
        read_csv(spark, f"{tmp_path}/train_tte.csv", schema)


def test_profile_of_columns_with_odd_names(spark):
    from plantstar.operators.profiling import profile_table

    df = spark.createDataFrame([(1, None, "x"), (None, None, "y")], "`it's` int, `a\\b c` string, `dotted.name` string")
    rows = profile_table("odd 'table'", df).orderBy("position").collect()
    assert [(r["table_name"], r["column_name"], r["row_count"], r["null_count"]) for r in rows] == [
        ("odd 'table'", "it's", 2, 1), ("odd 'table'", "a\\b c", 2, 2), ("odd 'table'", "dotted.name", 2, 0)]
    assert [r["null_count"] for r in profile_table("none", df.limit(0)).collect()] == [0, 0, 0]
