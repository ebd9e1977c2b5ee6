import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstar.operators import dimensions as D
from plantstar.operators import transforms as X


def test_project_and_constants(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "Pump_ID long, Extra string, Temperature double")
    out = X.with_constants(X.project(df, {"pump_id": "Pump_ID", "temperature": F.col("Temperature") + 1}),
                           {"label_status": "unknown"})
    assert out.columns == ["pump_id", "temperature", "label_status"]
    assert tuple(out.collect()[0]) == (1, 3.0, "unknown")


def test_defaults_and_conform_keep_explicit_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, True)], "udi long, twf_failure boolean")
    schema = T.StructType([T.StructField("udi", T.IntegerType()), T.StructField("twf_failure", T.BooleanType()),
                           T.StructField("hdf_failure", T.BooleanType()), T.StructField("note", T.StringType()),
                           T.StructField("ingested_at", T.TimestampNTZType())])
    now = F.lit("2024-05-01 12:00:00").cast("timestamp_ntz")
    out = X.conform(df, schema, {"hdf_failure": False, "twf_failure": False, "ingested_at": "now"}, now).collect()
    assert [tuple(r) for r in out] == [(1, None, False, None, dt.datetime(2024, 5, 1, 12)),
                                       (2, True, False, None, dt.datetime(2024, 5, 1, 12))]


def test_union_sparse_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, 2.0), (1, 2.0)], "k long, x double")
    b = spark.createDataFrame([(3, "y")], "k long, s string")
    out = X.union_sparse([a, b])
    assert sorted(out.columns) == ["k", "s", "x"]
    assert out.count() == 3 and out.where(F.col("s").isNull()).count() == 2


def test_head_and_drop_unmapped(spark):
    df = spark.createDataFrame([(3, None), (1, 5), (2, 6)], "p long, equipment_key int")
    assert [r["p"] for r in X.head(df, 2, ["p"]).collect()] == [1, 2]
    assert X.head(df, 0, ["p"]).count() == 3
    assert X.drop_unmapped(df).count() == 2


def test_in_calendar_and_coverage(spark):
    cal = D.build_dim_time(spark, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 23))
    df = spark.createDataFrame([(2024010105,), (2024010300,), (None,)], "time_key int")
    assert [r[0] for r in D.in_calendar(df, cal).collect()] == [2024010105]
    cov = D.calendar_coverage(cal).collect()[0]
    assert (cov["total_hours"], cov["min_key"], cov["max_key"]) == (48, 2024010100, 2024010223)


def test_seed_equipment_is_idempotent(spark):
    reg = spark.createDataFrame(
        [(5, "M001", None, None, None, "CNC_Machine", "x", "AI4I", None)],
        "equipment_key int, ai4i_machine_id string, scania_vehicle_id string, metropt3_compressor_id string, "
        "pump_id string, equipment_type string, manufacturer string, source_system string, created_at timestamp_ntz")
    once = D.seed_equipment(reg)
    assert sorted((r["equipment_key"], r["source_system"]) for r in once.collect()) == [(5, "AI4I"), (6, "MetroPT3")]
    assert D.seed_equipment(once).count() == 2
