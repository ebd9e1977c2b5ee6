from pyspark.sql import functions as F

from plantstar.operators import dimensions as D


def test_calendar_2020_2026(spark):
    cal = D.build_dim_time(spark)
    assert cal.count() == 61368
    per_shift = {r["shift"]: r["count"] for r in cal.groupBy("shift").count().collect()}
    assert per_shift == {"Morning": 20456, "Afternoon": 20456, "Night": 20456}
    again = D.build_dim_time(spark, existing=cal)
    assert again.count() == 61368
    assert cal.where(F.col("time_key") == 2024031002).count() == 1


def _registry(spark):
    return spark.createDataFrame(
        [(1, None, None, None, "1", "IndustrialPump", "Acme", "Pump", None)],
        "equipment_key int, ai4i_machine_id string, scania_vehicle_id string, metropt3_compressor_id string, "
        "pump_id string, equipment_type string, manufacturer string, source_system string, created_at timestamp_ntz")


def test_register_equipment_first_seen_order_and_rerun(spark):
    pumps = spark.createDataFrame([(2, 0), (4, 1), (3, 2), (2, 3), (1, 4), (None, 5)], "pump_id long, position long")
    seen = D.sightings(pumps, "Pump", pumps["pump_id"].cast("string"))
    first = D.register_equipment(_registry(spark), seen)
    rows = {r["pump_id"]: r["equipment_key"] for r in first.collect()}
    assert rows == {"1": 1, "2": 2, "4": 3, "3": 4}
    second = D.register_equipment(first, seen)
    assert sorted(r["equipment_key"] for r in second.collect()) == [1, 2, 3, 4]


def test_lookup_takes_smallest_key(spark):
    reg = _registry(spark).unionByName(_registry(spark).withColumn("equipment_key", F.lit(9)))
    keys = D.registry_keys(reg)
    df = spark.createDataFrame([("1",), ("7",)], "pid string")
    got = {r["pid"]: r["equipment_key"] for r in D.lookup_key(df, keys, "Pump", F.col("pid")).collect()}
    assert got == {"1": 1, "7": None}
