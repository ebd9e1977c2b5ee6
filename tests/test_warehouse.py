"""Warehouse lifecycle: reruns replace, registration is idempotent, migration reconciles."""

import pytest
from pyspark.sql import functions as F

from plantstar.config import SOURCE_ORDER
from plantstar.plans.jobs import load_pump_fact
from plantstar.plans.warehouse import (FACT_TABLES, LoadFailed, RawSources, Warehouse, append_new_readings, ensure_dimensions,
                                       load_all, load_source, migrate_phase2, reload_source)
from plantstar.sources.raw import read_positioned, read_raw


def _bag(df, drop):
    return sorted(tuple(r) for r in df.drop(drop).collect())


def test_reload_replaces_repeated_load(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, str(tmp_path / "wh"))
    raw = RawSources(spark, root)
    keys = ensure_dimensions(wh, raw, SOURCE_ORDER)
    load_source(wh, raw, "Pump", keys, replace=False)
    load_source(wh, raw, "Pump", keys, replace=False)
    assert wh.read(FACT_TABLES["Pump"]).count() == 2 * read_raw(spark, root, "pump_readings").count()
    before_dim = _bag(wh.read("dim_equipment"), "created_at")
    fact = reload_source(wh, raw, "Pump")
    assert fact.count() == read_raw(spark, root, "pump_readings").count()
    assert _bag(wh.read("dim_equipment"), "created_at") == before_dim


def test_append_once_is_idempotent(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, str(tmp_path / "wh"))
    keys = ensure_dimensions(wh, RawSources(spark, root), SOURCE_ORDER)
    batch = read_positioned(spark, root, "compressor_readings")
    append_new_readings(wh, batch, keys)
    first = wh.read(FACT_TABLES["MetroPT3"]).count()
    append_new_readings(wh, batch, keys)
    assert wh.read(FACT_TABLES["MetroPT3"]).count() == first
    ids = wh.read(FACT_TABLES["MetroPT3"]).select("metro_measurement_id")
    assert ids.distinct().count() == first


def test_phase2_twice_same_inventory(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, str(tmp_path / "wh"))
    status = {(r["kind"], r["item"]): r["value"] for r in load_all(wh, RawSources(spark, root)).collect()}
    assert status[("rows", "fact_pump")] == read_raw(spark, root, "pump_readings").count()
    first = sorted(tuple(r) for r in migrate_phase2(wh, retire=False).collect())
    second = sorted(tuple(r) for r in migrate_phase2(wh, retire=False).collect())
    assert first == second
    counts = dict(first)
    assert counts["fact_sensor_readings"] == counts["fact_ai4i"] + counts["fact_metropt3"] + counts["fact_pump"]
    retired = dict((r[0], r[1]) for r in migrate_phase2(wh, retire=True).collect())
    assert "fact_ai4i" not in retired and "fact_sensor_readings" in retired and "dim_failure_type" in retired
    assert retired["fact_sensor_readings"] == counts["fact_sensor_readings"]


def test_registering_twice_adds_nothing(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, str(tmp_path / "wh"))
    raw = RawSources(spark, root)
    ensure_dimensions(wh, raw, SOURCE_ORDER)
    once = _bag(wh.read("dim_equipment"), "created_at")
    ensure_dimensions(wh, raw, SOURCE_ORDER)
    assert _bag(wh.read("dim_equipment"), "created_at") == once
    keys = [r[0] for r in wh.read("dim_equipment").select("equipment_key").collect()]
    assert len(keys) == len(set(keys))
    assert wh.read("dim_equipment").where(F.col("equipment_key").isNull()).count() == 0


def test_table_lifecycle(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    wh.create_empty("fact_x", df)
    assert wh.read("fact_x").count() == 0 and wh.read("fact_x").columns == ["k", "v"]
    wh.append("fact_x", df)
    wh.overwrite("fact_x", wh.read("fact_x").where(F.col("k") > 1))
    assert [r["k"] for r in wh.read("fact_x").collect()] == [2]
    wh.rename("fact_x", "fact_y")
    assert wh.tables() == ["fact_y"]
    wh.truncate("fact_y")
    assert wh.read("fact_y").count() == 0 and wh.read("fact_y").columns == ["k", "v"]
    wh.retire("fact_y")
    assert wh.tables() == []


def _copy_tables(spark, root, folder, names):
    for name in names:
        read_raw(spark, root, name).write.parquet(f"{folder}/{name}.parquet")


def test_absent_and_oversized_sources_leave_the_others_loaded(spark, data_dir, tmp_path):
    """No pump file, and a machine file of more hours than hour keys can number."""
    root, folder = f"{data_dir}/sf0.001", str(tmp_path / "raw")
    _copy_tables(spark, root, folder, ["fleet_readouts", "fleet_labels", "fleet_tte", "compressor_readings",
                                       "asset_registry"])
    mill = read_raw(spark, root, "mill_readings")
    cycle = mill.limit(1).drop("udi")
    spark.range(1_100_000).withColumnRenamed("id", "udi").crossJoin(cycle).select(mill.columns).write.parquet(
        f"{folder}/mill_readings.parquet")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(LoadFailed, match="AI4I.*Pump"):
        load_all(wh, RawSources(spark, folder))
    assert wh.read(FACT_TABLES["SCANIA"]).count() == read_raw(spark, root, "fleet_readouts").count()
    assert wh.read(FACT_TABLES["MetroPT3"]).count() > 0
    assert not wh.exists(FACT_TABLES["AI4I"]) and not wh.exists(FACT_TABLES["Pump"])


def test_one_load_reads_no_other_source(spark, data_dir, tmp_path):
    folder = str(tmp_path / "raw")
    _copy_tables(spark, f"{data_dir}/sf0.001", folder, ["pump_readings", "asset_registry"])
    assert load_pump_fact(spark, folder).count() == read_raw(spark, folder, "pump_readings").count()


def test_redelivered_readings_add_nothing_after_labelling(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, str(tmp_path / "wh"))
    keys = ensure_dimensions(wh, RawSources(spark, root), ["MetroPT3"])
    batch = read_positioned(spark, root, "compressor_readings")
    append_new_readings(wh, batch, keys)
    table = FACT_TABLES["MetroPT3"]
    before = wh.read(table).count()
    wh.overwrite(table, wh.read(table).withColumn("label_status", F.lit("failure")))
    append_new_readings(wh, batch, keys)
    assert wh.read(table).count() == before


def test_a_replacement_survives_a_stop_at_any_rename(spark, monkeypatch):
    """The table is whole after every stop, and nothing is registered anew."""
    move = Warehouse._move
    for stop in range(4):
        wh = Warehouse.fresh(spark)
        wh.overwrite("t", spark.range(2))
        left = [stop]

        def stopping(self, source, target, left=left):
            if not left[0]:
                raise KeyboardInterrupt
            left[0] -= 1
            move(self, source, target)

        monkeypatch.setattr(Warehouse, "_move", stopping)
        try:
            wh.overwrite("t", spark.range(5))
        except KeyboardInterrupt:
            assert stop < 3
        monkeypatch.setattr(Warehouse, "_move", move)
        assert wh.tables() == ["t"] and wh.read("t").count() == (5 if stop else 2)


def test_a_stopped_retirement_is_finished(spark, data_dir):
    wh = Warehouse.fresh(spark)
    load_all(wh, RawSources(spark, f"{data_dir}/sf0.001"))
    migrate_phase2(wh)
    assert wh.exists(FACT_TABLES["Pump"])
    wh.retire(FACT_TABLES["AI4I"])
    migrate_phase2(wh, retire=True)
    left = wh.tables()
    assert "fact_sensor_readings" in left and not {FACT_TABLES[s] for s in ("AI4I", "MetroPT3", "Pump")} & set(left)
