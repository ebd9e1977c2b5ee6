"""Deliveries that arrive in parts, corrected, twice, damaged or at the same time."""

import collections
import pathlib

import pytest
from pyspark.sql import functions as F

from plantstar.functions.columns import trimmed_upper
from plantstar.operators.labels import incident_intervals, label_incidents
from plantstar.plans.refresh import take_delivery, unified_readings
from plantstar.plans.unify import UNIFIED_COLUMNS, unified_rows, unify
from plantstar.plans.warehouse import (FACT_TABLES, LoadFailed, RawSources, Warehouse, correct_source, ensure_dimensions,
                                       load_all, load_source, migrate_phase2)
from plantstar.session import fresh_dir
from plantstar.sources.raw import RAW_SCHEMAS, read_positioned, read_raw

READINGS = ["mill_readings", "compressor_readings", "pump_readings"]
VALUES = [c for c in UNIFIED_COLUMNS if c not in ("measurement_id", "equipment_key", "ingested_at")]


def _bag(df, columns=VALUES):
    return collections.Counter(str(tuple(r)) for r in df.select(columns).collect())


def _copy(spark, root, where, tables=READINGS):
    folder = fresh_dir(spark, "copy")
    for table in tables:
        rows = read_positioned(spark, root, table).where(where).coalesce(1)
        rows.select(RAW_SCHEMAS[table].names).write.parquet(f"{folder}/{table}.parquet")
    read_raw(spark, root, "asset_registry").write.parquet(f"{folder}/asset_registry.parquet")
    return folder


def test_two_deliveries_equal_one(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    reports = read_raw(spark, root, "unit_incidents").unionByName(read_raw(spark, root, "depot_incidents"))
    whole = Warehouse.fresh(spark)
    keys = ensure_dimensions(whole, RawSources(spark, root), ["AI4I", "MetroPT3", "Pump"])
    for source in ("AI4I", "MetroPT3", "Pump"):
        load_source(whole, RawSources(spark, root), source, keys)
    compressor = whole.read(FACT_TABLES["MetroPT3"]).withColumn("unit_key", trimmed_upper("unit_id"))
    compressor = label_incidents(compressor, incident_intervals(reports))
    expected = _bag(unify(whole.read(FACT_TABLES["AI4I"]), compressor, whole.read(FACT_TABLES["Pump"])))
    assert sum(n for row, n in expected.items() if "Air_Leak" in row) > 0
    first, second = (_copy(spark, root, where) for where in ("position < 7", "position >= 7"))
    wh = Warehouse.fresh(spark)
    take_delivery(wh, RawSources(spark, first), "first")
    for _ in range(2):
        assert _bag(take_delivery(wh, RawSources(spark, second), "second", reports)) == expected
    take_delivery(wh, RawSources(spark, first), "first")
    assert _bag(unified_readings(wh)) == expected
    ids = unified_readings(wh).select("measurement_id")
    assert ids.distinct().count() == ids.count()


def test_hourly_machine_readings_share_files(spark):
    """A hundred made-up machine readings cover five days of one year."""
    folder = fresh_dir(spark, "hourly")
    spark.createDataFrame([], RAW_SCHEMAS["asset_registry"]).write.parquet(f"{folder}/asset_registry.parquet")
    for table in READINGS:
        values = [F.lit("2020-02-02 00:00:00" if f.name == "reading_ts" else 1).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[table]]
        spark.range(0, 100, numPartitions=1).select(*values).write.parquet(f"{folder}/{table}.parquet")
    wh = Warehouse.fresh(spark)
    unified = take_delivery(wh, RawSources(spark, folder), "first").where("source_system = 'AI4I'")
    assert unified.count() == 100
    assert len(wh.read(FACT_TABLES["AI4I"]).inputFiles()) == 1
    assert sum("source_system=AI4I" in f for f in unified.inputFiles()) == 1


def test_a_correction_replaces_migrated_readings(spark, data_dir):
    """Both deliveries have equally many rows."""
    root = f"{data_dir}/sf0.001"
    earlier = _copy(spark, root, F.lit(True), READINGS[:2])
    pump = read_raw(spark, root, "pump_readings")
    pump.withColumn("pressure", F.col("pressure") - 10).write.parquet(f"{earlier}/pump_readings.parquet")
    wh, raw = Warehouse.fresh(spark), RawSources(spark, earlier)
    keys = ensure_dimensions(wh, raw, ["AI4I", "MetroPT3", "Pump"])
    for source in ("AI4I", "MetroPT3", "Pump"):
        load_source(wh, raw, source, keys)
    migrate_phase2(wh, retire=True)
    others = _bag(wh.read("fact_sensor_readings").where("source_system <> 'Pump'"))
    for _ in range(2):
        unified = correct_source(wh, RawSources(spark, root), "Pump")
        assert not wh.exists(FACT_TABLES["Pump"])
        fresh = Warehouse.fresh(spark)
        load_source(fresh, RawSources(spark, root), "Pump", ensure_dimensions(fresh, RawSources(spark, root), ["Pump"]))
        assert _bag(unified) == others + _bag(unified_rows("Pump", fresh.read(FACT_TABLES["Pump"])))


def test_a_fact_stays_while_the_unified_table_differs(spark, data_dir, monkeypatch):
    wh, raw = Warehouse.fresh(spark), RawSources(spark, f"{data_dir}/sf0.001")
    load_source(wh, raw, "Pump", ensure_dimensions(wh, raw, ["Pump"]))
    write = Warehouse.overwrite_partitions
    monkeypatch.setattr(Warehouse, "overwrite_partitions", lambda self, name, df, *by: write(
        self, name, df.withColumn("rpm", F.col("rpm") + 1), *by))
    migrate_phase2(wh, retire=True)
    assert wh.exists(FACT_TABLES["Pump"])


def test_a_damaged_file_keeps_no_other_source_out(spark, data_dir, tmp_path):
    root, folder = f"{data_dir}/sf0.001", str(tmp_path)
    for table in ("mill_readings", "pump_readings", "asset_registry"):
        (tmp_path / f"{table}.parquet").write_bytes(pathlib.Path(root, f"{table}.parquet").read_bytes())
    pump = tmp_path / "pump_readings.parquet"
    data = bytearray(pump.read_bytes())
    data[4:len(data) // 3] = bytes(len(data) // 3 - 4)  # The footer stays whole, so the file still opens.
    pump.write_bytes(data)
    wh = Warehouse.fresh(spark)
    with pytest.raises(LoadFailed, match="Pump"):
        load_all(wh, RawSources(spark, folder), ["AI4I", "Pump"])
    assert wh.read(FACT_TABLES["AI4I"]).count() == read_raw(spark, root, "mill_readings").count()
