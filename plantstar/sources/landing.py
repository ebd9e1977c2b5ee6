"""Raw tables from the published CSV files of the four sources.

The files carry their publishers' headers, and columns are found by header in
any order. Text that does not fit a column's type is NULL, and so is empty text.

A CSV file has no row index, but row order stands in for time on two of the
sources. ``land`` therefore writes each table once as parquet, with the gapless
``position`` of every row in its files: rows are counted per split as they are
read, and running sums over the splits (one row each) say where a split begins.
The result does not depend on how the files are split.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstar.config import sensor_names
from plantstar.functions.columns import parse_text
from plantstar.session import fresh_dir
from plantstar.sources.csv import CsvFile, csv_file_name, csv_files, read_positional
from plantstar.sources.raw import RAW_SCHEMAS

#: Per raw table: how the names of its published files end, and its column for each header.
PUBLISHED: dict[str, tuple[str, dict[str, str]]] = {
    "mill_readings": ("ai4i2020.csv", {
        "UDI": "udi", "Product ID": "product_id", "Type": "product_type", "Air temperature [K]": "air_temperature_k",
        "Process temperature [K]": "process_temperature_k", "Rotational speed [rpm]": "rotational_speed_rpm",
        "Torque [Nm]": "torque_nm", "Tool wear [min]": "tool_wear_min", "Machine failure": "machine_failure",
        "TWF": "twf", "HDF": "hdf", "PWF": "pwf", "OSF": "osf", "RNF": "rnf"}),
    "compressor_readings": ("MetroPT3(AirCompressor).csv", {
        "": "row_no", "timestamp": "reading_ts", "TP2": "tp2", "TP3": "tp3", "H1": "h1", "DV_pressure": "dv_pressure",
        "Reservoirs": "reservoirs", "Oil_temperature": "oil_temperature", "Motor_current": "motor_current",
        "COMP": "comp", "DV_eletric": "dv_eletric", "Towers": "towers", "MPG": "mpg", "LPS": "lps",
        "Pressure_switch": "pressure_switch", "Oil_level": "oil_level", "Caudal_impulses": "caudal_impulses",
        "unit_id": "unit_id"}),
    "pump_readings": ("Large_Industrial_Pump_Maintenance_Dataset.csv", {
        "Pump_ID": "pump_id", "Temperature": "temperature", "Vibration": "vibration", "Pressure": "pressure",
        "Flow_Rate": "flow_rate", "RPM": "rpm", "Operational_Hours": "operational_hours",
        "Maintenance_Flag": "maintenance_flag"}),
    "fleet_readouts": ("_operational_readouts.csv", {
        "vehicle_id": "vehicle_id", "time_step": "time_step", **{s: f"sensor_{s}" for s in sensor_names()}}),
    "fleet_specs": ("_specifications.csv", {
        "vehicle_id": "vehicle_id", **{f"Spec_{k}": f"spec_{k}" for k in range(8)}}),
    "fleet_labels": ("_labels.csv", {"vehicle_id": "vehicle_id", "class_label": "class_label"}),
    "fleet_tte": ("train_tte.csv", {
        "vehicle_id": "vehicle_id", "length_of_study_time_step": "length_of_study_time_step",
        "in_study_repair": "in_study_repair"}),
}


def _table_rows(spark: SparkSession, table: str, files: list[CsvFile]) -> DataFrame:
    """Typed rows of files that share a header, with the split that their file's name begins with."""
    columns, header = PUBLISHED[table][1], files[0].header
    missing = [h for h in columns if h not in header]
    if missing:
        raise ValueError(f"{files[0].name} has no column {', '.join(map(repr, missing))}")
    types = {f.name: f.dataType for f in RAW_SCHEMAS[table]}
    values = {c: parse_text(F.col(f"c{header.index(h)}"), types[c]) for h, c in columns.items()}
    if "split" in types:
        values["split"] = F.substring_index("_file_name", "_", 1)
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
             F.monotonically_increasing_id().alias("_nth")]
    rows = read_positional(spark, files).select("*", csv_file_name().alias("_file_name"), *place)
    return rows.select(*(values[c].alias(c) for c in types), "_file", "_start", "_nth")


def land(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Table ``table`` from the published files in ``folder``, typed, with each row's ``position``.

    Files come in name order. Raises ``ValueError`` if no file is there or one lacks a column.
    """
    ending = PUBLISHED[table][0]
    by_header = defaultdict(list)
    for file in csv_files(spark, folder):
        if file.name.endswith(ending):
            by_header[tuple(file.header)].append(file)
    if not by_header:
        raise ValueError(f"{folder} has no file named *{ending}")
    written = fresh_dir(spark, f"landed-{table}")
    reduce(DataFrame.unionByName, (_table_rows(spark, table, files) for files in by_header.values())).write.parquet(written)
    rows = spark.read.parquet(written)
    # Rows of one split are read by one task in file order, so their numbers rise with their place.
    splits = rows.groupBy("_file", "_start").agg(F.min("_nth").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_start", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(splits, ["_file", "_start"]).select(
        *RAW_SCHEMAS[table].names, (F.col("_nth") + F.col("_shift")).alias("position"))
