"""Raw telemetry tables: declared schemas and parquet readers.

Every raw table is read with its declared schema, so a file whose columns
drift fails loudly instead of silently changing types, and Catalyst can prune
columns and push filters into the parquet scan.

Row order matters for two of the sources (the machine and pump files have no
time column; row position stands in for time). ``with_position`` turns the
file order into an explicit, gapless 0-based ``position`` that does not depend
on how the files are split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstar.config import TEXT_SENSORS, sensor_names

L, D, S, I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


def fleet_readouts_schema() -> T.StructType:
    sensors = [(f"sensor_{s}", S if s in TEXT_SENSORS else D) for s in sensor_names()]
    return _schema(("vehicle_id", L), ("split", S), ("time_step", D), *sensors)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "fleet_readouts": fleet_readouts_schema(),
    "fleet_specs": _schema(("vehicle_id", L), ("split", S), *[(f"spec_{i}", S) for i in range(8)]),
    "fleet_labels": _schema(("vehicle_id", L), ("split", S), ("class_label", L)),
    "fleet_tte": _schema(("vehicle_id", L), ("length_of_study_time_step", D), ("in_study_repair", D)),
    "compressor_readings": _schema(
        ("row_no", L), ("unit_id", S), ("reading_ts", S),
        *[(c, D) for c in ["tp2", "tp3", "h1", "dv_pressure", "reservoirs", "oil_temperature",
                           "motor_current", "comp", "dv_eletric", "towers", "mpg", "lps",
                           "pressure_switch", "oil_level", "caudal_impulses"]]),
    "unit_incidents": _schema(("incident_id", L), ("unit_id", S), ("start_ts", TS), ("end_ts", TS),
                              ("failure_kind", S), ("report_text", S)),
    "depot_incidents": _schema(("incident_id", L), ("unit_id", S), ("start_ts", TS), ("end_ts", TS),
                               ("failure_kind", S), ("report_text", S)),
    "pump_readings": _schema(("pump_id", L), *[(c, D) for c in ["temperature", "vibration", "pressure",
                                                                 "flow_rate", "rpm", "operational_hours"]],
                             ("maintenance_flag", L)),
    "mill_readings": _schema(("udi", L), ("product_id", S), ("product_type", S), ("air_temperature_k", D),
                             ("process_temperature_k", D), ("rotational_speed_rpm", L), ("torque_nm", D),
                             ("tool_wear_min", L), ("machine_failure", L),
                             *[(m, L) for m in ["twf", "hdf", "pwf", "osf", "rnf"]]),
    "asset_registry": _schema(("equipment_key", I), ("ai4i_machine_id", S), ("scania_vehicle_id", S),
                              ("metropt3_compressor_id", S), ("pump_id", S), ("equipment_type", S),
                              ("manufacturer", S), ("source_system", S), ("created_at", TS)),
}

RAW_TABLES = ["fleet_readouts", "fleet_specs", "fleet_labels", "fleet_tte", "compressor_readings",
              "unit_incidents", "pump_readings", "mill_readings"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (a parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` with the columns and types that its files hold, for profiling."""
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema.

    Raises ``ValueError`` if the files lack a declared column or store it with
    another type. Columns that are not declared are left out.
    """
    stored = {f.name: f.dataType for f in read_stored(spark, root, name).schema}
    drifted = [f"{f.name} ({stored[f.name].simpleString() if f.name in stored else 'missing'} for "
               f"{f.dataType.simpleString()})" for f in RAW_SCHEMAS[name] if stored.get(f.name) != f.dataType]
    if drifted:
        raise ValueError(f"{name} differs from its declared schema: {', '.join(drifted)}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def read_positioned(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` with a gapless 0-based ``position`` in file order."""
    return with_position(read_raw(spark, root, name))


def with_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Add a 0-based position in file order: files in name order, then stored row order.

    ``df`` must come straight from a parquet scan. Each row's position is its
    row index inside its file plus the number of rows in all files whose name
    sorts before it. The per-file counts form a table with one row per file,
    so the offsets are broadcast safely whatever the data size; the result is
    the same for any split size or task count.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    per_file = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = per_file.select(
        "_file",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # Every file has an offsets row, so a left join keeps exactly the inner join's rows; being a
    # left join on a unique key, the optimizer drops it (and the counting pass) when a query never
    # uses the position.
    return (tagged.join(F.broadcast(offsets), "_file", "left")
            .select(*df.columns, (F.col("_offset") + F.col("_row")).alias(name)))


def first_rows(spark: SparkSession, root: str, name: str, n: int) -> DataFrame:
    """The first ``n`` rows of a table in file order, with their position; files behind them are not opened for it."""
    path = F.col("_metadata.file_path").alias("file")
    counts = read_raw(spark, root, name).select(path).groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    earlier = F.coalesce(F.sum("rows").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # At most n files, as each has a row.
    files = counts.select("file", earlier.alias("earlier")).where(F.col("earlier") < n).collect()
    if not files:
        return read_positioned(spark, root, name)
    starts = F.create_map(*(F.lit(x) for r in files for x in (r["file"], r["earlier"])))
    rows = spark.read.schema(RAW_SCHEMAS[name]).parquet(*(r["file"] for r in files))
    position = F.element_at(starts, F.col("_metadata.file_path")) + F.col("_metadata.row_index")
    return rows.select("*", position.alias("position")).where(F.col("position") < n)
