"""The unified sensor-readings table and its audit.

Three facts with different columns become one labelled feature table with a
shared column set: a bag union by name, with NULL where a source has no such
measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantstar.functions.columns import kelvin_to_celsius, mill_failure_type, status_label, to_label
from plantstar.operators.transforms import union_sparse

UNIFIED_COLUMNS = ["measurement_id", "equipment_key", "time_key", "source_system", "temperature_celsius",
                   "pressure_bar", "rpm", "vibration", "current_amps", "torque_nm", "tool_wear_min", "label_binary",
                   "failure_type", "ingested_at"]

MEASURES = ["temperature_celsius", "pressure_bar", "rpm", "vibration", "current_amps", "torque_nm", "tool_wear_min"]

# Measurement ids of the unified table keep each source's own id in the low
# bits and the source's number above them, so they are distinct without a
# global numbering pass.
_SOURCE_BITS = 60


def _conform(df: DataFrame, source_no: int, id_col: str, values: dict[str, F.Column]) -> DataFrame:
    cols = [(F.lit(source_no).cast("long") * F.lit(1 << _SOURCE_BITS) + F.col(id_col)).alias("measurement_id"),
            F.col("equipment_key").cast("int").alias("equipment_key"), F.col("time_key").cast("int").alias("time_key")]
    for name in ["source_system", *MEASURES]:
        cols.append(values.get(name, F.lit(None).cast("double")).alias(name))
    cols += [values["label_binary"].cast("int").alias("label_binary"),
             values.get("failure_type", F.lit(None).cast("string")).alias("failure_type"),
             F.localtimestamp().alias("ingested_at")]
    return df.select(*cols)


UNIFIED_SOURCES = ["AI4I", "MetroPT3", "Pump"]


def unified_rows(source: str, fact: DataFrame) -> DataFrame:
    """The fact of one source in the unified shape."""
    if source == "AI4I":
        return _conform(fact, 1, "ai4i_measurement_id", {
            "source_system": F.lit("AI4I"),
            "temperature_celsius": kelvin_to_celsius("air_temperature_k"),
            "rpm": F.col("rotational_speed_rpm").cast("double"),
            "torque_nm": F.col("torque_nm"), "tool_wear_min": F.col("tool_wear_min").cast("double"),
            "label_binary": to_label("machine_failure"), "failure_type": mill_failure_type()})
    if source == "MetroPT3":
        status, air_leak = status_label("label_status")
        return _conform(fact, 2, "metro_measurement_id", {
            "source_system": F.lit("MetroPT3"),
            "temperature_celsius": F.col("oil_temperature_celsius"), "pressure_bar": F.col("tp2_pressure_bar"),
            "current_amps": F.col("motor_current_amps"), "label_binary": status, "failure_type": air_leak})
    return _conform(fact, 3, "pump_measurement_id", {
        "source_system": F.lit("Pump"),
        "temperature_celsius": F.col("temperature"), "pressure_bar": F.col("pressure"),
        "rpm": F.col("rpm"), "vibration": F.col("vibration"),
        "label_binary": to_label("is_failing"),
        "failure_type": F.when(F.col("is_failing"), F.lit("Pump_Failure"))})


def unify(mill: DataFrame, compressor: DataFrame, pump: DataFrame) -> DataFrame:
    """Stack the machine, compressor and pump facts into the unified shape."""
    return union_sparse([unified_rows(s, fact) for s, fact in zip(UNIFIED_SOURCES, (mill, compressor, pump), strict=True)])


def migration_audit(unified: DataFrame) -> DataFrame:
    """Per source: rows, non-null temperature, pressure and rpm, and mean label."""
    return unified.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("temperature_celsius").alias("has_temp"),
        F.count("pressure_bar").alias("has_pressure"),
        F.count("rpm").alias("has_rpm"),
        F.avg("label_binary").alias("failure_rate"))


def failure_type_counts(unified: DataFrame) -> DataFrame:
    """Readings and failing readings per source and failure type (NULL is its own group)."""
    return unified.groupBy("source_system", "failure_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label_binary") == 1).alias("failing_rows"))
