"""The constraints that the warehouse tables declare, checked on the written tables.

Parquet enforces none of them, so a load ends by listing what breaks them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantstar.config import MILL_MACHINE_ID, SOURCE_ORDER, TEXT_WIDTHS
from plantstar.functions.columns import natural_id
from plantstar.operators import quality
from plantstar.operators.quality import Reference

REQUIRED = {
    "dim_equipment": ["equipment_key", "source_system"],
    "dim_time": ["time_key", "full_timestamp"],
    "fact_ai4i": ["equipment_key", "time_key", "udi", "air_temperature_k", "process_temperature_k",
                  "rotational_speed_rpm", "torque_nm", "tool_wear_min"],
    "fact_metropt3": ["equipment_key", "time_key"],
    "fact_pump": ["equipment_key", "time_key", "is_failing"],
}
KEYS = {"dim_equipment": "equipment_key", "dim_time": "time_key", "dim_failure_type": "failure_type_key"}


def fact_references(facts: dict[str, DataFrame], equipment: DataFrame, calendar: DataFrame) -> list[Reference]:
    """Equipment and hour of every fact row, by table name; truck readouts have no hour."""
    names = {"fact_ai4i": F.lit(MILL_MACHINE_ID), "fact_metropt3": F.col("unit_id"), "fact_pump": natural_id("pump_id")}
    out = []
    for table, fact in facts.items():
        shown = names.get(table, natural_id("vehicle_id") if "vehicle_id" in fact.columns else None)
        out.append(Reference(f"{table}.equipment_key", fact, "equipment_key", equipment, "equipment_key", shown))
        if "time_key" in fact.columns:
            out.append(Reference(f"{table}.time_key", fact, "time_key", calendar, "time_key"))
    return out


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(constraint, item, value, rows): required columns, keys, references, source names and text widths that fail.

    ``tables`` are those of a warehouse by name, the dimensions among them.
    """
    equipment = tables["dim_equipment"]
    nulls = quality.check_not_null({t: (tables[t], cols) for t, cols in REQUIRED.items() if t in tables})
    repeated = quality.check_unique([(t, tables[t], [key]) for t, key in KEYS.items() if t in tables]
                                    + quality.registry_natural_keys(equipment))
    facts = {t: df for t, df in tables.items() if t.startswith("fact_") and "equipment_key" in df.columns}
    unknown = quality.check_domain(equipment, "source_system", SOURCE_ORDER, "equipment_key")
    wide = quality.check_length({"dim_equipment": equipment}, {"dim_equipment": TEXT_WIDTHS["asset_registry"]})
    parts = [
        nulls.select(F.lit("not null").alias("constraint"), F.concat_ws(".", "table_name", "column_name").alias("item"),
                     F.lit(None).cast("string").alias("value"), F.col("null_rows").alias("rows")),
        repeated.select(F.lit("unique"), F.concat_ws(".", "table_name", "key_columns"), "key_value", "occurrences"),
        unknown.groupBy("source_system").count().select(
            F.lit("known source"), F.lit("dim_equipment.source_system"), "source_system", "count"),
        wide.select(F.lit("width"), F.concat_ws(".", "table_name", "column_name"), "value", F.lit(1).cast("long")),
    ]
    if facts:
        orphans = quality.check_foreign_keys(fact_references(facts, equipment, tables["dim_time"]))
        parts.append(orphans.select(F.lit("reference"), "check_name", "orphan_value", "orphan_rows"))
    return reduce(DataFrame.union, parts)
