"""Loads: raw source tables to warehouse facts.

Each load is a pure DataFrame transformation from raw rows (with their file
``position``) and the equipment keys to fact rows; writing is left to
``plans.warehouse``. Analytics that only need the parsed readings use the
``*_readings`` builders, which skip the key lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from plantstar.config import (CALENDAR_END, CALENDAR_START, COMPRESSOR_ANALOG, COMPRESSOR_DIGITAL,
                              DEFAULT_SENSOR_LIMIT, MILL_MACHINE_ID, MILL_MODES, PUMP_MEASURES, SYNTHETIC_START,
                              TEXT_SENSORS, sensor_names)
from plantstar.functions.columns import (clean_number, hour_key, natural_id, ntz_literal, parse_ts, plain_decimal,
                                         round_half_away, synthetic_time, to_flag)
from plantstar.operators.dimensions import hours_between, lookup_key
from plantstar.operators.labels import attach_outcomes, vehicle_outcomes
from plantstar.operators.transforms import project, with_constants

# Fact columns in warehouse order.
MILL_FACT_COLUMNS = ["ai4i_measurement_id", "equipment_key", "time_key", "event_ts", "udi", "air_temperature_k",
                     "process_temperature_k", "rotational_speed_rpm", "torque_nm", "tool_wear_min", "product_type",
                     "twf_failure", "hdf_failure", "pwf_failure", "osf_failure", "rnf_failure", "machine_failure"]
PUMP_FACT_COLUMNS = ["pump_measurement_id", "equipment_key", "pump_id", "time_key", "event_ts", *PUMP_MEASURES,
                     "is_failing"]
COMPRESSOR_FACT_COLUMNS = ["metro_measurement_id", "equipment_key", "unit_id", "time_key", "event_ts",
                           *COMPRESSOR_ANALOG.values(), *COMPRESSOR_DIGITAL.values(), "label_status"]
FLEET_FACT_COLUMNS = ["scania_measurement_id", "equipment_key", "vehicle_id", "split", "time_step", "time_step_raw",
                      "has_failed", "sensor_readings"]


def synthetic_range(start: dt.datetime, unit: str, rows: int) -> tuple[dt.datetime, dt.datetime]:
    """First and last synthetic time of ``rows`` readings spaced one ``unit`` apart."""
    step = dt.timedelta(hours=1) if unit == "HOUR" else dt.timedelta(minutes=1)
    last = start + step * max(rows - 1, 0)
    return start, last.replace(minute=0, second=0)


def mill_readings(mill: DataFrame, start: dt.datetime = SYNTHETIC_START) -> DataFrame:
    """Machine cycles with hourly synthetic time from their file position."""
    ts = synthetic_time("position", "HOUR", start)
    flags = [to_flag(m).alias(f"{m}_failure") for m in MILL_MODES]
    return mill.select(
        (F.col("position") + 1).alias("ai4i_measurement_id"),
        hour_key(ts).alias("time_key"), ts.alias("event_ts"), "udi",
        F.col("air_temperature_k").cast("double"), F.col("process_temperature_k").cast("double"),
        F.col("rotational_speed_rpm").cast("double"), F.col("torque_nm").cast("double"),
        F.col("tool_wear_min").cast("double"), "product_type", *flags,
        to_flag("machine_failure").alias("machine_failure"))


def mill_fact(mill: DataFrame, keys: DataFrame, start: dt.datetime = SYNTHETIC_START) -> DataFrame:
    """The machine fact: one row per cycle with the machine's equipment key.

    The whole file is one machine, so its key is a scalar subquery rather
    than a join on a constant.
    """
    key = (keys.where((F.col("source_system") == "AI4I") & (F.col("natural_id") == MILL_MACHINE_ID))
           .select(F.min("equipment_key")).scalar())
    return mill_readings(mill, start).withColumn("equipment_key", key).select(*MILL_FACT_COLUMNS)


def pump_readings(pump: DataFrame, start: dt.datetime = SYNTHETIC_START) -> DataFrame:
    """Pump readings with per-minute synthetic time from their global file position."""
    ts = synthetic_time("position", "MINUTE", start)
    return pump.select((F.col("position") + 1).alias("pump_measurement_id"), "pump_id", "position",
                       hour_key(ts).alias("time_key"), ts.alias("event_ts"), *PUMP_MEASURES,
                       to_flag("maintenance_flag").alias("is_failing"))


def pump_fact(pump: DataFrame, keys: DataFrame, start: dt.datetime = SYNTHETIC_START) -> DataFrame:
    """The pump fact: one row per reading with its pump's equipment key."""
    rows = lookup_key(pump_readings(pump, start), keys, "Pump", natural_id("pump_id"))
    return rows.select(*PUMP_FACT_COLUMNS)


def compressor_parsed(compressor: DataFrame, calendar_start: dt.datetime = CALENDAR_START,
                      calendar_end: dt.datetime = CALENDAR_END) -> DataFrame:
    """Every compressor reading with its parsed time and the load's decision.

    ``reject_reason`` is NULL for readings the load keeps, ``'bad_timestamp'``
    when the text is missing or not a valid ``yyyy-MM-dd HH:mm:ss`` time, and
    ``'outside_calendar'`` when its hour lies outside the calendar range. The
    calendar is a dense range of hours, so membership is a range predicate on
    ``time_key`` that needs no join.
    """
    upper = calendar_end + dt.timedelta(hours=1)
    # The parse is computed once and reused; the calendar test compares timestamps, so
    # filters pushed below this projection stay small.
    parsed = compressor.select("*", parse_ts("reading_ts").alias("event_ts"))
    ts = F.col("event_ts")
    reason = (F.when(ts.isNull(), F.lit("bad_timestamp"))
              .when((ts < ntz_literal(calendar_start)) | (ts >= ntz_literal(upper)), F.lit("outside_calendar")))
    return parsed.select("*", hour_key("event_ts").alias("time_key"), reason.alias("reject_reason"))


def compressor_readings(compressor: DataFrame) -> DataFrame:
    """Kept compressor readings in fact shape, without the equipment key.

    Without a ``position`` column (analytics that need no measurement id)
    the id and position are NULL, and no file-order pass is made.
    """
    parsed = compressor_parsed(compressor).where(F.col("reject_reason").isNull())
    if "position" not in parsed.columns:
        parsed = parsed.withColumn("position", F.lit(None).cast("long"))
    mapping = {"metro_measurement_id": F.col("position") + 1, "unit_id": F.trim(F.col("unit_id")),
               "time_key": "time_key", "event_ts": "event_ts", **{name: raw for raw, name in COMPRESSOR_ANALOG.items()},
               **{name: to_flag(raw) for raw, name in COMPRESSOR_DIGITAL.items()}, "position": "position"}
    # Readings arrive unlabelled; incident labelling may set 'failure' later.
    return with_constants(project(parsed, mapping), {"label_status": "unknown"})


def compressor_fact(compressor: DataFrame, keys: DataFrame, kept: Observation | None = None) -> DataFrame:
    """The compressor fact: kept readings with their unit's equipment key.

    ``kept`` learns the number of readings (``rows``) while the fact is written.
    """
    readings = compressor_readings(compressor)
    if kept is not None:
        readings = readings.observe(kept, F.count(F.lit(1)).alias("rows"))
    rows = lookup_key(readings, keys, "MetroPT3", F.col("unit_id"))
    return rows.select(*COMPRESSOR_FACT_COLUMNS)


def compressor_rejects(compressor: DataFrame) -> DataFrame:
    """Readings the compressor load does not keep, as stored, with the reason."""
    return (compressor_parsed(compressor).where(F.col("reject_reason").isNotNull())
            .select("row_no", "unit_id", "reading_ts", F.col("reject_reason").alias("reason")))


def calendar_hours() -> int:
    """Hours in the warehouse's default calendar."""
    return hours_between(CALENDAR_START, CALENDAR_END)


def cleaned_sensor(name: str, prefix: str = "sensor_") -> Column:
    """The double of one truck sensor; NULL where it is missing, NaN or no plain number."""
    return plain_decimal(prefix + name) if name in TEXT_SENSORS else clean_number(prefix + name)


def sensor_map(limit: int | None = DEFAULT_SENSOR_LIMIT, prefix: str = "sensor_") -> Column:
    """Map of the first ``limit`` sensors (all when None) to cleaned double values.

    Missing, NaN or unparseable values become NULL values; the key is kept.
    """
    names = sensor_names() if limit is None else sensor_names()[:limit]
    pairs = []
    for n in names:
        pairs += [F.lit(n), cleaned_sensor(n, prefix)]
    return F.create_map(*pairs)


def fleet_readings(readouts: DataFrame, labels: DataFrame, tte: DataFrame,
                   limit: int | None = DEFAULT_SENSOR_LIMIT) -> DataFrame:
    """Truck readouts with their own split's outcome and the sensor map, without the key."""
    with_outcome = attach_outcomes(readouts, vehicle_outcomes(labels, tte))
    return with_outcome.select(
        (F.col("position") + 1).alias("scania_measurement_id"), "vehicle_id", "split",
        round_half_away("time_step").alias("time_step"), F.col("time_step").alias("time_step_raw"),
        "has_failed", sensor_map(limit).alias("sensor_readings"))


def fleet_fact(readouts: DataFrame, labels: DataFrame, tte: DataFrame, keys: DataFrame,
               limit: int | None = DEFAULT_SENSOR_LIMIT) -> DataFrame:
    """The fleet fact: every readout with its vehicle key, outcome and sensor map."""
    rows = lookup_key(fleet_readings(readouts, labels, tte, limit), keys, "SCANIA", natural_id("vehicle_id"))
    return rows.select(*FLEET_FACT_COLUMNS)
