"""Jobs that prepare models: training tables, drift between splits, redundant sensors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.config import COMPRESSOR_ANALOG, COMPRESSOR_DIGITAL, MILL_MEASURES, PUMP_MEASURES, sensor_names
from plantstar.functions.columns import trimmed_upper
from plantstar.operators import features, labels
from plantstar.plans import loads
from plantstar.plans.reports import all_incidents
from plantstar.plans.warehouse import Warehouse
from plantstar.sources.raw import read_raw

SPECS = [f"spec_{i}" for i in range(8)]
SENSORS = [f"sensor_{n}" for n in sensor_names()]


def _clean_readouts(spark: SparkSession, root: str) -> DataFrame:
    """Truck readouts with every sensor as a double, NULL where it holds no plain number."""
    return read_raw(spark, root, "fleet_readouts").select(
        "vehicle_id", "split", "time_step", *[loads.cleaned_sensor(n).alias(f"sensor_{n}") for n in sensor_names()])


def _clean_specs(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "fleet_specs").select("vehicle_id", "split", *[F.lower(F.trim(s)).alias(s) for s in SPECS])


def _stored(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    wh = Warehouse.fresh(spark, "training")
    wh.overwrite(name, rows)
    return wh.read(name)


def fleet_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Every truck readout with gaps filled from the truck's past, specifications, outcome and time left until repair."""
    outcomes = labels.vehicle_outcomes(read_raw(spark, root, "fleet_labels"), read_raw(spark, root, "fleet_tte"))
    repairs = (read_raw(spark, root, "fleet_tte").where(F.col("in_study_repair") != 0)
               .select("vehicle_id", F.lit("train").alias("split"), F.col("length_of_study_time_step").alias("_end")))
    rows = labels.attach_outcomes(features.filled_readouts(_clean_readouts(spark, root), SENSORS), outcomes)
    rows = rows.join(repairs, ["vehicle_id", "split"], "left").join(
        _clean_specs(spark, root).drop("split"), "vehicle_id", "left")
    sensors = F.create_map(*[x for n in sensor_names() for x in (F.lit(n), F.col(f"sensor_{n}"))])
    return _stored(spark, "fleet_training", rows.select(
        "vehicle_id", "split", "time_step", sensors.alias("sensors"), "filled", *SPECS, "has_failed",
        (F.col("_end") - F.col("time_step")).alias("time_to_repair")))


def compressor_forecast_table(spark: SparkSession, root: str) -> DataFrame:
    """Per compressor unit and hour: mean signals of the past day and the hours until the unit's next failure."""
    readings = loads.compressor_readings(read_raw(spark, root, "compressor_readings"))
    signals = [*COMPRESSOR_ANALOG.values(), *COMPRESSOR_DIGITAL.values()]
    readings = readings.select(trimmed_upper("unit_id").alias("unit_id"), "event_ts", "time_key",
                               *[F.col(s).cast("double").alias(s) for s in signals])
    periods = labels.merge_intervals(all_incidents(spark, root))
    return _stored(spark, "compressor_forecast", features.forecast_rows(readings, periods, signals))


def fleet_split_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far validation and test trucks differ from training trucks, per sensor and specification."""
    others = ["validation", "test"]
    readout = ["vehicle_id", "split", "time_step"]
    drift = features.split_drift(_clean_readouts(spark, root), SENSORS, "train", others, ordered=True, key=readout).unionByName(
        features.split_drift(_clean_specs(spark, root), SPECS, "train", others, ordered=False))
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, others))).alias("split")).select(
        "split", F.explode(F.array(*map(F.lit, [*SENSORS, *SPECS]))).alias("column_name"))
    return every.join(drift, ["split", "column_name"], "left").fillna(
        0, ["train_values", "split_values", "train_missing", "split_missing"])


def sensor_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every pair of sensors within each source; copies of a row count once."""
    fleet = read_raw(spark, root, "fleet_readouts").distinct().select(
        *[loads.cleaned_sensor(n).alias(f"sensor_{n}") for n in sensor_names()])
    sources = {
        "AI4I": (read_raw(spark, root, "mill_readings").distinct(), MILL_MEASURES),
        "SCANIA": (fleet, SENSORS),
        "MetroPT3": (read_raw(spark, root, "compressor_readings").distinct(), [*COMPRESSOR_ANALOG, *COMPRESSOR_DIGITAL]),
        "Pump": (read_raw(spark, root, "pump_readings").distinct(), PUMP_MEASURES),
    }
    return reduce(DataFrame.unionByName, [
        features.pair_correlations(rows, columns).select(F.lit(source).alias("source_system"), "*")
        for source, (rows, columns) in sources.items()])
