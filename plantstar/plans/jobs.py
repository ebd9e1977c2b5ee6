"""Ready-to-run jobs over a folder of raw tables.

Each job takes a Spark session and the folder holding the raw parquet tables
(``<root>/<table>.parquet``) and returns a DataFrame. Jobs that must leave
tables behind (loads, quarantines, migrations) write them to a fresh
warehouse below the session's ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plantstar.config import (CALENDAR_END, CALENDAR_START, DEFAULT_SENSOR_LIMIT, FLEET_COUNTERS, MILL_MEASURES, PUMP_MEASURES,
                              SOURCE_ORDER, SYNTHETIC_START, sensor_names)
from plantstar.functions.columns import clean_number, natural_id, trimmed_upper
from plantstar.operators import analytics, dimensions, labels, models, profiling, quality, sequences, sketches
from plantstar.operators.dimensions import (calendar_for_ranges, find_equipment as find_rows, register_equipment as
                                            register, registry_keys, sightings)
from plantstar.operators.ordering import with_sequence
from plantstar.plans import loads
from plantstar.plans.integrity import fact_references
from plantstar.plans.unify import (UNIFIED_COLUMNS, failure_type_counts as type_counts_of, migration_audit as audit_of,
                                   unify)
from plantstar.plans.warehouse import (FACT_TABLES, QUARANTINE_TABLE, LoadFailed, RawSources, Warehouse, check_source,
                                       ensure_dimensions, extend_calendar, load_all, load_source, migrate_phase2, sightings_of)
from plantstar.sources.raw import RAW_TABLES, first_rows, read_positioned, read_raw, read_stored


# ---------------------------------------------------------------------------
# Building blocks shared by the jobs
# ---------------------------------------------------------------------------

def _no_keys(spark: SparkSession) -> DataFrame:
    """An empty key table: facts built with it carry a NULL equipment key."""
    return spark.createDataFrame([], "source_system string, natural_id string, equipment_key int")


def _registered_keys(spark: SparkSession, root: str) -> DataFrame:
    """Equipment keys after registering the assets of all four sources (not written)."""
    raw = RawSources(spark, root)
    return registry_keys(register(raw.registry, sightings_of(raw, SOURCE_ORDER)))


def _compressor(spark: SparkSession, root: str) -> DataFrame:
    """Loaded compressor readings for analytics: no measurement ids, so no file-order pass."""
    return loads.compressor_readings(read_raw(spark, root, "compressor_readings"))


def _pump(spark: SparkSession, root: str) -> DataFrame:
    return loads.pump_readings(read_positioned(spark, root, "pump_readings"))


def _unified(spark: SparkSession, root: str) -> DataFrame:
    """The unified table over the three facts; equipment keys are not needed by its readers."""
    no_keys = _no_keys(spark)
    return unify(loads.mill_fact(read_positioned(spark, root, "mill_readings"), no_keys),
                 loads.compressor_fact(read_raw(spark, root, "compressor_readings"), no_keys),
                 loads.pump_fact(read_positioned(spark, root, "pump_readings"), no_keys))


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    return labels.vehicle_outcomes(read_raw(spark, root, "fleet_labels"), read_raw(spark, root, "fleet_tte"))


# ---------------------------------------------------------------------------
# Loads and the warehouse
# ---------------------------------------------------------------------------

def _load_one(spark: SparkSession, root: str, source: str, sensors: int | None = DEFAULT_SENSOR_LIMIT) -> DataFrame:
    wh = Warehouse.fresh(spark)
    raw = RawSources(spark, root)
    check_source(raw, source)
    keys = ensure_dimensions(wh, raw, [source])
    load_source(wh, raw, source, keys, replace=False, sensors=sensors)
    return wh.read(FACT_TABLES[source])


def load_mill_fact(spark: SparkSession, root: str) -> DataFrame:
    """Machine cycles to the machine fact with hourly synthetic time and boolean flags."""
    return _load_one(spark, root, "AI4I")


def load_pump_fact(spark: SparkSession, root: str) -> DataFrame:
    """Pump readings to the pump fact with per-minute synthetic time from global row order."""
    return _load_one(spark, root, "Pump")


def load_compressor_fact(spark: SparkSession, root: str) -> DataFrame:
    """Compressor readings to the compressor fact; rejected rows go to the quarantine table."""
    return _load_one(spark, root, "MetroPT3")


def load_fleet_fact(spark: SparkSession, root: str, limit: int | None = DEFAULT_SENSOR_LIMIT) -> DataFrame:
    """Truck readouts of all splits, with their own split's outcome and a map of the first ``limit`` sensors (None: all)."""
    return _load_one(spark, root, "SCANIA", limit)


def compressor_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Compressor readings the load cannot keep, written to and read back from the quarantine table."""
    wh = Warehouse.fresh(spark)
    wh.overwrite(QUARANTINE_TABLE, loads.compressor_rejects(read_positioned(spark, root, "compressor_readings")))
    return wh.read(QUARANTINE_TABLE)


def register_equipment(spark: SparkSession, root: str) -> DataFrame:
    """The equipment dimension extended with every asset seen in the four sources, written first."""
    wh = Warehouse.fresh(spark)
    ensure_dimensions(wh, RawSources(spark, root), SOURCE_ORDER)
    return wh.read("dim_equipment")


def unify_sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Register assets, then write and return the unified feature table built from the three facts.

    The facts are built as their loads define them and stacked in one plan,
    so each raw table is read once and only the unified table is written.
    """
    wh = Warehouse.fresh(spark)
    raw = RawSources(spark, root)
    keys = ensure_dimensions(wh, raw, SOURCE_ORDER)
    kept = Observation()
    unified = unify(loads.mill_fact(raw.mill, keys), loads.compressor_fact(raw.compressor, keys, kept),
                    loads.pump_fact(raw.pump, keys))
    wh.overwrite_partitions("fact_sensor_readings", unified, "source_system")
    written = {r[0]: r[1] for r in wh.read("fact_sensor_readings").groupBy("source_system").count().collect()}
    expected = {"AI4I": raw.mill_rows(), "Pump": raw.pump_rows(),
                "MetroPT3": kept.get["rows"]}
    if any(written.get(s, 0) != n for s, n in expected.items()):
        raise LoadFailed(f"unified rows {written} do not equal the facts' rows {expected}")
    return wh.read("fact_sensor_readings").select(*UNIFIED_COLUMNS)


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """The whole load: dimensions, four facts, quarantine; status rows of counts and assets."""
    wh = Warehouse.fresh(spark)
    status = load_all(wh, RawSources(spark, root))
    return status


def phase2_migration(spark: SparkSession, root: str, retire: bool = True) -> DataFrame:
    """Load the warehouse, then migrate to the unified table and retire reconciled facts."""
    wh = Warehouse.fresh(spark)
    load_all(wh, RawSources(spark, root))
    return migrate_phase2(wh, retire=retire)


def warehouse_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Tables of a freshly loaded warehouse, sorted by name, with column and row counts."""
    wh = Warehouse.fresh(spark)
    load_all(wh, RawSources(spark, root))
    return wh.inventory()


def calendar_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of the calendar a whole load writes: the fixed range plus every synthetic hour."""
    wh, raw = Warehouse.fresh(spark), RawSources(spark, root)
    extend_calendar(wh, [(CALENDAR_START, CALENDAR_END), loads.synthetic_range(SYNTHETIC_START, "HOUR", raw.mill_rows()),
                         loads.synthetic_range(SYNTHETIC_START, "MINUTE", raw.pump_rows())])
    return dimensions.calendar_coverage(wh.read("dim_time"))


# ---------------------------------------------------------------------------
# Unified-table analytics
# ---------------------------------------------------------------------------

def migration_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per source: rows, non-null temperature, pressure and rpm, and failure rate of the unified table."""
    return audit_of(_unified(spark, root))


def failure_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Unified readings and failing readings per source and failure type."""
    return type_counts_of(_unified(spark, root))


def failure_rate_by_shift(spark: SparkSession, root: str) -> DataFrame:
    """Failure rate per source and work shift, with shifts from the hourly calendar."""
    mill_n = read_raw(spark, root, "mill_readings").count()
    pump_n = read_raw(spark, root, "pump_readings").count()
    calendar = calendar_for_ranges(spark, [(CALENDAR_START, CALENDAR_END),
                                           loads.synthetic_range(SYNTHETIC_START, "HOUR", mill_n),
                                           loads.synthetic_range(SYNTHETIC_START, "MINUTE", pump_n)])
    return analytics.failure_rate_by_shift(_unified(spark, root), calendar)


# ---------------------------------------------------------------------------
# Source analytics
# ---------------------------------------------------------------------------

def failure_rules(spark: SparkSession, root: str) -> DataFrame:
    """The documented machine failure rules evaluated and compared with the recorded flags."""
    return analytics.failure_rules(read_raw(spark, root, "mill_readings"))


def mill_flag_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Machine cycles whose overall failure flag disagrees with its mode flags."""
    return analytics.mill_flag_consistency(read_raw(spark, root, "mill_readings"))


def sensor_deviation_rank(spark: SparkSession, root: str) -> DataFrame:
    """Sensors ranked per source by deviation from the normal mean during malfunction."""
    return analytics.sensor_deviation_rank({
        "Pump": (read_raw(spark, root, "pump_readings"), PUMP_MEASURES, "maintenance_flag"),
        "AI4I": (read_raw(spark, root, "mill_readings"), MILL_MEASURES, "machine_failure"),
    })


def compressor_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per compressor unit and hour: readings, mean pressure, oil temperature, current and duty."""
    return analytics.compressor_hourly_profile(_compressor(spark, root))


def compressor_signal_duty_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Share of readings each digital compressor signal is on, per unit and day."""
    return analytics.signal_duty_cycle(_compressor(spark, root))


def fleet_vehicle_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per truck: readouts, time-step range, study length and failure outcome."""
    return analytics.fleet_vehicle_summary(read_raw(spark, root, "fleet_readouts").select(
        "vehicle_id", "split", "time_step"), _outcomes(spark, root), read_raw(spark, root, "fleet_tte"))


def pump_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per pump: readings, malfunction rate, and mean vibration and temperature by flag."""
    return analytics.pump_health_summary(read_raw(spark, root, "pump_readings"))


def spec_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Truck failure rate by specification value."""
    return analytics.spec_failure_rates(read_raw(spark, root, "fleet_specs"), _outcomes(spark, root))


def sensor_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counts, NULLs, NaNs, range, mean and stddev of every compressor and pump double column."""
    return analytics.numeric_summary({"compressor_readings": read_raw(spark, root, "compressor_readings"),
                                      "pump_readings": read_raw(spark, root, "pump_readings")})


# ---------------------------------------------------------------------------
# Integrity checks
# ---------------------------------------------------------------------------

def equipment_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Registered assets per source system (exact text)."""
    return (read_raw(spark, root, "asset_registry").groupBy("source_system")
            .agg(F.count(F.lit(1)).alias("equipment_count")))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in the columns the warehouse declares required."""
    keys = _registered_keys(spark, root)
    mill = loads.mill_fact(read_positioned(spark, root, "mill_readings"), keys)
    pump = loads.pump_fact(read_positioned(spark, root, "pump_readings"), keys)
    return quality.check_not_null({
        "asset_registry": (read_raw(spark, root, "asset_registry"), ["source_system"]),
        "fact_ai4i": (mill, ["equipment_key", "time_key", "udi", "air_temperature_k", "process_temperature_k",
                             "rotational_speed_rpm", "torque_nm", "tool_wear_min"]),
        "fact_pump": (pump, ["equipment_key", "time_key", "is_failing"]),
    })


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary or natural keys that occur more than once."""
    registry = read_raw(spark, root, "asset_registry")
    return quality.check_unique([
        ("asset_registry", registry, ["equipment_key"]),
        *quality.registry_natural_keys(registry),
        ("fleet_specs", read_raw(spark, root, "fleet_specs"), ["vehicle_id"]),
        ("fleet_labels", read_raw(spark, root, "fleet_labels"), ["vehicle_id"]),
        ("fleet_tte", read_raw(spark, root, "fleet_tte"), ["vehicle_id"]),
        ("mill_readings", read_raw(spark, root, "mill_readings"), ["udi"]),
        ("unit_incidents", read_raw(spark, root, "unit_incidents"), ["incident_id"]),
    ])


def missing_parents(spark: SparkSession, root: str, wh: Warehouse, equipment: DataFrame,
                    calendar: DataFrame) -> DataFrame:
    """Machine and pump fact rows whose equipment or hour is missing, and labels of vehicles without readouts."""
    facts = {t: wh.read(t) for t in (FACT_TABLES["AI4I"], FACT_TABLES["Pump"])}
    readouts = read_raw(spark, root, "fleet_readouts")
    return quality.check_foreign_keys([
        *fact_references(facts, equipment, calendar),
        *(quality.Reference(f"{t}.vehicle_id", read_raw(spark, root, t), "vehicle_id", readouts, "vehicle_id")
          for t in ("fleet_labels", "fleet_tte")),
    ])


def check_source_domain(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows whose source system is not one of the four known values."""
    return quality.check_domain(read_raw(spark, root, "asset_registry"), "source_system", SOURCE_ORDER,
                                "equipment_key")


def check_text_length(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their declared warehouse width."""
    return quality.check_length({t: read_raw(spark, root, t)
                                 for t in ["asset_registry", "mill_readings", "unit_incidents"]})


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Truck vehicles whose label rows repeat or disagree."""
    return labels.label_conflicts(read_raw(spark, root, "fleet_labels"))


def sensor_text_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Per truck sensor column: missing, NaN, unparseable and parsed value counts."""
    return quality.sensor_text_rejects(read_raw(spark, root, "fleet_readouts"))


def dedupe_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Write each raw reading table without exact repeats and report rows in, out and removed."""
    wh = Warehouse.fresh(spark, "deduplicated")
    parts = []
    for t in ["fleet_readouts", "compressor_readings", "pump_readings", "mill_readings"]:
        raw = read_raw(spark, root, t)
        wh.overwrite(t, quality.dedupe(raw))
        parts.append(raw.agg(F.count(F.lit(1)).alias("rows_in")).select(F.lit(t).alias("table_name"), "rows_in")
                     .join(wh.read(t).agg(F.count(F.lit(1)).alias("rows_out")).select(
                         F.lit(t).alias("table_name"), "rows_out"), "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("removed", F.col("rows_in") - F.col("rows_out"))


# ---------------------------------------------------------------------------
# Profiling
# ---------------------------------------------------------------------------

def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, root, t) for t in RAW_TABLES}


def profile_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every raw table's columns with position, type, table rows, column count and nulls."""
    return profiling.profile_tables({t: read_stored(spark, root, t) for t in RAW_TABLES})


def profile_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Columns of each raw table per data type."""
    return profiling.type_counts({t: read_stored(spark, root, t) for t in RAW_TABLES})


def profile_split_files(spark: SparkSession, root: str) -> DataFrame:
    """Per truck source file: rows, vehicles, column count and first column names."""
    return profiling.split_files({"operational_readouts": read_stored(spark, root, "fleet_readouts"),
                                  "specifications": read_stored(spark, root, "fleet_specs"),
                                  "labels": read_stored(spark, root, "fleet_labels"),
                                  "train_tte": read_stored(spark, root, "fleet_tte")})


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every raw table and of the registry; 0 for an empty table."""
    tables = _raw_tables(spark, root)
    tables["asset_registry"] = read_raw(spark, root, "asset_registry")
    return profiling.row_counts(tables)


def distinct_assets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct natural asset ids per source as they appear in the raw data."""
    def ids(table: str, source: str, col) -> DataFrame:
        return (read_raw(spark, root, table).select(F.lit(source).alias("source_system"), col.alias("natural_id"))
                .where(F.col("natural_id").isNotNull()).distinct())
    return (ids("fleet_readouts", "SCANIA", natural_id("vehicle_id"))
            .unionByName(ids("compressor_readings", "MetroPT3", F.trim(F.col("unit_id"))))
            .unionByName(ids("pump_readings", "Pump", natural_id("pump_id"))))


def count_distinct_assets(spark: SparkSession, root: str) -> DataFrame:
    """Exact count of distinct non-null asset ids per source."""
    def count(table: str, source: str, col) -> DataFrame:
        return read_raw(spark, root, table).agg(F.count_distinct(col).alias("asset_count")).select(
            F.lit(source).alias("source_system"), "asset_count")
    mill = read_raw(spark, root, "mill_readings").agg(
        F.least(F.count(F.lit(1)), F.lit(1)).alias("asset_count")).select(F.lit("AI4I").alias("source_system"),
                                                                          "asset_count")
    return (mill.unionByName(count("fleet_readouts", "SCANIA", F.col("vehicle_id")))
            .unionByName(count("compressor_readings", "MetroPT3", F.trim(F.col("unit_id"))))
            .unionByName(count("pump_readings", "Pump", F.col("pump_id"))))


def preview_rows(spark: SparkSession, root: str, n: int | None = 10) -> DataFrame:
    """The first ``n`` compressor rows in file order with their position (all when 0 or None)."""
    rows = first_rows(spark, root, "compressor_readings", n) if n else read_positioned(spark, root, "compressor_readings")
    return rows.select("position", *[c for c in rows.columns if c != "position"])


def find_equipment(spark: SparkSession, root: str, source: str = "Pump", natural: str = "1") -> DataFrame:
    """Registry rows of a source whose natural id equals the given text."""
    return find_rows(read_raw(spark, root, "asset_registry"), source, natural)


def select_sensor_columns(spark: SparkSession, root: str, n: int | None = 14) -> DataFrame:
    """The first ``n`` truck sensor columns in stored order, the cut the fleet load keeps."""
    return profiling.sensor_columns(read_stored(spark, root, "fleet_readouts"), n)


# ---------------------------------------------------------------------------
# Incidents
# ---------------------------------------------------------------------------

def _compressor_keyed(spark: SparkSession, root: str) -> DataFrame:
    return _compressor(spark, root).withColumn("unit_key", trimmed_upper("unit_id"))


def incident_labels(spark: SparkSession, root: str) -> DataFrame:
    """Load the compressor fact, then mark readings inside an incident of their unit as failures."""
    wh = Warehouse.fresh(spark)
    raw = RawSources(spark, root)
    load_source(wh, raw, "MetroPT3", ensure_dimensions(wh, raw, ["MetroPT3"]))
    fact = wh.read(FACT_TABLES["MetroPT3"]).withColumn("unit_key", trimmed_upper("unit_id"))
    intervals = labels.incident_intervals(read_raw(spark, root, "unit_incidents"))
    updated = labels.label_incidents(fact, intervals).drop("unit_key")
    wh.overwrite(FACT_TABLES["MetroPT3"], updated)
    return wh.read(FACT_TABLES["MetroPT3"]).select("unit_id", "event_ts", "time_key", "label_status")


def incident_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per incident report: compressor readings covered, first and last covered time."""
    return labels.incident_coverage(_compressor_keyed(spark, root),
                                    labels.incident_intervals(read_raw(spark, root, "unit_incidents")))


def merge_overlapping_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping or touching incidents of a unit merged into disjoint failure periods."""
    return labels.merge_intervals(labels.incident_intervals(read_raw(spark, root, "unit_incidents")))



# ---------------------------------------------------------------------------
# Ordered per-asset analytics
# ---------------------------------------------------------------------------

def failure_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive failing readings per pump, with start, end and length."""
    return (sequences.runs(_pump(spark, root), ["pump_id"], "event_ts", "is_failing")
            .select("pump_id", F.col("start").alias("start_ts"), F.col("end").alias("end_ts"),
                    F.col("length").alias("readings")))


def pump_vibration_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Mean pump vibration over each pump's last 60 readings."""
    return sequences.rolling_mean(_pump(spark, root).select("pump_id", "event_ts", "vibration"),
                                  ["pump_id"], "event_ts", "vibration", 60).select(
        "pump_id", "event_ts", "vibration", "rolling_vibration", "window_rows")


def late_compressor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Compressor readings stored after a later-timestamped reading of the same unit."""
    parsed = loads.compressor_parsed(read_positioned(spark, root, "compressor_readings")).where(
        F.col("event_ts").isNotNull()).select("row_no", F.trim(F.col("unit_id")).alias("unit_id"), "event_ts",
                                              "position")
    late = sequences.late_rows(parsed, ["unit_id"], "position", "event_ts")
    return late.select("row_no", "unit_id", "event_ts",
                       F.timestamp_diff("SECOND", F.col("event_ts"), F.col("_ahead")).alias("lag_seconds"))


def _distinct_readouts(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    """One row per (vehicle, time step): rows sharing both are copies of each other."""
    return read_raw(spark, root, "fleet_readouts").select("vehicle_id", "time_step", *cols).dropDuplicates(
        ["vehicle_id", "time_step"])


def fleet_counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Per truck readout and counter: value, increase since the previous readout and step gap."""
    cols = [f"sensor_{c}" for c in FLEET_COUNTERS]
    rows = _distinct_readouts(spark, root, cols).select(
        "vehicle_id", "time_step", *[clean_number(c).alias(c) for c in cols])
    prev = sequences.with_previous(sequences.with_blocks(rows, ["vehicle_id"], ["time_step"]),
                                   ["vehicle_id"], "time_step", cols)
    per_counter = F.array(*[F.struct(F.lit(c).alias("counter"), F.col(f"sensor_{c}").alias("value"),
                                     (F.col(f"sensor_{c}") - F.col(f"prev_sensor_{c}")).alias("delta"))
                            for c in FLEET_COUNTERS])
    return prev.select("vehicle_id", "time_step", F.inline(per_counter),
                       (F.col("time_step") - F.col("prev_time_step")).alias("step_gap"))


def fleet_readout_gaps(spark: SparkSession, root: str, threshold: float = 50.0) -> DataFrame:
    """Consecutive readouts of a truck more than ``threshold`` time steps apart."""
    steps = _distinct_readouts(spark, root, [])
    prev = sequences.with_previous(sequences.with_blocks(steps, ["vehicle_id"], ["time_step"]),
                                   ["vehicle_id"], "time_step", [])
    return (prev.where((F.col("time_step") - F.col("prev_time_step")) > threshold)
            .select("vehicle_id", F.col("prev_time_step").alias("gap_start"), F.col("time_step").alias("gap_end"),
                    (F.col("time_step") - F.col("prev_time_step")).alias("gap")))


def fleet_latest_readout(spark: SparkSession, root: str) -> DataFrame:
    """Each truck's latest readout: split, time step and the first four counters as stored."""
    counters = ["sensor_171_0", "sensor_666_0", "sensor_427_0", "sensor_837_0"]
    return sequences.latest(read_raw(spark, root, "fleet_readouts"), ["vehicle_id"], "time_step",
                            ["split", *counters]).select("vehicle_id", "split", "time_step", *counters)


# ---------------------------------------------------------------------------
# Sensor maps of the fleet fact
# ---------------------------------------------------------------------------

def _fleet_readings(spark: SparkSession, root: str, limit: int | None) -> DataFrame:
    return loads.fleet_readings(read_positioned(spark, root, "fleet_readouts"), read_raw(spark, root, "fleet_labels"),
                                read_raw(spark, root, "fleet_tte"), limit)


def sensor_bag_lookup(spark: SparkSession, root: str, sensor: str = "459_8") -> DataFrame:
    """Truck readouts that hold ``sensor`` with a value, and that value; only its column is read."""
    readouts = read_raw(spark, root, "fleet_readouts")
    return (readouts.select("vehicle_id", F.col("time_step").alias("time_step_raw"), loads.cleaned_sensor(sensor).alias("value"))
            .where("value is not null"))


def export_sensor_bags_json(spark: SparkSession, root: str) -> DataFrame:
    """Each truck readout's 14-sensor map as one JSON object, null entries kept."""
    return _fleet_readings(spark, root, 14).select("vehicle_id", "time_step_raw",
                                                   F.to_json("sensor_readings").alias("sensor_json"))


# ---------------------------------------------------------------------------
# Sketches and sampling
# ---------------------------------------------------------------------------

def approx_distinct_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct trucks per split and overall, from mergeable HLL sketches."""
    return sketches.distinct_by_group(read_raw(spark, root, "fleet_readouts"), "split", "vehicle_id", "all")


def approx_sensor_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated 1st, 50th and 99th percentiles of every compressor and pump analog signal."""
    return sketches.column_quantiles({
        "compressor_readings": (read_raw(spark, root, "compressor_readings"),
                                ["tp2", "tp3", "h1", "dv_pressure", "reservoirs", "oil_temperature", "motor_current"]),
        "pump_readings": (read_raw(spark, root, "pump_readings"), PUMP_MEASURES),
    }, [0.01, 0.5, 0.99])


def approx_heavy_units(spark: SparkSession, root: str) -> DataFrame:
    """Compressor units holding at least 5% of all readings, with their shares."""
    units = read_raw(spark, root, "compressor_readings").select(F.trim(F.col("unit_id")).alias("unit_id"))
    return sketches.heavy_hitters(units, "unit_id", 0.05)


def sample_fleet_vehicles(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A reproducible sample of whole trucks: every readout of each chosen vehicle."""
    return sketches.sample_groups(read_raw(spark, root, "fleet_readouts"), "vehicle_id", fraction, seed)


# ---------------------------------------------------------------------------
# Registry upkeep and reloads
# ---------------------------------------------------------------------------

def upsert_equipment_registry(spark: SparkSession, root: str) -> DataFrame:
    """Write the registry extended with pumps it lacks; existing rows always win."""
    wh = Warehouse.fresh(spark)
    pumps = read_positioned(spark, root, "pump_readings")
    seen = sightings(pumps, "Pump", natural_id("pump_id"))
    wh.overwrite("dim_equipment", register(read_raw(spark, root, "asset_registry"), seen))
    return wh.read("dim_equipment").select("equipment_key", "pump_id", "equipment_type", "manufacturer",
                                           "source_system")


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------

def mill_failure_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Machine-failure classifier: trained on cycles with udi % 5 != 0, scores the others."""
    rows = models.mill_features(read_raw(spark, root, "mill_readings").distinct())
    held_out = (F.col("udi") % 5) == 0
    return models.fit_and_score(rows.where(~held_out & F.col("label").isNotNull()), rows.where(held_out),
                                models.MILL_NUMERIC, ["ptype"], ["udi"], depth=4, rounds=40)


def pump_failure_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Pump-malfunction classifier: labelled readings at file position % 5 == 0 are held out and scored."""
    rows = read_positioned(spark, root, "pump_readings").where(F.col("maintenance_flag").isNotNull()).withColumn(
        "label", F.col("maintenance_flag").cast("double"))
    held_out = (F.col("position") % 5) == 0
    return models.fit_and_score(rows.where(~held_out), rows.where(held_out), PUMP_MEASURES, None, ["position"],
                                kind="logistic")


def fleet_repair_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Truck repair classifier from each vehicle's readout history and specifications.

    Per vehicle: the mean of every sensor over its readouts, the growth rate
    of each counter at its latest readout, its readout count and latest time
    step, and its specification values. Trained on training vehicles, scored
    on every validation vehicle with readouts.
    """
    readouts = read_raw(spark, root, "fleet_readouts")
    counters = [f"sensor_{c}" for c in FLEET_COUNTERS]
    means = [f"mean_{s}" for s in sensor_names()]
    history = readouts.groupBy("vehicle_id", "split").agg(
        F.count(F.lit(1)).cast("double").alias("readouts"),
        *[F.avg(clean_number(f"sensor_{s}")).alias(f"mean_{s}") for s in sensor_names()])
    last = sequences.latest(readouts.select("vehicle_id", "split", "time_step",
                                            *[clean_number(c).alias(c) for c in counters]),
                            ["vehicle_id", "split"], "time_step", counters)
    # Counters accumulate with use, so their growth rate (latest value per time step) describes how hard
    # a truck works independently of how long it has been observed.
    rates = [F.try_divide(F.col(c), F.col("time_step")).alias(f"{c}_rate") for c in counters]
    specs = read_raw(spark, root, "fleet_specs").select(
        "vehicle_id", "split", *[F.lower(F.trim(F.col(f"spec_{i}"))).alias(f"spec_{i}") for i in range(8)])
    rows = (last.select("vehicle_id", "split", "time_step", *rates).join(history, ["vehicle_id", "split"])
            .join(specs, ["vehicle_id", "split"], "left"))
    tte = read_raw(spark, root, "fleet_tte").select("vehicle_id", F.lit("train").alias("split"),
                                                    (F.col("in_study_repair") != 0).cast("double").alias("label"))
    train = rows.join(tte, ["vehicle_id", "split"])
    numeric = ["time_step", "readouts", *[f"{c}_rate" for c in counters], *means]
    return models.fit_and_score(train, rows.where(F.col("split") == "validation"), numeric,
                                [f"spec_{i}" for i in range(8)], ["vehicle_id"], depth=3, rounds=40)


_ANALOG_FACT = ["tp2_pressure_bar", "tp3_pressure_bar", "h1_pressure_bar", "dv_pressure_bar",
                "reservoirs_pressure_bar", "oil_temperature_celsius", "motor_current_amps"]


def compressor_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Unsupervised abnormality score of every loaded compressor reading."""
    return models.anomaly_scores(_compressor(spark, root), "unit_id", _ANALOG_FACT).select(
        "unit_id", "event_ts", "score")


def operating_regime_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Compressor readings clustered into three regimes by pressure, oil temperature and current."""
    feats = ["tp2_pressure_bar", "oil_temperature_celsius", "motor_current_amps"]
    points = _compressor(spark, root).select("unit_id", "event_ts", *feats).dropna(subset=feats)
    out = models.regime_clusters(points, feats, 3)
    return out.select("unit_id", "event_ts", "cluster", F.col("centroid_tp2_pressure_bar").alias("centroid_tp2"),
                      F.col("centroid_oil_temperature_celsius").alias("centroid_oil_temperature"),
                      F.col("centroid_motor_current_amps").alias("centroid_motor_current"))


def pump_minutes_to_failure(spark: SparkSession, root: str) -> DataFrame:
    """Per pump reading: the next failing reading of the same pump and the minutes until it.

    A remaining-useful-life label for failure prediction; 0 on a failing
    reading, NULL when the pump never fails again.
    """
    rows = _pump(spark, root).select("pump_id", "event_ts", F.coalesce("is_failing", F.lit(False)).alias("_fail"))
    nxt = sequences.next_flagged(rows, ["pump_id"], "event_ts", "_fail", "next_failure_ts")
    return nxt.select("pump_id", "event_ts", "next_failure_ts",
                      F.timestamp_diff("MINUTE", F.col("event_ts"), F.col("next_failure_ts")).alias(
                          "minutes_to_failure"))


def mill_tool_life(spark: SparkSession, root: str) -> DataFrame:
    """Tool lives of the milling machine: cycles between tool changes, their wear and failures.

    Cycles are taken once per udi, in file order; a new tool starts where
    tool wear drops below the previous cycle's. One row per tool, numbered
    from 1 in order of use. The whole file is one machine, so the ordered
    scans run on the block-split operators rather than one window.
    """
    mill = read_positioned(spark, root, "mill_readings")
    cycles = (mill.groupBy("udi").agg(F.min_by(F.struct("position", "tool_wear_min", "machine_failure"),
                                               F.col("position")).alias("_c"))
              .select("udi", "_c.*", F.lit(1).alias("_machine")))
    prev = sequences.with_previous(sequences.with_blocks(cycles, ["_machine"], ["position"]), ["_machine"],
                                   "position", ["tool_wear_min"])
    starts = prev.withColumn("_start", F.col("prev_position").isNull()
                             | (F.col("tool_wear_min") < F.col("prev_tool_wear_min")))
    tools = sequences.prefix_max(starts.drop("prev_position", "prev_tool_wear_min"), ["_machine"], "position",
                                 F.when(F.col("_start"), F.col("position")), "_tool")
    per_tool = tools.groupBy("_tool").agg(
        F.min_by("udi", "position").alias("first_udi"), F.max_by("udi", "position").alias("last_udi"),
        F.count(F.lit(1)).alias("cycles"), F.max("tool_wear_min").alias("max_wear"),
        F.count_if(F.col("machine_failure") == 1).alias("failures"))
    numbered = with_sequence(per_tool, ["_tool"], "tool_no", start=1)
    return numbered.select("tool_no", "first_udi", "last_udi", "cycles", "max_wear", "failures")
