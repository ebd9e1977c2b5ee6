"""The warehouse: parquet tables under one root folder, and the jobs that fill it.

Table ``name`` lives in ``<root>/<name>``; streams and other parallel writers add
folders of their own for every batch, which are read together with what loads wrote. The equipment
dimension only grows, so a key never changes. Facts are appended, or replaced
per source on a rerun so that a source's fact always holds exactly one load.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.config import CALENDAR_END, CALENDAR_START, DEFAULT_SENSOR_LIMIT, SOURCE_ORDER, SYNTHETIC_START
from plantstar.operators.dimensions import (asset_sightings, build_dim_time, calendar_for_ranges, failure_types,
                                            register_equipment, registry_keys)
from plantstar.operators.quality import sensor_text_rejects
from plantstar.plans import loads
from plantstar.plans.integrity import violations
from plantstar.plans.unify import UNIFIED_COLUMNS, UNIFIED_SOURCES, unified_rows
from plantstar.session import cut_lineage, fresh_dir
from plantstar.sources.landing import land
from plantstar.sources.raw import read_positioned, read_raw

# Warehouse table per source fact.
FACT_TABLES = {"AI4I": "fact_ai4i", "SCANIA": "fact_scania", "MetroPT3": "fact_metropt3", "Pump": "fact_pump"}
# The migration to the unified table gives the truck fact this name.
FLEET_EVENTS_TABLE = "fact_fleet_events"
UNIFIED_TABLE = "fact_sensor_readings"
QUARANTINE_TABLE = "quarantine_metropt3"
# YYYYMMDDHH keys are 32-bit integers, so this is the last hour that has one.
LAST_HOUR_KEY_TIME = dt.datetime(2147, 12, 31, 23)
SENSOR_REJECTS_TABLE = "fleet_sensor_rejects"
VIOLATIONS_TABLE = "integrity_violations"
#: A lock this old belongs to a writer that was stopped.
LOCK_SECONDS = 600
_IN_PROCESS = threading.RLock()
DIMENSIONS = ["dim_equipment", "dim_time", "dim_failure_type"]


@dataclass
class Warehouse:
    """Parquet tables below ``root``; every method takes and returns DataFrames."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse below the session's shared checkpoint folder."""
        return cls(spark, fresh_dir(spark, label))

    # -- file-system helpers (Hadoop API, so any cluster file system works) --
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _folders(self, name: str = "") -> list[str]:
        """Names of the folders below ``name``, without hidden ones."""
        fs, jvm = self._fs()
        path = jvm.org.apache.hadoop.fs.Path(self.path(name) if name else self.root)
        if not fs.exists(path):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        return [n for n in names if not n.startswith(("_", "."))]

    def _move(self, source: str, target: str) -> None:
        fs, jvm = self._fs()
        target_path = jvm.org.apache.hadoop.fs.Path(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(source), target_path):
            raise OSError(f"cannot move {source} to {target}")

    def _settle(self, name: str) -> None:
        """Put a complete new version of ``name`` in place; goes on where a stopped run left off."""
        fs, jvm = self._fs()
        P = jvm.org.apache.hadoop.fs.Path
        if fs.exists(P(self.path(f"_next/{name}"))):
            if fs.exists(P(self.path(name))):
                self._move(self.path(name), self.path(f"_retired/{name}-{uuid.uuid4().hex[:8]}"))
            self._move(self.path(f"_next/{name}"), self.path(name))

    def exists(self, name: str) -> bool:
        self._settle(name)
        fs, jvm = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(self.path(name)))

    def tables(self) -> list[str]:
        """Names of the tables in the warehouse, sorted."""
        for name in self._folders("_next"):
            self._settle(name)
        return sorted(self._folders())

    def rename(self, old: str, new: str) -> None:
        if self.exists(old) and not self.exists(new):
            self._move(self.path(old), self.path(new))

    def retire(self, name: str) -> None:
        """Take ``name`` out of the warehouse namespace, keeping its files under ``_retired``."""
        self._settle(name)
        self._move(self.path(name), self.path(f"_retired/{name}-{uuid.uuid4().hex[:8]}"))

    # -- several writers --
    @contextmanager
    def locked(self, name: str) -> Iterator[None]:
        """Let one writer at a time change what ``name`` stands for.

        A lock is a file that its writer creates and deletes. One that is older
        than ``LOCK_SECONDS`` was left by a stopped writer and is moved aside.
        """
        fs, jvm = self._fs()
        path = self.path(f"_locks/{name}")
        lock = jvm.org.apache.hadoop.fs.Path(path)
        with _IN_PROCESS:
            while True:
                try:
                    fs.create(lock, False).close()
                    break
                except Py4JJavaError:
                    if not fs.exists(lock):
                        continue
                    if time.time() - fs.getFileStatus(lock).getModificationTime() / 1000 > LOCK_SECONDS:
                        self._move(path, self.path(f"_retired/lock-{uuid.uuid4().hex[:8]}"))
                    else:
                        time.sleep(0.2)
            try:
                yield
            finally:
                fs.delete(lock, False)

    def writer_number(self, writer: str) -> int:
        """A number from 1 that belongs to ``writer`` alone, the same on every call."""
        with self.locked("writers"):
            numbers = {name: int(n) for n, name in (x.split("-", 1) for x in self._folders("_writers"))}
            if writer not in numbers:
                fs, jvm = self._fs()
                numbers[writer] = len(numbers) + 1
                fs.mkdirs(jvm.org.apache.hadoop.fs.Path(self.path(f"_writers/{numbers[writer]}-{writer}")))
            return numbers[writer]

    def write_part(self, name: str, df: DataFrame, writer: str, batch: int) -> None:
        """Write one batch of one writer to ``name``. Repeating it replaces that batch and nothing else."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/writer={writer}/batch={batch}")

    # -- reads and writes --
    def read(self, name: str) -> DataFrame:
        """All rows of ``name``, whether loads or streams wrote them."""
        self._settle(name)
        streamed = any(n.startswith(("batch=", "writer=")) for n in self._folders(name))
        return self.spark.read.option("recursiveFileLookup", streamed).parquet(self.path(name))

    def read_batches(self, name: str) -> DataFrame:
        """Rows that streams wrote to ``name``, with the number of their ``batch``."""
        return self.spark.read.parquet(self.path(name))

    def create_empty(self, name: str, df: DataFrame) -> None:
        """Create ``name`` with ``df``'s columns and no rows, unless it exists."""
        if not self.exists(name):
            self.overwrite(name, df.limit(0))

    def truncate(self, name: str) -> None:
        """Empty ``name`` but keep its columns."""
        if self.exists(name):
            self.overwrite(name, self.read(name).limit(0))

    def append(self, name: str, df: DataFrame) -> None:
        self._settle(name)
        df.write.mode("append").parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace ``name`` with ``df``; ``df`` may be derived from ``name`` itself.

        The new content is written beside the table. One rename to ``_next``
        makes it count: after a stop before it the old version stays, after a
        stop behind it the next access puts the new one in place. The previous
        version is kept under ``_retired``.
        """
        self._settle(name)
        staging = self.path(f"_staging/{name}-{uuid.uuid4().hex[:8]}")
        df.write.parquet(staging)
        self._move(staging, self.path(f"_next/{name}"))
        self._settle(name)

    def overwrite_partitions(self, name: str, df: DataFrame, *by: str) -> None:
        """Replace only the partitions of ``name`` (by the columns ``by``) that ``df`` holds."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by)
         .parquet(self.path(name)))

    def row_counts(self, names: list[str] | None = None) -> DataFrame:
        """(table_name, row_count) for the given or all tables; 0 for an empty table."""
        names = self.tables() if names is None else names
        parts = [self.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def inventory(self) -> DataFrame:
        """Tables sorted by name with their column and row counts; ``position`` from 1."""
        names = self.tables()
        counts = self.row_counts(names)
        cols = self.spark.createDataFrame([(n, len(self.read(n).columns)) for n in names],
                                          "table_name string, column_count int")
        return (counts.join(cols, "table_name")
                .select(F.row_number().over(_by_name()).cast("int").alias("position"), "table_name", "column_count",
                        "row_count"))


def _by_name():
    from pyspark.sql import Window
    return Window.orderBy("table_name")


# ---------------------------------------------------------------------------
# Raw inputs of one warehouse load
# ---------------------------------------------------------------------------

READINGS = {"AI4I": "mill_readings", "SCANIA": "fleet_readouts", "MetroPT3": "compressor_readings", "Pump": "pump_readings"}


@dataclass
class RawSources:
    """The raw tables of one load, each opened when it is used, with file positions on the ordered sources."""

    spark: SparkSession
    root: str

    def read(self, table: str) -> DataFrame:
        """The rows of a raw table."""
        return read_raw(self.spark, self.root, table)

    def positioned(self, table: str) -> DataFrame:
        """The rows of a raw table with their ``position`` in file order."""
        return read_positioned(self.spark, self.root, table)

    @property
    def mill(self) -> DataFrame:
        return self.positioned("mill_readings")

    @property
    def fleet(self) -> DataFrame:
        return self.positioned("fleet_readouts")

    @property
    def compressor(self) -> DataFrame:
        return self.positioned("compressor_readings")

    @property
    def pump(self) -> DataFrame:
        return self.positioned("pump_readings")

    @property
    def labels(self) -> DataFrame:
        return self.read("fleet_labels")

    @property
    def tte(self) -> DataFrame:
        return self.read("fleet_tte")

    @property
    def registry(self) -> DataFrame:
        return self.read("asset_registry")

    def mill_rows(self) -> int:
        return self.read("mill_readings").count()

    def pump_rows(self) -> int:
        return self.read("pump_readings").count()


@dataclass
class CsvSources(RawSources):
    """The same from the published CSV files below ``root``, each landed once; the registry is a table of its own."""

    registry_root: str
    landed: dict[str, DataFrame] = field(default_factory=dict)

    def read(self, table: str) -> DataFrame:
        if table == "asset_registry":
            return read_raw(self.spark, self.registry_root, table)
        if table not in self.landed:
            self.landed[table] = land(self.spark, self.root, table)
        return self.landed[table]

    positioned = read


def check_source(raw: RawSources, source: str) -> None:
    """Raise if a source's files cannot be opened, have drifted, or hold more rows than hour keys can number."""
    raw.read(READINGS[source])
    if source in ("AI4I", "Pump"):
        unit, rows = ("HOUR", raw.mill_rows()) if source == "AI4I" else ("MINUTE", raw.pump_rows())
        room = (LAST_HOUR_KEY_TIME - SYNTHETIC_START) // dt.timedelta(**{f"{unit.lower()}s": 1}) + 1
        if rows > room:
            raise ValueError(f"{READINGS[source]} has {rows} rows; one per {unit.lower()} from SYNTHETIC_START "
                             f"({SYNTHETIC_START}), hour keys last for {room}")


def sightings_of(raw: RawSources, sources: list[str]) -> DataFrame:
    """Asset sightings of ``sources``; no other source is read."""
    return asset_sightings({s: raw.read(READINGS[s]) for s in SOURCE_ORDER if s in sources})


def add_equipment(wh: Warehouse, seen: DataFrame) -> None:
    """Append the assets of ``seen`` that the equipment dimension lacks; rows it holds are never rewritten."""
    with wh.locked("dim_equipment"):
        known = wh.read("dim_equipment")
        new = register_equipment(known, seen).join(known.select("equipment_key"), "equipment_key", "left_anti")
        new = cut_lineage(new)
        if not new.isEmpty():
            wh.append("dim_equipment", new)


def extend_calendar(wh: Warehouse, ranges: list[tuple[dt.datetime, dt.datetime]]) -> None:
    """Let the calendar hold every hour of the ranges."""
    if wh.exists("dim_time"):
        calendar = wh.read("dim_time")
        for start, end in ranges:
            calendar = build_dim_time(wh.spark, start, end, calendar)
    else:
        calendar = calendar_for_ranges(wh.spark, ranges)
    wh.overwrite("dim_time", calendar)


def ensure_dimensions(wh: Warehouse, raw: RawSources, sources: list[str], seen: DataFrame | None = None) -> DataFrame:
    """Write the registry extended with ``sources``' assets (``seen``, if they are known), the calendar and the lookup.

    Returns the equipment keys. Existing keys never change; rerunning adds
    nothing. The calendar covers the fixed range and every synthetic hour of
    the machine and pump files.
    """
    spark = wh.spark
    seen = sightings_of(raw, sources) if seen is None else seen
    if wh.exists("dim_equipment"):
        add_equipment(wh, seen)
    else:
        wh.overwrite("dim_equipment", register_equipment(raw.registry, seen))
    ranges = [(CALENDAR_START, CALENDAR_END)]
    # Row counts come from the plain scans (parquet footers), not from the position-annotated frames.
    if "AI4I" in sources:
        ranges.append(loads.synthetic_range(SYNTHETIC_START, "HOUR", raw.mill_rows()))
    if "Pump" in sources:
        ranges.append(loads.synthetic_range(SYNTHETIC_START, "MINUTE", raw.pump_rows()))
    extend_calendar(wh, ranges)
    if not wh.exists("dim_failure_type"):
        wh.overwrite("dim_failure_type", failure_types(spark))
    return registry_keys(wh.read("dim_equipment"))


def fact_table(wh: Warehouse, source: str) -> str:
    """The table that holds a source's fact; the migration renames that of the trucks."""
    return FLEET_EVENTS_TABLE if source == "SCANIA" and wh.exists(FLEET_EVENTS_TABLE) else FACT_TABLES[source]


def source_fact(raw: RawSources, keys: DataFrame, source: str, sensors: int | None = DEFAULT_SENSOR_LIMIT) -> DataFrame:
    """Fact rows of one source built from its raw table; trucks keep their first ``sensors`` sensors (None: all)."""
    if source == "AI4I":
        return loads.mill_fact(raw.mill, keys)
    if source == "SCANIA":
        return loads.fleet_fact(raw.fleet, raw.labels, raw.tte, keys, sensors)
    if source == "MetroPT3":
        return loads.compressor_fact(raw.compressor, keys)
    return loads.pump_fact(raw.pump, keys)


def load_source(wh: Warehouse, raw: RawSources, source: str, keys: DataFrame, replace: bool = True,
                sensors: int | None = DEFAULT_SENSOR_LIMIT) -> None:
    """Write one source's fact. ``replace`` overwrites it, so a rerun never duplicates.

    The compressor load also quarantines its rejected readings.
    """
    fact = source_fact(raw, keys, source, sensors)
    table = fact_table(wh, source)
    before = wh.read(table).count() if wh.exists(table) and not replace else 0
    if replace:
        wh.overwrite(table, fact)
    else:
        wh.append(table, fact)
    if source == "MetroPT3":
        wh.overwrite(QUARANTINE_TABLE, loads.compressor_rejects(raw.compressor))
        reconcile_compressor(wh, raw, before)
    if source == "SCANIA":
        wh.overwrite(SENSOR_REJECTS_TABLE, sensor_text_rejects(raw.read("fleet_readouts")))


def reconcile_compressor(wh: Warehouse, raw: RawSources, fact_rows_before: int = 0) -> None:
    """Fail unless every raw compressor row was either loaded or quarantined, exactly once."""
    rows_in = raw.read("compressor_readings").count()
    kept = wh.read(FACT_TABLES["MetroPT3"]).count() - fact_rows_before
    rejected = wh.read(QUARANTINE_TABLE).count()
    if kept + rejected != rows_in:
        raise LoadFailed(f"compressor rows do not reconcile: {rows_in} in, {kept} loaded, {rejected} rejected")


class LoadFailed(RuntimeError):
    """Raised after a warehouse load in which at least one source failed."""


def load_all(wh: Warehouse, raw: RawSources, sources: list[str] | None = None,
             fail_on_error: bool = True) -> DataFrame:
    """Run the whole load and return its status rows (kind, item, value).

    Dimensions first, then machine, trucks, compressors and pumps, each
    replacing its own fact. What breaks a declared constraint is then listed in
    ``integrity_violations``; such rows stay. A failing source does not stop the
    others; after writing the rest the job raises ``LoadFailed`` (unless ``fail_on_error``
    is false, when the errors are only reported in the status as kind
    ``'error'``).
    """
    sources = sources or SOURCE_ORDER
    errors, seen = {}, {}
    for source in sources:
        try:
            check_source(raw, source)
            seen[source] = cut_lineage(sightings_of(raw, [source]))
        except Exception as exc:  # a source that cannot be read must not keep the others out
            errors[source] = exc
    sources = [s for s in sources if s not in errors]
    keys = ensure_dimensions(wh, raw, sources, reduce(DataFrame.unionByName, seen.values())) if sources else None
    for source in sources:
        try:
            load_source(wh, raw, source, keys)
        except Exception as exc:  # each source is isolated; the run fails at the end
            errors[source] = exc
    if keys is not None:
        wh.overwrite(VIOLATIONS_TABLE, violations({n: wh.read(n) for n in loaded_tables(wh)}))
    status = load_status(wh)
    if errors and fail_on_error:
        raise LoadFailed(f"sources failed to load: {sorted(errors)}") from next(iter(errors.values()))
    if errors:
        err = wh.spark.createDataFrame([("error", s, 1) for s in errors], "kind string, item string, value long")
        status = status.unionByName(err)
    return status


def loaded_tables(wh: Warehouse) -> list[str]:
    """Names of the dimensions and facts that are there."""
    return [n for n in [*DIMENSIONS, *(fact_table(wh, s) for s in FACT_TABLES)] if wh.exists(n)]


def load_status(wh: Warehouse) -> DataFrame:
    """Row counts of the warehouse tables and assets per source in the dimension."""
    rows = wh.row_counts(loaded_tables(wh)).select(F.lit("rows").alias("kind"), F.col("table_name").alias("item"),
                                       F.col("row_count").alias("value"))
    assets = (wh.read("dim_equipment").groupBy("source_system").agg(F.count(F.lit(1)).alias("value"))
              .select(F.lit("assets").alias("kind"), F.col("source_system").alias("item"), "value"))
    return rows.unionByName(assets)


def checksum(rows: DataFrame) -> DataFrame:
    """``source_system``, ``row_count`` and ``total``, a sum over hashes of the rows, which no order changes.

    The time of writing does not count.
    """
    values = F.xxhash64(*(c for c in UNIFIED_COLUMNS if c != "ingested_at"))
    return rows.groupBy("source_system").agg(F.count("*").alias("row_count"),
                                             F.sum(values.cast("decimal(38, 0)")).alias("total"))


def migrate_phase2(wh: Warehouse, retire: bool = False) -> DataFrame:
    """Create and fill the unified table, rename the truck fact, and retire facts on request.

    Every fact that is there replaces its source's rows in the unified table, so
    a second run changes nothing and a corrected fact is taken over, whichever
    facts were retired before. A fact is retired only when ``retire`` is set and
    the unified table holds exactly its values, by a checksum over all rows.
    Returns the final inventory (table_name, row_count).
    """
    wh.rename(FACT_TABLES["SCANIA"], FLEET_EVENTS_TABLE)
    if not wh.exists("dim_failure_type"):
        wh.overwrite("dim_failure_type", failure_types(wh.spark))
    present = {s: FACT_TABLES[s] for s in UNIFIED_SOURCES if wh.exists(FACT_TABLES[s])}
    if not present:
        return wh.row_counts()
    rows = reduce(DataFrame.unionByName, (unified_rows(s, wh.read(t)) for s, t in present.items()))
    wh.overwrite_partitions(UNIFIED_TABLE, rows, "source_system")
    if retire:
        expected, written = ({r["source_system"]: (r["row_count"], r["total"]) for r in checksum(df).collect()}
                             for df in (rows, wh.read(UNIFIED_TABLE)))
        for source, table in present.items():
            if expected.get(source) == written.get(source):
                wh.retire(table)
    return wh.row_counts()


def correct_source(wh: Warehouse, raw: RawSources, source: str) -> DataFrame:
    """Replace a source's readings by a corrected delivery, also where they were migrated and their fact retired.

    Returns the unified table. Taking in the same delivery again, or after a stop, changes nothing.
    """
    reload_source(wh, raw, source)
    migrate_phase2(wh, retire=True)
    return wh.read(UNIFIED_TABLE).select(*UNIFIED_COLUMNS)


def reload_source(wh: Warehouse, raw: RawSources, source: str) -> DataFrame:
    """Rerun one source's load so its fact holds exactly one load; other facts stay untouched.

    Safe after a complete, partial or repeated load, and after a stop: the
    dimension step adds only unseen assets and the fact is replaced whole.
    """
    keys = ensure_dimensions(wh, raw, [source])
    load_source(wh, raw, source, keys, replace=True)
    return wh.read(fact_table(wh, source))


def append_new_readings(wh: Warehouse, batch: DataFrame, keys: DataFrame) -> None:
    """Append a batch of compressor readings, skipping readings the fact already holds.

    ``batch`` is raw compressor rows with ``position``. Exact repeats inside
    the batch collapse; a reading whose unit, time and signals all equal a
    loaded reading, whatever its failure status has become (NULL equal to NULL) is not added again, so re-delivered
    files add nothing and a rerun is harmless. New rows get measurement ids
    above the fact's largest.
    """
    table = FACT_TABLES["MetroPT3"]
    value_cols = [c for c in loads.COMPRESSOR_FACT_COLUMNS if c not in ("metro_measurement_id", "equipment_key")]
    rows = loads.compressor_fact(batch, keys).dropDuplicates(value_cols)
    if wh.exists(table):
        # The status of a loaded reading changes when incidents are labelled, so it says nothing about identity.
        measured = [c for c in value_cols if c != "label_status"]
        loaded = wh.read(table).select(*measured)
        cond = None
        for c in measured:
            eq = rows[c].eqNullSafe(loaded[c])
            cond = eq if cond is None else cond & eq
        rows = rows.join(loaded, cond, "left_anti")
        top = wh.read(table).agg(F.max("metro_measurement_id")).collect()[0][0] or 0
        rows = rows.withColumn("metro_measurement_id", F.col("metro_measurement_id") + F.lit(top))
    wh.append(table, cut_lineage(rows))
