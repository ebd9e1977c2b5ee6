"""Dimensions: the hourly calendar, the failure-type lookup and the equipment registry."""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstar.config import (CALENDAR_END, CALENDAR_START, FAILURE_TYPES, MILL_MACHINE_ID, SEED_EQUIPMENT,
                              SOURCE_ORDER, SOURCE_PRESETS)
from plantstar.functions.columns import calendar_parts, hour_key, natural_id, ntz_literal, shift
from plantstar.operators.ordering import with_sequence


def hours_between(start: dt.datetime, end: dt.datetime) -> int:
    """Number of whole hours from ``start`` to ``end``, both ends included."""
    return int((end - start).total_seconds() // 3600) + 1


def time_spine(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row per hour from ``start`` to ``end`` inclusive, in column ``full_timestamp``."""
    n = hours_between(start, end)
    return spark.range(n).select(F.timestamp_add("HOUR", F.col("id"), ntz_literal(start)).alias("full_timestamp"))


def dim_time_rows(spine: DataFrame) -> DataFrame:
    """Calendar rows (key, timestamp, date parts, shift) for a spine of hours."""
    ts = F.col("full_timestamp")
    return spine.select(hour_key(ts).alias("time_key"), ts, *calendar_parts(ts),
                        shift(F.hour(ts)).alias("shift"))


def build_dim_time(spark: SparkSession, start: dt.datetime = CALENDAR_START, end: dt.datetime = CALENDAR_END,
                   existing: DataFrame | None = None) -> DataFrame:
    """Build the hourly calendar, or extend ``existing`` with the hours it lacks.

    Existing rows win; rerunning adds nothing.
    """
    rows = dim_time_rows(time_spine(spark, start, end))
    if existing is None:
        return rows
    return existing.unionByName(insert_if_absent(existing, rows, ["time_key"]).select(*existing.columns))


def calendar_for_ranges(spark: SparkSession, ranges: list[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Calendar covering every given hour range (duplicates removed)."""
    out = None
    for start, end in ranges:
        part = dim_time_rows(time_spine(spark, start, end))
        out = part if out is None else out.unionByName(part)
    return out.dropDuplicates(["time_key"])


def in_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``time_key`` is in the calendar."""
    return df.join(calendar.select("time_key"), "time_key", "left_semi")


def failure_types(spark: SparkSession) -> DataFrame:
    """The failure-type lookup with keys 1..7 in seed order."""
    schema = T.StructType([
        T.StructField("failure_type_key", T.IntegerType(), False),
        T.StructField("failure_code", T.StringType(), False),
        T.StructField("failure_name", T.StringType(), True),
        T.StructField("failure_category", T.StringType(), True),
        T.StructField("severity_level", T.IntegerType(), True),
    ])
    return spark.createDataFrame([(i + 1, *row) for i, row in enumerate(FAILURE_TYPES)], schema)


def insert_if_absent(target: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``new`` whose key is not in ``target``, one per key; existing rows win."""
    return new.dropDuplicates(key).join(target.select(*key), key, "left_anti")


def registry_natural_id() -> Column:
    """The natural id of a registry row: the id column that belongs to its source."""
    out = None
    for src in SOURCE_ORDER:
        c = F.col(SOURCE_PRESETS[src]["id_column"])
        out = F.when(F.col("source_system") == src, c) if out is None else out.when(F.col("source_system") == src, c)
    return out


def registry_keys(registry: DataFrame) -> DataFrame:
    """(source_system, natural_id, equipment_key): the smallest key of each registered id."""
    return (registry.select("source_system", registry_natural_id().alias("natural_id"), "equipment_key")
            .where(F.col("natural_id").isNotNull())
            .groupBy("source_system", "natural_id").agg(F.min("equipment_key").alias("equipment_key")))


def file_order() -> Column:
    """A row's place in file order, (file path, row index), for a frame read straight from parquet.

    Comparing these pairs orders rows exactly as their global positions
    would, without the pass that turns them into numbers.
    """
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def sightings_mill(mill: DataFrame, order: Column | None = None) -> DataFrame:
    """The one machine of the milling file, seen at its first row."""
    order = F.col("position") if order is None else order
    return (mill.select(order.alias("_order"))
            .groupBy(F.lit("AI4I").alias("source_system"), F.lit(MILL_MACHINE_ID).alias("natural_id"))
            .agg(F.min("_order").alias("first_position")))


def sightings(df: DataFrame, source: str, id_col: Column, order: Column | None = None) -> DataFrame:
    """Distinct natural ids of one source with their first place in file order.

    ``order`` defaults to the ``position`` column; ``file_order()`` works on a
    frame read straight from parquet.
    """
    order = F.col("position") if order is None else order
    return (df.select(F.lit(source).alias("source_system"), id_col.alias("natural_id"), order.alias("_order"))
            .where(F.col("natural_id").isNotNull())
            .groupBy("source_system", "natural_id").agg(F.min("_order").alias("first_position")))


def register_equipment(registry: DataFrame, seen: DataFrame, now: Column | None = None) -> DataFrame:
    """Extend the registry with every sighted id it lacks; existing rows and keys never change.

    ``seen`` has (source_system, natural_id, first_position). New ids get keys
    above the registry's largest, ordered by source (machine, trucks,
    compressors, pumps) and then by first appearance. Rerunning with the
    extended registry adds nothing.
    """
    source_rank = F.array_position(F.array(*[F.lit(s) for s in SOURCE_ORDER]), F.col("source_system"))
    new = (seen.groupBy("source_system", "natural_id").agg(F.min("first_position").alias("first_position"))
           .join(registry_keys(registry).select("source_system", "natural_id"),
                 ["source_system", "natural_id"], "left_anti")
           .withColumn("_rank", source_rank))
    top = registry.agg(F.max("equipment_key")).collect()[0][0] or 0
    keyed = with_sequence(new, ["_rank", "first_position", "natural_id"], "_seq", start=top + 1)
    now = now if now is not None else F.localtimestamp()
    cols = []
    for c in registry.columns:
        if c == "equipment_key":
            cols.append(F.col("_seq").cast("int").alias(c))
        elif c == "source_system":
            cols.append(F.col("source_system"))
        elif c == "created_at":
            cols.append(now.cast("timestamp_ntz").alias(c))
        elif c in ("equipment_type", "manufacturer"):
            e = None
            for src in SOURCE_ORDER:
                v = F.lit(SOURCE_PRESETS[src][c])
                e = F.when(F.col("source_system") == src, v) if e is None else e.when(F.col("source_system") == src, v)
            cols.append(e.alias(c))
        else:
            owner = [s for s in SOURCE_ORDER if SOURCE_PRESETS[s]["id_column"] == c]
            cols.append(F.when(F.col("source_system") == owner[0], F.col("natural_id")).alias(c) if owner
                        else F.lit(None).cast(registry.schema[c].dataType).alias(c))
    return registry.unionByName(keyed.select(*cols))


def lookup_key(df: DataFrame, keys: DataFrame, source: str, id_col: Column) -> DataFrame:
    """Add ``equipment_key`` of ``id_col`` for ``source`` (NULL when unregistered).

    ``keys`` is ``registry_keys``: one row per registered id. The join lets
    the planner broadcast the dimension when its measured size allows it and
    shuffle otherwise.
    """
    k = keys.where(F.col("source_system") == source).select(
        F.col("natural_id").alias("_nid"), F.col("equipment_key"))
    return df.withColumn("_nid", id_col).join(k, "_nid", "left").drop("_nid")


def find_equipment(registry: DataFrame, source: str, natural: str) -> DataFrame:
    """Registry rows of ``source`` whose id column equals ``natural`` (exact text)."""
    id_col = SOURCE_PRESETS[source]["id_column"]
    return registry.where((F.col("source_system") == source) & (F.col(id_col) == natural)).select(
        "equipment_key", "source_system", F.col(id_col).alias("natural_id"), "equipment_type", "manufacturer")


def asset_sightings(readings: dict[str, DataFrame]) -> DataFrame:
    """Every natural id with its first place in file order, from the readings of one or more source systems.

    The inputs hold their ``position`` or are read straight from parquet, where
    first appearance is the smallest (file path, row index).
    """
    def order(df: DataFrame) -> Column:
        return F.col("position") if "position" in df.columns else file_order()

    ids = {"SCANIA": natural_id("vehicle_id"), "MetroPT3": F.trim(F.col("unit_id")), "Pump": natural_id("pump_id")}
    return reduce(DataFrame.unionByName, [
        sightings_mill(df, order(df)) if source == "AI4I" else sightings(df, source, ids[source], order(df))
        for source, df in readings.items()])


def seed_equipment(registry: DataFrame) -> DataFrame:
    """Register the placeholder assets (one machine, one compressor) unless already present."""
    spark = registry.sparkSession
    seen = spark.createDataFrame([(src, nid, i) for i, (src, nid) in enumerate(SEED_EQUIPMENT)],
                                 "source_system string, natural_id string, first_position long")
    return register_equipment(registry, seen)


def calendar_coverage(dim_time: DataFrame) -> DataFrame:
    """Hours in the calendar and its first and last year, key and timestamp (one row)."""
    return dim_time.agg(F.count(F.lit(1)).alias("total_hours"), F.min("year").alias("earliest_year"),
                        F.max("year").alias("latest_year"), F.min("time_key").alias("min_key"),
                        F.max("time_key").alias("max_key"), F.min("full_timestamp").alias("earliest"),
                        F.max("full_timestamp").alias("latest"))
