"""Keep the unified readings up to date as deliveries and late incident reports arrive.

A delivery brings the next rows of the machine, compressor and pump files and any
incident reports. Its place among the deliveries is recorded first, so positions,
and with them synthetic times, go on from the rows before it, also when it is
taken in again. Its fact rows and reports lie in folders of their own, which a
repetition replaces.

The unified table is partitioned by source and period: a day of compressor
readings, a month of pump readings (one a minute), a year of machine readings (one
an hour), so that no period holds only a few rows. Only periods with new readings
and, for compressors, days that a new report touches are written again, each from
the facts and all reports known by then. Everything that is replaced can be
derived again, so after a stop the delivery is simply taken in once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantstar.config import SYNTHETIC_START
from plantstar.functions.columns import trimmed_upper
from plantstar.operators.labels import days_touched, incident_intervals, label_incidents
from plantstar.plans import loads
from plantstar.plans.unify import UNIFIED_COLUMNS, UNIFIED_SOURCES, unified_rows
from plantstar.plans.warehouse import (FACT_TABLES, QUARANTINE_TABLE, READINGS, RawSources, Warehouse, ensure_dimensions,
                                       extend_calendar, source_fact)
from plantstar.sources.raw import RAW_SCHEMAS

DELIVERIES = "deliveries"
REPORTS = "incident_reports"
UNIFIED_BY_PERIOD = "sensor_readings_by_period"
#: What an hour key (YYYYMMDDHH) is divided by for its year, month or day.
PERIODS = {"AI4I": 1_000_000, "Pump": 10_000, "MetroPT3": 100}


def _by_period(rows: DataFrame, source: str, *by: str) -> DataFrame:
    """``rows`` with their ``period``; the hint gives each one as many tasks and files as its size needs."""
    period = F.floor(F.col("time_key") / PERIODS[source]).cast("int")
    return rows.withColumn("period", period).hint("rebalance", *by, "period")


class _Shifted(RawSources):
    """The raw tables of a delivery, with positions that go on from the rows of earlier ones."""

    def __init__(self, raw: RawSources, first: dict[str, int]):
        super().__init__(raw.spark, raw.root)
        self.raw, self.first = raw, {READINGS[s]: n for s, n in first.items()}

    def read(self, table: str) -> DataFrame:
        return self.raw.read(table)

    def positioned(self, table: str) -> DataFrame:
        return self.raw.positioned(table).withColumn("position", F.col("position") + F.lit(self.first.get(table, 0)))


def _place(wh: Warehouse, raw: RawSources, delivery: str) -> dict[str, tuple[int, int]]:
    """First position and number of rows per source; recorded when the delivery is first seen."""
    known = {}
    if wh.exists(DELIVERIES):
        for r in wh.read(DELIVERIES).collect():  # One row per delivery and source.
            known.setdefault(r["delivery"], {})[r["source_system"]] = (r["first_position"], r["row_count"])
    if delivery not in known:
        rows = {s: raw.read(READINGS[s]).count() for s in UNIFIED_SOURCES}
        known[delivery] = {s: (sum(d[s][1] for d in known.values()), n) for s, n in rows.items()}
        wh.append(DELIVERIES, wh.spark.createDataFrame(
            [(delivery, s, *place) for s, place in known[delivery].items()],
            "delivery string, source_system string, first_position long, row_count long").coalesce(1))
    return known[delivery]


def _write_own(wh: Warehouse, table: str, rows: DataFrame, delivery: str, *by: str) -> None:
    rows.write.mode("overwrite").partitionBy(*by).parquet(f"{wh.path(table)}/delivery={delivery}")


def take_delivery(wh: Warehouse, raw: RawSources, delivery: str, incidents: DataFrame | None = None) -> DataFrame:
    """Take in a delivery of readings and incident reports; returns the unified table as it is then."""
    place = _place(wh, raw, delivery)
    shifted = _Shifted(raw, {s: first for s, (first, _) in place.items()})
    keys = ensure_dimensions(wh, shifted, UNIFIED_SOURCES)
    extend_calendar(wh, [loads.synthetic_range(SYNTHETIC_START, unit, sum(place[s])) for s, unit in (("AI4I", "HOUR"), ("Pump", "MINUTE"))])
    for source in UNIFIED_SOURCES:
        _write_own(wh, FACT_TABLES[source], _by_period(source_fact(shifted, keys, source), source), delivery, "period")
    _write_own(wh, QUARANTINE_TABLE, loads.compressor_rejects(raw.read(READINGS["MetroPT3"])), delivery)
    if incidents is not None:
        _write_own(wh, REPORTS, incidents.select(RAW_SCHEMAS["unit_incidents"].names), delivery)
    for source in UNIFIED_SOURCES:
        _rewrite_periods(wh, source, delivery, incidents)
    return unified_readings(wh)


def _rewrite_periods(wh: Warehouse, source: str, delivery: str, incidents: DataFrame | None) -> None:
    """Write the periods of one source that a delivery changes."""
    fact = wh.read(FACT_TABLES[source])
    periods = fact.where(F.col("delivery") == delivery).select("period").distinct()
    if source == "MetroPT3" and incidents is not None:
        periods = periods.union(days_touched(incident_intervals(incidents))).distinct()
    # At most one value for each day of the calendar; as literals they select the partitions that are read.
    rows = fact.where(F.col("period").isin([r["period"] for r in periods.collect()]))
    if source == "MetroPT3" and wh.exists(REPORTS):
        rows = label_incidents(rows.withColumn("unit_key", trimmed_upper("unit_id")), incident_intervals(wh.read(REPORTS)))
    unified = _by_period(unified_rows(source, rows), source, "source_system")
    wh.overwrite_partitions(UNIFIED_BY_PERIOD, unified, "source_system", "period")


def unified_readings(wh: Warehouse) -> DataFrame:
    """The unified table."""
    return wh.read(UNIFIED_BY_PERIOD).select(*UNIFIED_COLUMNS)
