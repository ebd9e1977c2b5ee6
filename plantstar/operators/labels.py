"""Labels: truck repair outcomes and compressor incident intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantstar.config import CALENDAR_END, CALENDAR_START
from plantstar.functions.columns import trimmed_upper
from plantstar.operators.sequences import prefix_max, with_blocks


def vehicle_outcomes(labels: DataFrame, tte: DataFrame) -> DataFrame:
    """One failure outcome per (vehicle_id, split).

    Training vehicles take ``in_study_repair != 0`` from the time-to-event
    table; validation and test vehicles take ``class_label != 0`` from label
    rows of their own split, so labels never cross splits. Repeated rows that
    agree count once; rows that disagree on failed versus not give NULL.
    """
    train = tte.select("vehicle_id", F.lit("train").alias("split"),
                       (F.col("in_study_repair") != 0).alias("_failed"))
    scored = labels.where(F.col("split") != "train").select(
        "vehicle_id", "split", (F.col("class_label") != 0).alias("_failed"))
    return (train.unionByName(scored).where(F.col("vehicle_id").isNotNull())
            .groupBy("vehicle_id", "split")
            .agg(F.when(F.bool_and("_failed") == F.bool_or("_failed"), F.bool_and("_failed")).alias("has_failed")))


def attach_outcomes(readouts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left join readouts to their vehicle's outcome of the same split (NULL when missing).

    The outcome table holds one row per vehicle and split; the planner
    broadcasts it when its measured size allows, and adaptive skew handling
    splits a hot vehicle's partition otherwise.
    """
    return readouts.join(outcomes, ["vehicle_id", "split"], "left")


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Vehicles whose label rows repeat (and whether they disagree)."""
    return (labels.groupBy("vehicle_id", "split")
            .agg(F.count(F.lit(1)).alias("label_rows"), F.count_distinct("class_label").alias("distinct_labels"))
            .where(F.col("label_rows") > 1)
            .select("vehicle_id", "split", "label_rows", "distinct_labels",
                    (F.col("distinct_labels") > 1).alias("conflicting")))


def incident_intervals(incidents: DataFrame) -> DataFrame:
    """Incidents as closed intervals keyed by normalised unit id.

    ``unit_key`` is the unit id trimmed and upper-cased; the interval runs
    from the earlier to the later of start and end; a NULL end means the
    incident is still open.
    """
    lo = F.when(F.col("end_ts").isNull(), F.col("start_ts")).otherwise(F.least("start_ts", "end_ts"))
    hi = F.when(F.col("end_ts").isNotNull(), F.greatest("start_ts", "end_ts"))
    return incidents.select("incident_id", trimmed_upper("unit_id").alias("unit_key"),
                            lo.alias("interval_start"), hi.alias("interval_end"), "failure_kind")


def _by_day(intervals: DataFrame) -> DataFrame:
    """Each interval once per day (``_day``) of the warehouse calendar that it touches."""
    first, last = F.lit(CALENDAR_START.date()), F.lit(CALENDAR_END.date())
    start = F.greatest(F.to_date("interval_start"), first)
    end = F.least(F.coalesce(F.to_date("interval_end"), last), last)
    return intervals.withColumn("_day", F.explode(F.when(start <= end, F.sequence(start, end))))


def days_touched(intervals: DataFrame) -> DataFrame:
    """The days (YYYYMMDD, as ``day``) of the warehouse calendar that any interval touches."""
    return _by_day(intervals).select(F.date_format("_day", "yyyyMMdd").cast("int").alias("day")).distinct()


def _inside(readings: DataFrame, intervals: DataFrame, how: str) -> DataFrame:
    """Join readings to the intervals of their unit that they lie in.

    Readings need ``unit_key`` and an ``event_ts`` within the warehouse
    calendar, as every loaded reading has. Unit and day are the join keys, so a
    reading meets only the reports of its own day and a unit with a great many
    readings spreads over many tasks.
    """
    ts = F.col("event_ts")
    days = _by_day(intervals).withColumnRenamed("unit_key", "_unit")
    inside = (ts >= F.col("interval_start")) & (F.col("interval_end").isNull() | (ts <= F.col("interval_end")))
    return readings.join(days, (F.col("unit_key") == F.col("_unit")) & (F.to_date(ts) == F.col("_day")) & inside,
                         how).drop("_unit", "_day")


def readings_in_incidents(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pairs (reading, incident) where the reading lies inside an interval of its unit."""
    return _inside(readings, intervals, "inner")


def label_incidents(readings: DataFrame, intervals: DataFrame, status_col: str = "label_status") -> DataFrame:
    """Set ``label_status`` to ``'failure'`` for readings inside any incident of their unit.

    Incidents are merged into disjoint periods first, so a reading meets one
    at most and rows never multiply.
    """
    periods = merge_intervals(intervals).select(
        F.col("unit_id").alias("unit_key"), F.col("period_start").alias("interval_start"),
        F.col("period_end").alias("interval_end"))
    status = F.when(F.col("interval_start").isNotNull(), F.lit("failure")).otherwise(F.col(status_col))
    return _inside(readings, periods, "left").withColumn(status_col, status).drop("interval_start", "interval_end")


def incident_coverage(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per incident: readings covered, first and last covered reading time (0 / NULL when none)."""
    hits = (readings_in_incidents(readings.select("unit_key", "event_ts"), intervals)
            .groupBy("incident_id")
            .agg(F.count(F.lit(1)).alias("covered_readings"), F.min("event_ts").alias("first_reading"),
                 F.max("event_ts").alias("last_reading")))
    return (intervals.select("incident_id").join(hits, "incident_id", "left")
            .select("incident_id", F.coalesce("covered_readings", F.lit(0)).cast("long").alias("covered_readings"),
                    "first_reading", "last_reading"))


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or touching intervals per unit into maximal periods.

    Order each unit's intervals by start; a new period begins where the start
    lies after the greatest end seen so far (an open interval never ends).
    Both running maxima use the block-split scan, so a unit with a great many
    reports still spreads over many tasks.
    """
    end = F.struct(F.col("interval_end").isNull().alias("open"), F.col("interval_end").alias("at"))
    rows = intervals.withColumn("_o", F.struct("interval_start", "incident_id")).withColumn("_end", end)
    rows = with_blocks(rows, ["unit_key"], ["_o"])
    reach = prefix_max(rows, ["unit_key"], "_o", "_end", "_reach", include_current=False)
    starts = reach.withColumn("_new", F.col("_reach").isNull()
                              | (~F.col("_reach.open") & (F.col("interval_start") > F.col("_reach.at"))))
    marked = prefix_max(starts, ["unit_key"], "_o", F.when(F.col("_new"), F.col("_o")), "_period")
    merged = marked.groupBy("unit_key", "_period").agg(
        F.min("interval_start").alias("period_start"), F.max("_end").alias("_last"),
        F.count(F.lit(1)).alias("incidents"))
    return merged.select(F.col("unit_key").alias("unit_id"), "period_start",
                         F.when(~F.col("_last.open"), F.col("_last.at")).alias("period_end"), "incidents")
