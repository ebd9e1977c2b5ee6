"""Column expressions used by the loads and analytics.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstar.config import MILL_MODES

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TS_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_ts(col: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into a zone-less timestamp.

    Text of another shape, or an impossible date or time (30 February, hour
    25, second 60), gives NULL. The parse builds the timestamp from its parts,
    so the session time zone and daylight-saving gaps never shift it.
    """
    c = _c(col)
    # Once the shape is checked, every part sits at a fixed offset.
    part = [F.substring(c, pos, size).cast("int") for pos, size in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    valid = c.rlike(_TS_SHAPE) & (part[3] < 24) & (part[4] < 60) & (part[5] < 60)
    return F.when(valid, F.try_make_timestamp_ntz(*part))


def hour_key(ts: str | Column) -> Column:
    """Integer YYYYMMDDHH (24-hour clock) of a zone-less timestamp."""
    t = _c(ts)
    return (F.year(t) * 1000000 + F.month(t) * 10000 + F.dayofmonth(t) * 100 + F.hour(t)).cast("int")


def calendar_parts(ts: str | Column) -> list[Column]:
    """Date, year, month, day and hour of a timestamp, named as in the calendar."""
    t = _c(ts)
    return [
        t.cast("date").alias("date"),
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"),
    ]


def shift(hour_or_ts: str | Column, from_timestamp: bool = False) -> Column:
    """Work shift of an hour: 6-13 Morning, 14-21 Afternoon, otherwise Night."""
    h = F.hour(_c(hour_or_ts)) if from_timestamp else _c(hour_or_ts)
    return (F.when(h.between(6, 13), F.lit("Morning"))
            .when(h.between(14, 21), F.lit("Afternoon"))
            .otherwise(F.lit("Night")))


def kelvin_to_celsius(col: str | Column) -> Column:
    """Kelvin to Celsius without rounding."""
    return _c(col) - F.lit(273.15)


def plain_decimal(col: str | Column) -> Column:
    """Text to a double where it is a plain decimal number after trimming, else NULL (``5d`` and ``1,5`` are none)."""
    text = F.trim(_c(col))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def parse_text(col: Column, kind: T.DataType) -> Column:
    """A value of a CSV file as ``kind``; NULL where it is empty or does not fit.

    Doubles may have an exponent or be ``NaN``; whole numbers may end in ``.0``.
    """
    text = F.when(col != "", col)
    if isinstance(kind, T.DoubleType):
        return F.when(~text.rlike(r"[0-9.][dDfF]\s*$"), text.try_cast("double"))
    if isinstance(kind, T.LongType):
        return F.regexp_replace(text, r"\.0*$", "").try_cast("long")
    return text.try_cast(kind)


def clean_number(col: str | Column) -> Column:
    """Any value to a double; NULL, NaN and text that is not a number give NULL."""
    d = _c(col).try_cast("double")
    return F.when(~F.isnan(d), d)


def to_flag(col: str | Column, null_as: bool | None = None) -> Column:
    """Non-zero becomes true and zero false; NULL and NaN stay NULL unless ``null_as``."""
    d = clean_number(col)
    flag = d != F.lit(0.0)
    return flag if null_as is None else F.coalesce(flag, F.lit(null_as))


def to_label(col: str | Column) -> Column:
    """Boolean to 1/0; NULL stays NULL."""
    return _c(col).cast("int")


def natural_id(col: str | Column) -> Column:
    """Numeric id as decimal text (``1``, not ``1.0``)."""
    return _c(col).cast("long").cast("string")


def round_half_away(col: str | Column) -> Column:
    """Round to the nearest whole number, halves away from zero, as an int."""
    return F.round(_c(col), 0).cast("int")


def first_true_code(flags: list[tuple[str, str | Column]]) -> Column:
    """Code of the first flag that is true; NULL counts as false; NULL when none."""
    out = None
    for code, flag in flags:
        cond = F.coalesce(_c(flag), F.lit(False))
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def mill_failure_type() -> Column:
    """Failure type of a machine-fact row: first true mode of TWF, HDF, PWF, OSF, RNF."""
    return first_true_code([(m.upper(), f"{m}_failure") for m in MILL_MODES])


def status_label(col: str | Column) -> tuple[Column, Column]:
    """``'failure'`` gives (1, 'Air_Leak'); anything else, NULL included, (0, NULL)."""
    failing = F.coalesce(_c(col) == F.lit("failure"), F.lit(False))
    return F.when(failing, 1).otherwise(0).cast("int"), F.when(failing, F.lit("Air_Leak"))


def synthetic_time(position: str | Column, unit: str, start: dt.datetime) -> Column:
    """``start`` plus ``position`` steps of ``unit`` (HOUR or MINUTE), zone-less."""
    return F.timestamp_add(unit, _c(position), ntz_literal(start))


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal (built from text, so no zone conversion applies)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def trimmed_upper(col: str | Column) -> Column:
    """Key form used to match unit ids written in different case or padding."""
    return F.upper(F.trim(_c(col)))


def sensor_value(name: str, bag: str | Column = "sensor_readings") -> Column:
    """The value of sensor ``name`` in the sensor map (NULL when absent or missing)."""
    return F.try_element_at(_c(bag), F.lit(name))
