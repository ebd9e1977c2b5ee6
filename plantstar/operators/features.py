"""Tables and measures that come before a model: filled readouts, past signals, drift, redundant sensors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantstar.config import CALENDAR_END, CALENDAR_START
from plantstar.functions.columns import ntz_literal
from plantstar.operators.sequences import BLOCK, fill_forward, with_blocks
from plantstar.session import cut_lineage

MICROS_PER_HOUR = 3_600_000_000


def filled_readouts(readouts: DataFrame, sensors: list[str]) -> DataFrame:
    """One row per vehicle and time step whose missing ``sensors`` hold the vehicle's latest earlier value.

    ``filled`` counts the replaced values. Copies of a readout count once. They
    lie side by side in the order that filling needs, so one shuffle serves both.
    """
    def missing() -> F.Column:
        return F.size(F.filter(F.array(*sensors), lambda v: v.isNull()))

    blocked = with_blocks(readouts, ["vehicle_id"], ["time_step"])
    before = F.lag("time_step").over(Window.partitionBy("vehicle_id", BLOCK).orderBy("time_step"))
    marked = blocked.select("*", before.eqNullSafe(F.col("time_step")).alias("_copy"), missing().alias("_missing"))
    filled = fill_forward(marked, ["vehicle_id"], "time_step", sensors).where(~F.col("_copy"))
    return filled.select(*readouts.columns, (F.col("_missing") - missing()).alias("filled"))


def _hour(ts: F.Column | str) -> F.Column:
    """Hours from the start of the calendar; negative before it."""
    return F.floor(F.timestamp_diff("MICROSECOND", ntz_literal(CALENDAR_START), F.col(ts)) / MICROS_PER_HOUR)


def forecast_rows(readings: DataFrame, periods: DataFrame, signals: list[str], hours: int = 24) -> DataFrame:
    """Per unit and hour with readings: mean signals of the last ``hours`` hours, and the hours to the next failure.

    ``readings`` (unit_id, event_ts, time_key and signals) lie within the
    warehouse calendar; ``periods`` are disjoint failure periods. Hours that touch
    one are left out, but their readings count for later hours. Readings are
    summed per hour first, so what a unit brings to one task is bounded by the
    calendar, not by its readings.
    """
    values = {s: F.when(~F.isnan(F.col(s).cast("double")), F.col(s).cast("double")) for s in signals}
    hourly = readings.groupBy("unit_id", "time_key", _hour("event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(v).alias(f"_sum_{s}") for s, v in values.items()],
        *[F.count(v).alias(f"_n_{s}") for s, v in values.items()])
    by_hour = Window.partitionBy("unit_id").orderBy("hour")
    past = by_hour.rangeBetween(1 - hours, 0)
    means = [F.try_divide(F.sum(f"_sum_{s}").over(past), F.sum(f"_n_{s}").over(past)).alias(s) for s in signals]
    starts = periods.groupBy("unit_id", _hour("period_start").alias("hour")).agg(F.min("period_start").alias("_start"))
    following = F.min("_start").over(by_hour.rangeBetween(1, Window.unboundedFollowing))
    rows = hourly.unionByName(starts, allowMissingColumns=True).select(
        "unit_id", "time_key", "hour", F.sum("_rows").over(past).alias("readings"), *means, following.alias("_next"))
    last = _hour_of(CALENDAR_END)
    first_hour, last_hour = F.greatest(_hour("period_start"), F.lit(0)), F.least(F.coalesce(_hour("period_end"), F.lit(last)), F.lit(last))
    down = periods.select("unit_id", F.explode(F.when(first_hour <= last_hour, F.sequence(first_hour, last_hour))).alias("hour"))
    end_of_hour = F.timestamp_add("HOUR", F.col("hour") + 1, ntz_literal(CALENDAR_START))
    return rows.where(F.col("time_key").isNotNull()).join(down.distinct(), ["unit_id", "hour"], "left_anti").select(
        "unit_id", "time_key", "readings", *signals,
        (F.timestamp_diff("MICROSECOND", end_of_hour, F.col("_next")) / MICROS_PER_HOUR).alias("hours_to_failure"))


def _hour_of(moment) -> int:
    return int((moment - CALENDAR_START).total_seconds() // 3600)


#: About as many rows of a column are compared in one group.
RANGE_ROWS = 1 << 20
_PIECE = ["i", "part", "split", "below", "present", "missing", "numbers", "times"]
_COUNTS = ["train_values", "split_values", "train_missing", "split_missing"]


def split_drift(rows: DataFrame, columns: list[str], base: str, others: list[str], ordered: bool,
                key: list[str] | None = None) -> DataFrame:
    """How far the values of each column in the splits ``others`` differ from those in the split ``base``.

    For ``ordered`` values, which are numbers, the greatest distance between
    the two cumulative distributions, else half the sum of the differences in
    share. Equal distributions give exactly 0. NULLs are counted as missing,
    and so are NaNs among numbers. Rows that agree in ``key`` count once.
    """
    single = (rows.dropDuplicates(key) if key else rows).select("split", *columns)
    if ordered:
        return _number_drift(single, columns, base, others, _even_cuts(rows, columns))
    return _word_drift(single, columns, base, others)


def _even_cuts(rows: DataFrame, columns: list[str]) -> list[list[float]]:
    """For each column, numbers that cut it into ranges of about ``RANGE_ROWS`` rows."""
    parts = -(-rows.count() // RANGE_ROWS)
    if parts < 2:
        return [[] for _ in columns]
    shares = [k / parts for k in range(1, parts)]
    found = rows.agg(*[F.percentile_approx(c, shares, 10 * parts).alias(c) for c in columns]).first()
    return [sorted({float(c) for c in cuts or [] if c == c}) for cuts in found]


def _number_drift(rows: DataFrame, columns: list[str], base: str, others: list[str], cuts: list[list[float]]) -> DataFrame:
    """Greatest distance between cumulative distributions, found range by range.

    Each batch of rows is sorted column by column and cut at ``cuts``. A piece
    holds its distinct numbers with their counts, and says how many numbers of
    its batch lie below it and how many there are in all, so every range is
    compared without the others.
    """
    def cut_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for split in (base, *others):
                for i, column in enumerate(batch.filter(pc.equal(batch["split"], split)).columns[1:]):
                    values = column.to_numpy(zero_copy_only=False).astype(float)
                    numbers, times = np.unique(values[~np.isnan(values)], return_counts=True)
                    upto = np.concatenate([[0], np.cumsum(times)])
                    ends = [0, *np.searchsorted(numbers, cuts[i], side="right"), len(numbers)]
                    pieces += [(i, part, split, upto[start], upto[-1], len(values) - upto[-1],
                                numbers[start:end].tobytes(), times[start:end].tobytes())
                               for part, (start, end) in enumerate(pairwise(ends))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*pieces, strict=True)], names=_PIECE)

    def compare(pieces: pa.Table) -> pa.Table:
        numbers, times = (np.frombuffer(b"".join(pieces[name].to_pylist()), kind)
                          for name, kind in (("numbers", np.float64), ("times", np.int64)))
        order = np.argsort(numbers)
        numbers, times = numbers[order], times[order]
        splits = np.array(pieces["split"].to_pylist())
        origin = np.repeat(np.arange(len(splits)), pc.binary_length(pieces["numbers"]).to_numpy() // numbers.itemsize)[order]
        # Equal numbers are one step of the distribution.
        last = np.append(numbers[1:] != numbers[:-1], True)[:len(numbers)]

        def side(split: str) -> tuple[int, int, np.ndarray]:
            own = splits == split
            below, present, missing = (int(pieces[n].to_numpy()[own].sum()) for n in ("below", "present", "missing"))
            return present, missing, below + np.cumsum(np.where(own[origin], times, 0))[last]

        train_values, train_missing, train_upto = side(base)
        counts, far = [], []
        for other in others:
            values, missing, upto = side(other)
            counts.append((train_values, values, train_missing, missing))
            far.append(np.abs(train_upto / train_values - upto / values).max()
                       if train_values and values and len(numbers) else None)
        return pa.table({"i": [pieces["i"][0].as_py()] * len(others), "split": others,
                         **dict(zip(_COUNTS, zip(*counts, strict=True), strict=True)), "drift": pa.array(far, pa.float64())})

    ranges = rows.mapInArrow(
        cut_batches, "i long, part long, split string, below long, present long, missing long, numbers binary, times binary"
    ).groupBy("i", "part").applyInArrow(compare, f"i long, split string, {', '.join(f'{c} long' for c in _COUNTS)}, drift double")
    # Every range of a column reports the same counts.
    names = F.array(*[F.lit(c) for c in columns])
    return ranges.groupBy("i", "split").agg(*[F.max(m).alias(m) for m in (*_COUNTS, "drift")]).select(
        "split", F.get(names, F.col("i").cast("int")).alias("column_name"), *_COUNTS, "drift")


def _word_drift(rows: DataFrame, columns: list[str], base: str, others: list[str]) -> DataFrame:
    """Half the sum of the differences in share; the sums are whole numbers."""
    values = rows.unpivot("split", columns, "column_name", "value")
    counts = cut_lineage(values.groupBy("column_name", "value").agg(
        *[F.count_if(F.col("split") == s).alias(s) for s in (base, *others)]))
    sides = F.inline(F.array(*[F.struct(F.lit(s).alias("split"), F.col(base).alias("_a"), F.col(s).alias("_b"))
                               for s in others]))
    pairs = counts.select("column_name", "value", sides)
    known = F.col("value").isNotNull()
    totals = pairs.groupBy("split", "column_name").agg(*[
        F.coalesce(F.sum(F.when(c, F.col(x))), F.lit(0)).alias(name) for name, x, c in (
            ("train_values", "_a", known), ("split_values", "_b", known),
            ("train_missing", "_a", ~known), ("split_missing", "_b", ~known))])

    def whole(name: str) -> F.Column:
        return F.col(name).cast("decimal(19,0)")

    gap = (whole("_a") * whole("split_values") - whole("_b") * whole("train_values")).cast("decimal(38,0)")
    key = ["split", "column_name"]
    # One row per column and split.
    summed = pairs.where(known).join(F.broadcast(totals), key).groupBy(*key).agg((F.sum(F.abs(gap)) / 2).alias("_far"))
    most = F.col("train_values").cast("double") * F.col("split_values")
    return totals.join(summed, key, "left").select(
        *key, *_COUNTS, F.try_divide(F.col("_far").cast("double"), most).alias("drift"))


_SUMS = ["n", "a", "b", "aa", "bb", "ab"]
_MOMENTS = ("i int, j int, n long, a double, b double, aa double, bb double, ab double, "
            "low_a double, high_a double, low_b double, high_b double")


def _pair_moments(values: np.ndarray, centre: np.ndarray) -> list[np.ndarray]:
    """Sums over the rows in which both columns of a pair have a value (NaN: none), for every pair of columns."""
    i, j = np.triu_indices(values.shape[1], 1)
    present = ~np.isnan(values)
    here = present.astype(float)
    x = np.where(present, values - centre, 0.0)
    low, high = np.full((2, len(centre), len(centre)), np.nan)
    # Columns that are missing together need one pass: their partners' least and greatest values.
    patterns, which = np.unique(present, axis=1, return_inverse=True)
    for k in range(patterns.shape[1]):
        rows = values[patterns[:, k]]
        if len(rows):
            same = which.ravel() == k
            low[:, same], high[:, same] = np.fmin.reduce(rows)[:, None], np.fmax.reduce(rows)[:, None]
    sums, squares = x.T @ here, (x * x).T @ here
    return [i, j, (here.T @ here)[i, j], sums[i, j], sums[j, i], squares[i, j], squares[j, i], (x.T @ x)[i, j],
            low[i, j], high[i, j], low[j, i], high[j, i]]


def pair_correlations(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson's coefficient of every pair of ``columns`` over the rows in which both have a finite value.

    A task reduces each batch of rows to one row per pair by matrix products, so
    what is shuffled depends on the number of columns alone. Values are taken
    relative to their column's median, which keeps large offsets from costing digits.
    """
    finite = rows.select(*[F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double")).alias(c)
                           for c in columns])
    medians = finite.agg(*[F.percentile_approx(c, 0.5, 100).alias(c) for c in columns]).first()
    centre = np.array([m or 0.0 for m in medians])
    schema = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "double": pa.float64()}[t])
                        for n, t in (x.split() for x in _MOMENTS.split(", "))])

    def reduce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
                moments = zip(_pair_moments(values, centre), schema.types, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(m, from_pandas=True).cast(t) for m, t in moments], schema=schema)

    total = finite.mapInArrow(reduce_batches, _MOMENTS).groupBy("i", "j").agg(
        *[F.sum(s).alias(s) for s in _SUMS], *[F.min(f"low_{s}").alias(f"low_{s}") for s in "ab"],
        *[F.max(f"high_{s}").alias(f"high_{s}") for s in "ab"])
    n, a, b = F.col("n"), F.col("a"), F.col("b")
    spread = F.sqrt(F.col("aa") - a * a / n) * F.sqrt(F.col("bb") - b * b / n)
    varied = (n > 1) & (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    value = F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (F.col("ab") - a * b / n) / spread)))
    names = F.array(*[F.lit(c) for c in columns])
    every = (rows.sparkSession.range(1).select(F.posexplode(names).alias("i", "sensor_a"))
             .select("i", "sensor_a", F.posexplode(F.slice(names, F.col("i") + 2, len(columns))).alias("_k", "sensor_b"))
             .withColumn("j", F.col("i") + 1 + F.col("_k")))
    return every.join(total, ["i", "j"], "left").select(
        "sensor_a", "sensor_b", F.coalesce(n, F.lit(0)).alias("pairs"), value.alias("correlation"))
