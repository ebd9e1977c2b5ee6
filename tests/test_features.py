"""Model inputs on small invented rows, compared with plain computations."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantstar.operators import features
from plantstar.operators.features import filled_readouts, forecast_rows, pair_correlations, split_drift


def test_correlations_of_incomplete_columns(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(300):
        a = rnd.gauss(0, 1)
        # A large offset, a column with gaps and a far value, a constant one, and one without values.
        rows.append((1e9 + a, None if i % 3 else a + rnd.gauss(0, 1), float("nan") if i % 5 == 0 else -a * 2, 7.0, None))
    rows.append((None, 1e12, float("inf"), 7.0, None))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(3)
    got = {(r["sensor_a"], r["sensor_b"]): (r["pairs"], r["correlation"]) for r in pair_correlations(df, list("abcde")).collect()}
    values = np.array(rows, float)
    values[~np.isfinite(values)] = np.nan
    assert len(got) == 10
    for (x, y), (pairs, value) in got.items():
        both = values[:, ["abcde".index(x), "abcde".index(y)]]
        both = both[~np.isnan(both).any(axis=1)]
        assert pairs == len(both)
        if "d" in (x, y) or "e" in (x, y):
            assert value is None
        else:
            assert value == pytest.approx(np.corrcoef((both - both[0]).T)[0, 1], abs=1e-9)
    empty = pair_correlations(df.limit(0), list("abcde")).collect()
    assert len(empty) == 10 and all(r["pairs"] == 0 and r["correlation"] is None for r in empty)


def test_forecast_looks_back_a_day_and_ahead_to_the_next_failure(spark):
    def at(hour, minute=0):
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour, minutes=minute)

    readings = spark.createDataFrame(
        [("A", at(h, m), int(at(h).strftime("%Y%m%d%H")), v) for h, m, v in
         [(0, 5, 1.0), (0, 5, 1.0), (23, 0, 4.0), (24, 0, None), (30, 59, float("nan")), (31, 0, 9.0), (60, 0, 2.0)]],
        "unit_id string, event_ts timestamp_ntz, time_key int, v double")
    # The first failure ends with the start of hour 31; the second begins in the middle of hour 40.
    periods = spark.createDataFrame([("A", at(30, 30), at(31)), ("A", at(40, 30), at(41)), ("B", at(1), None)],
                                    "unit_id string, period_start timestamp_ntz, period_end timestamp_ntz")
    got = {r["time_key"]: tuple(r)[2:] for r in forecast_rows(readings, periods, ["v"]).collect()}
    assert got == {2024010100: (2, 1.0, 29.5), 2024010123: (3, 2.0, 6.5), 2024010200: (2, 4.0, 5.5),
                   2024010312: (1, 2.0, None)}


def test_filling_takes_copies_once_and_never_looks_ahead(spark):
    rows = [(1, 2.0, None, 5.0), (1, 1.0, 3.0, None), (1, 2.0, None, 5.0), (1, 4.0, None, None), (2, 3.0, None, 1.0)]
    got = filled_readouts(spark.createDataFrame(rows, "vehicle_id long, time_step double, a double, b double"), ["a", "b"])
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        (1, 1.0, 3.0, None, 0), (1, 2.0, 3.0, 5.0, 1), (1, 4.0, 3.0, 5.0, 2), (2, 3.0, None, 1.0, 0)]


@pytest.mark.parametrize(("ordered", "far"), [(True, 0.5), (False, 0.75)])
def test_drift_of_equal_and_different_values(spark, ordered, far):
    rows = [("train", v, v, None) for v in (1, 2, 3, 4)] + [("test", v, v, 1) for v in (1, 2, 3, 4) for _ in range(3)]
    df = spark.createDataFrame(rows, "split string, same int, moved int, gone int").withColumn(
        "moved", F.when(F.col("split") == "test", F.when(F.col("moved") < 3, 3).otherwise(9)).otherwise(F.col("moved")))
    got = {r["column_name"]: r["drift"] for r in split_drift(df, ["same", "moved", "gone"], "train", ["test"], ordered).collect()}
    assert got == {"same": 0.0, "moved": far, "gone": None}


def test_drift_of_numbers_compared_range_by_range(spark, monkeypatch):
    monkeypatch.setattr(features, "RANGE_ROWS", 40)
    # There can be as many distinct numbers as cells, so no copy of them is stored.
    monkeypatch.setattr(features, "cut_lineage", None)
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        split = ("train", "train", "test", "validation", "other")[i % 5]
        shift = split == "test"
        rows.append((i, split, rnd.gauss(shift, 1), rnd.choice([0.0, 0.0, 0.0, -0.0, 1.0 + shift, float("inf")]),
                     rnd.choice([None, float("nan"), rnd.random()]), None if shift else 1.0))
    # Every third row is stored twice.
    df = spark.createDataFrame(rows + rows[::3], "id int, split string, a double, b double, c double, d double").repartition(5)
    got = {(r["split"], r["column_name"]): r for r in split_drift(
        df, list("abcd"), "train", ["validation", "test"], ordered=True, key=["id"]).collect()}
    assert len(got) == 8
    for (split, column), r in got.items():
        base, other = (np.array([x["abcd".index(column) + 2] for x in rows if x[1] == s], float) for s in ("train", split))
        x, y = base[~np.isnan(base)], other[~np.isnan(other)]
        assert (r["train_values"], r["split_values"]) == (len(x), len(y))
        assert (r["train_missing"], r["split_missing"]) == (len(base) - len(x), len(other) - len(y))
        far = max(abs((x <= v).mean() - (y <= v).mean()) for v in [*x, *y]) if len(y) else None
        assert r["drift"] == (far if far is None else pytest.approx(far, abs=1e-12))
