import datetime as dt

from pyspark.sql import functions as F

from plantstar.functions import columns as C


def test_shift_edges(spark):
    rows = spark.createDataFrame([(h,) for h in [5, 6, 13, 14, 21, 22]], "h int")
    got = [r[0] for r in rows.select(C.shift("h")).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Night"]


def test_hour_key_is_24_hour_and_zone_free(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-12-31 13:00:00",), ("2024-03-10 02:30:00",)], "t string")
        got = [r[0] for r in df.select(C.hour_key(C.parse_ts("t"))).collect()]
        assert got == [2024123113, 2024031002]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parse_ts_rejects_bad_text(spark):
    texts = ["2020-02-04 10:00:00", "2020-02-30 25:61:00", "NaN", "", None, "01/03/2020 10:00",
             "2020-02-04T10:00:00Z", "2020-02-04 10:00:60"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.parse_ts("t")).collect()]
    assert got[0] == dt.datetime(2020, 2, 4, 10, 0)
    assert got[1:] == [None] * 7


def test_flags_and_labels(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (float("nan"),), (None,)], "v double")
    assert [r[0] for r in df.select(C.to_flag("v")).collect()] == [False, True, True, None, None]
    assert [r[0] for r in df.select(C.to_label(C.to_flag("v"))).collect()] == [0, 1, 1, None, None]


def test_round_half_away_and_kelvin(spark):
    df = spark.createDataFrame([(4.4,), (4.5,), (4.6,), (-4.5,)], "v double")
    assert [r[0] for r in df.select(C.round_half_away("v")).collect()] == [4, 5, 5, -5]
    k = spark.createDataFrame([(298.1,)], "k double").select(C.kelvin_to_celsius("k")).collect()[0][0]
    assert abs(k - 24.95) < 1e-9


def test_clean_number_keeps_only_numbers(spark):
    # Sensor texts as an export might hold them; made up for the test.
    df = spark.createDataFrame([("1.5",), ("",), ("NaN",), ("NA",), ("x",), ("1,5",), (None,)], "s string")
    assert [r[0] for r in df.select(C.clean_number("s")).collect()] == [1.5, None, None, None, None, None, None]


def test_failure_type_priority(spark):
    df = spark.createDataFrame([(False, True, False, True, False), (False, False, False, False, False),
                                (None, None, None, None, True)],
                               "twf_failure boolean, hdf_failure boolean, pwf_failure boolean, osf_failure boolean, "
                               "rnf_failure boolean")
    assert [r[0] for r in df.select(C.mill_failure_type()).collect()] == ["HDF", None, "RNF"]


def test_synthetic_time(spark):
    df = spark.createDataFrame([(9999,), (19999,)], "p long")
    got = df.select(C.synthetic_time("p", "HOUR", dt.datetime(2024, 1, 1)).alias("h"),
                    C.synthetic_time("p", "MINUTE", dt.datetime(2024, 1, 1)).alias("m")).collect()
    assert got[0]["h"] == dt.datetime(2025, 2, 20, 15, 0)
    assert got[1]["m"] == dt.datetime(2024, 1, 14, 21, 19)
    assert F is not None
