"""The published CSV files against the same tables as parquet, and the profile of files nobody declared.

Damaged and odd files are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from plantstar.functions.columns import plain_decimal
from plantstar.operators.profiling import profile_csv
from plantstar.plans.warehouse import FACT_TABLES, CsvSources, LoadFailed, Warehouse, load_all
from plantstar.sources.landing import PUBLISHED, land
from plantstar.sources.raw import read_positioned, read_raw


@pytest.fixture
def published(spark, data_dir, tmp_path):
    """The tables at sf0.001 as CSV files, columns in reverse order."""
    for table, (ending, headers) in PUBLISHED.items():
        rows = read_raw(spark, f"{data_dir}/sf0.001", table).toPandas()
        groups = rows.groupby("split") if "split" in rows else [("", rows)]
        for split, part in groups:
            part = part[[*reversed(headers.values())]].rename(columns={c: h for h, c in headers.items()})
            part.to_csv(f"{tmp_path}/{split}{ending}", index=False)
    return tmp_path


def test_positions_do_not_depend_on_splits(spark, data_dir, published):
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    expected = read_positioned(spark, f"{data_dir}/sf0.001", "compressor_readings").select("position", "row_no", "tp2")
    for size in (usual, "3000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = land(spark, str(published), "compressor_readings").select("position", "row_no", "tp2")
            assert sorted(map(str, rows.collect())) == sorted(map(str, expected.collect()))
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_a_file_without_a_column_fails_alone(spark, data_dir, published):
    pump = published / PUBLISHED["pump_readings"][0]
    pump.write_text(pump.read_text().replace("Vibration", "Vibrations"))
    wh = Warehouse.fresh(spark)
    with pytest.raises(LoadFailed, match="Pump"):
        load_all(wh, CsvSources(spark, str(published), f"{data_dir}/sf0.001"))
    assert wh.read(FACT_TABLES["SCANIA"]).count() > 0 and not wh.exists(FACT_TABLES["Pump"])


def test_profile_of_undeclared_files(spark, tmp_path):
    lines = [f"{k},{k}.5,{k},{k},1e-3" for k in range(3000)]
    (tmp_path / "late.csv").write_text("\n".join(["id,Half [x],odd,,last", *lines, "7,NA,x,,NaN"]) + "\n")
    (tmp_path / "other.csv").write_text("id,Half [x],odd,,last\n,1,2,3,4\n")
    (tmp_path / "empty.csv").write_text("a,b\n")
    found = {(r["file_name"], r["position"]): r for r in profile_csv(spark, str(tmp_path)).collect()}
    late = [found["late.csv", k] for k in range(1, 6)]
    assert [r["column_name"] for r in late] == ["id", "Half [x]", "odd", "Unnamed: 3", "last"]
    assert [r["data_type"] for r in late] == ["int64", "float64", "str", "float64", "float64"]
    assert [(r["row_count"], r["missing"]) for r in late] == [(3001, n) for n in (0, 1, 0, 1, 1)]
    assert late[1]["first_value"] == "0.5" and late[0]["size_mb"] == (tmp_path / "late.csv").stat().st_size / (1 << 20)
    assert found["other.csv", 1]["first_value"] is None and found["other.csv", 1]["data_type"] == "float64"
    assert (found["empty.csv", 2]["row_count"], found["empty.csv", 2]["column_count"]) == (0, 2)
    assert len(found) == 12


def test_a_profile_sorts_no_cells(spark, tmp_path):
    (tmp_path / "log.csv").mkdir()
    (tmp_path / "log.csv" / "part-0.csv").write_text("a,b,c\n")
    (tmp_path / "log.csv" / "part-1.csv").write_text('a,b,c\n\n"x, ""y""",NA,3\nz,1,2\n')
    profile = profile_csv(spark, str(tmp_path))
    assert "SortAggregate" not in profile._jdf.queryExecution().executedPlan().toString()
    read = spark.read.option("header", True).csv(f"{tmp_path}/log.csv/part-1.csv").first()
    assert [r["first_value"] for r in profile.orderBy("position").collect()] == [read["a"], None, "3"]


def test_a_file_in_parts_is_one_file(spark, data_dir, published):
    root, ending = f"{data_dir}/sf0.001", PUBLISHED["compressor_readings"][0]
    whole = {tuple(r) for r in profile_csv(spark, str(published)).collect()}
    header, *lines = (published / ending).read_text().splitlines(keepends=True)
    (published / ending).rename(published / "whole.txt")
    (published / ending).mkdir()
    for k, at in enumerate(range(0, len(lines), 100)):
        (published / ending / f"part-{k:05d}.csv").write_text("".join([header, *lines[at:at + 100]]))
    assert {tuple(r) for r in profile_csv(spark, str(published)).collect()} == whole
    rows, expected = (df.select("position", "row_no", "tp2") for df in (
        land(spark, str(published), "compressor_readings"), read_positioned(spark, root, "compressor_readings")))
    assert sorted(map(str, rows.collect())) == sorted(map(str, expected.collect()))


def test_only_plain_decimals_are_numbers(spark):
    texts = ["5d", "Infinity", "1,5", " 2.5 ", "-.5", "", None, "1e3", "NaN"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(plain_decimal(F.col("t")).alias("n")).collect()
    assert [r["n"] for r in rows] == [None, None, None, 2.5, -0.5, None, None, None, None]
