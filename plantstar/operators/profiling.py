"""Profiling of raw tables: shapes, types, null counts, per-file summaries and row counts."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstar.sources.csv import csv_file_name, csv_files, read_positional


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Columns per aggregate: parquet is columnar, so narrower scans read the same
# bytes as one wide scan while each generated aggregate stays small.
COLUMNS_PER_PASS = 48


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type, table rows, column count, nulls.

    The counts come from aggregations over groups of columns; the schema
    facts are literals, so an empty table still lists its columns.
    """
    fields = df.schema.fields
    parts = []
    for start in range(0, len(fields), COLUMNS_PER_PASS):
        group = list(enumerate(fields))[start:start + COLUMNS_PER_PASS]
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(f"`{f.name}`").alias(f"_n{i}") for i, f in group]
        rows = ", ".join(f"struct({_text(f.name)} AS column_name, {i + 1} AS position, "
                         f"{_text(f.dataType.simpleString())} AS data_type, _rows - _n{i} AS null_count)" for i, f in group)
        parts.append(df.agg(*aggs).selectExpr("_rows", f"inline(array({rows}))"))
    return _union(parts).select(F.lit(name).alias("table_name"), "column_name", "position", "data_type",
                                F.col("_rows").alias("row_count"), F.lit(len(fields)).alias("column_count"), "null_count")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``profile_table`` for several tables, stacked."""
    return _union([profile_table(n, df) for n, df in tables.items()])


def _with_facts(df: DataFrame, facts: list[Column]) -> DataFrame:
    """One row per struct of facts about the table's columns, also for an empty table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.inline(F.array(*facts)))


def type_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns per (table, Spark type) of the given tables."""
    parts = []
    for name, df in tables.items():
        types = Counter(f.dataType.simpleString() for f in df.schema)
        parts.append(_with_facts(df, [F.struct(F.lit(name).alias("table_name"), F.lit(t).alias("data_type"),
                                               F.lit(n).alias("column_count")) for t, n in types.items()]))
    return _union(parts)


def split_files(files: dict[str, DataFrame]) -> DataFrame:
    """Per truck source file (a table and split): rows, vehicles, columns and first names.

    ``files`` maps a file-name suffix to its table; tables with a ``split``
    column are split into one file per split value, named
    ``<split>_<suffix>``, others are a single file named by the suffix.
    """
    parts = []
    for suffix, df in files.items():
        cols = [c for c in df.columns if c != "split"]
        first = ",".join(cols[:5])
        if "split" in df.columns:
            name = F.concat(F.col("split"), F.lit("_" + suffix))
            grouped = df.groupBy(name.alias("file_name"))
        else:
            grouped = df.groupBy(F.lit(suffix).alias("file_name"))
        parts.append(grouped.agg(F.count(F.lit(1)).alias("row_count"),
                                 F.count_distinct("vehicle_id").alias("vehicle_count"))
                     .select("file_name", "row_count", "vehicle_count", F.lit(len(cols)).alias("column_count"),
                             F.lit(first).alias("first_columns")))
    return _union(parts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per table; an empty table gives 0."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
                   for n, df in tables.items()])


def sensor_columns(df: DataFrame, limit: int | None, prefix: str = "sensor_") -> DataFrame:
    """(position, sensor): the first ``limit`` sensor columns (all when None) in stored order."""
    names = [c[len(prefix):] for c in df.columns if c.startswith(prefix)]
    names = names if limit is None else names[:limit]
    if not names:
        return df.sparkSession.createDataFrame([], "position int, sensor string")
    return _with_facts(df, [F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("sensor"))
                            for i, n in enumerate(names)])


NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
MISSING = ["", "NA", "NaN"]


def profile_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of every CSV file in a folder whose schema nobody declared, one row each.

    ``data_type`` is ``int64`` if every value is a whole number, ``float64`` if
    every value is a number or missing, else ``str``. It is a maximum over all
    values, so tasks combine their findings and one odd value at the end of a
    file counts. Files that share a header are read by one scan, whose cells are
    only counted, never sorted; first values come from each file's first record.
    A blank header is named by its position; a file without records has type
    ``str`` throughout.
    """
    by_header = defaultdict(list)
    for file in csv_files(spark, folder):
        by_header[file.header].append(file)
    if not by_header:
        return spark.createDataFrame([], FILE_PROFILE)
    parts = []
    for header, files in by_header.items():
        value = F.col("value")
        missing = value.isNull() | value.isin(MISSING)
        kind = F.when(value.rlike(WHOLE_NUMBER), 0).when(missing | value.rlike(NUMBER), 1).otherwise(2)
        columns = [f"c{k}" for k in range(len(header))]
        cells = (read_positional(spark, files).select(csv_file_name().alias("file_name"), F.array(*columns).alias("record"))
                 .select("file_name", F.posexplode("record").alias("column", "value")))
        found = cells.groupBy("file_name", "column").agg(
            F.count("*").alias("row_count"), F.count_if(missing).alias("missing"), F.max(kind).alias("kind"))
        record = F.from_csv("line", F.lit(", ".join(f"{c} string" for c in columns)))
        first = (spark.createDataFrame([(f.name, f.first_record) for f in files], "file_name string, line string")
                 .select("file_name", record.alias("record"))
                 .select("file_name", F.posexplode(F.array(*(f"record.{c}" for c in columns))).alias("column", "value"))
                 .select("file_name", "column", F.when(~missing, value).alias("first_value")))
        # One row per file and column.
        names = spark.createDataFrame([(f.name, k, h or f"Unnamed: {k}", len(header), f.size / (1 << 20))
                                       for f in files for k, h in enumerate(header)],
                                      "file_name string, column int, column_name string, column_count int, size_mb double")
        parts.append(names.join(first, ["file_name", "column"]).join(found, ["file_name", "column"], "left"))
    types = F.element_at(F.array(F.lit("int64"), F.lit("float64"), F.lit("str")), F.coalesce("kind", F.lit(2)) + 1)
    nothing = F.lit(0).cast("long")
    return _union(parts).select(
        "file_name", (F.col("column") + 1).alias("position"), "column_name", types.alias("data_type"),
        F.coalesce("row_count", nothing).alias("row_count"), "column_count", F.coalesce("missing", nothing).alias("missing"),
        "first_value", "size_mb")


FILE_PROFILE = ("file_name string, position int, column_name string, data_type string, row_count long, column_count int, "
                "missing long, first_value string, size_mb double")


def column_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: rows, values that are not null, and their total.

    The total is the sum of numbers other than NaN or the count of trues, NULL
    for other types and where there is no number.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count("*").alias("rows")]
        for k, f in enumerate(df.schema):
            value = F.col(f"`{f.name}`")
            numbers = F.when(~F.isnan(value), value) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else value
            if isinstance(f.dataType, T.BooleanType):
                numbers = value.cast("int")
            summed = isinstance(f.dataType, (T.NumericType, T.BooleanType))
            total = F.sum(numbers).cast("double") if summed else F.first(F.lit(None).cast("double"))
            aggs += [F.count(value).alias(f"filled{k}"), total.alias(f"total{k}")]
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.col("rows").alias("row_count"),
                         F.col(f"filled{k}").alias("filled"), F.col(f"total{k}").alias("total"))
                for k, f in enumerate(df.schema)]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    return _union(parts)
