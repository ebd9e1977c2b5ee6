"""CSV sources: headed comma-separated files read with declared schemas.

The truck data arrives as one folder of per-split files
(``<split>_operational_readouts.csv``, ``<split>_labels.csv``,
``train_tte.csv``, ...). Files are chosen by a case-insensitive name
fragment and each row keeps the split named by its file's prefix, so
readouts are only ever paired with labels of their own split.
"""

from __future__ import annotations

from collections import defaultdict
from csv import reader as parsed_lines
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstar.functions.columns import parse_text
from plantstar.operators.labels import attach_outcomes, vehicle_outcomes
from plantstar.sources.raw import RAW_SCHEMAS


@dataclass(frozen=True)
class CsvFile:
    """A headed CSV file: where it is, its size in bytes, its header as written and the line of its first record, if any.

    A large file may come in parts: a folder of the file's name that holds files
    named ``part-*``, in order and with the same header each. It counts as one
    file with one header.
    """

    path: str
    name: str
    size: int
    header: tuple[str, ...]
    first_record: str | None


def _first_lines(jvm, fs, path) -> tuple[str, str | None]:
    """The header line of a CSV file and the next line that is not blank."""
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
    header, record = lines.readLine() or "", lines.readLine()
    while record is not None and not record.strip():
        record = lines.readLine()
    lines.close()
    return header, record


def csv_files(spark: SparkSession, folder: str) -> list[CsvFile]:
    """The ``*.csv`` files of a folder in name order. Only their first lines are read."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*.csv")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.globStatus(pattern) or []:
        parts = [status]
        if status.isDirectory():
            parts = sorted((p for p in fs.listStatus(status.getPath()) if p.getPath().getName().startswith("part-")),
                           key=lambda part: part.getPath().getName())
        if not parts:
            continue
        first, record = _first_lines(jvm, fs, parts[0].getPath())
        # Parts without records have only a header.
        for part in parts[1:]:
            if record is not None:
                break
            record = _first_lines(jvm, fs, part.getPath())[1]
        header = tuple(next(parsed_lines([first.lstrip("\ufeff")]), []))
        size = sum(part.getLen() for part in parts) - (len(parts) - 1) * len(f"{first}\n".encode())
        found.append(CsvFile(status.getPath().toString(), status.getPath().getName(), size, header, record))
    return sorted(found, key=lambda file: file.name)


def csv_file_name() -> Column:
    """The name of the CSV file that a record is from; for a part, that of the whole file."""
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    whole = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    return F.when(F.startswith("_metadata.file_name", F.lit("part-")) & F.endswith(folder, F.lit(".csv")), whole).otherwise(
        F.col("_metadata.file_name"))


def read_positional(spark: SparkSession, files: list[CsvFile]) -> DataFrame:
    """Records of files that share a header, as text in columns ``c0``, ``c1``, ... in the order of the header."""
    schema = ", ".join(f"c{k} string" for k in range(len(files[0].header)))
    return spark.read.schema(schema).option("header", True).option("enforceSchema", True).csv([f.path for f in files])


def _without(schema: T.StructType, drop: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != drop])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             encoding: str = "UTF-8") -> DataFrame:
    """Read headed CSV files that share one header.

    With ``schema``, columns are found by their name in the header, in any
    order, and text that does not fit the declared type is NULL; a missing
    column raises ``ValueError``. Without it types are inferred (profiling only).
    """
    reader = spark.read.option("header", True).option("encoding", encoding).option("mode", "PERMISSIVE")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    rows = reader.csv(path)
    missing = [f.name for f in schema if f.name not in rows.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return rows.select(*(parse_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema))


def read_family(spark: SparkSession, folder: str, fragment: str, schema: T.StructType) -> DataFrame:
    """Rows of every ``*.csv`` file in ``folder`` whose name contains ``fragment`` (any case).

    Adds ``split``: the file name up to its first underscore. Files that share a
    header are read by one scan, however many they are.
    """
    by_header = defaultdict(list)
    for file in csv_files(spark, folder):
        if fragment.lower() in file.name.lower():
            by_header[file.header].append(file)
    if not by_header:
        raise ValueError(f"{folder} has no file named *{fragment}*.csv")
    parts = []
    for header, files in by_header.items():
        missing = [f.name for f in schema if f.name not in header]
        if missing:
            raise ValueError(f"{files[0].path} has no column {', '.join(missing)}")
        split = F.substring_index(F.lower(csv_file_name()), "_", 1).alias("split")
        parts.append(read_positional(spark, files).select(
            *(parse_text(F.col(f"c{header.index(f.name)}"), f.dataType).alias(f.name) for f in schema), split))
    return reduce(DataFrame.unionByName, parts)


def read_split_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The readout, label and time-to-event families of a truck folder, each with its split."""
    return {
        "readouts": read_family(spark, folder, "operational_readouts", _without(RAW_SCHEMAS["fleet_readouts"], "split")),
        "labels": read_family(spark, folder, "labels", _without(RAW_SCHEMAS["fleet_labels"], "split")),
        "tte": read_family(spark, folder, "tte", RAW_SCHEMAS["fleet_tte"]).drop("split"),
    }


def readouts_with_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every readout of the folder with its vehicle's outcome from files of the same split."""
    fam = read_split_folder(spark, folder)
    outcomes = vehicle_outcomes(fam["labels"], fam["tte"])
    return attach_outcomes(fam["readouts"], outcomes).select(
        "vehicle_id", "split", F.col("time_step").alias("time_step_raw"), "has_failed")


LABEL_TEXT_SCHEMA = T.StructType([T.StructField("vehicle_id", T.LongType()), T.StructField("split", T.StringType()),
                                  T.StructField("class_label", T.StringType())])


def read_labels_latin1(spark: SparkSession, path: str) -> DataFrame:
    """Read a Latin-1 label file whose ``class_label`` may hold text that is not a whole number.

    ``class_label`` is parsed after trimming (NULL when it is not a whole
    number); ``rejected`` marks non-empty text that failed to parse. No row
    is dropped.
    """
    raw = read_csv(spark, path, LABEL_TEXT_SCHEMA, encoding="ISO-8859-1")
    text = F.trim(F.col("class_label"))
    parsed = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))
    rejected = (F.coalesce(text, F.lit("")) != "") & parsed.isNull()
    return raw.select("vehicle_id", "split", parsed.alias("class_label"), rejected.alias("rejected"))
