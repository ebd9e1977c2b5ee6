"""Integrity checks that return violations as rows, and raw-data cleaning reports.

Parquet tables do not enforce NOT NULL, keys, foreign keys, domains or
widths, so each declared constraint is a query returning the rows that break
it. Every check is one aggregation or anti join per table, run in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantstar.config import SOURCE_ORDER, TEXT_WIDTHS, sensor_names
from plantstar.functions.columns import PLAIN_DECIMAL


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """(table_name, column_name, null_rows) for required columns holding NULLs (NaN is not NULL)."""
    parts = []
    for table, (df, cols) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(f"c{i}").alias("null_rows")) for i, c in enumerate(cols)])
        parts.append(counts.select(F.inline(rows)))
    return _union(parts).where(F.col("null_rows") > 0)


def check_unique(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """(table_name, key_columns, key_value, occurrences) for keys seen more than once.

    Rows with a NULL key part are not keys. The aggregation combines map-side,
    so a hot key costs one partial count per task.
    """
    parts = []
    for table, df, key in tables:
        present = F.lit(True)
        for k in key:
            present = present & F.col(k).isNotNull()
        value = F.concat_ws("|", *[F.col(k).cast("string") for k in key])
        parts.append(df.where(present).groupBy(value.alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                             "key_value", "occurrences"))
    return _union(parts)


def registry_natural_keys(registry: DataFrame) -> list[tuple[str, DataFrame, list[str]]]:
    """Natural-id keys of the registry: (source_system, id column) for each source's rows."""
    from plantstar.config import SOURCE_PRESETS
    out = []
    for src in SOURCE_ORDER:
        col = SOURCE_PRESETS[src]["id_column"]
        out.append(("asset_registry", registry.where(F.col(col).isNotNull()), ["source_system", col]))
    return out


@dataclass(frozen=True)
class Reference:
    """Every value of ``child.column`` must be one of ``parent.parent_column``.

    ``shown`` is what names a missing value to a reader, such as an asset's own
    id in place of a generated key; the value itself by default.
    """

    name: str
    child: DataFrame
    column: str
    parent: DataFrame
    parent_column: str
    shown: Column | None = None


def check_foreign_keys(references: list[Reference]) -> DataFrame:
    """(check_name, orphan_value, orphan_rows) for child values missing from their parent.

    Child values are counted per value first, so the anti join sees one row
    per distinct value rather than one per child row. NULLs are not orphans.
    """
    parts = []
    for ref in references:
        value = F.col(ref.column)
        shown = value if ref.shown is None else ref.shown
        counted = (ref.child.where(value.isNotNull()).groupBy(value.alias("_v"), shown.cast("string").alias("orphan_value"))
                   .agg(F.count(F.lit(1)).alias("orphan_rows")))
        keys = ref.parent.select(F.col(ref.parent_column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        parts.append(counted.join(keys, "_v", "left_anti").select(
            F.lit(ref.name).alias("check_name"), "orphan_value", "orphan_rows"))
    return _union(parts)


def check_domain(df: DataFrame, col: str, allowed: list[str], key: str) -> DataFrame:
    """Rows whose ``col`` is set and not one of ``allowed`` (exact, case-sensitive)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(allowed)).select(key, col)


def check_length(tables: dict[str, DataFrame], widths: dict[str, dict[str, int]] = TEXT_WIDTHS) -> DataFrame:
    """(table_name, column_name, value, length, width) for text longer than its declared width."""
    parts = []
    for table, cols in widths.items():
        df = tables[table]
        long = df.select(*[F.col(c).alias(c) for c in cols]).unpivot([], list(cols), "column_name", "value")
        width = F.element_at(F.create_map(*[x for c, w in cols.items() for x in (F.lit(c), F.lit(w))]),
                             F.col("column_name"))
        parts.append(long.where(F.col("value").isNotNull())
                     .select(F.lit(table).alias("table_name"), "column_name", "value",
                             F.length("value").alias("length"), width.alias("width"))
                     .where(F.col("length") > F.col("width")).distinct())
    return _union(parts)


def value_class(col: Column, is_text: bool) -> Column:
    """'null', 'nan', 'unparseable' or 'parsed' for one sensor value."""
    if not is_text:
        return F.when(col.isNull(), "null").when(F.isnan(col), "nan").otherwise("parsed")
    t = F.trim(col)
    return (F.when(col.isNull(), "null").when(F.lower(t) == "nan", "nan")
            .when(t.rlike(PLAIN_DECIMAL), "parsed").otherwise("unparseable"))


# Columns per aggregate in the wide one-pass summaries. Parquet is columnar, so
# several narrower scans read the same bytes as one wide scan, while each
# generated aggregate stays small enough to compile quickly.
COLUMNS_PER_PASS = 36


def sensor_text_rejects(readouts: DataFrame, sensors: list[str] | None = None) -> DataFrame:
    """Per truck sensor column (all, or ``sensors``): null, NaN, unparseable and parsed value counts.

    Sensors are counted in groups of columns, one aggregate (and one
    column-pruned scan) per group. Present, NaN and parsed values are counted;
    the other two counts follow from them.
    """
    types = {f.name: f.dataType.simpleString() for f in readouts.schema.fields}
    names = sensors or sensor_names()
    parts = []
    for start in range(0, len(names), COLUMNS_PER_PASS):
        group = names[start:start + COLUMNS_PER_PASS]
        counts, rows = [F.expr("count(*) AS n")], []
        for i, s in enumerate(group):
            col = f"sensor_{s}"
            counts.append(F.expr(f"count({col}) AS present{i}"))
            if types[col] == "string":
                kind = value_class(F.col(col), True)
                counts += [F.count_if(kind == "nan").alias(f"nan{i}"), F.count_if(kind == "parsed").alias(f"parsed{i}")]
                parsed = f"parsed{i}"
            else:
                counts.append(F.expr(f"count_if(isnan({col})) AS nan{i}"))
                parsed = f"present{i} - nan{i}"
            rows.append(f"struct('{s}' AS sensor, n - present{i} AS null_values, nan{i} AS nan_values, "
                        f"present{i} - nan{i} - ({parsed}) AS unparseable, {parsed} AS parsed)")
        parts.append(readouts.agg(*counts).selectExpr(f"inline(array({', '.join(rows)}))"))
    return _union(parts)


def dedupe(df: DataFrame) -> DataFrame:
    """Exact distinct rows (NULL equals NULL, NaN equals NaN)."""
    return df.distinct()
