"""Generic shaping steps the loads are built from: rename, constants, defaults, conforming, unions.

Each one is a single ``select`` (or ``unionByName``), so it folds into the
surrounding projection and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """Keep only the mapped columns, renamed: ``{new_name: source column or expression}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(new) for new, src in mapping.items()])


def with_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Add constant columns (a fixed key, status or source tag)."""
    return df.select("*", *[F.lit(v).alias(k) for k, v in values.items()])


def drop_unmapped(df: DataFrame, key: str = "equipment_key") -> DataFrame:
    """Drop rows whose key lookup found nothing."""
    return df.where(F.col(key).isNotNull())


def with_defaults(df: DataFrame, defaults: dict[str, object], now: Column | None = None) -> DataFrame:
    """Fill columns the input omits with their declared default; columns present keep their values.

    A default of ``"now"`` means the load time (``now``, or the session's
    local time), as a zone-less timestamp. Explicit NULLs in present columns
    stay NULL, as an insert that names the column would keep them.
    """
    stamp = now if now is not None else F.localtimestamp()
    extra = []
    for name, value in defaults.items():
        if name in df.columns:
            continue
        extra.append((stamp.cast("timestamp_ntz") if value == "now" else F.lit(value)).alias(name))
    return df.select("*", *extra)


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, object] | None = None,
            now: Column | None = None) -> DataFrame:
    """Shape ``df`` as rows of a table: the table's columns in order, cast to its types.

    Columns the input lacks take their default, or NULL of the column's type.
    """
    filled = with_defaults(df, defaults or {}, now)
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in filled.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return filled.select(*cols)


def union_sparse(frames: list[DataFrame]) -> DataFrame:
    """Stack frames with different columns by name, padding with NULL and keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def head(df: DataFrame, n: int | None, order: list[str | Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (all rows when ``n`` is None or 0).

    ``orderBy().limit()`` plans as a top-k: each task keeps its own best
    ``n`` and only those are merged.
    """
    return df.orderBy(*order).limit(n) if n else df
