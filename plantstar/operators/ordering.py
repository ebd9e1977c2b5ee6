"""Ordinals and surrogate keys without a single-task global window.

A ``row_number()`` over the whole table runs in one task. These helpers give
the same consecutive numbering with a distributed sort: the sorted data keeps
its range partitions, each partition numbers its own rows, and a table with
one row per partition supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantstar.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def with_sequence(df: DataFrame, order: list[str | Column], name: str, start: int | Column = 0) -> DataFrame:
    """Number rows consecutively from ``start`` in ``order`` (ties broken arbitrarily).

    The sorted frame is checkpointed so that its partitioning is fixed before
    the per-partition counts are taken; the counts table has one row per
    partition and is broadcast.
    """
    ordered = cut_lineage(df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"),
                                                     F.monotonically_increasing_id().alias("_mid")))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    seq = start_col + F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    return ordered.join(F.broadcast(offsets), "_part").select(*df.columns, seq.alias(name))
