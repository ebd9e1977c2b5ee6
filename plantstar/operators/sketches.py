"""Approximate and sampling operators: distinct counts, quantiles, heavy hitters, group samples.

All of them aggregate map-side with bounded state per task, so a hot key or
a large table never concentrates in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 buckets gives a relative standard error near 0.8%.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def distinct_by_group(df: DataFrame, group: str, col: str, total_label: str) -> DataFrame:
    """Estimated distinct non-null ``col`` per ``group``, plus a ``total_label`` row.

    One HLL sketch is built per group; the overall estimate merges those
    sketches instead of scanning the data again.
    """
    per = df.where(F.col(col).isNotNull()).groupBy(group).agg(F.hll_sketch_agg(col, HLL_LG_K).alias("_s"))
    per = per.cache()
    groups = per.select(F.col(group).alias(group), F.hll_sketch_estimate("_s").alias(f"approx_{col}"))
    total = per.agg(F.hll_union_agg("_s").alias("_u")).select(
        F.lit(total_label).alias(group), F.coalesce(F.hll_sketch_estimate("_u"), F.lit(0)).alias(f"approx_{col}"))
    return groups.unionByName(total).withColumnRenamed(f"approx_{col}", "approx_vehicles")


def column_quantiles(tables: dict[str, tuple[DataFrame, list[str]]], probs: list[float]) -> DataFrame:
    """Per table and column: exact count of values and approximate quantiles.

    NULL and NaN are ignored. Each table is one pass: a wide aggregate with
    a quantile sketch per column, unstacked into one row per column.
    """
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    out = None
    for table, (df, cols) in tables.items():
        aggs = []
        for i, c in enumerate(cols):
            v = F.when(~F.isnan(F.col(c)), F.col(c))
            aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, probs, QUANTILE_ACCURACY).alias(f"q{i}")]
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(f"n{i}").alias("n"),
                                  *[F.col(f"q{i}")[j].alias(names[j]) for j in range(len(probs))])
                         for i, c in enumerate(cols)])
        part = df.agg(*aggs).select(F.inline(rows)).where(F.col("n") > 0)
        out = part if out is None else out.unionByName(part)
    return out


def heavy_hitters(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of all rows, with their shares.

    Counting is a map-side combined aggregate: each task ships one partial
    count per value it saw, so a value holding a third of the rows costs one
    record per task. The total comes from the same per-value counts.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).cache()
    total = counts.agg(F.sum("_n")).collect()[0][0] or 0
    if total == 0:
        return counts.select(col, F.lit(None).cast("double").alias("approx_share")).limit(0)
    return (counts.select(col, (F.col("_n") / F.lit(float(total))).alias("approx_share"))
            .where(F.col("approx_share") >= min_share))


def sample_groups(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows of a reproducible random subset of ``key`` values, each kept whole.

    A value is chosen when a seeded 64-bit hash of it, scaled to [0, 1),
    falls below ``fraction``: independent per value, the same at any
    partitioning, and no shuffle.
    """
    u = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) / F.lit(float(2 ** 53))
    return df.where(u < F.lit(fraction))
