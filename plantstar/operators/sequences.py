"""Ordered per-asset computations that stay parallel when one asset dominates.

A window ``PARTITION BY asset ORDER BY time`` sends all rows of an asset to
one task; if one pump or truck holds a third of the data, that task holds a
third of the data. These operators first cut the large assets into *blocks*,
ranges of the order column, so a hot asset spreads over many tasks while
each block stays one task's worth of rows. Windows then run per (asset,
block); the few values that cross a block boundary (row counts, the last
row, a running maximum) come from a small table with one row per (asset,
block), which is itself processed with a window per asset over its blocks.

A row's block follows from its own values, so a recomputed task puts it into
the same one and nothing has to be stored in between.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = "_blk"


def _as_number(df: DataFrame, column: str) -> F.Column:
    """A double that never falls where ``column`` (a number, a time, or a struct that begins with one) rises."""
    kind, value = df.schema[column].dataType, F.col(column)
    while isinstance(kind, T.StructType):
        kind, value = kind[0].dataType, value.getField(kind[0].name)
    if isinstance(kind, T.TimestampNTZType):
        value = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), value)
    # NULL sorts first.
    return F.coalesce(value.cast("double"), F.lit(float("-inf")))


def with_blocks(df: DataFrame, keys: list[str], order: list[str], blocks: int | None = None) -> DataFrame:
    """Tag rows with ``_blk``, a block number that rises with ``order`` within each key.

    A key with more than its share of the rows (one part in ``blocks``, by
    default the number of shuffle partitions) is cut at quantiles of the first
    ``order`` column; there are fewer such keys than blocks. All others are one
    block each. A frame that has its blocks already keeps them.
    """
    if BLOCK in df.columns:
        return df
    n = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seen = Observation()
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).observe(seen, F.sum("_n").alias("rows"))
    largest = sizes.orderBy(F.desc("_n")).limit(n).collect()
    hot = [tuple(r)[:-1] for r in largest if r["_n"] * n > seen.get["rows"]]
    if not hot or n == 1:
        return df.withColumn(BLOCK, F.lit(0))
    marks = df.sparkSession.createDataFrame(hot, df.select(*keys).schema).withColumn("_hot", F.lit(True))
    tagged = df.withColumn("_at", _as_number(df, order[0])).join(F.broadcast(marks), keys, "left")
    cuts = tagged.where("_hot").agg(F.percentile_approx("_at", [i / n for i in range(1, n)], max(10_000, 10 * n))).first()[0]
    splits = [-float("inf"), *sorted({c for c in cuts if abs(c) < float("inf")} or {0.0}), float("inf")]
    # NaN sorts last and gets the last block.
    cut = Bucketizer(splits=splits, inputCol="_at", outputCol="_cut", handleInvalid="keep").transform(tagged)
    return cut.select(*df.columns, F.when(F.col("_hot"), F.col("_cut").cast("int")).otherwise(0).alias(BLOCK))


def _block_window(keys: list[str], order: list[str]):
    return Window.partitionBy(*keys, BLOCK).orderBy(*order)


def with_rank(df: DataFrame, keys: list[str], order: list[str], name: str = "_rank") -> DataFrame:
    """0-based rank of each row within its key in ``order`` (rows must be blocked, order unique)."""
    local = F.row_number().over(_block_window(keys, order)) - 1
    counts = df.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*keys, BLOCK, F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return df.withColumn("_local", local).join(offsets, [*keys, BLOCK]).withColumn(
        name, F.col("_off") + F.col("_local")).drop("_local", "_off")


def with_previous(df: DataFrame, keys: list[str], order: str, cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>`` for each of ``order`` and ``cols``: the values of the key's previous row.

    Rows must be blocked and ``order`` unique within a key. The previous row
    of a block's first row is the last row of the key's nearest earlier block.
    """
    carried = [order, *cols]
    w = _block_window(keys, [order])
    local = df.select("*", *[F.lag(c).over(w).alias(f"_l_{c}") for c in carried],
                      (F.row_number().over(w) == 1).alias("_first"))
    tails = df.groupBy(*keys, BLOCK).agg(F.max_by(F.struct(*carried), F.col(order)).alias("_tail"))
    handover = tails.select(*keys, BLOCK, F.lag("_tail").over(Window.partitionBy(*keys).orderBy(BLOCK)).alias("_h"))
    out = local.join(handover, [*keys, BLOCK], "left")
    for c in carried:
        out = out.withColumn(prefix + c, F.when(F.col("_first"), F.col(f"_h.{c}")).otherwise(F.col(f"_l_{c}")))
    return out.drop("_first", "_h", *[f"_l_{c}" for c in carried])


def runs(df: DataFrame, keys: list[str], order: str, flag: str) -> DataFrame:
    """Maximal runs of consecutive rows (per key, in ``order``) where ``flag`` is true.

    Returns keys, start and end ``order`` values and the run length. A row
    whose flag is false or NULL ends a run. Uses the gaps-and-islands rule:
    within a run, rank among all rows minus rank among flagged rows is
    constant.
    """
    on = F.count_if(F.col(flag))
    blocked = with_blocks(df.select(*keys, order, flag), keys, [order])
    w = _block_window(keys, [order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Rows less flagged rows: constant along a run.
    off = blocked.select("*", (F.count(F.lit(1)).over(w) - on.over(w)).alias("_off")).where(F.col(flag))
    before = (blocked.groupBy(*keys, BLOCK).agg((F.count(F.lit(1)) - on).alias("_n"))
              .select(*keys, BLOCK, F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(
                  Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")))
    return (off.join(before, [*keys, BLOCK]).groupBy(*keys, (F.col("_before") + F.col("_off")).alias("_island"))
            .agg(F.min(order).alias("start"), F.max(order).alias("end"), F.count(F.lit(1)).alias("length"))
            .drop("_island"))


def rolling_mean(df: DataFrame, keys: list[str], order: str, value: str, rows: int,
                 chunk_rows: int = 100_000) -> DataFrame:
    """Mean of non-null ``value`` over each row and the key's ``rows - 1`` preceding rows.

    Adds ``rolling_<value>`` and ``window_rows``. Each key's rows are ranked
    and cut into chunks of ``chunk_rows``; a chunk also receives the last
    ``rows - 1`` rows of the chunk before it as context, so a window never
    needs a whole key in one task.
    """
    ranked = with_rank(with_blocks(df, keys, [order]), keys, [order], "_rank").drop(BLOCK)
    chunk = F.floor(F.col("_rank") / chunk_rows)
    own = ranked.withColumn("_chunk", chunk).withColumn("_ctx", F.lit(False))
    ctx = (ranked.where((F.col("_rank") % chunk_rows) >= chunk_rows - (rows - 1))
           .withColumn("_chunk", chunk + 1).withColumn("_ctx", F.lit(True)))
    w = Window.partitionBy(*keys, "_chunk").orderBy("_rank").rowsBetween(-(rows - 1), 0)
    return (own.unionByName(ctx)
            .withColumn(f"rolling_{value}", F.avg(value).over(w))
            .withColumn("window_rows", F.least(F.col("_rank") + 1, F.lit(rows)).cast("int"))
            .where(~F.col("_ctx")).drop("_chunk", "_ctx", "_rank"))


def _prefix(df: DataFrame, keys: list[str], order: str, value: str | F.Column, name: str, include_current: bool,
            fold: Callable[[str], F.Column], join: Callable[[str, str], F.Column]) -> DataFrame:
    """Add ``name``: ``fold`` of ``value`` over the key's rows up to each row in ``order``.

    Taken within blocks and carried across blocks with a window per key over
    the per-block results; ``join`` puts the two together.
    """
    v = F.col(value) if isinstance(value, str) else value
    blocked = with_blocks(df.withColumn("_v", v), keys, [order])
    added = [] if BLOCK in df.columns else [BLOCK]
    upper = Window.currentRow if include_current else -1
    w = _block_window(keys, [order]).rowsBetween(Window.unboundedPreceding, upper)
    local = blocked.withColumn("_run", fold("_v").over(w))
    per_block = blocked.groupBy(*keys, BLOCK).agg(fold("_v").alias("_all"))
    before = per_block.select(*keys, BLOCK, fold("_all").over(
        Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    return (local.join(before, [*keys, BLOCK], "left")
            .withColumn(name, join("_run", "_prior")).drop("_run", "_prior", "_v", *added))


def prefix_max(df: DataFrame, keys: list[str], order: str, value: str | F.Column, name: str,
               include_current: bool = True) -> DataFrame:
    """Add ``name``: the greatest ``value`` over the key's rows up to this one in ``order``.

    With ``include_current`` false only strictly earlier rows count.
    """
    return _prefix(df, keys, order, value, name, include_current, F.max, F.greatest)


def prefix_sum(df: DataFrame, keys: list[str], order: str, value: str | F.Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this one in ``order``."""
    return _prefix(df, keys, order, value, name, True, F.sum,
                   lambda run, prior: F.coalesce(run, F.lit(0)) + F.coalesce(prior, F.lit(0)))


def late_rows(df: DataFrame, keys: list[str], order: str, ts: str) -> DataFrame:
    """Rows whose ``ts`` is below the greatest ``ts`` of an earlier row (in ``order``) of the same key.

    Adds ``_ahead``: that greatest earlier ``ts``.
    """
    ahead = prefix_max(df, keys, order, ts, "_ahead", include_current=False)
    return ahead.where(F.col("_ahead") > F.col(ts))


def latest(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """Each key's row with the greatest ``order`` (an aggregate, so it combines map-side)."""
    best = F.max_by(F.struct(order, *cols), F.col(order))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c)
                                                                     for c in [order, *cols]])


def fill_forward(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """Replace each NULL in ``cols`` by the column's latest value in the key's earlier rows, however far back.

    Rows without an earlier value keep their NULL. Rows that share key and ``order`` must be equal.
    """
    blocked = with_blocks(df, keys, [order])
    w = _block_window(keys, [order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    others = [c for c in blocked.columns if c not in cols]
    local = blocked.select(*others, *[F.last(c, ignorenulls=True).over(w).alias(c) for c in cols])
    ends = blocked.groupBy(*keys, BLOCK).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols])
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, BLOCK, *[F.last(c, ignorenulls=True).over(earlier).alias(f"_p_{c}") for c in cols])
    filled = {c: F.coalesce(c, f"_p_{c}") for c in cols}
    return local.join(carried, [*keys, BLOCK], "left").select(*[filled.get(c, F.col(c)).alias(c) for c in df.columns])


def next_flagged(df: DataFrame, keys: list[str], order: str, flag: str, name: str = "next_flagged") -> DataFrame:
    """Add ``name``: the smallest ``order`` at or after each row (same key) among rows where ``flag`` is true.

    A suffix minimum: taken within blocks, and carried from later blocks with
    a window per key over the per-block minima.
    """
    blocked = with_blocks(df, keys, [order])
    marked = F.when(F.col(flag), F.col(order))
    w = _block_window(keys, [order]).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    local = blocked.withColumn("_own", F.min(marked).over(w))
    block_min = blocked.groupBy(*keys, BLOCK).agg(F.min(marked).alias("_bmin"))
    after = block_min.select(*keys, BLOCK, F.min("_bmin").over(
        Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    return (local.join(after, [*keys, BLOCK], "left")
            .withColumn(name, F.coalesce("_own", "_later")).drop("_own", "_later", BLOCK))
