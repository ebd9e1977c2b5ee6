"""Block-split ordered operators against plain single-key computations, with a hot key."""

import random
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from plantstar.operators import sequences as S
from plantstar.session import checkpoint_root


def _frame(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 5)
        flag = None if rnd.random() < 0.05 else rnd.random() < 0.4
        value = None if rnd.random() < 0.1 else rnd.random()
        rows.append((key, i, flag, value))
    return rows, spark.createDataFrame(rows, "k long, t long, f boolean, v double")


def test_runs_match_brute_force(spark):
    rows, df = _frame(spark)
    got = sorted(tuple(r) for r in S.runs(df, ["k"], "t", "f").select("k", "start", "end", "length").collect())
    want = []
    for k in {r[0] for r in rows}:
        run = None
        for _, t, f, _ in sorted(r for r in rows if r[0] == k):
            if f:
                run = [k, t, t, 1] if run is None else [k, run[1], t, run[3] + 1]
            elif run is not None:
                want.append(tuple(run))
                run = None
        if run is not None:
            want.append(tuple(run))
    assert got == sorted(want)


def test_rolling_mean_small_chunks(spark):
    rows, df = _frame(spark)
    got = {r["t"]: (r["rolling_v"], r["window_rows"])
           for r in S.rolling_mean(df, ["k"], "t", "v", 5, chunk_rows=7).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "f", "v"]).sort_values("t")
    for k, g in pdf.groupby("k"):
        means = g["v"].rolling(5, min_periods=1).mean().tolist()
        counts = list(range(1, len(g) + 1))
        for (t, m, c) in zip(g["t"], means, counts):
            gm, gc = got[t]
            assert gc == min(c, 5)
            assert (gm is None and pd.isna(m)) or abs(gm - m) < 1e-12


def test_previous_row_crosses_blocks(spark):
    rows, df = _frame(spark)
    blocked = S.with_blocks(df, ["k"], ["t"], blocks=6)
    got = {r["t"]: r["prev_t"] for r in S.with_previous(blocked, ["k"], "t", ["v"]).collect()}
    last = {}
    for k, t, _, _ in sorted(rows, key=lambda r: r[1]):
        assert got[t] == last.get(k)
        last[k] = t


def test_fill_forward_reaches_back_over_blocks(spark):
    rows, df = _frame(spark)
    sparse = df.select("k", "t", "f", F.when(F.col("t") % 23 == 0, F.col("v")).alias("v"))
    blocked = S.with_blocks(sparse, ["k"], ["t"], blocks=9)
    got = {r["t"]: (r["f"], r["v"]) for r in S.fill_forward(blocked, ["k"], "t", ["f", "v"]).collect()}
    last = {}
    for k, t, f, v in rows:
        before = last.get(k, (None, None))
        last[k] = (before[0] if f is None else f, before[1] if v is None or t % 23 else v)
        assert got[t] == last[k]


def test_blocks_need_no_stored_copy(spark):
    _, df = _frame(spark)
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.rglob("*"))
    assert S.runs(df, ["k"], "t", "f").count() > 0
    assert set(folder.rglob("*")) == before


def test_late_rows(spark):
    data = [(1, 0, 10), (1, 1, 20), (1, 2, 15), (2, 3, 5), (1, 4, 25), (1, 5, 19), (2, 6, 4)]
    df = spark.createDataFrame(data, "k long, pos long, ts long")
    got = sorted((r["pos"], r["_ahead"]) for r in S.late_rows(df, ["k"], "pos", "ts").collect())
    assert got == [(2, 20), (5, 25), (6, 5)]


def test_next_flagged_suffix_min(spark):
    rows, df = _frame(spark)
    df = df.fillna({"f": False})
    got = {r["t"]: r["nf"] for r in S.next_flagged(df, ["k"], "t", "f", "nf").collect()}
    for k in {r[0] for r in rows}:
        mine = sorted((t, bool(f)) for kk, t, f, _ in rows if kk == k)
        for i, (t, _) in enumerate(mine):
            later = [u for u, f in mine[i:] if f]
            assert got[t] == (later[0] if later else None)


def test_hot_key_spreads_over_blocks(spark):
    # One key holds 80% of the rows; its rows must not land in a single block.
    df = spark.range(20000).select(F.when(F.col("id") % 5 == 0, F.col("id") % 7).otherwise(F.lit(1)).alias("k"),
                                   F.col("id").alias("t"))
    blocked = S.with_blocks(df, ["k"], ["t"], blocks=8)
    sizes = [r["count"] for r in blocked.where(F.col("k") == 1).groupBy(S.BLOCK).count().collect()]
    assert len(sizes) >= 6 and max(sizes) < 0.25 * 20000
    ranked = S.with_rank(blocked, ["k"], ["t"])
    hot = df.where(F.col("k") == 1).count()
    assert ranked.where(F.col("k") == 1).agg(F.max("_rank"), F.count_distinct("_rank")).collect()[0][:] == (hot - 1, hot)
