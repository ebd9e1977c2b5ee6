import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from plantstar.operators import models, sketches


def test_regime_clusters_fixed_point(spark):
    rnd = random.Random(5)
    pts = [(rnd.gauss(c, 0.3), rnd.gauss(c * 2, 0.3), rnd.gauss(-c, 0.3)) for c in (0, 5, 10) for _ in range(60)]
    df = spark.createDataFrame(pts, "a double, b double, c double")
    out = models.regime_clusters(df, ["a", "b", "c"], 3).collect()
    cents = {r["cluster"]: (r["centroid_a"], r["centroid_b"], r["centroid_c"]) for r in out}
    assert len(cents) == 3
    for r in out:
        d = {k: sum((x - y) ** 2 for x, y in zip((r["a"], r["b"], r["c"]), v)) for k, v in cents.items()}
        assert min(d, key=lambda k: (d[k], k)) == r["cluster"]


def test_sample_groups_whole_and_stable(spark):
    df = spark.range(2000).select((F.col("id") % 300).alias("g"), F.col("id"))
    a = sketches.sample_groups(df, "g", 0.2, 11)
    b = sketches.sample_groups(df.repartition(7), "g", 0.2, 11)
    ga = {r[0] for r in a.select("g").distinct().collect()}
    assert ga == {r[0] for r in b.select("g").distinct().collect()}
    full = {r["g"]: r["count"] for r in df.groupBy("g").count().collect()}
    assert all(full[g] == n for g, n in ((r["g"], r["count"]) for r in a.groupBy("g").count().collect()))
    assert abs(len(ga) - 60) <= 3 * (300 * 0.2 * 0.8) ** 0.5 + 1


def test_heavy_hitters_and_distinct(spark):
    rows = [("A",)] * 50 + [("B",)] * 30 + [(f"u{i}",) for i in range(20)]
    df = spark.createDataFrame(rows, "u string").withColumn("s", F.lit("x"))
    hh = {r["u"]: r["approx_share"] for r in sketches.heavy_hitters(df, "u", 0.05).collect()}
    assert hh == {"A": 0.5, "B": 0.3}
    est = {r["s"]: r["approx_vehicles"] for r in sketches.distinct_by_group(df, "s", "u", "all").collect()}
    assert est == {"x": 22, "all": 22}


def test_logistic_model_scores_in_a_session_that_observed_a_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    rows = spark.createDataFrame([(float(i), float(i > 5)) for i in range(12)], "x double, label double")
    scored = models.fit_and_score(rows, rows, ["x"], keep=["x"], kind="logistic")
    chance = {r["x"]: r["probability"] for r in scored.collect()}
    assert len(chance) == 12 and chance[0.0] < 0.5 < chance[11.0]
