"""Failure models on Spark ML: classifiers, an unsupervised anomaly score and regime clusters.

Training and scoring run as Spark ML pipelines, distributed over the
partitions of the training table; nothing is collected to the driver except
the fitted model parameters.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantstar.session import fresh_dir

SEED = 17


def _classifier(numeric: list[str], categorical: list[str] | None = None, depth: int = 4,
                rounds: int = 60, kind: str = "gbt") -> Pipeline:
    """Median imputation, one-hot categories, then gradient-boosted trees or a logistic regression.

    Trees suit thresholds and interactions (the machine's failure modes);
    the logistic model, on standardised features, suits signals that shift
    smoothly with failure and generalises better from few examples.
    """
    categorical = categorical or []
    imputed = [f"{c}__i" for c in numeric]
    stages = [Imputer(inputCols=numeric, outputCols=imputed, strategy="median")]
    encoded = []
    for c in categorical:
        stages += [StringIndexer(inputCol=c, outputCol=f"{c}__x", handleInvalid="keep"),
                   OneHotEncoder(inputCol=f"{c}__x", outputCol=f"{c}__v", handleInvalid="keep")]
        encoded.append(f"{c}__v")
    stages.append(VectorAssembler(inputCols=imputed + encoded, outputCol="raw_features", handleInvalid="keep"))
    if kind == "logistic":
        stages += [StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
                   LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01)]
    else:
        stages.append(GBTClassifier(labelCol="label", featuresCol="raw_features", maxDepth=depth, maxIter=rounds,
                                    seed=SEED))
    return Pipeline(stages=stages)


def _all_null_safe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Columns that are entirely NULL in training get a 0 so the imputer has a median."""
    counts = df.agg(*[F.count(c).alias(c) for c in cols]).collect()[0].asDict()
    for c, n in counts.items():
        if n == 0:
            df = df.withColumn(c, F.lit(0.0))
    return df


def fit(train: DataFrame, numeric: list[str], categorical: list[str] | None = None, depth: int = 4, rounds: int = 60,
        kind: str = "gbt") -> PipelineModel:
    """A failure model learnt from ``train``, which needs ``label``."""
    # Boosting rounds rescan the training rows: keep them cached instead of recomputing their lineage.
    train = _all_null_safe(train, numeric).persist()
    try:
        model = _classifier(numeric, categorical, depth, rounds, kind).fit(train)
    finally:
        train.unpersist()
    if kind != "logistic":
        return model
    # A fitted logistic regression holds on to its session, which cannot be sent to tasks; the stored model does not.
    folder = fresh_dir(train.sparkSession, "failure-model")
    model.save(folder)
    return PipelineModel.load(folder)


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``rows`` and each row's ``probability`` of failure."""
    return model.transform(rows).select(*keep, vector_to_array("probability")[1].alias("probability"))


def fit_and_score(train: DataFrame, unseen: DataFrame, numeric: list[str], categorical: list[str] | None = None,
                  keep: list[str] | None = None, depth: int = 4, rounds: int = 60, kind: str = "gbt") -> DataFrame:
    """Fit on ``train`` (needs ``label``) and return ``keep`` columns plus ``probability`` for ``unseen``."""
    return score(fit(train, numeric, categorical, depth, rounds, kind), unseen, keep or [])


def mill_features(mill: DataFrame) -> DataFrame:
    """Machine-cycle features: measures, type, and the physical quantities the failure rules use."""
    rpm = F.col("rotational_speed_rpm").cast("double")
    return mill.select(
        "udi", F.col("machine_failure").cast("double").alias("label"),
        F.upper(F.trim(F.col("product_type"))).alias("ptype"),
        "air_temperature_k", "process_temperature_k", rpm.alias("rpm"), "torque_nm",
        F.col("tool_wear_min").cast("double").alias("wear"),
        (F.col("process_temperature_k") - F.col("air_temperature_k")).alias("temp_diff"),
        (F.col("torque_nm") * rpm * F.lit(0.10471975511965977)).alias("power"),
        (F.col("tool_wear_min") * F.col("torque_nm")).alias("strain"))


MILL_NUMERIC = ["air_temperature_k", "process_temperature_k", "rpm", "torque_nm", "wear", "temp_diff", "power",
                "strain"]


def anomaly_scores(readings: DataFrame, unit: str, signals: list[str]) -> DataFrame:
    """Unsupervised per-reading score: root-mean-square robust z-score against the unit's own levels.

    For each unit and signal the median and interquartile range come from a
    quantile sketch (a map-side combined aggregate, so a hot unit does not
    concentrate); z = (x - median) / IQR, and a reading's score is the root
    mean square of z over its present signals (a robust distance with a
    diagonal covariance), 0 when none is present.
    """
    stats = readings.groupBy(unit).agg(*[
        F.percentile_approx(F.when(~F.isnan(F.col(s)), F.col(s)), [0.25, 0.5, 0.75], 1000).alias(f"_q_{s}")
        for s in signals])
    joined = readings.join(stats, unit, "left")
    zs = []
    for s in signals:
        q = F.col(f"_q_{s}")
        spread = F.greatest(q[2] - q[0], F.lit(1e-9))
        zs.append(F.abs(F.col(s) - q[1]) / spread)
    total = sum((F.coalesce(z * z, F.lit(0.0)) for z in zs), F.lit(0.0))
    present = sum((F.when(z.isNotNull(), 1).otherwise(0) for z in zs), F.lit(0))
    score = F.coalesce(F.sqrt(F.try_divide(total, present.cast("double"))), F.lit(0.0))
    return joined.withColumn("score", score).drop(*[f"_q_{s}" for s in signals])


def regime_clusters(points: DataFrame, features: list[str], k: int = 3, seed: int = SEED) -> DataFrame:
    """K-means regimes run to a fixed point: adds ``cluster`` and each cluster's centroid.

    Lloyd iterations run until no centre moves (tolerance 0), so every point
    sits with its nearest centroid and each centroid is its points' mean; the
    reported centroids are recomputed exactly from the final assignment.
    """
    # Lloyd iterations rescan the points many times: keep them cached instead of recomputing their lineage.
    vec = VectorAssembler(inputCols=features, outputCol="_f").transform(points).persist()
    kmeans, iterations = KMeans(k=k, seed=seed, tol=0.0, featuresCol="_f", predictionCol="cluster"), 300
    model = kmeans.setMaxIter(iterations).fit(vec)
    while model.summary.numIter == iterations:  # Not at rest yet: the same seed takes the same path, further.
        iterations *= 2
        model = kmeans.setMaxIter(iterations).fit(vec)
    assigned = model.transform(vec).drop("_f").withColumn("cluster", F.col("cluster").cast("int"))
    centroids = assigned.groupBy("cluster").agg(*[F.avg(c).alias(f"centroid_{c}") for c in features])
    # One row per cluster: k rows.
    return assigned.join(F.broadcast(centroids), "cluster")
