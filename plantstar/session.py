"""Session helpers: where shared scratch tables go, and lineage cuts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must materialise intermediate tables write them below this
    folder so that every executor can read them and a lost executor does not
    lose them. The setting is read from the session; it is an error to run
    such a job without it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``default`` as checkpoint folder only when the session names none."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", default)
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return checkpoint_root(spark)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


#: Most bytes of rows that go to a Python worker at once.
BATCH_BYTES = 4 << 20


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage``, whose first argument is the session, with rows going to Python workers in batches of ``BATCH_BYTES``.

    Texts make large batches, and executor and worker each hold several of
    them, on both ways. A limit that the session sets itself stays.
    """
    @wraps(stage)
    def run(spark: SparkSession, *args) -> DataFrame:
        limit = "spark.sql.execution.arrow.maxBytesPerBatch"
        if spark.conf.get(limit, None) is None:
            spark.conf.set(limit, f"{BATCH_BYTES}b")
        return stage(spark, *args)
    return run


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (to the checkpoint folder) and cut its lineage."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
