"""Relational-database sink and source for warehouse tables, through Spark's JDBC data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 2000, mode: str = "append",
               options: dict[str, str] | None = None) -> None:
    """Write ``df`` to ``table`` in batched inserts; ``mode`` is ``append`` or ``overwrite``.

    Each task opens its own connection and inserts ``batch_size`` rows per
    round trip, so the write scales with the number of partitions.
    """
    (df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .options(**(options or {})).mode(mode).save())


def read_jdbc(spark: SparkSession, url: str, table: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` back; pass ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions``
    in ``options`` to read in parallel."""
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(options or {})).load()
