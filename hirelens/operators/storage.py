"""Writing and reading the published Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as one unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
