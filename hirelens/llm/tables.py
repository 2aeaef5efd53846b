"""Reading inputs and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_output_dir

ROW_GROUP_BYTES = 16 << 20


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def kept(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not the
    steps before.  The files stay until the shared folder is cleaned, or until
    the caller passes the folder's name, added to ``made``, to :func:`delete`.
    """
    path = new_output_dir(df.sparkSession, name)
    # A row group is held in memory whole, by its writer and by its reader.
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    if made is not None:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete(spark: SparkSession, made: list[str]) -> None:
    """Delete folders that :func:`kept` made for this caller, once no DataFrame
    still to be computed reads them."""
    for folder in made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
