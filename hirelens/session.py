"""Session-level helpers: where jobs may write shared intermediate data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _conf_value(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster for checkpoints and job outputs.

    This is the session's ``spark.checkpoint.dir``.  Only when that is unset
    (a local or test session) a folder under the SQL warehouse directory is
    used instead and registered as the checkpoint folder, so that
    ``DataFrame.checkpoint()`` works.
    """
    path = _conf_value(spark, _CHECKPOINT_KEY)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/_hirelens_checkpoints"
        try:
            spark.sparkContext.setCheckpointDir(path)
        except Exception:
            pass
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_dir` for one job run."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Checkpoint ``df`` to the shared checkpoint folder and return the
    checkpointed DataFrame.

    The data is persisted for the duration of the checkpoint so it is
    computed once: a bare eager checkpoint computes its input once to count
    it and again to write it.
    """
    shared_dir(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
