"""Counting and ranking reports over ``jobs`` and ``job_skills``.

All of them are partial+final hash aggregations (map-side combine, then one
shuffle on the grouping key); top-k reports end in Spark's
``TakeOrderedAndProject``, which keeps only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREVIEW_COLUMNS = ["id", "title", "posted_date", "workplace_type", "salary_min", "salary_max"]


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def preview_jobs(jobs: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the smallest id (NULL first), for eyeballing a run."""
    return jobs.select(*PREVIEW_COLUMNS).orderBy(F.col("id").asc_nulls_first()).limit(n)


def count_by_skill(job_skills: DataFrame) -> DataFrame:
    """(skill, count): job_skills rows per skill, i.e. postings asking for it."""
    return job_skills.groupBy("skill").agg(F.count(F.lit(1)).alias("count"))


def top_skills(job_skills: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent skills, ties broken by skill (also at the cut-off)."""
    return (count_by_skill(job_skills)
            .orderBy(F.col("count").desc(), F.col("skill").asc())
            .limit(k))


def top_k(df: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """Keep the k rows with the largest ``count_col``, ties by ``key``."""
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(k)
