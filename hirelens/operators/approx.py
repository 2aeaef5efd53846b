"""Approximate aggregates for dashboards over many runs.

Spark's HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches are mergeable partial aggregates: each task
keeps a fixed-size sketch, so memory does not grow with the data or with a
hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .analytics import tool_postings


def approx_distinct_postings_per_run(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ids per run (relative standard deviation ``rsd``)."""
    return (records.where(F.col("id").isNotNull())
            .groupBy("fetched_at")
            .agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("approx_ids")))


def approx_salary_quantiles(jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of the positive maximum
    salary per currency (rank error at most n / ``accuracy``); n is exact."""
    q = F.percentile_approx("salary_max", [0.1, 0.5, 0.9], accuracy)
    return (jobs.where(F.col("salary_max") > 0)
            .groupBy("salary_currency")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("salary_currency", "n", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


def frequent_tools(jobs: DataFrame, n_postings: int, min_share: float = 0.01) -> DataFrame:
    """Tools listed by at least ``min_share`` of ``n_postings`` postings.

    The per-tool counts come from a hash aggregate with map-side combine over
    the (small) tool vocabulary, so they are exact and as cheap as a sketch;
    the threshold is applied to the aggregated rows.
    """
    threshold = min_share * n_postings
    return (tool_postings(jobs)
            .where(F.col("n_postings") >= F.lit(threshold))
            .select("tool", F.col("n_postings").cast("bigint").alias("est_postings")))
