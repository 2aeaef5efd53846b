"""Market summaries: a cube of postings with all subtotals, and how fast
vacancies close."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import run_date

DIMENSIONS = ["month", "country", "seniority_level", "skill"]


def _values_or_null(values: Column) -> Column:
    """Distinct values of an array, or a single NULL when it has none."""
    found = F.array_distinct(F.array_compact(F.coalesce(values, F.array().cast("array<string>"))))
    return F.when(F.size(found) > 0, found).otherwise(_no_value())


def _no_value() -> Column:
    return F.array(F.lit(None).cast("string"))


def market_cube(jobs: DataFrame, skills_col: str = "matched_skills") -> DataFrame:
    """Postings per cell of every subset of month, country, seniority and skill.

    A posting is repeated by country or skill only in subsets that hold that
    dimension, so it falls into each cell once and plain counts, combined before
    the shuffle, count distinct postings.
    """
    subsets = F.array(*[
        F.struct(F.lit(",".join(chosen)).alias("dims"), *[F.lit(d in chosen).alias(d) for d in DIMENSIONS])
        for n in range(len(DIMENSIONS) + 1) for chosen in combinations(DIMENSIONS, n)])
    return (jobs
            .select(F.trunc("posted_date", "month").alias("month"), "seniority_level",
                    _values_or_null(F.col("workplace_countries")).alias("countries"),
                    _values_or_null(F.col(skills_col)).alias("skills"),
                    (F.lower("workplace_type") == "remote").alias("remote"),
                    (F.col("salary_max") > 0).alias("paid"))
            .select("*", F.explode(subsets).alias("by"))
            .select("*", F.explode(F.when(F.col("by.country"), F.col("countries")).otherwise(_no_value())).alias("country"))
            .select("*", F.explode(F.when(F.col("by.skill"), F.col("skills")).otherwise(_no_value())).alias("skill"))
            .groupBy(F.col("by.dims").alias("dims"), F.when(F.col("by.month"), F.col("month")).alias("month"), "country",
                     F.when(F.col("by.seniority_level"), F.col("seniority_level")).alias("seniority_level"), "skill")
            .agg(F.count(F.lit(1)).alias("n_postings"), F.count_if("remote").alias("n_remote"),
                 F.count_if("paid").alias("n_with_salary")))


def time_to_close_curve(jobs: DataFrame, records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per job title, of the share of vacancies still open
    after a number of days.

    A posting has closed when a search that found it ran well (by ``outcomes``, one
    row per run and query) on a later date than the posting was last seen;
    otherwise it only counts as open up to then.
    """
    reruns = (outcomes.where(~F.col("failed")).groupBy("query")
              .agg(F.max(run_date("fetched_at")).alias("last_run")))
    listed = (records.where(F.col("id").isNotNull()).groupBy("id", "query")
              .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
              .join(reruns, "query", "left").groupBy("id")
              .agg(run_date(F.min("first")).alias("first"), run_date(F.max("last")).alias("last"),
                   F.max("last_run").alias("last_run")))
    by_days = (jobs.where(F.col("id").isNotNull()).select("id", "core_job_title").join(listed, "id")
               .groupBy("core_job_title", F.datediff("last", "first").alias("days"))
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("last_run") > F.col("last")).alias("n_closed")))
    title = Window.partitionBy("core_job_title")
    return (by_days.withColumn("n_at_risk", F.sum("n").over(title.orderBy(F.col("days").desc())))
            .where("n_closed > 0")
            .select("core_job_title", "days", "n_at_risk", "n_closed",
                    F.product(1 - F.col("n_closed") / F.col("n_at_risk")).over(title.orderBy("days")).alias("share_open")))
