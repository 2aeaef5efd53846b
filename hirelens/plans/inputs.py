"""Shared inputs of the jobs: kept records, published jobs, taxonomies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators import cleaning, paging, skills
from ..sources import tables

AS_OF = "2026-07-01"


def landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed raw records; a clear error when there are none at all."""
    try:
        raw = tables.raw_postings(spark, tables_dir)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no landed records under {tables_dir}") from exc
    return raw


def kept(spark: SparkSession, tables_dir: str, distinct: bool = True, run: str | list[str] | None = None) -> DataFrame:
    """Kept records: what finished batches hold, one row per record (repeated
    landings left in when ``distinct`` is False).  With ``run``, only the records
    of that run, or of those in a list; the filter reaches all three scans."""
    landed = [landed_records(spark, tables_dir), tables.result_pages(spark, tables_dir),
              tables.search_runs(spark, tables_dir)]
    if run is not None:
        landed = [table.where(F.col("fetched_at").isin(run)) for table in landed]
    return paging.kept_records(*landed, distinct=distinct)


def jobs(spark: SparkSession, tables_dir: str, as_of=AS_OF, strict: bool = False,
         latest: bool = False, jobs_path: str | None = None,
         columns: list[str] | None = None) -> DataFrame:
    """``jobs`` rows (all columns, or only ``columns``): read from a published
    table at ``jobs_path`` when given, else built from the landed tables."""
    if jobs_path:
        df = spark.read.parquet(jobs_path)
        return df.select(*[c for c in df.columns if not columns or c in columns])
    return cleaning.build_jobs(kept(spark, tables_dir, distinct=False), as_of=as_of, strict=strict,
                               latest=latest, columns=columns)


def taxonomy(spark: SparkSession, tables_dir: str, name: str = "default") -> skills.Taxonomy:
    """A stored taxonomy, cleaned, ready for matching."""
    return skills.load_taxonomy(skills.skill_taxonomy(tables.skill_terms(spark, tables_dir), name))


def job_skills(spark: SparkSession, tables_dir: str, as_of=AS_OF,
               jobs_path: str | None = None, taxonomy_name: str = "default",
               carry: list[str] | None = None) -> DataFrame:
    """``job_skills`` rows of the published jobs; ``carry`` limits the posting
    columns repeated on each row (all six by default)."""
    carry = skills.JOB_SKILL_COLUMNS if carry is None else carry
    cols = [*carry, "technical_tools"]
    return skills.explode_job_skills(jobs(spark, tables_dir, as_of, jobs_path=jobs_path, columns=cols),
                                     taxonomy(spark, tables_dir, taxonomy_name), carry=carry)
