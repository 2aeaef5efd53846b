"""The clean-and-tag run over a folder of raw JSON batch files.

This is the file-based entry of the project: batch files (one JSON object per
run and query, as written by ``land_raw_batches``) are read with a declared
schema, unnested, de-duplicated by id (first sighting by run, query and
position), cleaned and tagged, and both tables are written and read back for
the reports.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cleaning, reports, skills, validation
from ..operators.storage import read_table, write_table
from ..session import new_output_dir
from ..sources import batches
from . import files, inputs


def records_from_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unnested posting records of every batch file under ``raw_dir``, with
    the batch's run and query; the element index orders records within a
    batch (``page`` is 0 for all)."""
    rows = batches.read_postings(spark, raw_dir)
    return rows.withColumn("page", F.lit(0)).withColumn(
        "batch_name", batches.batch_name(F.col("fetched_at"), F.col("query")))


def publish_from_raw_batches(spark: SparkSession, raw_dir: str, out_dir: str,
                             as_of: str | _dt.date | None = None,
                             taxonomy: skills.Taxonomy | None = None,
                             strict: bool = False, k: int = 20) -> dict[str, DataFrame]:
    """Raw batch folder to the ``jobs`` and ``job_skills`` tables under
    ``out_dir`` and the run's reports.

    ``as_of`` stamps ``ingestion_date`` (today when None); ``taxonomy``
    defaults to the built-in default taxonomy.  Returns the re-read tables and
    ``n_jobs``, ``preview`` and ``top_skills``.
    """
    taxonomy = taxonomy or skills.taxonomy_from_mapping()
    records = records_from_batches(spark, raw_dir)
    survivors = cleaning.flatten_postings(batches.read_first_postings(spark, raw_dir))
    jobs = cleaning.clean_jobs(survivors, as_of=as_of, strict=strict)
    write_table(jobs, f"{out_dir}/jobs")
    write_table(validation.validate_records(records), f"{out_dir}/quarantine")
    written = read_table(spark, f"{out_dir}/jobs")
    write_table(skills.explode_job_skills(written, taxonomy), f"{out_dir}/job_skills")
    pairs = read_table(spark, f"{out_dir}/job_skills")
    return {
        "jobs": written,
        "job_skills": pairs,
        "n_jobs": reports.count_rows(written, "n_jobs"),
        "preview": reports.preview_jobs(written),
        "top_skills": reports.top_skills(pairs, k),
    }


def refresh_from_raw_files(spark: SparkSession, tables_dir: str, batch_dir: str | None = None,
                           out_dir: str | None = None, as_of: str = inputs.AS_OF) -> DataFrame:
    """Build both tables from a folder of raw batch files (landed from the tables
    when no folder is given) and report on them.

    One row per (section, rank): the number of jobs under ``total_jobs``, five jobs
    under ``preview`` and the most asked for skills under ``top_skills``.
    """
    if batch_dir is None:
        batch_dir = new_output_dir(spark, "raw_batches")
        files.write_landed_batches(spark, tables_dir, batch_dir)
    run = publish_from_raw_batches(spark, batch_dir, out_dir or new_output_dir(spark, "refresh"), as_of,
                                   inputs.taxonomy(spark, tables_dir))

    def section(name: str, rows: DataFrame, *order) -> DataFrame:
        # At most twenty rows, so ranking them in one task is fine.
        return rows.select(F.lit(name).alias("section"), F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")

    report = (section("total_jobs", run["n_jobs"].withColumnRenamed("n_jobs", "count"), "count")
              .unionByName(section("preview", run["preview"], F.col("id").asc_nulls_first()), allowMissingColumns=True)
              .unionByName(section("top_skills", run["top_skills"], F.col("count").desc(), "skill"), allowMissingColumns=True))
    return report.select("section", "rank", "count", *reports.PREVIEW_COLUMNS, "skill")
