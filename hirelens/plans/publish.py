"""The clean-and-tag jobs: landed records to the ``jobs`` and ``job_skills``
tables, and the report that reads them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, paging, reports, skills, validation
from ..operators.storage import read_table, write_table
from ..session import new_output_dir
from ..sources import tables
from . import inputs
from .inputs import AS_OF


def assemble_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records by the downloader's page rules: one row per record of a
    finished batch, identified by (batch_name, page, pos)."""
    return inputs.kept(spark, tables_dir).select(
        "batch_name", "fetched_at", "query", "page", "pos", "id")


def page_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each logged search's paged download went."""
    return paging.page_error_report(tables.result_pages(spark, tables_dir),
                                    tables.search_runs(spark, tables_dir))


def flatten_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept record as one row of its 25 renamed raw fields."""
    return cleaning.flatten_postings(inputs.kept(spark, tables_dir),
                                     keep=["batch_name", "page", "pos"])


def dedup_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surviving record of each posting id and how many kept copies it had."""
    slim = inputs.kept(spark, tables_dir).select(
        "id", *cleaning.SURVIVOR_ORDER, "batch_name")
    return (cleaning.choose_survivors(slim, count_copies=True)
            .select("id", "batch_name", "page", "pos", "n_copies"))


def validate_raw_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of every landed record (repeated landings counted once)."""
    return validation.validate_records(inputs.landed_records(spark, tables_dir))


def publish_jobs(spark: SparkSession, tables_dir: str, as_of=AS_OF, strict: bool = False,
                 out_dir: str | None = None) -> DataFrame:
    """Write the ``jobs`` table (and a ``quarantine`` table of malformed records
    beside it) under ``out_dir``; return ``jobs`` read back from storage.

    Fails with FileNotFoundError when there are no landed records at all.  With
    ``strict`` the first malformed publish date or salary of a survivor fails
    the job; otherwise it becomes NULL and the record is quarantined.
    """
    out_dir = out_dir or new_output_dir(spark, "publish")
    raw = inputs.landed_records(spark, tables_dir)
    if raw.isEmpty():
        raise FileNotFoundError(f"no landed records under {tables_dir}")
    jobs = inputs.jobs(spark, tables_dir, as_of=as_of, strict=strict)
    write_table(jobs, f"{out_dir}/jobs")
    write_table(validation.validate_records(raw), f"{out_dir}/quarantine")
    return read_table(spark, f"{out_dir}/jobs")


def publish_job_skills(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                       out_dir: str | None = None, jobs_path: str | None = None) -> DataFrame:
    """Tag each published posting with default-taxonomy skills from its tools
    and write the ``job_skills`` table.

    The pairs are derived from the written ``jobs`` table (published first
    when ``jobs_path`` is not given), so both tables agree on every posting.
    """
    out_dir = out_dir or new_output_dir(spark, "publish")
    if jobs_path is None:
        publish_jobs(spark, tables_dir, as_of=as_of, out_dir=out_dir)
        jobs_path = f"{out_dir}/jobs"
    pairs = skills.explode_job_skills(read_table(spark, jobs_path),
                                      inputs.taxonomy(spark, tables_dir))
    write_table(pairs, f"{out_dir}/job_skills")
    return read_table(spark, f"{out_dir}/job_skills")


def refresh_report(spark: SparkSession, tables_dir: str, as_of=AS_OF, k: int = 20,
                   out_dir: str | None = None) -> dict[str, DataFrame]:
    """The whole run: publish both tables, read them back and report.

    Returns the re-read tables and the three reports: ``n_jobs`` (one row),
    ``preview`` (five jobs rows by id) and ``top_skills``.
    """
    out_dir = out_dir or new_output_dir(spark, "refresh")
    publish_job_skills(spark, tables_dir, as_of=as_of, out_dir=out_dir)
    jobs = read_table(spark, f"{out_dir}/jobs")
    pairs = read_table(spark, f"{out_dir}/job_skills")
    return {
        "jobs": jobs,
        "job_skills": pairs,
        "n_jobs": reports.count_rows(jobs, "n_jobs"),
        "preview": reports.preview_jobs(jobs),
        "top_skills": reports.top_skills(pairs, k),
    }


def refresh_skill_report(spark: SparkSession, tables_dir: str, as_of=AS_OF, k: int = 20,
                         out_dir: str | None = None) -> DataFrame:
    """The project's whole run, answering which skills most postings ask for.
    The number of jobs and a five-row preview are written beside both tables, as
    ``n_jobs`` and ``preview``."""
    out_dir = out_dir or new_output_dir(spark, "refresh")
    made = refresh_report(spark, tables_dir, as_of=as_of, k=k, out_dir=out_dir)
    for name in ("n_jobs", "preview"):
        made[name].write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return made["top_skills"]


def latest_job_snapshot(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Each posting as of its most recent landed copy."""
    return inputs.jobs(spark, tables_dir, as_of=as_of, latest=True)


def count_jobs(spark: SparkSession, tables_dir: str, jobs_path: str | None = None) -> DataFrame:
    """Number of unique postings."""
    return reports.count_rows(inputs.jobs(spark, tables_dir, jobs_path=jobs_path, columns=["id"]), "n_jobs")


def preview_jobs(spark: SparkSession, tables_dir: str, n: int = 5,
                 jobs_path: str | None = None) -> DataFrame:
    """The n jobs rows with the smallest id."""
    return reports.preview_jobs(inputs.jobs(spark, tables_dir, jobs_path=jobs_path,
                                            columns=reports.PREVIEW_COLUMNS), n)


def skill_taxonomy(spark: SparkSession, tables_dir: str, taxonomy: str = "default") -> DataFrame:
    """A stored taxonomy as clean (ordinal, skill, category) rows."""
    return skills.skill_taxonomy(tables.skill_terms(spark, tables_dir), taxonomy)


def extended_skill_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-kept ``extended`` taxonomy, cleaned."""
    return skill_taxonomy(spark, tables_dir, "extended")


def match_tool_skills(spark: SparkSession, tables_dir: str,
                      jobs_path: str | None = None) -> DataFrame:
    """Each posting with the ordered default-taxonomy skills of its tools."""
    return skills.match_tool_skills(inputs.jobs(spark, tables_dir, jobs_path=jobs_path,
                                                columns=["id", "technical_tools"]),
                                    inputs.taxonomy(spark, tables_dir))


def match_description_skills(spark: SparkSession, tables_dir: str,
                             jobs_path: str | None = None) -> DataFrame:
    """Each posting with the default-taxonomy skills of its cleaned description."""
    return skills.match_text_skills(inputs.jobs(spark, tables_dir, jobs_path=jobs_path,
                                                columns=["id", "description"]),
                                    inputs.taxonomy(spark, tables_dir))


def tag_with_extended_taxonomy(spark: SparkSession, tables_dir: str,
                               jobs_path: str | None = None) -> DataFrame:
    """One row per (posting, skill) of the ``extended`` taxonomy."""
    return skills.explode_job_skills(inputs.jobs(spark, tables_dir, jobs_path=jobs_path,
                                                 columns=["id", "technical_tools"]),
                                     inputs.taxonomy(spark, tables_dir, "extended"),
                                     carry=["id"])


def job_skills_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``job_skills`` rows built in memory (no table written)."""
    return inputs.job_skills(spark, tables_dir)


def count_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per default-taxonomy skill."""
    return reports.count_by_skill(inputs.job_skills(spark, tables_dir, carry=["id"]))


def top_skills(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k skills most postings ask for, ties broken by skill."""
    return reports.top_skills(inputs.job_skills(spark, tables_dir, carry=["id"]), k)


