"""Record-level checks: values that would break or distort the clean job.

Each landed record is checked with plain Column predicates and its problems are
emitted as rows (one per record and problem) with an ``explode`` of a
conditionally built array, so validation is a narrow, map-only step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import is_iso_date_text, is_number_text, parse_salary, trim_whitespace

PROBLEMS = ["null_id", "missing_title", "bad_posted_date", "bad_salary_min",
            "bad_salary_max", "salary_min_above_max"]



def _title() -> Column:
    return F.col("job_information.title")


def _date() -> Column:
    return F.col("v5_processed_job_data.estimated_publish_date")


def _min() -> Column:
    return F.col("v5_processed_job_data.yearly_min_compensation")


def _max() -> Column:
    return F.col("v5_processed_job_data.yearly_max_compensation")


def bad_date(c: Column | None = None) -> Column:
    """Publish date text present but not an ISO date that exists."""
    c = _date() if c is None else c
    return c.isNotNull() & ~F.coalesce(is_iso_date_text(c), F.lit(False))


def bad_number(c: Column) -> Column:
    """Salary text present but not a decimal or exponent number."""
    return c.isNotNull() & ~F.coalesce(is_number_text(c), F.lit(False))


def problem_array() -> Column:
    """array<struct<problem, raw_value>> of a raw record's problems."""
    lo, hi = parse_salary(_min()), parse_salary(_max())

    def item(cond: Column, name: str, raw: Column | None) -> Column:
        raw = raw if raw is not None else F.lit(None).cast("string")
        return F.when(cond, F.struct(F.lit(name).alias("problem"), raw.alias("raw_value")))

    return F.array_compact(F.array(
        item(F.col("id").isNull(), "null_id", None),
        item(_title().isNull() | (trim_whitespace(_title()) == ""), "missing_title", None),
        item(bad_date(), "bad_posted_date", _date()),
        item(bad_number(_min()), "bad_salary_min", _min()),
        item(bad_number(_max()), "bad_salary_max", _max()),
        item(F.coalesce(lo > hi, F.lit(False)), "salary_min_above_max", _min()),
    ))


def validate_records(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per (record, problem): batch_name, page, pos, id, problem,
    raw_value.  Repeated landings of a record count once when ``dedupe``."""
    slim = records.select("batch_name", "page", "pos", "id", "job_information.title",
                          "v5_processed_job_data.estimated_publish_date",
                          "v5_processed_job_data.yearly_min_compensation",
                          "v5_processed_job_data.yearly_max_compensation")
    if dedupe:
        slim = slim.dropDuplicates(["batch_name", "page", "pos"])
    slim = slim.select(
        "batch_name", "page", "pos", "id",
        F.struct(F.col("title")).alias("job_information"),
        F.struct("estimated_publish_date", "yearly_min_compensation",
                 "yearly_max_compensation").alias("v5_processed_job_data"))
    return (slim.select("batch_name", "page", "pos", "id", F.explode(problem_array()).alias("p"))
            .select("batch_name", "page", "pos", "id", "p.problem", "p.raw_value"))
