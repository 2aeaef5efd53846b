"""Data-quality profiles of landed records and of the ``jobs`` table.

Each report is one grouped aggregation with map-side combine; shares are
computed from the same aggregate row, so no report needs a join against a
global total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import parse_salary, run_timestamp
from .validation import bad_date, bad_number



def _v5(field: str) -> Column:
    return F.col(f"v5_processed_job_data.{field}")


def _share(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).cast("double")


def has_tools() -> Column:
    """A tools list that is present and has at least one element (even NULL)."""
    return F.coalesce(F.size(_v5("technical_tools")) > 0, F.lit(False))


def has_salary() -> Column:
    """A readable, non-zero maximum salary."""
    return F.coalesce(parse_salary(_v5("yearly_max_compensation")) != 0, F.lit(False))


def in_country(code: str, countries: Column | None = None) -> Column:
    """The country list holds ``code`` exactly (case matters)."""
    countries = _v5("workplace_countries") if countries is None else countries
    return F.coalesce(F.array_contains(countries, code), F.lit(False))


def coverage(records: DataFrame, populated: Column) -> DataFrame:
    """(populated, total, share) of records for which ``populated`` holds."""
    return (records
            .agg(F.count_if(populated).cast("bigint").alias("populated"),
                 F.count(F.lit(1)).alias("total"))
            .select("populated", "total", _share("populated", "total").alias("share")))


def coverage_tools(records: DataFrame) -> DataFrame:
    return coverage(records, has_tools())


def coverage_salary(records: DataFrame) -> DataFrame:
    return coverage(records, has_salary())


def coverage_country(records: DataFrame, code: str = "NL") -> DataFrame:
    return coverage(records, in_country(code))


def audit_run_volume(records: DataFrame, search_runs: DataFrame, minimum: int = 500) -> DataFrame:
    """Kept records per run (every logged run, 0 when none), flagged when
    below ``minimum``.  The flag only reports."""
    runs = search_runs.select("fetched_at").distinct()
    totals = records.groupBy("fetched_at").agg(F.count(F.lit(1)).alias("total"))
    return (runs.join(totals, "fetched_at", "left")
            .select("fetched_at", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))
            .withColumn("below_target", F.col("total") < minimum))


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Records (batch_name, page, pos) that landed more than once."""
    return (raw.groupBy("batch_name", "page", "pos")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def _distinct_with_null(c: Column) -> Column:
    """Distinct values of ``c`` with NULL counted as one value."""
    return F.countDistinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def conflicting_duplicates(records: DataFrame) -> DataFrame:
    """Postings whose kept copies disagree on title, description or maximum
    salary text.  Descriptions are compared by their SHA-256 digest, which
    keeps the distinct-count shuffle small."""
    slim = (records.where(F.col("id").isNotNull())
            .select("id", F.col("job_information.title").alias("t"),
                    F.sha2(F.col("job_information.description"), 256).alias("d"),
                    _v5("yearly_max_compensation").alias("s")))
    out = slim.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_records"),
        _distinct_with_null(F.col("t")).cast("bigint").alias("n_titles"),
        _distinct_with_null(F.col("d")).cast("bigint").alias("n_descriptions"),
        _distinct_with_null(F.col("s")).cast("bigint").alias("n_salary_max"))
    return out.where((F.col("n_titles") > 1) | (F.col("n_descriptions") > 1)
                     | (F.col("n_salary_max") > 1))


def late_batch_report(raw: DataFrame) -> DataFrame:
    """Per batch: run time, first and last landing, delay in hours, rows."""
    out = raw.groupBy("batch_name").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("n_rows"))
    run_time = run_timestamp("fetched_at")
    return out.select(
        "batch_name", run_time.alias("run_time"), "first_landed_at", "last_landed_at",
        ((F.unix_micros("last_landed_at") - F.unix_micros(run_time)) / 3.6e9).alias("delay_hours"),
        "n_rows")


def source_quality_report(records: DataFrame) -> DataFrame:
    """Per source feed: records, tools and salary coverage, malformed dates and
    salaries, records without company data."""
    return records.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(has_tools()).cast("bigint").alias("with_tools"),
        F.count_if(has_salary()).cast("bigint").alias("with_salary"),
        F.count_if(bad_date()).cast("bigint").alias("bad_date"),
        F.count_if(bad_number(_v5("yearly_min_compensation")) | bad_number(_v5("yearly_max_compensation"))).cast("bigint").alias("bad_salary"),
        F.count_if(F.col("enriched_company_data").isNull()).cast("bigint").alias("null_company"))


def _value_key(field: T.StructField) -> Column:
    # An injective text form of a value: JSON of a one-field struct.
    return F.to_json(F.struct(F.col(field.name).alias("v")))


def _is_empty(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(c == "", F.lit(False))
    if isinstance(field.dataType, T.ArrayType):
        return F.coalesce(F.size(c) == 0, F.lit(False))
    return F.lit(False)


def column_quality_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: rows, NULLs, empties (empty string or
    array), distinct non-NULL values (arrays as whole ordered lists) and the
    NULL share.

    The table is unpivoted into (column, value key) rows so that one grouped
    aggregation profiles every column, instead of one distinct aggregate per
    column.
    """
    cells = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.col(f.name).isNull().alias("is_null"),
                 _is_empty(f).alias("is_empty"),
                 F.when(F.col(f.name).isNotNull(), _value_key(f)).alias("value"))
        for f in df.schema.fields])
    long = df.select(F.explode(cells).alias("c")).select("c.*")
    return (long.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if("is_null").cast("bigint").alias("n_null"),
                 F.count_if("is_empty").cast("bigint").alias("n_empty"),
                 F.countDistinct("value").alias("n_distinct"))
            .select("column_name", "n_rows", "n_null", "n_empty", "n_distinct",
                    _share("n_null", "n_rows").alias("null_share")))
