"""Declared schemas of the landed tables and of raw JSON batch files.

Reading with a declared schema (instead of inferring one) keeps the job stable
when a field is missing from every record or a list is always empty, and
avoids an extra pass over the input.  Numeric salary text and list-valued text
are declared as strings and converted later, so that no value is lost to a
type that does not fit.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
STR_LIST = T.ArrayType(T.StringType())

JOB_INFORMATION = T.StructType([
    T.StructField("title", S),
    T.StructField("job_title_raw", S),
    T.StructField("description", S),
])

PROCESSED_JOB_DATA = T.StructType([
    T.StructField("core_job_title", S),
    T.StructField("technical_tools", STR_LIST),
    T.StructField("seniority_level", S),
    T.StructField("role_type", S),
    T.StructField("job_category", S),
    T.StructField("commitment", S),
    T.StructField("workplace_type", S),
    T.StructField("workplace_countries", STR_LIST),
    T.StructField("workplace_cities", S),
    T.StructField("formatted_workplace_location", S),
    T.StructField("yearly_min_compensation", S),
    T.StructField("yearly_max_compensation", S),
    T.StructField("listed_compensation_currency", S),
    T.StructField("estimated_publish_date", S),
    T.StructField("visa_sponsorship", T.BooleanType()),
])

COMPANY_DATA = T.StructType([
    T.StructField("name", S),
    T.StructField("hq_country", S),
    T.StructField("industries", S),
    T.StructField("nb_employees", T.LongType()),
])

GEOLOC = T.ArrayType(T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
]))

# One posting record as returned on a result page.
POSTING_FIELDS = [
    T.StructField("id", S),
    T.StructField("objectID", S),
    T.StructField("requisition_id", S),
    T.StructField("apply_url", S),
    T.StructField("source", S),
    T.StructField("job_information", JOB_INFORMATION),
    T.StructField("v5_processed_job_data", PROCESSED_JOB_DATA),
    T.StructField("enriched_company_data", COMPANY_DATA),
    T.StructField("_geoloc", GEOLOC),
]
POSTING = T.StructType(POSTING_FIELDS)

# Landed records: one row per posting record, with where it came from.
RAW_POSTINGS = T.StructType([
    T.StructField("batch_name", S),
    T.StructField("fetched_at", S),
    T.StructField("query", S),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    *POSTING_FIELDS,
])

# The page log of each paged download.
RESULT_PAGES = T.StructType([
    T.StructField("fetched_at", S),
    T.StructField("query", S),
    T.StructField("page", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("n_results", T.IntegerType()),
    T.StructField("error", S),
    T.StructField("elapsed_ms", T.IntegerType()),
])

# One logged search spec per (run, query).
SEARCH_RUNS = T.StructType([
    T.StructField("fetched_at", S),
    T.StructField("query", S),
    T.StructField("locations", STR_LIST),
    T.StructField("past_days", T.IntegerType()),
    T.StructField("workplace_types", STR_LIST),
    T.StructField("commitment_types", STR_LIST),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("max_pages", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
])

# Stored skill taxonomies.
SKILL_TERMS = T.StructType([
    T.StructField("taxonomy", S),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("term", S),
    T.StructField("category", S),
])

# A raw batch file: one JSON object per (run, query).
RAW_BATCH = T.StructType([
    T.StructField("query", S),
    T.StructField("fetched_at", S),
    T.StructField("total_results", T.LongType()),
    T.StructField("jobs", T.ArrayType(POSTING)),
])

TABLE_SCHEMAS = {
    "raw_postings": RAW_POSTINGS,
    "result_pages": RESULT_PAGES,
    "search_runs": SEARCH_RUNS,
    "skill_terms": SKILL_TERMS,
}
