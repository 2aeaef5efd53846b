"""Each job equals its DuckDB statement, on a regular and an odd table set."""

import os

import pytest

from hirelens.plans import duckdb_sql, publish, reports
from tests.compare import diff, duck_connection, duck_rows, same, spark_rows

JOBS = {
    "assemble_result_pages": publish.assemble_result_pages,
    "dedup_postings": publish.dedup_postings,
    "publish_jobs": publish.publish_jobs,
    "count_jobs": publish.count_jobs,
    "publish_job_skills": publish.publish_job_skills,
    "count_by_skill": publish.count_by_skill,
    "top_skills": publish.top_skills,
    "refresh_skill_report": publish.refresh_skill_report,
    "coverage_tools": reports.coverage_tools,
    "coverage_salary": reports.coverage_salary,
    "coverage_country": reports.coverage_country,
    "audit_run_volume": reports.audit_run_volume,
    "duplicate_records": reports.duplicate_records,
    "late_batch_report": reports.late_batch_report,
    "posting_lifetime": reports.posting_lifetime,
    "daily_first_seen": reports.daily_first_seen,
    "preview_jobs": publish.preview_jobs,
    "jobs_in_country": reports.jobs_in_country,
    "jobs_with_salary": reports.jobs_with_salary,
    "recent_jobs": reports.recent_jobs,
    "jobs_by_workplace_type": reports.jobs_by_workplace_type,
    "jobs_by_commitment": reports.jobs_by_commitment,
    "keyword_search_hits": reports.keyword_search_hits,
    "title_counts": reports.title_counts,
    "salary_by_seniority": reports.salary_by_seniority,
    "top_employers": reports.top_employers,
    "skills_by_workplace_type": reports.skills_by_workplace_type,
    "skill_demand_by_month": reports.skill_demand_by_month,
    "match_tool_skills": publish.match_tool_skills,
    "skill_taxonomy": publish.skill_taxonomy,
    "page_error_report": publish.page_error_report,
    "flatten_postings": publish.flatten_postings,
    "validate_raw_postings": publish.validate_raw_postings,
    "source_quality_report": reports.source_quality_report,
    "latest_job_snapshot": publish.latest_job_snapshot,
    "skill_category_counts": reports.skill_category_counts,
    "salary_range_by_country": reports.salary_range_by_country,
    "visa_sponsorship_by_country": reports.visa_sponsorship_by_country,
    "remote_share_by_week": reports.remote_share_by_week,
    "skill_cooccurrence": reports.skill_cooccurrence,
    "rising_skills": reports.rising_skills,
    "skill_salary_stats": reports.skill_salary_stats,
    "conflicting_duplicates": reports.conflicting_duplicates,
    "tag_with_extended_taxonomy": publish.tag_with_extended_taxonomy,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(duckdb_sql.BY_QUERY))
def test_job_matches_duckdb(spark, name, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck_connection(tables_dir)
    cols, expected = duck_rows(con, duckdb_sql.BY_QUERY[name])
    df = JOBS[name](spark, tables_dir)
    assert df.columns == cols
    got = spark_rows(df)
    assert same(got, expected), diff(got, expected)
