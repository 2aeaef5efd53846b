"""Physical plan checks: the core jobs stay JVM-side and scans are pruned."""

import os

from hirelens.plans import inputs, publish, reports


def tdir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_have_no_python_evaluation(spark):
    for df in (publish.top_skills(spark, tdir()), inputs.jobs(spark, tdir()),
               reports.saved_search_results(spark, tdir()), publish.validate_raw_postings(spark, tdir())):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_reads_only_needed_columns(spark):
    p = plan(reports.coverage_tools(spark, tdir()))
    assert "_geoloc" not in p and "objectID" not in p and "description" not in p


def test_dedup_is_one_aggregation_without_window(spark):
    p = plan(inputs.jobs(spark, tdir()))
    assert "Window" not in p
