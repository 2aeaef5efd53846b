"""Market summaries and repost groups on hand-written rows."""

import datetime as dt
import os

import pytest

from hirelens.operators import market, similarity
from hirelens.plans import graphs, inputs, publish, raw_json


def test_cube_counts_each_posting_once_per_cell(spark):
    jobs = spark.createDataFrame(
        [(dt.date(2026, 5, 3), "Senior", ["NL", "BE", "NL", None], "Remote", 10.0, ["sql", "python"]),
         (dt.date(2026, 5, 9), None, None, None, None, []),
         (None, "Senior", ["NL"], "Onsite", 0.0, ["sql"])],
        "posted_date date, seniority_level string, workplace_countries array<string>, workplace_type string, "
        "salary_max double, matched_skills array<string>")
    rows = market.market_cube(jobs).collect()
    got = {tuple(r)[:5]: tuple(r)[5:] for r in rows}
    assert len(got) == len(rows) and len({r.dims for r in rows}) == 16
    assert got[("", None, None, None, None)] == (3, 1, 1)
    assert got[("country", None, "NL", None, None)] == (2, 1, 1)
    assert got[("country", None, None, None, None)] == (1, 0, 0)
    assert got[("month,skill", dt.date(2026, 5, 1), None, None, "sql")] == (1, 1, 1)
    assert got[("seniority_level,skill", None, None, "Senior", "sql")] == (2, 1, 1)


def test_closing_curve_keeps_open_postings_at_risk(spark):
    jobs = spark.createDataFrame([(i, "Analyst") for i in "abcd"], "id string, core_job_title string")
    seen = [("a", "q", 1), ("b", "q", 1), ("b", "q", 3), ("c", "q", 1), ("c", "q", 5), ("d", "other", 1)]
    records = spark.createDataFrame([(i, q, f"2026050{d}_120000") for i, q, d in seen], "id string, query string, fetched_at string")
    outcomes = spark.createDataFrame([("q", f"2026050{d}_120000", False) for d in (1, 3, 5)]
                                     + [("other", "20260501_120000", False), ("other", "20260505_120000", True)],
                                     "query string, fetched_at string, failed boolean")
    got = [tuple(r) for r in market.time_to_close_curve(jobs, records, outcomes).orderBy("days").collect()]
    assert [r[:4] for r in got] == [("Analyst", 0, 4, 1), ("Analyst", 2, 2, 1)]
    assert [r[4] for r in got] == pytest.approx([0.75, 0.375])


def test_groups_hold_near_copies_only(spark):
    # Made up for the test: texts of numbered words.
    base = [f"w{i}" for i in range(200)]
    edited = base[:100] + ["changed"] + base[101:]
    other = [f"v{i}" for i in range(200)]
    rows = [("b", " ".join(base)), ("a", "  ".join(base).upper()), ("c", " ".join(edited)), ("d", " ".join(other)),
            ("e", None), ("f", " "), ("g", "short text"), ("h", "Short  text"), (None, " ".join(base))]
    docs = spark.createDataFrame(rows, "id string, text string")
    got = {(r.group_id, r.id) for r in similarity.near_duplicate_groups(docs).collect()}
    assert got == {("a", "a"), ("a", "b"), ("a", "c"), ("g", "g"), ("g", "h")}


def test_groups_cover_the_pairs(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    group = {r.id: r.group_id for r in graphs.near_duplicate_groups(spark, tables_dir).collect()}
    for r in graphs.near_duplicate_postings(spark, tables_dir, min_similarity=0.9).collect():
        assert group[r.id_a] == group[r.id_b]


def test_raw_file_report_agrees_with_the_tables(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    report = raw_json.refresh_from_raw_files(spark, tables_dir).collect()
    assert [r["count"] for r in report if r.section == "total_jobs"] == [inputs.jobs(spark, tables_dir).count()]
    assert [(r.skill, r["count"]) for r in report if r.section == "top_skills"] == [
        tuple(r) for r in publish.top_skills(spark, tables_dir).collect()]
    assert [r["rank"] for r in report if r.section == "preview"] == [1, 2, 3, 4, 5]


def test_run_filter_reaches_the_scans(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = inputs.kept(spark, tables_dir, run="20260501_120000")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("EqualTo(fetched_at,20260501_120000)" in line for line in scans)
