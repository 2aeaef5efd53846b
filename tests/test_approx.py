"""Approximate answers stay within their stated error bounds."""

import math
import os
from collections import Counter, defaultdict

from hirelens.plans import inputs, publish, reports


def tdir(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_distinct_postings_per_run_within_5_percent(spark):
    exact = defaultdict(set)
    for r in inputs.kept(spark, tdir()).select("fetched_at", "id").collect():
        if r.id is not None:
            exact[r.fetched_at].add(r.id)
    got = {r.fetched_at: r.approx_ids for r in reports.approx_distinct_postings_per_run(spark, tdir()).collect()}
    assert set(got) == set(exact)
    for run, ids in exact.items():
        assert abs(got[run] - len(ids)) <= 0.05 * len(ids)


def test_salary_quantile_ranks(spark):
    vals = defaultdict(list)
    for j in publish.publish_jobs(spark, tdir()).collect():
        if j.salary_max is not None and j.salary_max > 0:
            vals[j.salary_currency].append(j.salary_max)
    for r in reports.approx_salary_quantiles(spark, tdir()).collect():
        v = sorted(vals[r.salary_currency])
        n = len(v)
        assert r.n == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_frequent_tools_thresholds(spark):
    import re
    jobs = publish.publish_jobs(spark, tdir()).collect()
    counts = Counter()
    for j in jobs:
        tools = {re.sub(r"\s+", " ", t.strip()).lower() for t in (j.technical_tools or []) if t is not None}
        counts.update(t for t in tools if t)
    n = len(jobs)
    got = {r.tool: r.est_postings for r in reports.approx_top_tools(spark, tdir()).collect()}
    for t, c in counts.items():
        if c >= 0.01 * n:
            assert t in got and abs(got[t] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert t not in got
