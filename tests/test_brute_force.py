"""Jobs without a SQL statement, checked against plain-Python versions over
the collected input (sf0.01 and the odd table set)."""

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict

import pytest

from hirelens.plans import inputs, publish, reports
from tests.compare import diff, norm, same, spark_rows

SCALES = ["sf0.01", "odd"]


def tdir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="module")
def kept_rows(spark):
    return {s: inputs.kept(spark, tdir(s)).collect() for s in SCALES}


@pytest.fixture(scope="module")
def jobs_rows(spark):
    return {s: publish.publish_jobs(spark, tdir(s)).collect() for s in SCALES}


def key(r):
    return (r.fetched_at, r.query, r.page, r.pos)


@pytest.mark.parametrize("scale", SCALES)
def test_conflicting_duplicates(spark, kept_rows, scale):
    per = defaultdict(list)
    for r in kept_rows[scale]:
        if r.id is not None:
            per[r.id].append(r)
    want = []
    for i, rs in per.items():
        t = len({r.job_information.title if r.job_information else None for r in rs})
        d = len({r.job_information.description if r.job_information else None for r in rs})
        s = len({r.v5_processed_job_data.yearly_max_compensation if r.v5_processed_job_data else None
                 for r in rs})
        if max(t, d, s) > 1:
            want.append((i, len(rs), t, d, s))
    got = spark_rows(reports.conflicting_duplicates(spark, tdir(scale)))
    assert same(got, [norm(w) for w in want]), diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_run_over_run_delta(spark, kept_rows, scale):
    runs = sorted({r.fetched_at for r in spark.read.parquet(tdir(scale) + "/search_runs.parquet")
                   .select("fetched_at").collect()})
    ids = defaultdict(set)
    for r in kept_rows[scale]:
        if r.id is not None:
            ids[r.fetched_at].add(r.id)
    seen, want, prev = set(), [], None
    for run in runs:
        cur = ids.get(run, set())
        ret = len(cur & ids.get(prev, set())) if prev else 0
        gone = len(ids.get(prev, set()) - cur) if prev else 0
        want.append((run, len(cur), len(cur - seen), ret, gone))
        seen |= cur
        prev = run
    got = spark_rows(reports.run_over_run_delta(spark, tdir(scale)))
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_query_overlap(spark, kept_rows, scale):
    ids = defaultdict(set)
    for r in kept_rows[scale]:
        if r.id is not None:
            ids[r.query].add(r.id)
    want = []
    for a, b in itertools.combinations(sorted(ids), 2):
        both = len(ids[a] & ids[b])
        want.append(norm((a, b, len(ids[a]), len(ids[b]), both,
                          both / (len(ids[a]) + len(ids[b]) - both))))
    got = spark_rows(reports.query_overlap(spark, tdir(scale)))
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_job_history_versions(spark, kept_rows, scale):
    per = defaultdict(list)
    for r in kept_rows[scale]:
        if r.id is not None:
            per[r.id].append(r)
    want = []
    for i, rs in per.items():
        rs.sort(key=key)
        versions = []
        for r in rs:
            ji, v5 = r.job_information, r.v5_processed_job_data
            tracked = (ji.title if ji else None, ji.description if ji else None,
                       v5.yearly_min_compensation if v5 else None, v5.yearly_max_compensation if v5 else None)
            if not versions or versions[-1][0] != tracked:
                versions.append((tracked, r.fetched_at))
        for n, (tracked, start) in enumerate(versions):
            end = versions[n + 1][1] if n + 1 < len(versions) else None
            want.append((i, n + 1, start, end, tracked[0], tracked[3]))
    got = spark_rows(reports.job_history_versions(spark, tdir(scale)))
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_validate_raw_postings_rules(spark, scale):
    got = spark_rows(publish.validate_raw_postings(spark, tdir(scale)))
    keys = Counter((r[0], r[1], r[2], r[4]) for r in got)
    assert max(keys.values()) == 1
    problems = {r[4] for r in got}
    assert problems <= {"null_id", "missing_title", "bad_posted_date", "bad_salary_min",
                        "bad_salary_max", "salary_min_above_max"}
    import re
    number = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
    for r in got:
        if r[4] in ("bad_salary_min", "bad_salary_max"):
            assert number.fullmatch(r[5].strip(" \t\n\x0b\f\r")) is None
        if r[4] in ("null_id", "missing_title"):
            assert r[5] is None


@pytest.mark.parametrize("scale", SCALES)
def test_skill_cooccurrence_and_share(spark, scale):
    tagged = {r.id: r.matched_skills for r in publish.match_tool_skills(spark, tdir(scale)).collect()}
    pairs = Counter()
    for s in tagged.values():
        for a, b in itertools.combinations(sorted(set(s)), 2):
            pairs[(a, b)] += 1
    got = spark_rows(reports.skill_cooccurrence(spark, tdir(scale)))
    assert same(got, [(a, b, n) for (a, b), n in pairs.items()]), diff(got, list(pairs.items()))


@pytest.mark.parametrize("scale", SCALES)
def test_country_reports(spark, jobs_rows, scale):
    rows = jobs_rows[scale]
    visa = defaultdict(lambda: [0, 0, 0])
    for j in rows:
        for c in set(x for x in (j.workplace_countries or []) if x is not None):
            visa[c][0] += 1
            visa[c][1] += j.visa_sponsorship is not None
            visa[c][2] += j.visa_sponsorship is True
    want = [norm((c, a, b, s, (s / b) if b else None)) for c, (a, b, s) in visa.items()]
    got = spark_rows(reports.visa_sponsorship_by_country(spark, tdir(scale)))
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_remote_share_by_week(spark, jobs_rows, scale):
    weeks = defaultdict(lambda: [0, 0])
    for j in jobs_rows[scale]:
        if j.posted_date is None:
            continue
        w = j.posted_date - dt.timedelta(days=j.posted_date.weekday())
        weeks[w][0] += 1
        weeks[w][1] += (j.workplace_type or "").lower() == "remote" and j.workplace_type is not None
    want = [norm((w, a, b, b / a)) for w, (a, b) in weeks.items()]
    got = spark_rows(reports.remote_share_by_week(spark, tdir(scale)))
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_tool_vocabulary(spark, jobs_rows, scale):
    import re
    postings, spellings = Counter(), defaultdict(set)
    for j in jobs_rows[scale]:
        tools = set()
        for t in j.technical_tools or []:
            if t is None:
                continue
            n = re.sub(r"[ \t\n\x0b\f\r]+", " ", re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", t)).lower()
            if n:
                tools.add(n)
                spellings[n].add(t)
        postings.update(tools)
    want = [(t, n, len(spellings[t])) for t, n in postings.items()]
    got = spark_rows(reports.tool_vocabulary(spark, tdir(scale)))
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_rising_skills(spark, scale):
    pairs = publish.job_skills_pairs(spark, tdir(scale)).collect()
    as_of = dt.date(2026, 7, 1)
    c = defaultdict(lambda: [0, 0])
    for p in pairs:
        if p.posted_date is None:
            continue
        age = (as_of - p.posted_date).days
        if 0 <= age <= 27:
            c[p.skill][0] += 1
        elif 28 <= age <= 55:
            c[p.skill][1] += 1
    want = [norm((s, r, q, (r - q) / q if q else None)) for s, (r, q) in c.items() if r + q > 0]
    got = spark_rows(reports.rising_skills(spark, tdir(scale)))
    assert same(got, want), diff(got, want)
