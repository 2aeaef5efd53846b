"""Skill bundles, demand levels, title suggestions and misspelt tools against plain Python."""

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from hirelens.operators.breaks import demand_levels, level_starts
from hirelens.operators.bundles import skill_bundles
from hirelens.operators.spelling import close_spellings
from hirelens.operators.suggestions import completions
from hirelens.plans import inputs, publish, reports


@pytest.fixture(scope="module")
def odd_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def bundles_of(postings, percent):
    """Complete sets as the intersections of postings, with their counts."""
    sets = [frozenset(p or ()) for p in postings]
    closed = set()
    for s in set(sets):
        closed |= {s} | {s & c for c in closed}
    counts = {c: sum(c <= s for s in sets) for c in closed if len(c) > 1}
    return {", ".join(sorted(c)): (len(c), n, n / len(sets)) for c, n in counts.items() if n * 100 >= percent * len(sets)}


def as_bundles(df):
    rows = df.collect()
    got = {r.bundle: (r.n_skills, r.n_postings, r.share) for r in rows}
    assert len(got) == len(rows)
    return got


def test_bundles_equal_plain_python(spark):
    rng = random.Random(4)
    long = [f"s{i:02}" for i in range(30)]  # 2 ** 30 subsets, one bundle
    for percent in (1, 7, 40):
        postings = [rng.sample("abcdefgh", rng.randint(0, 6)) for _ in range(93)] + [None, [], ["a", "a"], long, long, long, long]
        df = spark.createDataFrame([(p,) for p in postings], "matched_skills array<string>").repartition(3)
        assert as_bundles(skill_bundles(df, percent)) == bundles_of(postings, percent)
    assert skill_bundles(df.limit(0)).collect() == []


def test_bundles_of_tables(spark, odd_tables):
    postings = [r.matched_skills for r in publish.match_tool_skills(spark, odd_tables).collect()]
    want = bundles_of(postings, 1)
    assert want and as_bundles(reports.skill_bundles(spark, odd_tables)) == want


def best_split(k, n):
    """Every split tried: (cost, breaks, places) of the best."""
    weeks = len(n)

    def cost(a, b):
        held, size = sum(k[a:b]), sum(n[a:b])
        return sum(-x * math.log(x / size) for x in (held, size - held) if x)

    splits = []
    for count in range(weeks):
        for cut in itertools.combinations(range(1, weeks), count):
            edges = [0, *cut, weeks]
            splits.append((sum(cost(a, b) for a, b in itertools.pairwise(edges)) + count * math.log(weeks), count, cut))
    least = min(splits)[0]
    return [0, *min((count, cut) for c, count, cut in splits if c <= least + 1e-9)[1]]


def test_levels_equal_all_splits_tried():
    rng = random.Random(5)
    for _ in range(60):
        n = [rng.randint(1, 40) for _ in range(rng.randint(1, 9))]
        level = [rng.choice([0, 0.1, 0.5, 1])] * len(n)
        for at in rng.sample(range(len(n)), min(2, len(n))):
            level[at:] = [rng.choice([0, 0.2, 0.9, 1])] * (len(n) - at)
        k = [sum(rng.random() < p for _ in range(x)) for x, p in zip(n, level)]
        assert level_starts(np.array(k), np.array(n)) == best_split(k, n)
    # A peak of one side or the other costs the same: the earlier break wins.
    assert level_starts(np.array([9, 0, 9]), np.array([9, 9, 9])) == best_split([9, 0, 9], [9, 9, 9])


def test_levels_of_postings(spark):
    monday = dt.date(2026, 1, 5)
    rows = [(monday + dt.timedelta(7 * w + i % 7), ["sql", "sql"] if w >= 4 or i == 0 else []) for w in (0, 1, 2, 4, 5, 6) for i in range(20)]
    rows += [(None, ["sql"]), (monday, None)]
    got = demand_levels(spark.createDataFrame(rows, "posted_date date, matched_skills array<string>")).orderBy("from_week").collect()
    assert [tuple(r) for r in got] == [("sql", monday, monday + dt.timedelta(14), 3, 3 / 61),
                                       ("sql", monday + dt.timedelta(28), monday + dt.timedelta(42), 60, 1.0)]
    assert demand_levels(spark.createDataFrame([], "posted_date date, matched_skills array<string>")).collect() == []


def test_levels_of_tables_cover_every_week_once(spark, odd_tables):
    dated = {r.id: r.posted_date for r in inputs.jobs(spark, odd_tables).collect() if r.posted_date}
    asked = Counter(s for r in publish.match_tool_skills(spark, odd_tables).collect() if r.id in dated for s in r.matched_skills)
    weeks = sorted({d - dt.timedelta(d.weekday()) for d in dated.values()})
    found = {}
    for r in reports.skill_demand_breaks(spark, odd_tables).orderBy("skill", "from_week").collect():
        found.setdefault(r.skill, []).append(r)
    assert {s: sum(r.n_postings for r in rows) for s, rows in found.items()} == asked
    for rows in found.values():
        assert [w for r in rows for w in weeks if r.from_week <= w <= r.to_week] == weeks


def suggested(titles, k=10):
    counts = Counter(t for t in (" ".join((t or "").split()).lower() for t in titles) if t)
    best = {}
    for title, n in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
        for i in range(1, len(title) + 1):
            rows = best.setdefault(title[:i], [])
            if len(rows) < k:
                rows.append((title, n))
    return {(p, i + 1): row for p, rows in best.items() for i, row in enumerate(rows)}


def test_suggestions_equal_plain_python(spark, odd_tables):
    rng = random.Random(6)
    titles = ["".join(rng.choices("aB é😀", k=rng.randint(0, 5))) for _ in range(400)] + [None, "", "  ", "Data\t  Analyst ", "data analyst"]
    df = spark.createDataFrame([(t,) for t in titles], "title string").repartition(3)
    assert {(r.prefix, r["rank"]): (r.title, r.n_postings) for r in completions(df, "title").collect()} == suggested(titles)
    titles = [r.title for r in inputs.jobs(spark, odd_tables).select("title").collect()]
    assert {(r.prefix, r["rank"]): (r.title, r.n_postings) for r in reports.keyword_suggestions(spark, odd_tables).collect()} == suggested(titles)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def close(words, terms):
    return {(w, t, edits(w, t)) for w in set(words) for t in set(terms) if edits(w, t) <= 2}


def test_close_spellings_equal_plain_python(spark):
    rng = random.Random(7)
    words, terms = (["".join(rng.choices("ab é😀", k=rng.randint(1, 6))) for _ in range(n)] for n in (150, 40))
    words += ["powerbi", "pwoer bi", "x" * 500]
    terms += ["power bi", "r"]
    got = close_spellings(spark.createDataFrame([(w,) for w in words], "w string"), spark.createDataFrame([(t,) for t in terms], "t string"), "w", "t")
    assert sorted(map(tuple, got.collect())) == sorted(close(words, terms))
    assert got.limit(0).collect() == []


def test_misspelt_tools_of_tables(spark, odd_tables):
    unmatched = {r.tool: r.n_postings for r in reports.unmatched_tools(spark, odd_tables).collect()}
    terms = [r.skill for r in publish.skill_taxonomy(spark, odd_tables).collect()]
    want = {(w, t, e, unmatched[w]) for w, t, e in close(unmatched, terms)}
    assert want and sorted(map(tuple, reports.misspelt_tool_skills(spark, odd_tables).collect())) == sorted(want)
