"""Salary premiums against a direct solve, learning paths against plain Python."""

import os
import random

import numpy as np

from hirelens.operators.learning import learning_path
from hirelens.operators.premium import skill_premiums
from hirelens.plans import inputs, publish, reports

SCHEMA = "skills array<string>, title string, seniority string, currency string, salary double"


def direct(rows):
    """{skill: (postings, pay factor)} from the whole design matrix."""
    names = sorted({x for s, t, l, c, _ in rows for x in [("t", str(t)), ("l", str(l)), ("c", str(c)), *(("s", k) for k in s)]})
    at = {x: i + 1 for i, x in enumerate(names)}
    design = np.zeros((len(rows), len(names) + 1))
    design[:, 0] = 1
    for i, (s, t, l, c, _) in enumerate(rows):
        design[i, [at[x] for x in [("t", str(t)), ("l", str(l)), ("c", str(c)), *(("s", k) for k in s)]]] = 1
    penalty = np.eye(len(names) + 1)
    penalty[0, 0] = 0
    w = np.linalg.solve(design.T @ design + penalty, design.T @ np.log([r[4] for r in rows]))
    return {k: (int(design[:, i].sum()), float(np.exp(w[i]))) for (kind, k), i in at.items() if kind == "s"}


def close(got, want):
    got = {r.skill: (r.n_postings, r.pay_factor) for r in got.collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == n and abs(got[k][1] - f) < 1e-8 * f for k, (n, f) in want.items())


def test_premiums_equal_direct_solve(spark):
    rng = random.Random(1)
    rows = [(sorted(rng.sample(["sql", "r", "go", "aws"], rng.randint(0, 4))), rng.choice([f"t{i}" for i in range(60)] + [None]),
             rng.choice(["senior", "junior", None, ""]), rng.choice(["EUR", "USD", None]), rng.uniform(2e4, 2e5)) for _ in range(500)]
    close(skill_premiums(spark.createDataFrame(rows, SCHEMA).repartition(3)), direct(rows))
    assert skill_premiums(spark.createDataFrame([], SCHEMA)).collect() == []


def test_premiums_of_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    matched = {r.id: r.matched_skills for r in publish.match_tool_skills(spark, tables).collect()}
    rows = [(matched[j.id], j.core_job_title, j.seniority_level, j.salary_currency, j.salary_max)
            for j in inputs.jobs(spark, tables).collect() if (j.salary_max or 0) > 0]
    close(reports.skill_salary_premium(spark, tables), direct(rows))


def path(sets):
    sets = [set(s) for s in sets if s]
    learned, out = set(), []
    while rest := sorted(set().union(*sets) - learned):
        def is_open(s, new):
            return s <= learned | {new}
        new = min(rest, key=lambda k: (-sum(is_open(s, k) for s in sets), -sum(k in s for s in sets), k))
        before = sum(s <= learned for s in sets)
        learned.add(new)
        now = sum(s <= learned for s in sets)
        out.append((len(learned), new, now, now - before, now / len(sets)))
    return out


def test_learning_path_equals_plain_python(spark):
    rng = random.Random(2)
    for seed in range(3):
        sets = [rng.sample("abcdefghij", rng.randint(0, 5)) for _ in range(60)] + [None, [], ["a", "a"]]
        df = spark.createDataFrame([(str(i), s) for i, s in enumerate(sets)], "id string, matched_skills array<string>")
        assert [tuple(r) for r in learning_path(df).orderBy("step").collect()] == path(sets)
    assert learning_path(df.limit(0)).collect() == []


def test_learning_path_of_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    sets = [r.matched_skills for r in publish.match_tool_skills(spark, tables).collect()]
    assert [tuple(r) for r in reports.skill_learning_path(spark, tables).orderBy("step").collect()] == path(sets)
