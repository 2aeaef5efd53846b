"""Ranked search against plain Python that scores every posting."""

import math
import os
import re
import unicodedata

from hirelens.plans import inputs, job_search


def split(text):
    out, word = [], ""
    for c in text + " ":
        if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd":
            word += c
        elif word:
            out.append(word.lower())
            word = ""
    return out


def brute_force(jobs, queries, k):
    texts = [(j.id, split((j.title or "") + " " + (j.description or ""))) for j in jobs]
    n, mean = len(texts), sum(len(t) for _, t in texts) / len(texts)
    found = {}
    for q in queries:
        scores = []
        asked = list(dict.fromkeys(split(q)))
        holders = {w: sum(w in t for _, t in texts) for w in asked}
        for i, t in texts:
            held = [w for w in asked if w in t]
            if held:
                score = sum(math.log(1 + (n - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * t.count(w) / (t.count(w) + 1.2 * (0.25 + 0.75 * len(t) / mean))
                            for w in held)
                scores.append((-round(score, 6), i is not None, i or "", i))
        for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1):
            found[q, rank] = (i, -score)
    return found


def check(got, want):
    got = {(r.query, r.rank): (r.id, r.score) for r in got.collect()}
    assert got.keys() == want.keys() and got
    for key, (i, score) in want.items():
        assert abs(got[key][1] - score) < 2e-6 and (got[key][0] == i or any(w[0] == got[key][0] and abs(w[1] - score) < 2e-6 for w in want.values()))


def test_small_texts(spark, scratch_dir):
    # Made up for the test: postings with odd letters, ties, repeats and missing texts.
    rows = [("b", "Data Analyst", "data, DATA & more_data"), ("a", "Data Analyst", "data, DATA & more_data"), (None, "analyst", None),
            ("c", None, None), ("d", "Été 2024 data५", "x " * 3000), ("e", "ÉTÉ", "nothing else")]
    jobs = spark.createDataFrame(rows, "id string, title string, description string")
    job_search.write_index(jobs, scratch_dir + "/index")
    queries = ["data analyst", "été", "data data", "५", "absent", "2024 nothing", "--"]
    check(job_search.search(spark, scratch_dir + "/index", queries), brute_force(jobs.collect(), queries, 40))
    plan = job_search.search(spark, scratch_dir + "/index", ["data analyst"])._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", plan)  # only the folders of its words are read
    check(job_search.search(spark, scratch_dir + "/index", ["data analyst"], k=2), brute_force(jobs.collect(), ["data analyst"], 2))


def test_all_logged_keywords(spark, scratch_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = job_search.ranked_job_search(spark, tables, scratch_dir + "/index")
    queries = [r.query for r in spark.read.parquet(f"{tables}/search_runs.parquet").select("query").distinct().collect()]
    check(got, brute_force(inputs.jobs(spark, tables).collect(), queries, 40))


def test_empty_table(spark, scratch_dir):
    job_search.write_index(spark.createDataFrame([], "id string, title string, description string"), scratch_dir + "/index")
    assert job_search.search(spark, scratch_dir + "/index", ["data"]).collect() == []
