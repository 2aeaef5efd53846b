"""Graph and similarity operators against brute-force versions on small
hand-built inputs."""

import itertools
import os
import random

import numpy as np
from pyspark.sql import functions as F

from hirelens.operators import graph, similarity
from hirelens.plans import graphs, publish


def test_connected_components(spark):
    pairs = [("a", "t1"), ("b", "t1"), ("b", "t2"), ("c", "t2"), ("d", "t3"), ("e", "t4"),
             ("f", "t4"), ("c", "t5"), ("g", "t5")]
    df = spark.createDataFrame(pairs, "node string, token string")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "g": "a", "d": "d", "e": "e", "f": "e"}


def test_company_names_link_by_key_and_url(spark):
    # Made up for the test: employer names and application links.
    rows = [("Acme BV", "https://jobs.example.org/acme/1"),
            ("  ACME   bv ", None),
            ("Other Name", "https://jobs.example.org/acme/2"),
            ("Zeta", "https://jobs.example.org/zeta/9"),
            ("Zeta", "not a url"),
            ("Lone", "https://jobs.example.org/"),
            (None, "https://jobs.example.org/acme/3")]
    df = spark.createDataFrame(rows, "name string, apply_url string").select(
        F.struct(F.col("name").alias("name")).alias("enriched_company_data"), "apply_url")
    got = {r.company_name: (r.company_id, r.n_names) for r in graphs.resolve_company_names(df).collect()}
    assert got == {"Acme BV": ("  ACME   bv ", 3), "  ACME   bv ": ("  ACME   bv ", 3),
                   "Other Name": ("  ACME   bv ", 3), "Zeta": ("Zeta", 1), "Lone": ("Lone", 1)}


def _brute_pagerank(edges, nodes, d=0.85):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = (1 - d) / n + d * (m @ spread + r[out == 0].sum() / n)
    return {v: r[i] for v, i in idx.items()}


def test_pagerank_agrees_with_brute_force(spark):
    rnd = random.Random(3)
    nodes = [f"n{i}" for i in range(12)]
    edges = []
    for a, b in itertools.combinations(nodes[:10], 2):
        if rnd.random() < 0.3:
            w = rnd.randint(1, 5)
            edges += [(a, b, float(w)), (b, a, float(w))]
    edges.append(("n10", "n11", 1.0))  # n11 has no out-edge: its rank is spread evenly
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    want = _brute_pagerank(edges, sorted({e[0] for e in edges} | {e[1] for e in edges}))
    got = {r.node: r.rank for r in graph.pagerank(df).collect()}
    assert got.keys() == want.keys() and all(abs(got[v] - r) < 1e-9 for v, r in want.items())
    assert abs(sum(got.values()) - 1) < 1e-9
    # Without it every node has an out-edge, and several steps run in one job.
    edges = [e for e in edges if e[0] != "n10"]
    want = _brute_pagerank(edges, sorted({e[0] for e in edges}))
    got = {r.node: r.rank for r in graph.pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    assert got.keys() == want.keys() and all(abs(got[v] - r) < 1e-9 for v, r in want.items())
    assert graph.pagerank(df.limit(0)).collect() == []


def test_two_stacks_are_two_communities(spark):
    lists = [["sql", "excel", "vba"]] * 30 + [["python", "spark", "kafka"]] * 20 + [["sql", "python"]] * 5 + [["excel"]] * 5
    n = {x: sum(x in p for p in lists) for x in sorted({x for p in lists for x in p})}
    rows = [(a, b, both, n[a], n[b], len(lists)) for a in n for b in n if a < b and (both := sum(a in p and b in p for p in lists))]
    df = spark.createDataFrame(rows, "a string, b string, n_ab long, n_a long, n_b long, n long")
    for parts in (1, 7):
        got = {r.node: r.component for r in graph.strongest_partner_groups(df.repartition(parts)).collect()}
        assert got == {"sql": "excel", "excel": "excel", "vba": "excel", "python": "kafka", "spark": "kafka", "kafka": "kafka"}


def test_long_chain_of_names_is_one_component(spark):
    df = spark.createDataFrame([(f"n{i + j:04}", f"t{i:04}") for i in range(250) for j in (0, 1)], "node string, token string")
    assert {r.component for r in graph.connected_components(df).collect()} == {"n0000"}


def test_report_run_writes_count_and_preview(spark, data_dir, scratch_dir):
    publish.refresh_skill_report(spark, f"{data_dir}/sf0.001", out_dir=scratch_dir + "/out")
    jobs = spark.read.parquet(scratch_dir + "/out/jobs").count()
    assert spark.read.parquet(scratch_dir + "/out/n_jobs").first().n_jobs == jobs
    assert spark.read.parquet(scratch_dir + "/out/preview").count() == 5


def _shingles(t, k=5):
    w = [x for x in t.lower().split() if x]
    if not w:
        return set()
    return {" ".join(w)} if len(w) < k else {" ".join(w[i:i + k]) for i in range(len(w) - k + 1)}


def test_near_duplicates_against_brute_force(spark):
    rnd = random.Random(5)
    vocab = [f"w{i}" for i in range(300)]
    base = [" ".join(rnd.choice(vocab) for _ in range(120)) for _ in range(25)]
    docs = []
    for i, b in enumerate(base):
        docs.append((f"d{i:03d}", b))
        words = b.split()
        for j in range(3):
            w = list(words)
            for _ in range(rnd.randint(0, 6)):
                w[rnd.randrange(len(w))] = rnd.choice(vocab)
            docs.append((f"d{i:03d}_{j}", " ".join(w)))
    docs += [("short", "just three words"), ("short2", "Just  three\twords"), ("empty", "   "),
             ("none", None)]
    df = spark.createDataFrame(docs, "id string, text string")
    got = {(r.id_a, r.id_b): r.similarity for r in similarity.near_duplicates(df).collect()}
    sets = {i: _shingles(t) for i, t in docs if t is not None and _shingles(t)}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        s = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if s >= 0.8:
            truth[(a, b)] = s
    high = [k for k, v in truth.items() if v >= 0.9]
    assert high and sum(k in got for k in high) >= 0.95 * len(high)
    for k, s in got.items():
        assert k in truth and abs(truth[k] - s) < 1e-12 and k[0] < k[1]
    assert ("short", "short2") in got


def test_near_duplicate_postings_on_tables(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from hirelens.plans import inputs
    jobs = inputs.jobs(spark, tables_dir).where("id is not null and description is not null").collect()
    sets = {j.id: _shingles(j.description) for j in jobs if _shingles(j.description)}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        s = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if s >= 0.9:
            truth[(a, b)] = s
    got = {(r.id_a, r.id_b) for r in graphs.near_duplicate_postings(spark, tables_dir).collect()}
    assert sum(k in got for k in truth) >= 0.95 * len(truth)
