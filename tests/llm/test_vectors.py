import numpy as np

from hirelens.llm.vectors import nearest


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    middle = rng.normal(size=(12, 24)) * 2
    x = middle[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 24))
    x[100:400] = x[100]  # a hot vector
    rows = [(i, v.tolist()) for i, v in enumerate(x.astype(np.float32))]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] + [1.0] * 23), (9003, [None] + [1.0] * 23), (None, [1.0] * 24), (9020, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    out = nearest(df, df.where("vec_id % 60 = 0"), k=10, list_rows=100, part_rows=80, probes=12).collect()
    exact = x.astype(np.float32).astype(np.float64)
    hits = 0
    found = {}
    for r in out:
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 60))
    for q, rows in found.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 11))
        assert [(-s, v) for _, v, s in rows] == sorted((-s, v) for _, v, s in rows)
        score = exact @ exact[q]
        assert all(abs(score[v] - s) < 1e-9 and v != q for _, v, s in rows)
        score[q] = -np.inf
        hits += len({v for _, v, _ in rows} & set(np.lexsort((np.arange(3000), -score.round(9)))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert nearest(df.limit(0), df.limit(0)).collect() == []


def test_recall_without_clusters(spark):
    x = np.random.default_rng(3).normal(size=(6000, 32)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = nearest(df, df.where("vec_id % 60 = 0"), k=10, list_rows=60).collect()
    score = x[::60].astype(np.float64) @ x.T
    score[np.arange(100), np.arange(0, 6000, 60)] = -np.inf
    true = np.argsort(-score, axis=1)[:, :10]
    assert len(found) == 1000
    assert sum(r.vec_id in true[r.query_id // 60] for r in found) >= 900
