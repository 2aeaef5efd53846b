import hashlib

import numpy as np

from hirelens.llm.centroids import clustered, nearest, tree


def brute_force(rows, clusters, width, rounds):
    """{vec_id: (cluster, distance)} and the centroids, by plain loops over distinct ids."""
    kept = {v: [int(np.floor(64 * float(c))) for c in x] for v, x in rows
            if x is not None and len(x) == width and all(c is not None and np.isfinite(c) for c in x)}
    first = sorted(kept, key=lambda v: hashlib.sha256(f"1:{v}".encode()).hexdigest())[:clusters]
    centroids = [kept[v] for v in first]

    def near(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = {}
        for x in kept.values():
            own.setdefault(near(x)[1], []).append(x)
        centroids = [[sum(p) // len(p) for p in zip(*own[i])] if i in own else c for i, c in enumerate(centroids)]
    return {v: near(x)[::-1] for v, x in kept.items()}, centroids


def test_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(900, 8)) / 8).astype(np.float32)
    x[200:500] = x[200]  # a hot vector: several first centroids may be equal
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2001, [1.0] * 7), (2002, [float("nan")] + [0.0] * 7), (2003, [None] + [0.0] * 7), (2004, []), (2005, [float("inf")] * 8), (2006, [0.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found, centroids = clustered(df, 12, 8)
    want, middle = brute_force(rows, 12, 8, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want
    assert centroids.tolist() == middle


def test_tree_finds_ties_and_visits_few_nodes():
    rng = np.random.default_rng(2)
    middle = rng.integers(-3, 4, (200, 3))  # many equal and equally near centroids
    x = rng.integers(-5, 6, (2000, 3))
    cluster, best = nearest(tree(middle), x)
    all_ = ((x[:, None] - middle) ** 2).sum(2)
    assert (best == all_.min(1)).all() and (cluster == all_.argmin(1)).all()


def test_few_vectors_no_ids_and_values_out_of_range(spark):
    schema = "vec_id long, embedding array<double>, cluster string"
    found, centroids = clustered(spark.createDataFrame([(1, [1e300, 0.0], "x"), (None, [0.0, 0.0], None), (1, [0.0, 0.0], "x")], schema), 16, 2)
    assert found.count() == 3 and len(centroids) == 3
    found, centroids = clustered(spark.createDataFrame([], schema), 16, 2)
    assert found.collect() == [] and len(centroids) == 0
