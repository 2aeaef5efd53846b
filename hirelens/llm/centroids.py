"""Clustering of vectors around centroids, in whole numbers.

Each round puts the centroids into a vantage-point tree, which is broadcast.  A node
holds one centroid, and its children the nearer and the farther half of the others, with
the range of their distances from it.  A vector visits the nodes best first, by the least
distance that the triangle inequality leaves open, and stops when that is greater than
its best distance so far.  Nodes at exactly that distance are still visited, as equally
near centroids are told apart by number.  Distances are squared and compared as whole
numbers; only the bounds are rounded, and always down.

Sums are taken within each task first, so a round sends one row for each centroid and
task, however large a cluster is.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import kept, read

#: Whole components are held within this range, so that distances fit 64 bits.
LARGEST = 1 << 27
_FAR = 2**63 - 1


class Tree(NamedTuple):
    """Node i holds centroid ``own[i]``; ``child[i]`` are its nearer and farther half
    (-1: none), whose distances from it lie in ``low[i]`` to ``high[i]``."""

    centroids: np.ndarray
    own: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray


def tree(centroids: np.ndarray) -> Tree:
    """A vantage-point tree over all centroids."""
    n = len(centroids)
    out = Tree(centroids, np.zeros(n, np.int64), np.full((n, 2), -1), np.zeros((n, 2)), np.zeros((n, 2)))
    open_, made = [(np.arange(n), -1, 0)], 0
    while open_:
        members, above, side = open_.pop()
        own, rest = members[0], members[1:]
        out.own[made] = own
        if above >= 0:
            out.child[above, side] = made
        apart = np.sqrt(((centroids[rest] - centroids[own]) ** 2).sum(1))
        order = np.argsort(apart, kind="stable")
        for side, half in enumerate(np.array_split(order, 2)):
            if len(half):
                out.low[made, side], out.high[made, side] = apart[half[0]], apart[half[-1]]
                open_.append((rest[half], made, side))
        made += 1
    return out


def nearest(t: Tree, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near
    ones, the smallest number."""
    cluster, best = np.full(len(x), len(t.own)), np.full(len(x), _FAR)
    bound = np.full((len(x), len(t.own)), np.inf)
    bound[:, 0] = 0
    rows = np.arange(len(x))
    while len(rows):
        node = bound[rows].argmin(1)
        least = bound[rows, node]
        go = least <= np.sqrt(best[rows])
        rows, node, least = rows[go], node[go], least[go]
        bound[rows, node] = np.inf
        own = t.own[node]
        squared = ((x[rows] - t.centroids[own]) ** 2).sum(1)
        better = (squared < best[rows]) | ((squared == best[rows]) & (own < cluster[rows]))
        cluster[rows[better]], best[rows[better]] = own[better], squared[better]
        apart = np.sqrt(squared)
        for side in (0, 1):
            child, low, high = t.child[node, side], t.low[node, side], t.high[node, side]
            gap = np.maximum(low - apart, apart - high) - 1e-9 * (apart + high)
            some = child >= 0
            bound[rows[some], child[some]] = np.maximum(least, gap)[some]
    return cluster, best


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pieces(batches, rows: int = 4096):
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _whole(scale: int):
    def whole(batches):
        for batch in _pieces(batches):
            x = np.floor(_matrix(batch.column("embedding")).astype(np.float64) * scale).clip(-LARGEST, LARGEST).astype(np.int32)
            cuts = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
            yield pa.record_batch([batch.column("vec_id"), pa.ListArray.from_arrays(cuts, pa.array(x.ravel()))], names=["vec_id", "x"])
    return whole


def _sums(shared):
    def sums(batches):
        t = shared.value
        n, total = np.zeros(len(t.own), np.int64), np.zeros(t.centroids.shape, np.int64)
        for batch in _pieces(batches):
            x = _matrix(batch.column("x")).astype(np.int64)
            cluster, _ = nearest(t, x)
            n += np.bincount(cluster, minlength=len(n))
            order = np.argsort(cluster, kind="stable")
            full, first = np.unique(cluster[order], return_index=True)
            total[full] += np.add.reduceat(x[order], first, axis=0)
        some = np.flatnonzero(n)
        yield pa.record_batch({"cluster": some.astype(np.int32), "n": n[some], "total": pa.array(total[some].tolist(), pa.list_(pa.int64()))})
    return sums


def _assign(shared):
    def assign(batches):
        for batch in _pieces(batches):
            cluster, squared = nearest(shared.value, _matrix(batch.column("x")).astype(np.int64))
            yield pa.record_batch([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(squared)],
                                  names=["vec_id", "cluster", "distance"])
    return assign


def clustered(vectors: DataFrame, clusters: int = 16, width: int = 64, rounds: int = 3, scale: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Cluster (vec_id, embedding) vectors; returns (vec_id, cluster, distance) for each,
    and the centroids, whose row is the cluster's number.

    Only vectors of exactly ``width`` components, none null or non-finite, take part.  A
    component x becomes ``floor(scale * x)``, held within +-2**27.  The first centroids are
    the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; fewer vectors than
    ``clusters`` give fewer of them.  Each round assigns every vector to its nearest
    centroid, ties to the smaller number, and moves each centroid to the floor of its
    vectors' mean; one without vectors stays.  Rows that repeat a vec_id are vectors of
    their own, those without one start no cluster unless there are no others.
    """
    spark = vectors.sparkSession
    usable = F.expr(f"size(embedding) = {width} and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    kind = dict(vectors.dtypes)["vec_id"]
    whole = kept(vectors.select("vec_id", "embedding").where(F.coalesce(usable, F.lit(False)))
                 .mapInArrow(_whole(scale), f"vec_id {kind}, x array<int>"), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(F.asc_nulls_last(drawn), F.xxhash64("x")).limit(clusters).select("x").collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(len(first), width)
    if not len(first):
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long"), centroids
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(tree(centroids))
        sums = (whole.select("x").mapInArrow(_sums(shared), "cluster int, n long, total array<long>")
                .select("cluster", "n", F.posexplode("total").alias("place", "part")).groupBy("cluster", "place")
                .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect())
        centroids = centroids.copy()
        for r in sums:  # one for each component of each centroid
            centroids[r.cluster, r.place] = int(r.total) // r.n
    shared = spark.sparkContext.broadcast(tree(centroids))
    return whole.mapInArrow(_assign(shared), f"vec_id {kind}, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in 16 clusters: vec_id, cluster, its squared distance, their sums
    over the cluster and over all (null beyond 64 bits), and the SHA-256 of the centroid."""
    assigned, centroids = clustered(read(spark, tables_dir, "embeddings"))
    assigned = kept(assigned, "clusters")
    sums = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    total = int(sum(sums.values()))

    def fits(n: int) -> int | None:
        return n if n < 2**63 else None

    about = spark.createDataFrame(
        [(c, fits(int(s)), fits(total), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
