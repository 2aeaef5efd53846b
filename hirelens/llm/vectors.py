"""Approximate nearest neighbours by largest inner product.

Vectors are sorted into lists around centroids learned from a bounded sample.  A
query looks into the lists whose centroids promise most.  How many that takes is
measured: some queries are compared with every vector, and the lists that hold their
true neighbours counted.  Vectors without clusters need most of the lists, however
large the table is.

Within a list, vectors are rotated and scanned in blocks of columns, for all of its
queries at once: after each block the distance so far, scaled up to all columns, is tested
against the ``k``-th best found, and vectors that are very likely farther are abandoned.
What is left is scored exactly on the original vectors.  A query first looks into its few
most promising lists; its ``k``-th best score there is the bound for the others, which
send on only what beats it.  Inner product becomes distance by one more column that lifts
all vectors to the same length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import kept, read

SCHEMA = "query_id long, vec_id long, score double"


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def centroids(sample: np.ndarray, lists: int, seed: int = 0, turns: int = 12) -> np.ndarray:
    """Directions of ``lists`` groups of the sample, by spherical k-means."""
    x = _unit(sample)
    rng = np.random.default_rng(seed)
    middle = x[rng.choice(len(x), min(lists, len(x)), replace=False)]
    for _ in range(turns):
        near = (x @ middle.T).argmax(1)
        total = np.zeros_like(middle)
        np.add.at(total, near, x)
        full = np.linalg.norm(total, axis=1) > 0
        middle[full] = _unit(total[full])
    return middle


def scan(rotated: np.ndarray, aims: np.ndarray, worst: np.ndarray, k: int, block: int = 16, doubt: float = 2.1) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (aim, row) that may be among the aim's ``k`` nearest and within its squared
    distance ``worst``.  ``doubt`` is the tests' threshold in standard deviations; more
    keeps more pairs."""
    width = rotated.shape[1]
    asked, rows = np.arange(len(aims)), np.arange(len(rotated))
    near = np.zeros((len(aims), len(rotated)))
    for at in range(0, width, block):
        a, x = aims[asked, at: at + block], rotated[rows, at: at + block]
        near += (a**2).sum(1)[:, None] + (x**2).sum(1) - 2 * (a @ x.T)
        if not at and len(rotated) > k and np.isinf(worst).any():
            best = np.argpartition(near, k - 1, axis=1)[:, :k]
            worst = np.minimum(worst, ((rotated[best] - aims[:, None]) ** 2).sum(2).max(1))
        seen = min(at + block, width)
        limit = worst[asked] * (min(1.0, (1 + doubt / np.sqrt(seen)) ** 2 * seen / width) if seen < width else 1.0)
        keep = near <= limit[:, None] + 1e-9 * (a**2).sum(1).max(initial=0)
        near[~keep] = np.inf
        q, r = keep.any(1), keep.any(0)
        if not (q.all() and r.all()):
            near, asked, rows = near[q][:, r], asked[q], rows[r]
    q, r = np.nonzero(near < np.inf)
    return asked[q], rows[r]


def _search(rotation: np.ndarray, longest: float, k: int, at_once: int = 256):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if vectors.num_rows and queries.num_rows:
            x, q = _matrix(vectors["embedding"]), _matrix(queries["embedding"])
            ids, asked, bound = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy(), queries["bound"].to_numpy()
            lift = np.sqrt(np.maximum(0, longest**2 - (x**2).sum(1)))
            turned = np.column_stack([x, lift]) @ rotation
            # Queries are scaled to the same length; this keeps their order of nearness.
            aims = np.column_stack([_unit(q) * longest, np.zeros(len(q))]) @ rotation
            worst = 2 * longest**2 - 2 * longest * bound / np.linalg.norm(q, axis=1)
            for at in range(0, len(q), at_once):
                i, row = scan(turned, aims[at: at + at_once], worst[at: at + at_once], k + 1)
                i += at
                score = (x[row] * q[i]).sum(1)
                good = (ids[row] != asked[i]) & (score >= bound[i])
                i, row, score = i[good], row[good], score[good]
                order = np.lexsort((ids[row], -score, i))
                i, row, score = i[order], row[order], score[order]
                top = np.arange(len(i)) - np.searchsorted(i, i) < k
                out.append((asked[i][top], ids[row][top], score[top]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))
    return search


def lists_needed(indexed: DataFrame, queries: DataFrame, middle: np.ndarray, k: int, recall: float, most: int = 256) -> int:
    """How many lists a query must look into to meet the share ``recall`` of the true
    ``k`` nearest, found by comparing up to ``most`` queries with all vectors."""
    some = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).toArrow()
    if not some.num_rows:
        return 1
    asked, q = some["vec_id"].to_numpy(), _matrix(some["embedding"])

    def best(batches):
        score, place = np.zeros((len(q), 0)), np.zeros((len(q), 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            new = q @ _matrix(batch.column("embedding")).T
            new[asked[:, None] == batch.column("vec_id").to_numpy()] = -np.inf
            score = np.hstack([score, new])
            place = np.hstack([place, np.broadcast_to(batch.column("list").to_numpy(), new.shape)])
            if score.shape[1] > k:
                top = np.argpartition(-score, k - 1, axis=1)[:, :k]
                score, place = np.take_along_axis(score, top, 1), np.take_along_axis(place, top, 1)
        row = np.repeat(np.arange(len(q)), score.shape[1])
        yield pa.record_batch([pa.array(row), pa.array(place.ravel()), pa.array(score.ravel())], names=["query", "list", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    true = (indexed.mapInArrow(best, "query long, list long, score double").where(F.col("score") > float("-inf"))
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query", "list").toArrow())
    turn = np.argsort(np.argsort(-(q @ middle.T), axis=1, kind="stable"), axis=1)
    needed = np.sort(turn[true["query"].to_numpy(), true["list"].to_numpy()]) + 1
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, probes: int | None = None, list_rows: int = 512,
            sample_rows: int = 20_000, part_rows: int = 4096, seed: int = 0, recall: float = 0.95, promising: int = 3) -> DataFrame:
    """The ``k`` nearest found of each query: (query_id, rank, vec_id, score).

    Both tables hold (vec_id long, embedding array<float>) with one width.  Null
    and zero vectors and those with null or non-finite components take no part.  A
    query's own row is no candidate.  Ties go to the smaller vec_id.  The centroids
    are learned from about ``sample_rows`` vectors; all vectors are indexed.  A query
    looks into ``probes`` lists, by default 24 or as many as hold the share ``recall`` of
    the true neighbours, and takes its bound from the first ``promising`` of them.  Rows
    that repeat a vec_id are candidates of their own; as queries they are asked once.
    """
    usable = F.expr("vec_id is not null and embedding is not null and size(embedding) > 0 "
                    "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) "
                    "and exists(embedding, x -> x != 0)")
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding").where(F.coalesce(usable, F.lit(False)))
    queries = queries.select("vec_id", "embedding").where(F.coalesce(usable, F.lit(False))).dropDuplicates(["vec_id"])
    length = F.sqrt(F.expr("aggregate(embedding, double(0), (s, x) -> s + double(x) * double(x))"))
    n, width, longest = vectors.agg(F.count("*"), F.max(F.size("embedding")), F.max(length)).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, sample_rows / n)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) <= int(share * (1 << 20))).select("embedding").toArrow()
    middle = centroids(_matrix(sample["embedding"]) if sample.num_rows else np.eye(width)[:1],
                       max(1, min(n // list_rows, sample_rows // 20)), seed)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(width + 1, width + 1)))[0]

    def assign(first: int, last: int):
        def lists(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                near = np.argsort(-(_matrix(batch.column("embedding")) @ middle.T), axis=1, kind="stable")[:, first:last]
                row = np.repeat(np.arange(batch.num_rows), near.shape[1])
                yield pa.record_batch([pa.array(near.ravel()), *(batch.column(c).take(pa.array(row)) for c in ("vec_id", "embedding"))],
                                      names=["list", "vec_id", "embedding"])
        return lists

    kind = f"list long, vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}"
    indexed = kept(vectors.mapInArrow(assign(0, 1), kind), "lists")
    if probes is None:
        probes = max(24, lists_needed(indexed, queries, middle, k, recall))
    # A crowded list is split into parts, and each part gets all its queries.
    parts = indexed.groupBy("list").agg(F.floor(F.count("*") / part_rows).cast("long").alias("last"))
    indexed = (indexed.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("last") + 1))
               .select("list", "part", "vec_id", "embedding"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))

    def searched(first: int, last: int, bounds: DataFrame | None) -> DataFrame:
        asked = queries.mapInArrow(assign(first, last), kind).withColumnRenamed("vec_id", "query_id")
        asked = asked.join(bounds, "query_id", "left") if bounds else asked.withColumn("bound", F.lit(None))
        asked = (asked.join(parts, "list").select("list", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("part"), "query_id", "embedding",
                                                  F.coalesce("bound", F.lit(float("-inf"))).alias("bound")))
        found = indexed.groupBy("list", "part").cogroup(asked.groupBy("list", "part")).applyInArrow(_search(rotation, longest, k), SCHEMA)
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    found = kept(searched(0, promising, None), "found")
    if probes > promising:
        bounds = found.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
        found = found.union(searched(promising, probes, bounds)).withColumn("rank", rank).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings to each whose id is divisible by 20."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
