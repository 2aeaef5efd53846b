"""Graph algorithms as iterated DataFrame jobs.

Each iteration is a join of the current vertex state with the edge list and a
grouped aggregation; the state is checkpointed to the session's shared
checkpoint folder every iteration, which cuts the lineage so a lost executor
only recomputes the last step.  One small action per iteration decides
convergence; no vertex or edge data passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _cut(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph given as (node, token) pairs:
    two nodes are connected when they share a token, transitively.

    Returns (node, component) where component is the smallest node of the
    component.  Each step takes the smallest label among a node's neighbours and
    then that label's own label, until nothing changes; these jumps keep the
    number of steps small on long chains.
    """
    pairs = _cut(pairs.select("node", "token").distinct())
    labels = _cut(pairs.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        token_min = (pairs.join(labels, "node")
                     .groupBy("token").agg(F.min("label").alias("tlabel")))
        proposed = (pairs.join(token_min, "token")
                    .groupBy("node").agg(F.min("tlabel").alias("via")))
        far = labels.select(F.col("node").alias("via"), F.col("label").alias("far"))
        new = _cut(labels.join(proposed, "node").join(far, "via")
                   .select("node", F.least("via", "far").alias("new"), "label"))
        labels = new.select("node", F.col("new").alias("label"))
        if new.where(F.col("new") < F.col("label")).isEmpty():
            return labels.withColumnRenamed("label", "component")


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Both directions of each undirected weighted edge as (src, dst, weight)."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).alias("weight"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))


def pagerank(edges: DataFrame, nodes: DataFrame | None = None, damping: float = 0.85,
             tolerance: float = 1e-10, steps_per_job: int = 5) -> DataFrame:
    """Weighted PageRank over directed (src, dst, weight) edges.

    rank(v) = (1 - d)/N + d * (sum over u -> v of rank(u) w(u,v)/W(u)
    + dangling/N), where W(u) is u's total out-weight and ``dangling`` the
    rank held by nodes without out-edges, spread evenly.  Starts from 1/N
    and stops when the summed absolute change is below ``tolerance``; each step
    shrinks that change by ``damping`` at least, so the end is always reached.
    Returns (node, rank); ranks sum to 1.

    Steps run as Spark jobs, ``steps_per_job`` at a time, with a checkpoint and a
    convergence test between jobs; extra steps only move ranks closer to the fixed point.
    """
    edges = _cut(edges.select("src", "dst", "weight"))
    if nodes is None:
        nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("W"))
    norm = _cut(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("W")).alias("p")))
    nodes = _cut(nodes.select("node").distinct().join(out_w, F.col("node") == F.col("src"), "left")
                 .select("node", F.col("src").isNotNull().alias("has_out")))
    n = nodes.count()
    any_dangling = not nodes.where(~F.col("has_out")).isEmpty()
    state = nodes.withColumn("rank", F.lit(1.0) / n if n else F.lit(0.0))
    change = 1.0 if n else 0.0
    while change >= tolerance:
        for _ in range(1 if any_dangling else steps_per_job):
            dangling = state.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] if any_dangling else 0.0
            received = (norm.join(state.select(F.col("node").alias("src"), "rank"), "src")
                        .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("received")))
            rank = F.lit((1.0 - damping + damping * dangling) / n) + damping * F.coalesce("received", F.lit(0.0))
            state = state.join(received, "node", "left").select("node", "has_out", rank.alias("rank"), F.col("rank").alias("before"))
        state = _cut(state)
        change = state.agg(F.sum(F.abs(F.col("rank") - F.col("before")))).first()[0]
    return state.select("node", "rank")


def strongest_partner_groups(pairs: DataFrame) -> DataFrame:
    """Groups of items that belong together, from (a, b, n_ab, n_a, n_b, n).

    Each item is linked to the partner it is most surely found with: the one
    with the largest log-likelihood ratio among those it meets more often than
    chance, ties to the smallest name.  Linked items form groups, so there is one
    answer on every run.  Returns (node, component) for linked items only.
    """
    def term(k, row, column):
        return F.when(k > 0, k * F.log(k * F.col("n") / (row * column))).otherwise(0.0)

    ab, a, b, n = (F.col(c).cast("double") for c in ("n_ab", "n_a", "n_b", "n"))
    ratio = 2 * (term(ab, a, b) + term(a - ab, a, n - b) + term(b - ab, n - a, b) + term(n - a - b + ab, n - a, n - b))
    sure = pairs.where(ab * n > a * b).select("a", "b", F.round(ratio, 6).alias("ratio"))
    both = sure.union(sure.select("b", "a", "ratio"))
    partner = both.groupBy("a").agg(F.min(F.struct(-F.col("ratio"), "b")).alias("best")).select("a", F.col("best.b").alias("b"))
    token = F.concat_ws("\u0000", F.least("a", "b"), F.greatest("a", "b"))
    return connected_components(partner.select(F.explode(F.array("a", "b")).alias("node"), token.alias("token")))
