"""Mixing sources to target weights.

The words of each source form one long stream, cut into blocks of fixed length.
Output shards draw how many blocks they take from each source: a multinomial
draw from what the sources have left of their quotas, so that the whole mix
meets its targets.  A shard's slots map to blocks through a pseudorandom
permutation of the source's block numbers, a new one for each pass over the
source, and the blocks are joined by number.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import delete, kept, read
from .words import mix, slices, words

MOST_PASSES = 3


def targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Share the sum of ``sizes`` by weight.  No source gives more than three
    times its size; the excess is shared again among the others."""
    out, left, open_ = [0.0] * len(sizes), float(sum(sizes)), [i for i, s in enumerate(sizes) if s]
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > MOST_PASSES * sizes[i]]
        for i in full or open_:
            out[i] = float(MOST_PASSES * sizes[i]) if full else left * weights[i] / total
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def permuted(i: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Places of 0 <= i < n in a pseudorandom order of n numbers: a four-round
    Feistel network over the next power of four, walked until it falls below n."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = i.astype(np.uint64)
    walk = np.ones(len(out), bool)
    while walk.any():
        left, right = out[walk] >> half, out[walk] & mask
        for turn in range(4):
            key = np.uint64((seed * 4 + turn) * 0x9E3779B97F4A7C15 % 2**64)
            left, right = right, left ^ (mix(right + key) & mask)
        out[walk] = left << half | right
        walk[walk] = out[walk] >= n
    return out.astype(np.int64)


def _slots(blocks: list[int], seed: int):
    def slots(batches):
        for batch in batches:
            for shard, s, first, n in zip(*(batch.column(c).to_pylist() for c in ("shard", "source_no", "first", "n")), strict=True):
                slot = np.arange(first, first + n)
                turn, place = slot // blocks[s], slot % blocks[s]
                block = np.empty(n, np.int64)
                for t in np.unique(turn).tolist():
                    block[turn == t] = permuted(place[turn == t], blocks[s], (seed * 1_000_003 + s) * MOST_PASSES + t)
                yield pa.record_batch({"shard": np.full(n, shard), "source_no": np.full(n, s, np.int32), "block": block})
    return slots


def _count_words(columns: list[str]):
    def count(batches):
        for batch in slices(batches, "_text"):
            size = np.diff(words(batch.column("_text")).first)
            yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(size)], names=[*columns, "size"])
    return count


def mixed(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",),
          weigh: Callable[[list[str | None]], list[float]] = lambda names: [(5.0, 2.0, 1.0)[i % 3] for i in range(len(names))],
          block_words: int = 128, shard_blocks: int = 1 << 16, seed: int = 0) -> DataFrame:
    """What a mix of about as many words as ``docs`` takes of each document.

    Takes ``doc_id``, ``text`` and ``source``.  ``weigh`` gets the sources by
    code point, a null source last, and returns their weights.  Returns
    ``columns`` and (size, source_size, target, parts), one row for each row in:
    the document's words, its source's words and target, and the document's
    ``parts`` in the mix as (first word, words, times taken).  A part is taken
    at most three times.  Null and empty texts have size 0 and no parts.  The same
    rows give the same mix on every run.
    """
    spark = docs.sparkSession
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    carried = [f"c{i}" for i in range(len(columns))]
    rows = docs.select(*(F.col(c).alias(k) for c, k in zip(columns, carried, strict=True)), F.col("doc_id").alias("order_id"),
                       F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"), F.col("text").alias("_text"))
    names = [*carried, "order_id", "name"]
    types = [*(kinds[c] for c in columns), kinds["doc_id"], "string"]
    made: list[str] = []
    sized = kept(rows.mapInArrow(_count_words(names), ", ".join(f"{n} {t}" for n, t in zip(names, types, strict=True)) + ", size long")
                 .withColumn("spread", F.xxhash64("order_id")), "sizes", made)
    # One row per source; the number of sources is small and does not follow the input.
    found = {r.name[1:] if r.name else None: (r.size, r.n) for r in
             sized.groupBy("name").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    sources = sorted(found, key=lambda s: (s is None, s))
    sizes = [found[s][0] for s in sources]
    target = targets(sizes, weigh(sources))
    blocks = [-(-s // block_words) for s in sizes]
    quota = np.array([int(t // s) * b + round(t % s / block_words) if s else 0
                      for t, s, b in zip(target, sizes, blocks, strict=True)], np.int64)
    about = spark.createDataFrame(
        [("" if s is None else "=" + s, i, sizes[i], target[i]) for i, s in enumerate(sources)],
        "name string, source_no int, source_size long, target double")

    # Where each document starts in its source's stream: sums within ranges of
    # a hash of its id, after the sums of the ranges before.
    pieces = sum(n for _, n in found.values()) // 100_000 + 1
    sized = sized.withColumn("piece", F.pmod("spread", F.lit(pieces)))
    before = (sized.groupBy("name", "piece").agg(F.sum("size").alias("sum"))
              .withColumn("offset", F.sum("sum").over(Window.partitionBy("name").orderBy("piece")) - F.col("sum")))
    inside = Window.partitionBy("name", "piece").orderBy("spread", "order_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = kept(sized.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
                  .join(before.select("name", "piece", "offset"), ["name", "piece"]).join(about, "name")
                  .select(*carried, "source_no", "size", "source_size", "target", (F.col("offset") + F.col("within")).alias("start")), "placed")
    delete(spark, made)

    draws, left, taken, rng = [], quota.copy(), np.zeros(len(quota), np.int64), np.random.default_rng(seed)
    shard = 0
    while left.sum():
        n = rng.multivariate_hypergeometric(left, min(shard_blocks, int(left.sum())), method="marginals")
        draws += [(shard, int(s), int(taken[s]), int(n[s])) for s in np.flatnonzero(n)]
        left, taken, shard = left - n, taken + n, shard + 1
    times = (spark.createDataFrame(draws, "shard long, source_no int, first long, n long").repartition(max(1, shard))
             .mapInArrow(_slots(blocks, seed), "shard long, source_no int, block long")
             .groupBy("source_no", "block").agg(F.count("*").cast("int").alias("times")))
    size = F.lit(block_words)
    cover = (placed.where("size > 0").select("source_no", "start", "size", F.explode(F.sequence(
        F.floor(F.col("start") / size), F.floor((F.col("start") + F.col("size") - 1) / size))).alias("block"))
        .withColumn("first", F.greatest(F.col("block") * size, "start"))
        .withColumn("end", F.least((F.col("block") + 1) * size, F.col("start") + F.col("size"))))
    parts = (cover.join(times, ["source_no", "block"]).groupBy("source_no", "start")
             .agg(F.sort_array(F.collect_list(F.struct((F.col("first") - F.col("start")).alias("first"),
                                                       (F.col("end") - F.col("first")).alias("words"), "times"))).alias("parts"))
             .withColumn("size", F.lit(True)))
    return (placed.withColumn("some", F.col("size") > 0)
            .join(parts.withColumnRenamed("size", "some"), ["source_no", "start", "some"], "left")
            .select(*(F.col(k).alias(c) for c, k in zip(columns, carried, strict=True)), "size", "source_size", "target",
                    F.coalesce("parts", F.array().cast("array<struct<first:bigint,words:bigint,times:int>>")).alias("parts")))


def texts(mix: DataFrame) -> DataFrame:
    """The mix as rows: for each time a document is taken, a row with the words
    taken at least that often, as they stand in ``text``.  Documents that the mix
    takes nothing of have no row."""
    names = [c for c in mix.columns if c not in ("size", "source_size", "target", "parts")]
    kinds = {f.name: f.dataType.simpleString() for f in mix.schema}

    def cut(batches):
        for batch in slices(batches, "text"):
            w = words(batch.column("text"))
            data = w.data.tobytes()
            rows, out = [], []
            for i, parts in enumerate(batch.column("parts").to_pylist()):
                for turn in range(1, max((p["times"] for p in parts), default=0) + 1):
                    spans: list[list[int]] = []
                    for p in parts:
                        if p["times"] >= turn:
                            if spans and spans[-1][1] == p["first"]:
                                spans[-1][1] += p["words"]
                            else:
                                spans.append([p["first"], p["first"] + p["words"]])
                    at = w.first[i]
                    rows.append(i)
                    out.append(b"\n".join(data[w.start[at + a]: w.end[at + b - 1]] for a, b in spans).decode())
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.record_batch([pa.array(out, pa.string()) if c == "text" else taken.column(c) for c in names], names=names)

    return mix.select(*names, "parts").mapInArrow(cut, ", ".join(f"`{c}` {kinds[c]}" for c in names))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all documents takes of each: doc_id, size,
    source_size, target, taken."""
    return mixed(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        F.expr("aggregate(parts, 0L, (sum, p) -> sum + p.words * p.times)").alias("taken"))
