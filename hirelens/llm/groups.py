"""Groups of similar items from rows that share signatures.

A similarity join first emits rows (key, id): items that are similar enough
share at least one key.  :func:`similar_groups` turns them into connected
groups without ever listing all pairs of a key's items: each item is compared
with the smallest items of its keys, first with the one of most keys and then with
those still in other groups, the links found are joined to groups, and only where a
key still spans several groups are the items of different groups compared with each
other, each pair once for all the keys it shares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import delete, kept
from .words import whole_runs

ROWS = "key long, id long, head long"
_PIECE = 1000  # items of a group compared in one task


def combined(key: np.ndarray, item: np.ndarray) -> dict[str, np.ndarray]:
    """Rows of one task as (key, id, head), where ``head`` is the key's smallest
    item in the task.  However common a key is, a task sends one row of it on.
    48 bits of a key are kept: they tell keys apart well enough, and take less to move."""
    key = key & np.int64((1 << 48) - 1)
    order = np.lexsort((item, key))
    key, item = key[order], item[order]
    new = np.append(True, key[1:] != key[:-1])[: len(key)]
    head = item[np.flatnonzero(new)[np.cumsum(new) - 1]]
    keep = np.flatnonzero(new | (item != head))
    keep = keep[np.argsort(item[keep], kind="stable")]  # neighbours compress well
    return {"key": key[keep], "id": item[keep], "head": head[keep]}


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop keys of one item; link the tasks' heads to the smallest of them."""
    for batch in whole_runs(batches, "key"):
        key, item, head = (batch.column(c).to_numpy() for c in ("key", "id", "head"))
        own = np.flatnonzero(item == head)
        new = np.append(True, key[own][1:] != key[own][:-1])[: len(own)]
        first = head[own][np.flatnonzero(new)[np.cumsum(new) - 1]]
        links = item != head
        keys, items, heads = (np.concatenate([a[links], b]) for a, b in ((key, key[own]), (item, item[own]), (head, first)))
        other = items != heads
        yield pa.record_batch({"key": keys[other], "id": items[other], "head": heads[other]})


def components(edges: DataFrame) -> DataFrame:
    """Connected components of (a, b) links as (id, component), the component
    being its smallest id.  Each step takes the smallest label among neighbours
    and follows it to that item's own label, until nothing changes."""
    made: list[str] = []
    both = kept(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links", made)
    labels = kept(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("label")), "labels", made)
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near")))
        step = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        step = kept(step.join(labels.select(F.col("id").alias("via"), F.col("label").alias("far")), "via")
                    .select("id", F.least("via", "far").alias("label"), "old"), "labels", made)
        labels = step.select("id", "label")
        if step.where("label < old").isEmpty():
            delete(edges.sparkSession, made[:-1])
            return labels.withColumnRenamed("label", "component")


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (id, component) after ``links`` (a, b) between their items.  Only one
    link between two groups is followed, however many of their items are linked."""
    group_a, group_b = (groups.select(F.col("id").alias(c), F.col("component").alias(f"group_{c}")) for c in "ab")
    between = (links.join(group_a, "a", "left").join(group_b, "b", "left")
               .select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")).where("a != b").distinct())
    joined = components(between)
    moved = (groups.join(joined.select(F.col("id").alias("component"), F.col("component").alias("whole")), "component", "left")
             .select("id", F.coalesce("whole", "component").alias("component")))
    return kept(moved.union(joined.join(groups, "id", "left_anti").select("id", "component")), "groups")


def _across(members: DataFrame, groups: DataFrame, about: DataFrame,
            near: Callable[[Column, Column], Column], made: list[str]) -> DataFrame:
    """Pairs (a, b) of items that share a key but no group, as far as ``near`` allows.

    Items may share hundreds of keys, so an item is compared with a key's first group
    as a whole, once for all keys, unless its keys hold fewer items than that group.
    """
    placed = kept(members.select("key", "id").union(members.select("key", "head")).distinct()
                  .join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component")), "placed", made)
    # Of keys that hold the same items, one is enough.
    split = (placed.groupBy("key").agg(F.min("component").alias("main"), F.max("component").alias("last"),
                                       F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("items"))
             .where("main < last").groupBy("main", "n", "items").agg(F.min("key").alias("key")).select("key", "main", "n"))
    left = kept(placed.join(split, "key"), "left", made)
    outside = left.where("component != main")
    inside = left.select("id", "component").distinct()
    sizes = inside.groupBy(F.col("component").alias("main")).agg(F.count(F.lit(1)).alias("size"))
    ties = kept(outside.groupBy("id", "main").agg(F.sum("n").alias("held")).join(sizes, "main")
                .select("id", "main", (F.col("size") <= F.col("held")).alias("whole"), F.ceil(F.col("size") / _PIECE).alias("pieces")), "ties", made)

    def pairs(one: DataFrame, two: DataFrame, on: list[str], other: Column | bool = True) -> DataFrame:
        one, two = one.join(about, "id").alias("one"), two.join(about, "id").alias("two")
        same = [F.col(f"one.{c}") == F.col(f"two.{c}") for c in on]
        return (one.join(two, reduce(and_, same) & other & near(F.col("one.about"), F.col("two.about")))
                .select(F.least("one.id", "two.id").alias("a"), F.greatest("one.id", "two.id").alias("b")))

    # A large group is dealt to several tasks.
    piece = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / _PIECE))
    with_groups = pairs(ties.where("whole").select("id", "main", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece")),
                        inside.withColumnRenamed("component", "main").join(sizes, "main").select("id", "main", piece.alias("piece")), ["main", "piece"])
    with_keys = pairs(outside.join(ties.where("not whole"), ["id", "main"], "left_semi").select("id", "key"),
                      left.where("component = main").select("id", "key"), ["key"])
    others = outside.select("id", "key", "component")
    between = pairs(others, others, ["key"], (F.col("one.component") != F.col("two.component")) & (F.col("one.id") < F.col("two.id")))
    return with_groups.union(with_keys).union(between).distinct()


def similar_groups(rows: DataFrame, describe: Callable[[DataFrame], DataFrame],
                   near: Callable[[Column, Column], Column], verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected groups of the items in ``rows`` (:data:`ROWS`).

    ``describe(ids)`` returns (id, about, body) of the candidates, ``about``
    being a small summary; ``near(about, about)`` may rule a pair out by it, but
    never a similar one; ``verify`` decides the rest, from (a, b, x, y) with the
    two bodies x and y to the similar (a, b).  Returns (id, component) for linked
    items only.
    """
    made: list[str] = []
    members = kept(rows.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_linked, ROWS), "members", made)
    items = kept(describe(members.select("id").union(members.select("head")).distinct()), "items", made)
    about = items.select("id", "about")

    def likely(pairs: DataFrame) -> DataFrame:
        p, q = (about.select(F.col("id").alias(c), F.col("about").alias(f"about_{c}")) for c in "ab")
        return pairs.join(p, "a").join(q, "b").where(near(F.col("about_a"), F.col("about_b"))).select("a", "b")

    def links(pairs: DataFrame) -> DataFrame:
        # Bodies are large: they are moved only for pairs that the summaries leave.
        pairs = kept(pairs, "pairs", made)
        x, y = (items.select(F.col("id").alias(a), F.col("body").alias(b)) for a, b in (("a", "x"), ("b", "y")))
        return kept(verify(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y")).distinct(), "similar", made)

    # An item is most likely similar to the head with which it shares the most keys.
    heads = kept(members.groupBy(F.col("head").alias("a"), F.col("id").alias("b")).agg(F.count(F.lit(1)).alias("n")), "heads", made)
    best = heads.groupBy("b").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a")).select("a", "b")
    groups = components(links(likely(best)))
    # Its other heads are compared only where that left them in another group.
    group_a, group_b = (groups.select(F.col("id").alias(c), F.col("component").alias(f"group_{c}")) for c in "ab")
    apart = (heads.join(best, ["a", "b"], "left_anti").join(group_a, "a", "left").join(group_b, "b", "left")
             .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"))
    # A key may still span several groups: then their items are compared with each other.
    for pairs in (lambda: likely(apart), lambda: _across(members, groups, about, near, made)):
        found = links(pairs())
        if not found.isEmpty():
            groups = merged(groups, found)
    delete(rows.sparkSession, made)  # the groups are a table of their own
    return groups
