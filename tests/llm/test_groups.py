"""Groups of items that share keys, on numbers in place of texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirelens.llm import groups


def grouped(spark, keys, alike):
    """{item: component} from {key: items}; ``alike`` holds the similar pairs (a < b)."""
    rows = []
    for task in (0, 1):
        pairs = np.array([(k, i) for k, items in keys.items() for i in items if i % 2 == task], np.int64)
        made = groups.combined(pairs[:, 0], pairs[:, 1])
        rows += zip(*(made[c].tolist() for c in ("key", "id", "head")), strict=True)

    def verify(batches):
        for b in batches:
            yield b.select(["a", "b"]).filter(pa.array([tuple(sorted(p)) in alike for p in zip(b["x"].to_pylist(), b["y"].to_pylist(), strict=True)], pa.bool_()))

    found = groups.similar_groups(
        spark.createDataFrame(rows, groups.ROWS), lambda ids: ids.select("id", F.lit(0).alias("about"), F.col("id").alias("body")),
        lambda p, q: p == q, lambda pairs: pairs.mapInArrow(verify, "a long, b long"))
    return {r.id: r.component for r in found.collect()}


def test_many_links_between_two_groups_are_followed_once(spark, monkeypatch):
    # Odd items are similar to all even ones but the first, with which all are compared at first.
    edges, components = [], groups.components
    monkeypatch.setattr(groups, "components", lambda links: edges.append(links.count()) or components(links))
    alike = {(0, b) for b in range(2, 60, 2)} | {tuple(sorted((a, b))) for a in range(2, 60, 2) for b in range(3, 60, 2)} | {(1, 2)}
    assert grouped(spark, {k: range(60) for k in range(20)}, alike) == dict.fromkeys(range(60), 0)
    assert max(edges) <= 60


@pytest.mark.parametrize("piece", [3, 1000])
def test_no_link_is_lost(spark, monkeypatch, piece):
    monkeypatch.setattr(groups, "_PIECE", piece, raising=False)
    rng = random.Random(piece)
    alike = {(a, b) for a in range(1, 150) for b in range(a + 1, 150) if a < 40 and b < 60 and a % 3 == b % 3 and rng.random() < 0.2 or rng.random() < 0.003}
    keys = {100 + n: pair for n, pair in enumerate(sorted(alike))}
    keys |= {k: rng.sample(range(1, 150), 5 + 8 * k) for k in range(12)}
    label = {i: i for pair in alike for i in pair}
    for a, b in alike:
        old, new = sorted((label[a], label[b]), reverse=True)
        label = {i: new if x == old else x for i, x in label.items()}
    assert grouped(spark, keys, alike) == label
