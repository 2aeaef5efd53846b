import random
import tracemalloc

import pyarrow as pa
import pytest

from hirelens.llm import shingles
from hirelens.llm.groups import components
from hirelens.llm.shingles import near_duplicates


def brute_force(rows, n, percent):
    """Rows with distinct ids to {doc_id: (shingles, component)} by comparing all pairs."""
    sets = {}
    for d, t in rows:
        w = "".join(c.lower() if c.isascii() else c for c in t or "").encode().split()
        sets[d] = {tuple(w[i: i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    label = {d: d for d in sets}

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {d: (len(sets[d]), root(d)) for d in sets}


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_equals_brute_force(spark, n, percent):
    # Invented texts: chains of edited copies of all lengths.
    rng = random.Random(n)
    rows = []
    for length in [*range(1, 40), 60, 90, 200, 400]:
        w = [f"w{rng.randrange(5000)}" for _ in range(length)]
        for _ in range(7):
            rows.append((5000 - 7 * len(rows), " ".join(w)))
            for _ in range(rng.randint(0, 1 + length // 40)):
                w[rng.randrange(length)] = f"W{rng.randrange(5000)}"
    rows += [(9000, None), (9001, ""), (9002, " \n"), (9003, rows[-1][1].upper()), (9004, "é a")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, n, percent).collect()}
    assert got == brute_force(rows, n, percent)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(1, "a b c d e", 1), (1, "a b c d e", 2), (None, "a b c d e", 3), (4, "v w x y z", 4), (2, "a b c d e", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, head int")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicates(df).collect())
    assert got == [("1", "1"), ("1", "1"), ("2", "1"), ("4", "4"), ("None", "None")]
    assert near_duplicates(df.limit(0)).collect() == []


def test_long_chain_is_one_component(spark):
    ids = random.Random(1).sample(range(10_000), 300)
    edges = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "a long, b long")
    assert {r.component for r in components(edges).collect()} == {min(ids)}


@pytest.mark.parametrize("step", ["_sign", "_similar"])
def test_working_memory_is_bounded(step):
    # Invented texts, 12 MB in all.
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**5)}" for _ in range(430)) for _ in range(4000)]
    ids = list(range(len(texts)))
    batch = pa.record_batch({"id": ids, "text": texts} if step == "_sign" else {"a": ids, "b": ids, "x": texts, "y": texts})
    tracemalloc.start()
    rows = sum(b.num_rows for b in getattr(shingles, step)(5, 80)(iter([batch])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows >= len(texts) and most < 48 << 20, most >> 20


def test_only_one_of_equal_texts_is_signed():
    # An invented text, repeated; a task takes it in several steps.
    text = " ".join(f"w{i}" for i in range(400))
    rows = {n: sum(b.num_rows for b in shingles._sign(5, 80)(iter([pa.record_batch({"id": list(range(n)), "text": [text] * n})])))
            for n in (1, 600)}
    assert rows[600] == rows[1] + 599
