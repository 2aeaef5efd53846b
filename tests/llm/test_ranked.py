import math
import random
import re

from hirelens.llm.ranked import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, queries, k):
    """Ranked (item, rank, doc_id, score) by scoring every document."""
    terms = {d: lowered(t) for d, t in docs}
    n, length = sum(bool(t) for t in terms.values()), sum(map(len, terms.values()))
    held = {}
    for t in terms.values():
        for x in set(t):
            held[x] = held.get(x, 0) + 1
    out = []
    for item, text in queries:
        scores = []
        for d, t in terms.items():
            if t:
                slow = 75 + 25 * len(t) * n // length
                score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held.get(x, 0) + 1))) * (10**9 * t.count(x) // (1000 * t.count(x) + 12 * slow))
                            for x in lowered(text))
                if score > 0:
                    scores.append((-score, d))
        out += [(item, i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_equals_brute_force(spark):
    # Invented texts of few common and many rare words, with copies for ties.
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "naïve", "ÀB", "x_y", "😀", "Z9"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, weights, k=rng.randint(1, 60))) for _ in range(700)]
    docs = list(enumerate(texts)) + [(1000 + i, texts[i]) for i in range(60)] + [
        (2000, None), (2001, ""), (2002, " .,"), (2003, "w1 " * 30_000), (2004, "w299")]
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(40)] + [
        (50, "w0 w0 W0"), (51, ""), (52, None), (53, "unheard of"), (54, "w299, w1")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for k, block in ((5, 10_000), (20, 12)):
        found = search(df, asked.union(asked), k, block).collect()
        assert sorted(map(tuple, found)) == brute_force(docs, queries, k)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (8, "c")], "doc_id long, text string")
    asked = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert [r.doc_id for r in search(docs, asked).orderBy("rank").collect()] == [7, 7, None]
    assert search(docs.limit(0), asked).collect() == [] and search(docs, asked.limit(0)).collect() == []
