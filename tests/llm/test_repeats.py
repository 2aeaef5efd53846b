import random

import pytest

from hirelens.llm.repeats import remove_repeated_passages


def brute_force(rows, window):
    """(doc_id, text) rows with distinct ids to {doc_id: (kept text, words, removed)}."""
    docs = {d: (t or "").encode().split() for d, t in rows}
    seen, gone = set(), {d: set() for d in docs}
    for d in sorted(docs):
        for i in range(len(docs[d]) - window + 1):
            run = tuple(docs[d][i: i + window])
            if run in seen:
                gone[d].update(range(i, i + window))
            seen.add(run)
    return {d: (b" ".join(w for i, w in enumerate(ws) if i not in gone[d]).decode(), len(ws), len(gone[d]))
            for d, ws in docs.items()}


def result(df):
    return {r.doc_id: (r.text, r.n_words, r.n_removed) for r in df.collect()}


@pytest.mark.parametrize(("window", "phrase", "shard_bytes"), [(20, 5, 1 << 24), (20, 5, 3000), (6, 2, 2000)])
def test_equals_brute_force(spark, window, phrase, shard_bytes):
    # Invented texts: shared passages, copies, repeats inside a text, odd white space.
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "ß.", " x", "😀"]
    passages = [" ".join(rng.choices(vocabulary, k=n)) for n in (19, 20, 21, 45, 80)]
    rows = [(1000 - 3 * i, rng.choice([" ", "\n", "\t "]).join(
        rng.choice(passages) if rng.random() < 0.25 else " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))
        for _ in range(rng.randint(0, 9)))) for i in range(150)]
    rows += [(5000, None), (5001, ""), (5002, "  "), (5003, "a " * 5000), (5004, rows[3][1]), (5005, "z" * 100_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(remove_repeated_passages(df, window, phrase, shard_bytes)) == brute_force(rows, window)


def test_repeated_rows_missing_ids_and_extra_columns(spark):
    a, b = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(30))
    rows = [(1, a, "x"), (1, a, "y"), (None, a, "x"), (2, b, None), (2, b + " c", None)]
    out = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, key string")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed > 0) for r in out)[:2] == [("1", 30, False), ("1", 30, False)]
    assert [r.n_removed for r in out if r.doc_id is None] == [30]
    assert sorted(r.n_removed for r in out if r.doc_id == 2) in ([0, 30], [0, 30])


def test_phrase_first_seen_across_two_texts(spark):
    rows = [(1, "x"), (2, " ".join(["x"] * 25)), (3, " ".join(["x"] * 25))]
    found = result(remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)))
    assert found == brute_force(rows, 20) and [found[d][2] for d in (1, 2, 3)] == [0, 24, 25]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
