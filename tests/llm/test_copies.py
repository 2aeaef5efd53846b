import random

from pyspark.sql import functions as F

from hirelens.llm.spots import copies, signatures


def groups(ids, links):
    label = {i: i for i in ids}
    for a, b in links:
        old, new = sorted((label[a], label[b]), reverse=True)
        label = {i: new if x == old else x for i, x in label.items()}
    return label


def test_links_join_all_alike_documents(spark):
    # Invented texts: sentences that many texts share, and copies with a few others.
    rng = random.Random(5)
    sentences = [f"the {''.join(rng.choices('bcdfg', k=6))} {''.join(rng.choices('klmnp', k=6))}." for _ in range(60)]
    rows = []
    for _ in range(60):
        text = rng.sample(sentences, rng.randint(4, 25))
        for _ in range(rng.randint(1, 3)):
            rows.append(" ".join(text))
            text = [rng.choice(sentences) if rng.random() < 0.06 else x for x in text]
    rng.shuffle(rows)
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for least in (0.5, 0.8):
        sets = {r.doc_id: set(r.s) for r in df.select("doc_id", signatures(F.col("text")).alias("s")).collect()}
        true = {(b, a): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets if a < b}
        true = {pair: x for pair, x in true.items() if x >= least}
        found = {(r.doc_id, r.copy_of): r.likeness for r in copies(df, least).collect()}
        assert found.items() <= true.items()
        assert groups(sets, found) == groups(sets, true)
