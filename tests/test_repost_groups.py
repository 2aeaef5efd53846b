"""Groups of reposted jobs against all pairs compared by brute force."""

import itertools
import random

from hirelens.operators import similarity


def shingles(text):
    w = text.lower().split()
    return {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))}


def test_templates_and_copies_against_all_pairs(spark, monkeypatch):
    # Invented postings: an employer's template with own parts, some of them reposted with small edits.
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(2000)]
    template = rng.choices(vocabulary, k=160)
    steps = []
    for n in (30, 90):
        docs = {f"t{i:03}": template + rng.choices(vocabulary, k=40) for i in range(n)}
        for i in range(0, n, 3):
            for j in range(3):
                words = list(docs[f"t{i:03}"])
                words[rng.randrange(len(words))] = "edited"
                docs[f"t{i:03}_{j}"] = words
        cuts = []
        cut = similarity.cut_lineage
        monkeypatch.setattr(similarity, "cut_lineage", lambda df: cuts.append(1) or cut(df))
        df = spark.createDataFrame([(k, " ".join(v)) for k, v in docs.items()], "id string, text string")
        group = {r.id: r.group_id for r in similarity.near_duplicate_groups(df).collect()}
        monkeypatch.undo()
        steps.append(len(cuts))
        sets = {k: shingles(" ".join(v)) for k, v in docs.items()}
        alike = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in itertools.combinations(sorted(docs), 2)}
        close = [p for p, s in alike.items() if s >= 0.9]
        assert sum(group.get(a, a) == group.get(b, b) for a, b in close) >= 0.95 * len(close) > 0
        # Every group hangs together by pairs that are similar enough.
        for g in set(group.values()):
            members = {k for k in group if group[k] == g}
            reached, open_ = {g}, [g]
            while open_:
                a = open_.pop()
                new = {b for b in members - reached if alike[min(a, b), max(a, b)] >= 0.8}
                reached |= new
                open_ += new
            assert reached == members and min(members) == g
    assert steps[0] == steps[1]


def test_signatures_are_stored_once(spark, monkeypatch):
    # A text lies in many buckets; its signature must not be stored with each of them.
    stored, cut = [], similarity.cut_lineage
    monkeypatch.setattr(similarity, "cut_lineage", lambda df: stored.append(df.columns) or cut(df))
    words = [f"w{i}" for i in range(60)]
    df = spark.createDataFrame([("a", " ".join(words)), ("b", " ".join(words[1:])), ("c", "another text")], "id string, text string")
    assert sorted(map(tuple, similarity.near_duplicate_groups(df).collect())) == [("a", "a"), ("a", "b")]
    assert sum("sig" in columns for columns in stored) == 1
