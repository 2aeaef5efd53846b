import numpy as np
import pytest

from hirelens.llm.mixing import mixed, permuted, targets


def test_targets():
    assert targets([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert targets([10, 100, 100], [5, 2, 1]) == [30.0, 120.0, 60.0]
    assert targets([0, 10], [5, 2]) == [0.0, 10.0]
    assert targets([], []) == []


@pytest.mark.parametrize("n", [1, 2, 3, 17, 64, 1000])
def test_permutation(n):
    assert sorted(permuted(np.arange(n), n, 5)) == list(range(n))


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (i % 90 * (50 if i % 40 == 0 else 1)), "abc"[i % 3] if i % 7 else None) for i in range(900)]
    rows += [(1, None, "a"), (1, "x y", "a"), (1, "x y", "a"), (None, "x y z", ""), (5000, "q", "only")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int").repartition(7)
    out = mixed(df, ("doc_id", "source"), block_words=16, shard_blocks=100).collect()
    assert sorted((str(r.doc_id), r.size) for r in out) == sorted((str(d), len((t or "").split())) for d, t, _ in rows)
    by_source = {}
    for r in out:
        taken = sum(p.words * p.times for p in r.parts)
        assert taken <= 3 * r.size and all(0 <= p.first and p.first + p.words <= r.size for p in r.parts)
        total = by_source.setdefault(r.source, [0, 0, r.source_size, r.target])
        total[0] += taken
        total[1] += r.size
    for taken, size, source_size, target in by_source.values():
        assert size == source_size and abs(taken - target) <= 48
    again = mixed(df.repartition(3), ("doc_id", "source"), block_words=16, shard_blocks=100).collect()
    assert sorted(map(str, again)) == sorted(map(str, out))


def test_empty_table(spark):
    assert mixed(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
