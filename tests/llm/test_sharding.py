from collections import Counter

from hirelens.llm.sharding import shuffled_shards


def test_shards_hold_all_rows_in_random_order(spark, scratch_dir):
    rows = [(i, f"text {i % 700} " * (i % 50), "s", "old") for i in range(5000)]
    rows += [(None, None, None, None), (None, "", None, None), (None, "a", None, None), (3, "text", None, None), (3, "text", None, None), (9000, "é" * 200_000, "s", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string, slot string").repartition(7)
    out = shuffled_shards(docs, scratch_dir + "/a", shards=16, bucket_bytes=1 << 16)
    found = out.collect()
    assert Counter((r.doc_id, r.text, r.bucket) for r in found) == Counter(r[:3] for r in rows)
    size = Counter(r.shard for r in found)
    assert sorted(size) == list(range(16)) and max(size.values()) - min(size.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in size.items())
    again = shuffled_shards(docs.repartition(2), scratch_dir + "/b", shards=16, bucket_bytes=1 << 16).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in found} == {(r.doc_id, r.shard, r.slot) for r in again}
    # Neighbours in the table are not neighbours in the order: a shuffle of n rows leaves about one such pair on average.
    place = {r.doc_id: (r.shard, r.slot) for r in found}
    assert sum(place[i][0] == place[i + 1][0] and place[i + 1][1] - place[i][1] == 1 for i in range(4000)) < 12
    # Every stretch of ids is spread over all shards.
    low = Counter(place[i][0] for i in range(1600))
    assert len(low) == 16 and max(low.values()) < 160


def test_few_rows_and_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "doc_id long, text string")
    assert sorted((r.shard, r.slot) for r in shuffled_shards(docs, scratch_dir + "/few", shards=5).collect()) == [(0, 0), (1, 0), (3, 0)]
    assert shuffled_shards(docs.limit(0), scratch_dir + "/none").collect() == []
