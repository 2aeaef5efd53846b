import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirelens.llm.language import code_lengths, document_languages, fit, identify

TEXTS = {"aa": ["abab abba", "ab\nab"], "bb": ["acac é", "cab"]}  # made up for the test


def plain_code_length(texts, text):
    """The same model by direct recursion over one language's counts."""
    follow = defaultdict(Counter)
    for t in map(str.encode, texts):
        for i in range(len(t)):
            for k in range(min(3, i) + 1):
                follow[t[i - k: i]][t[i]] += 1

    def bits(context, byte):
        seen = follow.get(context)
        if seen and seen[byte]:
            return -math.log2(seen[byte] / (seen.total() + len(+seen)))
        shorter = bits(context[1:], byte) if context else 8.0
        return shorter - math.log2(len(+seen) / (seen.total() + len(+seen))) if seen else shorter

    data = text.encode()
    return sum(bits(data[max(0, i - 3): i], b) for i, b in enumerate(data))


def test_code_lengths_equal_direct_recursion(spark):
    rows = [(t, lang) for lang, ts in TEXTS.items() for t in ts]
    model = fit(spark.createDataFrame(rows, "text string, lang string"), least=1)
    probes = ["abba cab", "", "zé", "a", "ab" * 40, "\n\n"]
    got = code_lengths(model, pa.array(probes))
    for row, text in zip(got, probes, strict=True):
        assert row == pytest.approx([plain_code_length(TEXTS[lang], text) for lang in model.languages], rel=1e-5)


def test_odd_rows(spark):
    model = fit(spark.createDataFrame([(t, lang) for lang, ts in TEXTS.items() for t in ts] + [(None, "aa"), ("x", None)],
                                      "text string, lang string"), least=1)
    rows = [(1, None), (2, ""), (3, "123 !?"), (None, "abab"), (5, "abab"), (5, "abab"), (6, "caca " * 50_000)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang_pred string")
    out = [(r.doc_id, r.lang_pred) for r in identify(df, model).collect()]
    assert out == [(1, "und"), (2, "und"), (3, "und"), (None, "aa"), (5, "aa"), (5, "aa"), (6, "bb")]
    nothing = fit(df.select("text", F.lit(None).cast("string").alias("lang")))
    assert {(r.lang_pred, r.score) for r in identify(df, nothing).collect()} == {("und", 0.0)}
    assert identify(df.limit(0), model).collect() == []


def test_held_out_accuracy(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    out = document_languages(spark, tables).where("held_out").join(docs, "doc_id").where("lang is not null")
    right, total = out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right >= 0.97
