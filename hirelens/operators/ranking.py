"""Full-text search of postings with the best matches first.

The index is an inverted one: a row for each word and posting with how often the
posting uses the word and how long its text is.  Rows lie in folders by a hash of the
word and are sorted by word, so a search reads the folders of its words and, within them,
only the row groups that can hold them.  Relevance is BM25: rare words count more, repeated
ones less and less, and long texts are discounted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K1 = 1.2
B = 0.75


def words(text: Column) -> Column:
    """Runs of Unicode letters and decimal digits, lower-cased, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def posting_words(jobs: DataFrame) -> DataFrame:
    """(id, words) of each posting's title and description; NULL texts are empty."""
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
    return jobs.select("id", words(text).alias("words"))


def bucket(word: Column | str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def inverted(texts: DataFrame, buckets: int) -> DataFrame:
    """(bucket, word, id, times, length) rows of (id, words)."""
    # Repeats of a word within a posting are counted before the shuffle.
    rows = texts.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
    return (rows.groupBy("word", "id", "length").agg(F.count("*").cast("int").alias("times"))
            .select(bucket("word", buckets).alias("bucket"), "word", "id", "times", "length"))


def query_words(queries: DataFrame) -> DataFrame:
    """(query, word): the distinct words of each distinct query."""
    return (queries.select("query").where("query is not null").distinct()
            .select("query", F.explode(F.array_distinct(words(F.col("query")))).alias("word")))


def best_matches(asked: DataFrame, index: DataFrame, vocabulary: DataFrame, n_postings: int, mean_length: float, k: int) -> DataFrame:
    """(query, rank, id, score): the ``k`` postings that match each query best.

    ``asked`` holds (query, word), ``index`` the rows of :func:`inverted` and
    ``vocabulary`` (word, n_postings).  A posting needs one of the words.  Scores have six
    decimals; equal ones go by id, NULL first.
    """
    holders = F.col("n_postings")
    rarity = F.log(1 + (n_postings - holders + 0.5) / (holders + 0.5))
    weighed = asked.join(vocabulary, "word").select("query", "word", rarity.alias("rarity"))
    gain = F.col("rarity") * (K1 + 1) * F.col("times") / (F.col("times") + K1 * (1 - B + B * F.col("length") / mean_length))
    scores = (index.select("word", "id", "times", "length").join(weighed, "word")
              .groupBy("query", "id").agg(F.round(F.sum(gain), 6).alias("score")))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("id")))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "score")
