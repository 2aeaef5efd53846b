"""The stored search index of the jobs table, and searches that read it.

Layout under ``index_dir``::

    postings/bucket=<n>    a row for each word and posting, sorted by word
    vocabulary             how many postings hold each word
    totals                 number of postings, their mean length, number of buckets
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ranking
from ..session import cut_lineage, new_output_dir
from ..sources import tables
from . import inputs

WORDS_PER_BUCKET = 100_000_000


def write_index(jobs: DataFrame, index_dir: str) -> None:
    """Index the title and description of ``jobs`` under ``index_dir``, a new folder."""
    spark = jobs.sparkSession
    texts = cut_lineage(ranking.posting_words(jobs))
    n, length = texts.agg(F.count("*"), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
    buckets = length // WORDS_PER_BUCKET + 16
    # Rebalancing splits the buckets of very common words over several files.
    (ranking.inverted(texts, buckets).hint("rebalance", "bucket").sortWithinPartitions("bucket", "word")
     .write.partitionBy("bucket").parquet(f"{index_dir}/postings"))
    (_postings(spark, index_dir).groupBy("bucket", "word").agg(F.count("*").alias("n_postings"))
     .sortWithinPartitions("word").write.parquet(f"{index_dir}/vocabulary"))
    (spark.createDataFrame([(n, length / n if n else 0.0, buckets)], "n_postings long, mean_length double, buckets int")
     .write.parquet(f"{index_dir}/totals"))


def _postings(spark: SparkSession, index_dir: str) -> DataFrame:
    return spark.read.schema("word string, id string, times int, length int, bucket int").parquet(f"{index_dir}/postings")


def search(spark: SparkSession, index_dir: str, queries: DataFrame | Sequence[str], k: int = 40) -> DataFrame:
    """The ``k`` postings that best match each query, from the index alone:
    (query, rank, id, score).  ``queries`` are texts or a table with a column ``query``."""
    if not isinstance(queries, DataFrame):
        queries = spark.createDataFrame([(q,) for q in queries], "query string")
    about = spark.read.parquet(f"{index_dir}/totals").first()
    asked = ranking.query_words(queries)
    # At most one number for each bucket; it keeps the scan to the folders in question.
    wanted = [r[0] for r in asked.select(ranking.bucket("word", about.buckets)).distinct().collect()]
    index = _postings(spark, index_dir).where(F.col("bucket").isin(wanted))
    vocabulary = spark.read.parquet(f"{index_dir}/vocabulary").where(F.col("bucket").isin(wanted)).select("word", "n_postings")
    return ranking.best_matches(asked, index, vocabulary, about.n_postings, about.mean_length, k)


def ranked_job_search(spark: SparkSession, tables_dir: str, index_dir: str | None = None, jobs_path: str | None = None) -> DataFrame:
    """Index all postings and return the first result page of every logged search keyword,
    best matches first."""
    index_dir = index_dir or new_output_dir(spark, "search_index")
    write_index(inputs.jobs(spark, tables_dir, jobs_path=jobs_path, columns=["id", "title", "description"]), index_dir)
    return search(spark, index_dir, tables.search_runs(spark, tables_dir))
