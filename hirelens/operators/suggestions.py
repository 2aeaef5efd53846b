"""Completions for what a user has typed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_name


def completions(texts: DataFrame, column: str, k: int = 10) -> DataFrame:
    """(prefix, rank, <column>, n_postings): the ``k`` most frequent texts that begin with each prefix.

    Case and the amount of white space don't matter; missing and empty texts are left out.
    Ties go to the smaller text.  Each task keeps the best ``k`` of a prefix before anything is
    shuffled, so a first letter that most texts share stays small.
    """
    counts = (texts.select(normalize_name(column).alias(column)).where(F.col(column) != "")
              .groupBy(column).agg(F.count("*").alias("n_postings")))
    prefixes = counts.select(F.explode(F.sequence(F.lit(1), F.char_length(column))).alias("length"), column, "n_postings")
    best = Window.partitionBy("prefix").orderBy(F.desc("n_postings"), column)
    return (prefixes.select(F.substr(column, F.lit(1), "length").alias("prefix"), column, "n_postings")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("prefix", "rank", column, "n_postings"))
