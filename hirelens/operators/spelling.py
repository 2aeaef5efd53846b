"""Words that differ from known ones only by a few typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def _one_left_out(word: Column) -> Column:
    """Every text that is left when one character of ``word`` goes."""
    return F.when(word == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.char_length(word)),
                    lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1))))


def _shortened(words: DataFrame, name: str) -> DataFrame:
    """(name, variant): each word with up to two characters left out."""
    word = F.col(name)
    first = words.select(name, F.explode(F.array_distinct(F.concat(F.array(word), _one_left_out(word)))).alias("once"))
    return first.select(name, F.explode(F.concat(F.array("once"), _one_left_out(F.col("once")))).alias("variant")).distinct()


def close_spellings(words: DataFrame, known: DataFrame, word: str, term: str) -> DataFrame:
    """(word, term, edits): the known terms at most two edits away from each distinct word.

    An edit inserts, deletes or replaces one character.  Texts that close have a variant in
    common once up to two characters are left out of each, so an equality join on variants
    finds all of them, and the exact distance decides.
    """
    # Nothing longer than the longest term by more than two can match, and long texts have many variants.
    longest = known.agg(F.max(F.char_length(term))).first()[0] or 0
    words = words.select(word).where(F.char_length(word) <= longest + MAX_EDITS).distinct()
    met = (_shortened(words, word).join(_shortened(known.select(term).distinct(), term), "variant")
           .select(word, term).distinct())
    return met.withColumn("edits", F.levenshtein(word, term)).where(F.col("edits") <= MAX_EDITS)
