"""The downloader's page rules, applied to landed pages.

A search query is downloaded in pages of ``page_size`` records, numbered from
0.  Its *stop page* is the first page that is empty or short, or the last page
the cap allows (``max_pages``; NULL means no cap and 0 acts as 1).  A failed
page, or a missing page number, at or before the stop page means the whole
(run, query) failed: none of its records are kept.  Errors after the stop page
are ignored, and without a stop page every logged page counts.

Everything here works on the small page log; the large record table is only
touched by one join against the per-query outcome (one short row per search, which
is broadcast so that the records stay where they are) and the copy de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_KEYS = ["fetched_at", "query"]
RECORD_KEYS = ["batch_name", "page", "pos"]


def page_outcomes(result_pages: DataFrame, search_runs: DataFrame | None = None,
                  page_size: int = 40) -> DataFrame:
    """One row per (fetched_at, query) of the page log with how its download went.

    Columns: fetched_at, query, n_pages, error_pages, stop_page (NULL when no
    stop page exists), last_page (the last page that counts), failed,
    first_error, and decided: whether later pages of the log, which come in
    order, can no longer change the outcome.
    """
    per_page = (result_pages
                .groupBy(*BATCH_KEYS, "page")
                .agg(F.max("n_results").alias("n_results"),
                     F.bool_or(F.col("error").isNotNull()).alias("failed"),
                     F.min(F.when(F.col("error").isNotNull(),
                                  F.struct("requested_at", "error"))).alias("err")))

    short_page = F.when(F.col("n_results") < page_size, F.col("page"))
    per_query = (per_page
                 .groupBy(*BATCH_KEYS)
                 .agg(F.min(short_page).alias("short_page"),
                      F.max("page").alias("max_page"),
                      F.countDistinct("page").alias("n_pages"),
                      F.count(F.when(F.col("failed"), True)).alias("error_pages"),
                      F.min(F.when(F.col("failed"), F.struct("page", "err"))).alias("first_failed")))

    if search_runs is not None:
        caps = (search_runs
                .groupBy(*BATCH_KEYS)
                .agg(F.min("max_pages").alias("max_pages")))
        per_query = per_query.join(caps, BATCH_KEYS, "left")
    else:
        per_query = per_query.withColumn("max_pages", F.lit(None).cast("int"))

    # NULL max_pages means no cap (greatest() would skip the NULL, so test it).
    cap_last = F.when(F.col("max_pages").isNotNull(), F.greatest(F.col("max_pages"), F.lit(1)) - 1)
    per_query = (per_query
                 .withColumn("stop_page", F.least(F.col("short_page"), cap_last))
                 .withColumn("last_page", F.coalesce("stop_page", "max_page")))

    # Which pages at or before the last counted page exist and which failed.
    upto = (per_page.join(per_query.select(*BATCH_KEYS, "last_page"), BATCH_KEYS)
            .where((F.col("page") >= 0) & (F.col("page") <= F.col("last_page")))
            .groupBy(*BATCH_KEYS)
            .agg(F.count("*").alias("n_upto"),
                 F.bool_or("failed").alias("failed_upto")))

    return (per_query.join(upto, BATCH_KEYS, "left")
            .select(*BATCH_KEYS, "n_pages", "error_pages", "stop_page", "last_page",
                    (F.coalesce(F.col("failed_upto"), F.lit(False))
                     | (F.coalesce(F.col("n_upto"), F.lit(0)) != F.col("last_page") + 1))
                    .alias("failed"),
                    F.col("first_failed.err.error").alias("first_error"),
                    (F.coalesce(F.col("failed_upto"), F.lit(False))
                     | (F.col("stop_page").isNotNull() & (F.coalesce(F.col("n_upto"), F.lit(0)) == F.col("last_page") + 1)))
                    .alias("decided")))


def kept_records(raw_postings: DataFrame, result_pages: DataFrame,
                 search_runs: DataFrame | None = None, page_size: int = 40,
                 distinct: bool = True) -> DataFrame:
    """The landed records a finished batch holds: records of non-failed
    (fetched_at, query) on pages up to the stop page, one row per
    (batch_name, page, pos) however often it landed (repeated landings are
    left in when ``distinct`` is False, for consumers that do not count
    records).  All raw columns are kept.
    """
    outcome = (page_outcomes(result_pages, search_runs, page_size)
               .where(~F.col("failed"))
               .select(*BATCH_KEYS, "last_page"))
    kept = (raw_postings
            .join(F.broadcast(outcome), BATCH_KEYS)
            .where(F.col("page") <= F.col("last_page"))
            .drop("last_page"))
    return kept.dropDuplicates(RECORD_KEYS) if distinct else kept


def page_error_report(result_pages: DataFrame, search_runs: DataFrame,
                      page_size: int = 40) -> DataFrame:
    """Per logged search (fetched_at, query): pages, error pages, whether it
    failed, where it stopped and the first error text."""
    specs = search_runs.select(*BATCH_KEYS).distinct()
    outcome = page_outcomes(result_pages, search_runs, page_size)
    return (specs.join(outcome, BATCH_KEYS, "left")
            .select(*BATCH_KEYS,
                    F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"),
                    F.coalesce("error_pages", F.lit(0)).cast("bigint").alias("error_pages"),
                    F.coalesce("failed", F.lit(False)).alias("failed"),
                    F.when(~F.coalesce("failed", F.lit(False)), F.col("stop_page"))
                    .cast("int").alias("stop_page"),
                    "first_error"))
