"""How postings come and go across runs: lifetimes, first sightings,
run-over-run changes, version history and search-keyword overlap.

Runs are identified by their UTC stamp ``fetched_at``; because the stamp is
``yyyyMMdd_HHmmss``, text order is time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import run_date

ORDER = ["fetched_at", "query", "page", "pos"]


def _with_id(records: DataFrame) -> DataFrame:
    return records.where(F.col("id").isNotNull())


def first_seen(records: DataFrame) -> DataFrame:
    """(id, first_seen): the first run holding each non-NULL id."""
    return _with_id(records).groupBy("id").agg(F.min("fetched_at").alias("first_seen"))


def posting_lifetime(records: DataFrame) -> DataFrame:
    """Per id: first and last run, runs and queries that found it, and whole
    days between the first and last run date."""
    out = _with_id(records).groupBy("id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.countDistinct("fetched_at").alias("n_runs"),
        F.countDistinct("query").alias("n_queries"))
    return out.withColumn("days_listed",
                          F.datediff(run_date("last_seen"), run_date("first_seen")).cast("int"))


def found_days(records: DataFrame) -> DataFrame:
    """(id, days, queries): the UTC dates on which each posting was found, and by which searches."""
    return (_with_id(records).groupBy("id")
            .agg(F.collect_set(run_date("fetched_at")).alias("days"), F.collect_set("query").alias("queries")))


def listing_periods(found: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per posting and period in which it stayed listed: id, period (from 1),
    first_day, last_day, n_days (dates on which it was found).

    A period ends when a search that finds the posting at other times (``found``, see
    :func:`found_days`) ran well on a later date, by ``outcomes``, and no search found
    it on that date.  Dates without such a search say nothing.
    """
    searched = (outcomes.where(~F.col("failed")).groupBy("query")
                .agg(F.collect_set(run_date("fetched_at")).alias("searched")))
    between = F.filter("searched", lambda day: (day > F.col("first")) & (day < F.col("last")))
    by_id = (found.select("id", "days", F.array_min("days").alias("first"), F.array_max("days").alias("last"),
                          F.explode("queries").alias("query"))
             .join(searched, "query", "left").groupBy("id")
             .agg(F.any_value("days").alias("days"),
                  F.array_distinct(F.flatten(F.collect_list(F.array_except(between, "days")))).alias("missed")))
    days = by_id.select("id", F.explode(F.concat(
        F.transform("days", lambda day: F.struct(day.alias("day"), F.lit(True).alias("seen"))),
        F.transform("missed", lambda day: F.struct(day.alias("day"), F.lit(False).alias("seen"))))).alias("on")).select("id", "on.*")
    # Dates with as many misses before them belong to one period.
    misses = F.count_if(~F.col("seen")).over(Window.partitionBy("id").orderBy("day"))
    return (days.withColumn("misses", misses).where("seen").groupBy("id", "misses")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n_days"))
            .select("id", F.row_number().over(Window.partitionBy("id").orderBy("first_day")).alias("period"),
                    "first_day", "last_day", "n_days"))


def daily_first_seen(records: DataFrame) -> DataFrame:
    """New ids per UTC day of their first run."""
    return (first_seen(records)
            .groupBy(run_date("first_seen").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_new")))


def run_over_run_delta(records: DataFrame, search_runs: DataFrame) -> DataFrame:
    """Per logged run: ids held, new ids, ids returning from the previous run
    and ids gone since it.

    (run, id) pairs are de-duplicated and, per id, each run is compared with
    the id's previous run (a window over one id's runs, bounded by the number
    of runs).  An id returns when its previous run is the immediately
    previous logged run.  The run sequence itself is a small table.
    """
    runs = search_runs.select("fetched_at").distinct()
    run_seq = runs.select("fetched_at",
                          F.lag("fetched_at").over(Window.orderBy("fetched_at")).alias("prev_run"))
    pairs = _with_id(records).select("id", "fetched_at").distinct()
    w = Window.partitionBy("id").orderBy("fetched_at")
    marked = (pairs.withColumn("id_prev", F.lag("fetched_at").over(w))
              .join(run_seq, "fetched_at"))
    per_run = marked.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.count_if(F.col("id_prev").isNull()).cast("bigint").alias("n_new"),
        F.count_if(F.col("id_prev") == F.col("prev_run")).cast("bigint").alias("n_returning"))
    full = (run_seq.join(per_run, "fetched_at", "left")
            .select("fetched_at", "prev_run",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ["n_ids", "n_new", "n_returning"]]))
    seq = Window.orderBy("fetched_at")
    return full.select(
        "fetched_at", "n_ids", "n_new", "n_returning",
        F.coalesce(F.lag("n_ids").over(seq) - F.col("n_returning"), F.lit(0))
        .cast("bigint").alias("n_gone"))


def query_overlap(records: DataFrame) -> DataFrame:
    """Per pair of search keywords: ids each finds, ids both find, Jaccard.

    Per id the set of keywords that found it is collected (bounded by the
    number of keywords) and expanded into keyword pairs, so no self-join of
    the records is needed.
    """
    per_id = (_with_id(records).groupBy("id")
              .agg(F.array_sort(F.collect_set("query")).alias("qs")))
    sizes = (per_id.select(F.explode("qs").alias("query"))
             .groupBy("query").agg(F.count(F.lit(1)).alias("n")))
    pairs = (per_id.select(F.explode(ordered_pairs(F.col("qs"), "query_a", "query_b")).alias("p"))
             .groupBy("p.query_a", "p.query_b").agg(F.count(F.lit(1)).alias("n_both")))
    # Every pair of keywords, from the one-row list of distinct keywords.
    all_pairs = (sizes.agg(F.array_sort(F.collect_list("query")).alias("qs"))
                 .select(F.explode(ordered_pairs(F.col("qs"), "query_a", "query_b")).alias("p"))
                 .select("p.*"))
    a = sizes.select(F.col("query").alias("query_a"), F.col("n").alias("n_a"))
    b = sizes.select(F.col("query").alias("query_b"), F.col("n").alias("n_b"))
    return (all_pairs.join(pairs, ["query_a", "query_b"], "left")
            .join(a, "query_a").join(b, "query_b")
            .select("query_a", "query_b", "n_a", "n_b",
                    F.coalesce("n_both", F.lit(0)).cast("bigint").alias("n_both"))
            .withColumn("jaccard", F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))))


def ordered_pairs(values: Column, first: str, second: str) -> Column:
    """All pairs (values[i], values[j]) with i < j of an array, as structs."""
    return F.flatten(F.transform(values, lambda a, i: F.transform(
        F.slice(values, i + 2, F.greatest(F.size(values) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias(first), b.alias(second)))))


TRACKED = ["title", "description", "salary_min_raw", "salary_max_raw"]


def tracked_values(records: DataFrame) -> DataFrame:
    """(id, fetched_at, query, page, pos, title, description digest, salary
    texts) of kept records with an id; descriptions are compared by SHA-256."""
    return _with_id(records).select(
        "id", *ORDER,
        F.col("job_information.title").alias("title"),
        F.sha2(F.col("job_information.description"), 256).alias("description"),
        F.col("v5_processed_job_data.yearly_min_compensation").alias("salary_min_raw"),
        F.col("v5_processed_job_data.yearly_max_compensation").alias("salary_max_raw"))


def job_history_versions(records: DataFrame) -> DataFrame:
    """Type-2 history: one row per (id, version) of title, description and
    salary text, a new version starting whenever a tracked value changes
    (NULL equals NULL, a change back is a new version)."""
    tv = tracked_values(records)
    w = Window.partitionBy("id").orderBy(*ORDER)
    same = None
    for c in TRACKED:
        cond = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = cond if same is None else same & cond
    starts = (tv.withColumn("is_start", F.when(F.lag("fetched_at").over(w).isNull(), True)
                            .otherwise(~same))
              .where("is_start")
              .select("id", F.col("fetched_at").alias("valid_from"), *ORDER[1:], "title",
                      "salary_max_raw"))
    v = Window.partitionBy("id").orderBy("valid_from", *ORDER[1:])
    return starts.select(
        "id", F.row_number().over(v).cast("int").alias("version"), "valid_from",
        F.lead("valid_from").over(v).alias("valid_to"), "title", "salary_max_raw")


def posting_age_at_discovery(jobs: DataFrame, records: DataFrame) -> DataFrame:
    """Per source feed: how many days after publishing postings were first
    found (negative when found before the stated publish date)."""
    fs = first_seen(records)
    aged = (jobs.where(F.col("id").isNotNull() & F.col("posted_date").isNotNull())
            .select("id", "source", "posted_date")
            .join(fs, "id")
            .withColumn("age_days", F.datediff(run_date("first_seen"), F.col("posted_date"))))
    return aged.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("age_days").alias("mean_age_days"),
        F.max("age_days").cast("int").alias("max_age_days"),
        F.count_if(F.col("age_days") < 0).cast("bigint").alias("n_negative"))


def _fingerprint():
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in TRACKED])), 256)


def started_versions(stored: DataFrame | None, records: DataFrame) -> DataFrame:
    """The versions that the records of newer runs start: (id, version, valid_from,
    title, salary_max_raw, fp).

    Per id, the last stored version is compared with the new records in order: it goes on
    while the tracked values stay the same.  ``fp`` is the fingerprint of these values.
    ``stored`` holds the versions started before; only those of the runs' ids are looked at.
    """
    tv = tracked_values(records).withColumn("fp", _fingerprint())
    if stored is None:
        last = tv.select("id", F.lit(0).alias("last"), F.lit(None).cast("string").alias("last_fp")).limit(0)
    else:
        last = (stored.join(tv.select("id"), "id", "left_semi").groupBy("id").agg(F.max(F.struct("version", "fp")).alias("v"))
                .select("id", F.col("v.version").alias("last"), F.col("v.fp").alias("last_fp")))
    w = Window.partitionBy("id").orderBy(*ORDER)
    before = F.coalesce(F.lag("fp").over(w), F.col("last_fp"))
    new = tv.join(last, "id", "left").withColumn("starts", F.coalesce(F.col("fp") != before, F.lit(True))).where("starts")
    return new.select("id", (F.coalesce("last", F.lit(0)) + F.row_number().over(w)).cast("int").alias("version"),
                      F.col("fetched_at").alias("valid_from"), "title", "salary_max_raw", "fp")


def with_ends(versions: DataFrame) -> DataFrame:
    """The type-2 history: each version is valid until the next one of its id starts."""
    end = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", "valid_from", end.alias("valid_to"), "title", "salary_max_raw")
