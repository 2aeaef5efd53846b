"""Search criteria applied to the ``jobs`` table.

The downloader only sends these criteria to a remote search service; here they
are predicates on the published table, so they push down to the Parquet scan
where the column allows it.  Semantics: a keyword is a case-insensitive
substring of the title, criteria combine with AND and list values with OR.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import run_date
from .cleaning import as_date
from .countries import COUNTRY_CODES

DEFAULT_KEYWORDS = ["data analyst", "business analyst", "python developer"]
DEFAULT_WORKPLACE_TYPES = ["Remote", "Hybrid", "Onsite"]
DEFAULT_COMMITMENTS = ["Full Time", "Part Time", "Contract", "Internship"]


def in_country(code: str) -> Column:
    return F.coalesce(F.array_contains("workplace_countries", code), F.lit(False))


def filter_country(jobs: DataFrame, code: str = "NL") -> DataFrame:
    """Postings located in ``code`` (exact, case-sensitive)."""
    return jobs.where(in_country(code))


def filter_salary_present(jobs: DataFrame) -> DataFrame:
    """Postings that state a maximum salary (zero kept)."""
    return jobs.where(F.col("salary_max").isNotNull())


def filter_recent(jobs: DataFrame, days: int = 121, as_of=None) -> DataFrame:
    """Postings published in [as_of - days, as_of]."""
    end = as_date(as_of)
    return jobs.where(F.col("posted_date").between(F.date_sub(end, days), end))


def filter_workplace_type(jobs: DataFrame, types: Sequence[str] = DEFAULT_WORKPLACE_TYPES) -> DataFrame:
    """Postings whose workplace type is one of ``types`` exactly."""
    return jobs.where(F.col("workplace_type").isin(list(types)))


def commitment_overlaps(types: Sequence[str] | Column, commitment: Column | None = None) -> Column:
    commitment = F.col("commitment") if commitment is None else commitment
    wanted = types if isinstance(types, Column) else F.array(*[F.lit(t) for t in types])
    return F.coalesce(F.arrays_overlap(commitment, wanted), F.lit(False))


def filter_commitment(jobs: DataFrame, types: Sequence[str] = DEFAULT_COMMITMENTS) -> DataFrame:
    """Postings sharing at least one commitment type with ``types``."""
    return jobs.where(commitment_overlaps(types))


def title_contains(keyword: Column) -> Column:
    return F.instr(F.lower(F.col("title")), F.lower(keyword)) > 0


def search_keywords(jobs: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """(keyword, id) for every keyword occurring in a posting's title,
    ignoring case.  Runs all keywords in one pass over the table."""
    kws = F.array(*[F.lit(k) for k in keywords])
    hits = F.filter(kws, lambda k: F.coalesce(F.instr(F.lower(F.col("title")), F.lower(k)) > 0,
                                              F.lit(False)))
    return jobs.select(F.explode(hits).alias("keyword"), "id")


def saved_search_results(search_runs: DataFrame, jobs: DataFrame,
                         country_codes: dict[str, str] | None = None) -> DataFrame:
    """Re-run every logged search spec against ``jobs``.

    A posting matches a spec when its title contains the query (ignoring
    case), it was published within ``past_days`` before the run date, one of
    its countries is the code of a searched location, its workplace type is
    searched and its commitments overlap the searched ones.

    Specs are exploded to (spec, country code, workplace type) and joined to
    postings exploded by country on those two equality keys; the spec side is
    small (one row per run and query), so AQE broadcasts it at run time.  The
    remaining criteria are filters on the joined rows.
    """
    codes = country_codes or COUNTRY_CODES
    code_map = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    specs = (search_runs
             .select("fetched_at", "query", "past_days", "commitment_types",
                     F.explode(F.array_distinct(F.transform(
                         "locations", lambda n: F.try_element_at(code_map, n)))).alias("country"),
                     "workplace_types")
             .where(F.col("country").isNotNull())
             .select("fetched_at", "query", "past_days", "commitment_types", "country",
                     F.explode(F.array_distinct("workplace_types")).alias("workplace_type"))
             .where(F.col("workplace_type").isNotNull())
             .withColumn("run_date", run_date("fetched_at")))
    postings = (jobs.select("id", "title", "posted_date", "workplace_type", "commitment",
                            F.explode(F.array_distinct("workplace_countries")).alias("country"))
                .where(F.col("country").isNotNull()))
    matched = (postings.join(specs, ["country", "workplace_type"])
               .where(title_contains(F.col("query"))
                      & F.col("posted_date").between(
                          F.date_sub(F.col("run_date"), F.col("past_days")), F.col("run_date"))
                      & commitment_overlaps(F.col("commitment_types")))
               .select("fetched_at", "query", "id"))
    return matched.dropDuplicates(["fetched_at", "query", "id"])
