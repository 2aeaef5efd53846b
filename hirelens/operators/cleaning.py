"""Flatten, de-duplicate and clean landed posting records into ``jobs`` rows.

The dedup keeps, per posting id, the record with the smallest
(fetched_at, query, page, pos) -- the first sighting.  It is written as one
aggregation, ``min(struct(order key, record))`` grouped by id, rather than a
window: the aggregate combines map-side, so a hot id (or the NULL id, which
collapses into one row) is reduced before the shuffle instead of landing whole
in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import list_text_to_array, parse_posted_date, parse_salary
from ..functions.text import clean_description

SURVIVOR_ORDER = ["fetched_at", "query", "page", "pos"]

# Raw path of each flattened column, in output order (description and dates
# are the raw text here; publishing converts them).
FLAT_FIELDS: list[tuple[str, str]] = [
    ("id", "id"),
    ("title", "job_information.title"),
    ("title_raw", "job_information.job_title_raw"),
    ("description_html", "job_information.description"),
    ("core_job_title", "v5_processed_job_data.core_job_title"),
    ("technical_tools", "v5_processed_job_data.technical_tools"),
    ("seniority_level", "v5_processed_job_data.seniority_level"),
    ("role_type", "v5_processed_job_data.role_type"),
    ("job_category", "v5_processed_job_data.job_category"),
    ("commitment", "v5_processed_job_data.commitment"),
    ("workplace_type", "v5_processed_job_data.workplace_type"),
    ("workplace_countries", "v5_processed_job_data.workplace_countries"),
    ("workplace_cities", "v5_processed_job_data.workplace_cities"),
    ("location", "v5_processed_job_data.formatted_workplace_location"),
    ("salary_min", "v5_processed_job_data.yearly_min_compensation"),
    ("salary_max", "v5_processed_job_data.yearly_max_compensation"),
    ("salary_currency", "v5_processed_job_data.listed_compensation_currency"),
    ("posted_date_raw", "v5_processed_job_data.estimated_publish_date"),
    ("visa_sponsorship", "v5_processed_job_data.visa_sponsorship"),
    ("company_name", "enriched_company_data.name"),
    ("company_hq_country", "enriched_company_data.hq_country"),
    ("company_industries", "enriched_company_data.industries"),
    ("company_size", "enriched_company_data.nb_employees"),
    ("apply_url", "apply_url"),
    ("source", "source"),
]

JOBS_COLUMNS = [
    "id", "title", "title_raw", "core_job_title", "technical_tools", "seniority_level",
    "role_type", "job_category", "commitment", "workplace_type", "workplace_countries",
    "workplace_cities", "location", "salary_min", "salary_max", "salary_currency",
    "visa_sponsorship", "company_name", "company_hq_country", "company_industries",
    "company_size", "apply_url", "source", "posted_date", "ingestion_date", "description",
]


def flatten_postings(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record with the 25 renamed raw fields, nothing converted.

    ``keep`` names record columns to carry in front (for example the record
    key batch_name, page, pos).  A NULL parent struct gives NULL in all its
    columns.
    """
    keep = keep or []
    return records.select(*keep, *[F.col(path).alias(name) for name, path in FLAT_FIELDS])


def choose_survivors(flat: DataFrame, order: list[str] | None = None,
                     latest: bool = False, key: str | list[str] = "id",
                     count_copies: bool = False) -> DataFrame:
    """One row per value of ``key`` (a column or several): the record with the smallest ``order`` tuple
    (or the largest when ``latest``).  Strings compare by code point.  All
    NULL keys form one group.  With ``count_copies`` an ``n_copies`` column
    counts the rows of each key.

    ``flat`` must hold the ``order`` columns; every other column is carried.
    """
    order = order or SURVIVOR_ORDER
    keys = [key] if isinstance(key, str) else key
    payload_cols = [c for c in flat.columns if c not in keys and c not in order]
    packed = F.struct(F.struct(*order).alias("k"), F.struct(*payload_cols).alias("r"))
    pick = F.max(packed) if latest else F.min(packed)
    aggs = [pick.alias("s")]
    if count_copies:
        aggs.append(F.count(F.lit(1)).alias("n_copies"))
    out = flat.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) for c in keys] + [F.col(f"s.k.{c}").alias(c) for c in order] + \
           [F.col(f"s.r.{c}").alias(c) for c in payload_cols]
    if count_copies:
        cols.append(F.col("n_copies"))
    return out.select(*cols)


def as_date(value) -> Column:
    """A date literal from a ``date`` or ISO text, or ``current_date()`` for None."""
    if value is None:
        return F.current_date()
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


# Flattened source field of each jobs column that is derived from another.
_SOURCE_FIELD = {"posted_date": "posted_date_raw", "description": "description_html"}


def _jobs_exprs(as_of=None, strict: bool = False) -> list[tuple[str, Column]]:
    converted = {
        "commitment": list_text_to_array("commitment"),
        "workplace_cities": list_text_to_array("workplace_cities"),
        "company_industries": list_text_to_array("company_industries"),
        "salary_min": parse_salary("salary_min", strict),
        "salary_max": parse_salary("salary_max", strict),
        "posted_date": parse_posted_date("posted_date_raw", strict),
        "ingestion_date": as_date(as_of),
        "description": clean_description("description_html"),
    }
    return [(c, converted.get(c, F.col(c))) for c in JOBS_COLUMNS]


def jobs_columns(as_of=None, strict: bool = False, columns: list[str] | None = None) -> list[Column]:
    """The ``jobs`` column expressions (all 26, or ``columns``, in table
    order) over flattened survivor columns.

    List text becomes arrays, salaries doubles, the publish date a date and the
    HTML description plain text; ``ingestion_date`` is ``as_of`` (today when
    None).  With ``strict`` a malformed date or salary fails the job instead of
    giving NULL.
    """
    wanted = set(columns) if columns else set(JOBS_COLUMNS)
    return [e.alias(c) for c, e in _jobs_exprs(as_of, strict) if c in wanted]


def clean_jobs(flat: DataFrame, as_of=None, strict: bool = False,
               columns: list[str] | None = None) -> DataFrame:
    """Flattened survivor rows to ``jobs`` rows (fixed column order)."""
    return flat.select(*jobs_columns(as_of, strict, columns))


def build_jobs(records: DataFrame, as_of=None, strict: bool = False,
               latest: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Kept records to ``jobs``: flatten, keep one record per id, clean.

    ``columns`` limits the output to some jobs columns; only the raw fields
    they need are carried through the dedup shuffle, so a job that needs the
    tools list never moves descriptions.  Repeated landings of a record need
    no separate de-duplication here: copies are identical, so the smallest
    record per id is the same with or without them.  Conversion runs after
    dedup, so only survivors are parsed (and, when ``strict``, only a
    survivor's malformed value fails the job).
    """
    cols = [c for c in JOBS_COLUMNS if not columns or c in columns]
    needed = {_SOURCE_FIELD.get(c, c) for c in cols}
    fields = [(n, p) for n, p in FLAT_FIELDS if n in needed or n == "id"]
    flat = records.select(*SURVIVOR_ORDER, *[F.col(p).alias(n) for n, p in fields])
    survivors = choose_survivors(flat, latest=latest)
    return clean_jobs(survivors, as_of=as_of, strict=strict, columns=cols)
