"""Report jobs over the landed tables: data quality, search, skill demand,
salaries, employers, history and approximate dashboards.

Reports on ``jobs`` rows read a published table when ``jobs_path`` is given
(the normal production setting) and otherwise build ``jobs`` from the landed
tables in the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.matching import tools_text
from ..operators import (analytics, approx, breaks, bundles, cleaning, history, learning, market, paging, premium, quality, search, sections,
                         skills, spelling, suggestions)
from ..operators.skills import explode_job_skills
from ..session import cut_lineage
from ..sources import tables
from . import inputs
from .inputs import AS_OF


def _jobs(spark, tables_dir, jobs_path=None, columns=None):
    return inputs.jobs(spark, tables_dir, jobs_path=jobs_path, columns=columns)


# --- landed records -------------------------------------------------------

def coverage_tools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of kept records, before dedup, with a non-empty tools list."""
    return quality.coverage_tools(inputs.kept(spark, tables_dir))


def coverage_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of kept records, before dedup, with a non-zero maximum salary."""
    return quality.coverage_salary(inputs.kept(spark, tables_dir))


def coverage_country(spark: SparkSession, tables_dir: str, code: str = "NL") -> DataFrame:
    """Share of kept records, before dedup, located in ``code``."""
    return quality.coverage_country(inputs.kept(spark, tables_dir), code)


def audit_run_volume(spark: SparkSession, tables_dir: str, minimum: int = 500) -> DataFrame:
    """Kept records per logged run, flagging runs below ``minimum``."""
    return quality.audit_run_volume(inputs.kept(spark, tables_dir),
                                    tables.search_runs(spark, tables_dir), minimum)


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that landed more than once."""
    return quality.duplicate_records(inputs.landed_records(spark, tables_dir))


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose kept copies disagree."""
    return quality.conflicting_duplicates(inputs.kept(spark, tables_dir))


def late_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each batch's records reached storage after its run."""
    return quality.late_batch_report(inputs.landed_records(spark, tables_dir))


def source_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness and well-formedness of kept records per source feed."""
    return quality.source_quality_report(inputs.kept(spark, tables_dir))


def posting_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last run of each posting and how often it was found."""
    return history.posting_lifetime(inputs.kept(spark, tables_dir))


def daily_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New posting ids per day of first sighting."""
    return history.daily_first_seen(inputs.kept(spark, tables_dir))


def run_over_run_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: ids held, new, returning and gone."""
    return history.run_over_run_delta(inputs.kept(spark, tables_dir),
                                      tables.search_runs(spark, tables_dir))


def query_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of the postings two search keywords find."""
    return history.query_overlap(inputs.kept(spark, tables_dir))


def job_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 version history of each posting's title, description and salary."""
    return history.job_history_versions(inputs.kept(spark, tables_dir))


def approx_distinct_postings_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct postings per run."""
    return approx.approx_distinct_postings_per_run(inputs.kept(spark, tables_dir))


# --- jobs table -----------------------------------------------------------

def column_quality_profile(spark: SparkSession, tables_dir: str,
                           jobs_path: str | None = None) -> DataFrame:
    """Nulls, empties and distinct values of every jobs column."""
    return quality.column_quality_profile(_jobs(spark, tables_dir, jobs_path))


def posting_age_at_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old postings are when first found, per source feed."""
    return history.posting_age_at_discovery(_jobs(spark, tables_dir, None, ["id", "source", "posted_date"]),
                                            inputs.kept(spark, tables_dir))


def jobs_in_country(spark: SparkSession, tables_dir: str, code: str = "NL",
                    jobs_path: str | None = None) -> DataFrame:
    """Postings located in ``code``."""
    return search.filter_country(_jobs(spark, tables_dir, jobs_path, ['id', 'title', 'workplace_countries']), code).select("id", "title")


def jobs_with_salary(spark: SparkSession, tables_dir: str,
                     jobs_path: str | None = None) -> DataFrame:
    """Postings stating a maximum salary."""
    return (search.filter_salary_present(_jobs(spark, tables_dir, jobs_path, ['id', 'salary_min', 'salary_max', 'salary_currency']))
            .select("id", "salary_min", "salary_max", "salary_currency"))


def keyword_search_hits(spark: SparkSession, tables_dir: str,
                        keywords: Sequence[str] = search.DEFAULT_KEYWORDS,
                        jobs_path: str | None = None) -> DataFrame:
    """(keyword, id) for each keyword found in a posting title."""
    return search.search_keywords(_jobs(spark, tables_dir, jobs_path, ['id', 'title']), keywords)


def recent_jobs(spark: SparkSession, tables_dir: str, days: int = 121, as_of=AS_OF,
                jobs_path: str | None = None) -> DataFrame:
    """Postings published within ``days`` before ``as_of``."""
    return search.filter_recent(_jobs(spark, tables_dir, jobs_path, ['id', 'posted_date']), days, as_of).select("id", "posted_date")


def jobs_by_workplace_type(spark: SparkSession, tables_dir: str,
                           types: Sequence[str] = search.DEFAULT_WORKPLACE_TYPES,
                           jobs_path: str | None = None) -> DataFrame:
    """Postings whose workplace type is listed."""
    return search.filter_workplace_type(_jobs(spark, tables_dir, jobs_path, ['id', 'workplace_type']), types).select("id", "workplace_type")


def jobs_by_commitment(spark: SparkSession, tables_dir: str,
                       types: Sequence[str] = search.DEFAULT_COMMITMENTS,
                       jobs_path: str | None = None) -> DataFrame:
    """Postings offering one of the listed commitment types."""
    return search.filter_commitment(_jobs(spark, tables_dir, jobs_path, ['id', 'commitment']), types).select("id")


def saved_search_results(spark: SparkSession, tables_dir: str,
                         jobs_path: str | None = None) -> DataFrame:
    """Every logged search spec re-run against the jobs table."""
    return search.saved_search_results(tables.search_runs(spark, tables_dir),
                                       _jobs(spark, tables_dir, jobs_path, ['id', 'title', 'posted_date', 'workplace_type', 'commitment', 'workplace_countries']))


def salary_range_by_country(spark: SparkSession, tables_dir: str,
                            jobs_path: str | None = None) -> DataFrame:
    """Stated salary range per country and currency."""
    return analytics.salary_range_by_country(_jobs(spark, tables_dir, jobs_path, ['workplace_countries', 'salary_currency', 'salary_min', 'salary_max']))


def salary_by_seniority(spark: SparkSession, tables_dir: str,
                        jobs_path: str | None = None) -> DataFrame:
    """Stated salary range per seniority level and currency."""
    return analytics.salary_by_seniority(_jobs(spark, tables_dir, jobs_path, ['seniority_level', 'salary_currency', 'salary_min', 'salary_max']))


def approx_salary_quantiles(spark: SparkSession, tables_dir: str,
                            jobs_path: str | None = None) -> DataFrame:
    """Approximate salary percentiles per currency."""
    return approx.approx_salary_quantiles(_jobs(spark, tables_dir, jobs_path, ['salary_currency', 'salary_max']))


def approx_top_tools(spark: SparkSession, tables_dir: str, min_share: float = 0.01,
                     jobs_path: str | None = None) -> DataFrame:
    """Tools listed by at least ``min_share`` of postings."""
    jobs = _jobs(spark, tables_dir, jobs_path, ['id', 'technical_tools'])
    return approx.frequent_tools(jobs, jobs.count(), min_share)


def tool_vocabulary(spark: SparkSession, tables_dir: str,
                    jobs_path: str | None = None) -> DataFrame:
    """Normalised tool names, their spellings and postings."""
    return analytics.tool_vocabulary(_jobs(spark, tables_dir, jobs_path, ['technical_tools']))


def unmatched_tools(spark: SparkSession, tables_dir: str,
                    jobs_path: str | None = None) -> DataFrame:
    """Tools no default-taxonomy term catches."""
    return analytics.unmatched_tools(_jobs(spark, tables_dir, jobs_path, ['technical_tools']),
                                     inputs.taxonomy(spark, tables_dir))


def top_employers(spark: SparkSession, tables_dir: str, k: int = 20,
                  jobs_path: str | None = None) -> DataFrame:
    """Employers with the most postings, name variants merged."""
    return analytics.top_employers(_jobs(spark, tables_dir, jobs_path, ['company_name']), k)


def remote_share_by_week(spark: SparkSession, tables_dir: str,
                         jobs_path: str | None = None) -> DataFrame:
    """Weekly share of fully remote postings."""
    return analytics.remote_share_by_week(_jobs(spark, tables_dir, jobs_path, ['posted_date', 'workplace_type']))


def visa_sponsorship_by_country(spark: SparkSession, tables_dir: str,
                                jobs_path: str | None = None) -> DataFrame:
    """Visa sponsorship rates per country."""
    return analytics.visa_sponsorship_by_country(_jobs(spark, tables_dir, jobs_path, ['workplace_countries', 'visa_sponsorship']))


def title_counts(spark: SparkSession, tables_dir: str,
                 jobs_path: str | None = None) -> DataFrame:
    """Postings per core job title and seniority level."""
    return analytics.title_counts(_jobs(spark, tables_dir, jobs_path, ['core_job_title', 'seniority_level']))


# --- skills ---------------------------------------------------------------

def skill_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings and pairs per skill category."""
    return analytics.skill_category_counts(inputs.job_skills(spark, tables_dir, carry=["id"]))


def skill_demand_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per skill and publish month."""
    return analytics.skill_demand_by_month(inputs.job_skills(spark, tables_dir, carry=["id", "posted_date"]))


def skills_by_workplace_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill demand per workplace type."""
    return analytics.skills_by_workplace_type(inputs.job_skills(spark, tables_dir,
                                                                carry=["id", "workplace_type"]))


def skill_salary_stats(spark: SparkSession, tables_dir: str,
                       jobs_path: str | None = None) -> DataFrame:
    """Salary statistics per skill and currency."""
    pairs = explode_job_skills(_jobs(spark, tables_dir, jobs_path, ['id', 'salary_max', 'salary_currency', 'technical_tools']), inputs.taxonomy(spark, tables_dir),
                               carry=["id", "salary_max", "salary_currency"])
    return analytics.skill_salary_stats(pairs)


def skill_cooccurrence(spark: SparkSession, tables_dir: str,
                       jobs_path: str | None = None) -> DataFrame:
    """Postings per pair of skills asked for together."""
    tagged = analytics.with_tool_skills(_jobs(spark, tables_dir, jobs_path, ['technical_tools']),
                                        inputs.taxonomy(spark, tables_dir), "matched_skills")
    return analytics.skill_cooccurrence(tagged)


def skill_share_by_country(spark: SparkSession, tables_dir: str,
                           jobs_path: str | None = None) -> DataFrame:
    """Share of each country's postings asking for each skill."""
    return analytics.skill_share_by_country(_jobs(spark, tables_dir, jobs_path, ['workplace_countries', 'technical_tools']),
                                            inputs.taxonomy(spark, tables_dir))


def company_skill_profile(spark: SparkSession, tables_dir: str,
                          jobs_path: str | None = None) -> DataFrame:
    """Skills each employer asks for."""
    return analytics.company_skill_profile(_jobs(spark, tables_dir, jobs_path, ['company_name', 'technical_tools']),
                                           inputs.taxonomy(spark, tables_dir))


def description_only_skills(spark: SparkSession, tables_dir: str,
                            jobs_path: str | None = None) -> DataFrame:
    """Skills descriptions mention that tools lists miss."""
    return analytics.description_only_skills(_jobs(spark, tables_dir, jobs_path, ['technical_tools', 'description']),
                                             inputs.taxonomy(spark, tables_dir))


def rising_skills(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Skills whose demand grew most in the last four weeks."""
    return analytics.rising_skills(inputs.job_skills(spark, tables_dir, carry=["id", "posted_date"]), as_of)


# --- market summaries -----------------------------------------------------

def market_cube(spark: SparkSession, tables_dir: str, jobs_path: str | None = None) -> DataFrame:
    """Postings by month, country, seniority and skill, with every subtotal."""
    jobs = _jobs(spark, tables_dir, jobs_path, ["posted_date", "seniority_level", "workplace_countries",
                                                "workplace_type", "salary_max", "technical_tools"])
    return market.market_cube(analytics.with_tool_skills(jobs, inputs.taxonomy(spark, tables_dir), "matched_skills"))


def time_to_close_curve(spark: SparkSession, tables_dir: str, jobs_path: str | None = None) -> DataFrame:
    """How fast vacancies close per job title, counting fairly those still open."""
    outcomes = paging.page_outcomes(tables.result_pages(spark, tables_dir), tables.search_runs(spark, tables_dir))
    return market.time_to_close_curve(_jobs(spark, tables_dir, jobs_path, ["id", "core_job_title"]),
                                      inputs.kept(spark, tables_dir, distinct=False), outcomes)


def skill_salary_premium(spark: SparkSession, tables_dir: str, jobs_path: str | None = None) -> DataFrame:
    """What each skill adds to the salary when title, seniority, currency and the other
    skills are equal."""
    jobs = _jobs(spark, tables_dir, jobs_path, ["technical_tools", "core_job_title", "seniority_level", "salary_max", "salary_currency"])
    matched = skills.matched_skills(tools_text("technical_tools"), inputs.taxonomy(spark, tables_dir))
    return premium.skill_premiums(jobs.where("salary_max > 0").select(
        matched.alias("skills"), F.col("core_job_title").alias("title"), F.col("seniority_level").alias("seniority"),
        F.col("salary_currency").alias("currency"), F.col("salary_max").alias("salary")))


def skill_learning_path(spark: SparkSession, tables_dir: str, jobs_path: str | None = None) -> DataFrame:
    """In which order to learn skills so that each next one opens the most postings."""
    return learning.learning_path(skills.match_tool_skills(_jobs(spark, tables_dir, jobs_path, ["id", "technical_tools"]),
                                                           inputs.taxonomy(spark, tables_dir)))


def skill_bundles(spark: SparkSession, tables_dir: str, jobs_path: str | None = None) -> DataFrame:
    """Which sets of skills, of any size, employers ask for together, each in its fullest form."""
    return bundles.skill_bundles(skills.match_tool_skills(_jobs(spark, tables_dir, jobs_path, ["id", "technical_tools"]),
                                                          inputs.taxonomy(spark, tables_dir)))


def skill_demand_breaks(spark: SparkSession, tables_dir: str, jobs_path: str | None = None) -> DataFrame:
    """In which weeks the demand for a skill moved to a new level, and the levels."""
    jobs = _jobs(spark, tables_dir, jobs_path, ["posted_date", "technical_tools"])
    return breaks.demand_levels(analytics.with_tool_skills(jobs, inputs.taxonomy(spark, tables_dir), "matched_skills"))


# --- search box and taxonomy upkeep ---------------------------------------

def keyword_suggestions(spark: SparkSession, tables_dir: str, jobs_path: str | None = None) -> DataFrame:
    """For anything typed into a search box, the ten most frequent job titles that begin with it."""
    return suggestions.completions(_jobs(spark, tables_dir, jobs_path, ["title"]), "title")


def misspelt_tool_skills(spark: SparkSession, tables_dir: str, jobs_path: str | None = None) -> DataFrame:
    """Tools the taxonomy misses only because they are spelt slightly differently, with the
    skills they may mean."""
    tools = cut_lineage(unmatched_tools(spark, tables_dir, jobs_path))
    known = skills.skill_taxonomy(tables.skill_terms(spark, tables_dir))
    return (spelling.close_spellings(tools, known, "tool", "skill").join(tools, "tool")
            .select("tool", "skill", "edits", "n_postings"))


def description_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting's HTML description as headed sections of readable text."""
    flat = cleaning.flatten_postings(inputs.kept(spark, tables_dir, distinct=False), cleaning.SURVIVOR_ORDER)
    return sections.description_sections(
        cleaning.choose_survivors(flat.select(*cleaning.SURVIVOR_ORDER, "id", "description_html")))
