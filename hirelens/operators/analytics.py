"""Skill-demand, salary, employer and geography reports.

Reports that split a posting over several values (countries, skills) explode
a de-duplicated array first, so each posting counts once per value, then run a
single grouped aggregation with map-side combine.  Shares are formed by joining
two aggregates on their common key, never by a cross join with a total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.matching import tools_text
from ..functions.text import normalize_name
from .skills import Taxonomy, matched_skills, normalized_tools


def _share(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).cast("double")


def _countries(col: str = "workplace_countries") -> Column:
    """Distinct non-NULL countries of a posting, as written."""
    return F.explode(F.array_distinct(F.filter(col, lambda x: x.isNotNull())))


def _distinct_postings(id_col: str = "id") -> Column:
    """Distinct posting ids, the NULL id counted as one posting."""
    c = F.col(id_col)
    return (F.countDistinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))).cast("bigint")


def with_tool_skills(jobs: DataFrame, taxonomy: Taxonomy, name: str = "skills") -> DataFrame:
    return jobs.withColumn(name, matched_skills(tools_text("technical_tools"), taxonomy))


def skill_category_counts(job_skills: DataFrame) -> DataFrame:
    """Per category: distinct postings with a skill of it, and skill rows."""
    return job_skills.groupBy("skill_category").agg(
        _distinct_postings().alias("n_postings"),
        F.count(F.lit(1)).alias("n_pairs"))


def skill_demand_by_month(job_skills: DataFrame) -> DataFrame:
    """Postings per (publish month, skill); NULL dates form a NULL month."""
    return (job_skills
            .groupBy(F.trunc("posted_date", "month").alias("month"), "skill")
            .agg(F.count(F.lit(1)).alias("n_postings")))


def skill_salary_stats(job_skills: DataFrame) -> DataFrame:
    """Salary level per (skill, currency) over rows with a positive maximum
    salary; currencies are never mixed or converted.  The median is exact
    (the mean of the two middle values for an even count)."""
    return (job_skills.where(F.col("salary_max") > 0)
            .groupBy("skill", "salary_currency")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("salary_max").alias("mean_salary_max"),
                 F.percentile("salary_max", 0.5).alias("median_salary_max"),
                 F.min("salary_max").alias("min_salary_max"),
                 F.max("salary_max").alias("max_salary_max")))


def salary_by_seniority(jobs: DataFrame) -> DataFrame:
    """Average stated salary range per (seniority level, currency)."""
    return (jobs.where(F.col("salary_max") > 0)
            .groupBy("seniority_level", "salary_currency")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("salary_min").alias("mean_salary_min"),
                 F.avg("salary_max").alias("mean_salary_max")))


def salary_range_by_country(jobs: DataFrame) -> DataFrame:
    """Typical stated salary range per (country, currency)."""
    return (jobs.where(F.col("salary_max") > 0)
            .select(_countries().alias("country"), "salary_currency", "salary_min", "salary_max")
            .groupBy("country", "salary_currency")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("salary_min").alias("mean_salary_min"),
                 F.avg("salary_max").alias("mean_salary_max"),
                 F.count_if(F.col("salary_min") > F.col("salary_max")).cast("bigint")
                 .alias("n_min_above_max")))


def skill_pairs(skills: Column) -> Column:
    """All unordered pairs of distinct skills of one posting, as
    struct(skill_a, skill_b) with skill_a < skill_b."""
    s = F.array_distinct(skills)
    return F.flatten(F.transform(s, lambda a, i: F.transform(
        F.slice(s, i + 2, F.greatest(F.size(s) - i - 1, F.lit(0))),
        lambda b: F.struct(F.least(a, b).alias("skill_a"), F.greatest(a, b).alias("skill_b")))))


def skill_cooccurrence(tagged: DataFrame, skills_col: str = "matched_skills") -> DataFrame:
    """Postings per unordered pair of skills asked for together."""
    return (tagged.select(F.explode(skill_pairs(F.col(skills_col))).alias("p"))
            .groupBy("p.skill_a", "p.skill_b")
            .agg(F.count(F.lit(1)).alias("n_postings")))


def skill_share_by_country(jobs: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Share of each country's postings asking for each skill."""
    by_country = with_tool_skills(jobs, taxonomy).select(_countries().alias("country"), "skills")
    totals = by_country.groupBy("country").agg(F.count(F.lit(1)).alias("n_country"))
    counts = (by_country.select("country", F.explode("skills").alias("skill"))
              .groupBy("country", "skill").agg(F.count(F.lit(1)).alias("n_postings")))
    return (counts.join(totals, "country")
            .select("country", "skill", "n_postings", "n_country",
                    _share("n_postings", "n_country").alias("share")))


def skills_by_workplace_type(job_skills: DataFrame) -> DataFrame:
    """Skill demand per workplace type as written (NULL its own group)."""
    return (job_skills.groupBy("workplace_type", "skill")
            .agg(F.count(F.lit(1)).alias("n_postings")))


def company_key(col: str = "company_name") -> Column:
    """Employer key: trimmed, inner white space collapsed, lower-cased."""
    return normalize_name(col)


def top_employers(jobs: DataFrame, k: int = 20) -> DataFrame:
    """The k employers with the most postings, spelling variants merged."""
    return (jobs.select(company_key().alias("company_key"))
            .where(F.col("company_key").isNotNull() & (F.col("company_key") != ""))
            .groupBy("company_key").agg(F.count(F.lit(1)).alias("n_postings"))
            .orderBy(F.col("n_postings").desc(), F.col("company_key").asc())
            .limit(k))


def company_skill_profile(jobs: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per (employer, skill): postings asking for it and their share of the
    employer's postings."""
    keyed = (with_tool_skills(jobs, taxonomy)
             .select(company_key().alias("company_key"), "skills")
             .where(F.col("company_key").isNotNull() & (F.col("company_key") != "")))
    totals = keyed.groupBy("company_key").agg(F.count(F.lit(1)).alias("n_company"))
    counts = (keyed.select("company_key", F.explode("skills").alias("skill"))
              .groupBy("company_key", "skill").agg(F.count(F.lit(1)).alias("n_postings")))
    return (counts.join(totals, "company_key")
            .select("company_key", "skill", "n_postings",
                    _share("n_postings", "n_company").alias("share")))


def description_only_skills(jobs: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per skill found in descriptions: postings whose description has it, and
    of those the ones whose tools list does not."""
    tagged = jobs.select(
        matched_skills(tools_text("technical_tools"), taxonomy).alias("tool_skills"),
        matched_skills(F.lower(F.col("description")), taxonomy).alias("desc_skills"))
    return (tagged.select("tool_skills", F.explode("desc_skills").alias("skill"))
            .groupBy("skill")
            .agg(F.count(F.lit(1)).alias("in_description"),
                 F.count_if(~F.array_contains("tool_skills", F.col("skill"))).cast("bigint")
                 .alias("only_in_description")))


def remote_share_by_week(jobs: DataFrame) -> DataFrame:
    """Per publish week (Monday start): postings and the share fully remote."""
    return (jobs.where(F.col("posted_date").isNotNull())
            .groupBy(F.to_date(F.date_trunc("week", F.col("posted_date"))).alias("week"))
            .agg(F.count(F.lit(1)).alias("n_postings"),
                 F.count_if(F.lower("workplace_type") == "remote").cast("bigint").alias("n_remote"))
            .withColumn("share", _share("n_remote", "n_postings")))


def visa_sponsorship_by_country(jobs: DataFrame) -> DataFrame:
    """Per country: postings, those stating sponsorship, those offering it."""
    return (jobs.select(_countries().alias("country"), "visa_sponsorship")
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("n_postings"),
                 F.count("visa_sponsorship").alias("n_known"),
                 F.count_if(F.col("visa_sponsorship")).cast("bigint").alias("n_sponsored"))
            .withColumn("share", _share("n_sponsored", "n_known")))


def title_counts(jobs: DataFrame) -> DataFrame:
    """Postings per (core job title, seniority level), values as written."""
    return (jobs.groupBy("core_job_title", "seniority_level")
            .agg(F.count(F.lit(1)).alias("n_postings")))


def tool_vocabulary(jobs: DataFrame) -> DataFrame:
    """Per normalised tool: postings listing it and distinct raw spellings."""
    norm = F.array_distinct(F.filter(
        F.transform("technical_tools", lambda t: normalize_name(t)),
        lambda t: t.isNotNull() & (t != "")))
    postings = (jobs.select(F.explode(norm).alias("tool"))
                .groupBy("tool").agg(F.count(F.lit(1)).alias("n_postings")))
    spellings = (normalized_tools(jobs, keep=[]).select("tool", "raw_tool")
                 .groupBy("tool").agg(F.countDistinct("raw_tool").alias("n_spellings")))
    return postings.join(spellings, "tool")


def tool_postings(jobs: DataFrame) -> DataFrame:
    """(tool, n_postings) over normalised tools, once per posting."""
    norm = F.array_distinct(F.filter(
        F.transform("technical_tools", lambda t: normalize_name(t)),
        lambda t: t.isNotNull() & (t != "")))
    return (jobs.select(F.explode(norm).alias("tool"))
            .groupBy("tool").agg(F.count(F.lit(1)).alias("n_postings")))


def unmatched_tools(jobs: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Normalised tools in which no taxonomy term matches, by postings."""
    return (tool_postings(jobs)
            .where(F.size(matched_skills(F.col("tool"), taxonomy)) == 0))


def rising_skills(job_skills: DataFrame, as_of=None, window_days: int = 28) -> DataFrame:
    """Per skill: postings published in the last ``window_days`` up to
    ``as_of`` and in the same span before, and the relative growth (NULL
    when there were none before)."""
    from .cleaning import as_date
    end = as_date(as_of)
    d = F.col("posted_date")
    recent = d.between(F.date_sub(end, window_days - 1), end)
    previous = d.between(F.date_sub(end, 2 * window_days - 1), F.date_sub(end, window_days))
    out = (job_skills.groupBy("skill")
           .agg(F.count_if(recent).cast("bigint").alias("recent"),
                F.count_if(previous).cast("bigint").alias("previous"))
           .where(F.col("recent") + F.col("previous") > 0))
    return out.withColumn("growth", F.when(F.col("previous") > 0,
                                           (F.col("recent") - F.col("previous")) / F.col("previous"))
                          .cast("double"))
