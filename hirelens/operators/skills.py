"""Skill taxonomies and skill tagging of postings.

A taxonomy is a small dimension table of (ordinal, skill, category).  Tagging
turns it into one native expression per term (a substring test guarding a
boundary regex), so tagging runs inside whole-stage code generation with no
Python in the data path and no join.  The taxonomy is read to the driver only
to build that expression; its size is checked first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.matching import match_terms, tools_text
from ..functions.parsing import trim_whitespace
from ..functions.text import normalize_name

# The built-in default taxonomy: category -> terms, in match order.
DEFAULT_SKILLS: dict[str, list[str]] = {
    "languages": ["python", "sql", "r", "scala", "java", "julia", "go", "bash"],
    "bi_tools": ["power bi", "tableau", "looker", "qlik", "metabase", "superset"],
    "cloud": ["aws", "azure", "gcp", "google cloud", "databricks", "snowflake"],
    "processing": ["spark", "pyspark", "kafka", "airflow", "dbt", "luigi", "flink"],
    "databases": ["postgres", "postgresql", "mysql", "mongodb", "redis", "elasticsearch",
                  "bigquery", "redshift"],
    "ml": ["machine learning", "deep learning", "scikit-learn", "tensorflow", "pytorch",
           "keras", "xgboost"],
    "practices": ["etl", "elt", "a/b testing", "statistics", "data modeling",
                  "data warehousing", "ci/cd", "docker", "kubernetes", "git"],
    "excel": ["excel", "vba"],
}

@dataclass(frozen=True)
class Taxonomy:
    """Ordered, cleaned taxonomy terms with their categories."""
    skills: tuple[str, ...]
    categories: tuple[str, ...]

    def __len__(self) -> int:
        return len(self.skills)


def default_taxonomy_rows() -> list[tuple[int, str, str]]:
    """The built-in default taxonomy as (ordinal, skill, category) rows."""
    rows, n = [], 0
    for category, terms in DEFAULT_SKILLS.items():
        for term in terms:
            rows.append((n, term, category))
            n += 1
    return rows


def skill_taxonomy(skill_terms: DataFrame, taxonomy: str = "default") -> DataFrame:
    """Clean (ordinal, skill, category) rows of one stored taxonomy.

    skill is the term lower-cased and trimmed of white space; empty skills are
    dropped; a repeated skill keeps its smallest ordinal.
    """
    rows = (skill_terms
            .where(F.col("taxonomy") == taxonomy)
            .select("ordinal", F.lower(trim_whitespace("term")).alias("skill"), "category")
            .where(F.col("skill") != ""))
    return (rows.groupBy("skill")
            .agg(F.min(F.struct("ordinal", "category")).alias("m"))
            .select(F.col("m.ordinal").alias("ordinal"), "skill",
                    F.col("m.category").alias("category")))


def load_taxonomy(taxonomy_rows: DataFrame) -> Taxonomy:
    """Read a (small) cleaned taxonomy table into ordinal order."""
    rows = taxonomy_rows.orderBy("ordinal", "skill").collect()
    skills = [r["skill"] for r in rows]
    if len(set(skills)) != len(skills):
        raise ValueError("taxonomy repeats a skill; clean it with skill_taxonomy first")
    if any(not s for s in skills):
        raise ValueError("taxonomy holds an empty skill")
    return Taxonomy(tuple(skills), tuple(r["category"] for r in rows))


def taxonomy_from_mapping(mapping: dict[str, list[str]] | None = None) -> Taxonomy:
    """A taxonomy from a category -> terms mapping (the default when None)."""
    mapping = mapping or DEFAULT_SKILLS
    skills, cats = [], []
    for category, terms in mapping.items():
        for term in terms:
            t = term.strip().lower()
            if t and t not in skills:
                skills.append(t)
                cats.append(category)
    return Taxonomy(tuple(skills), tuple(cats))


def matched_skills(text: Column, taxonomy: Taxonomy) -> Column:
    """Ordered array of the taxonomy's skills found in ``text`` (lower-cased)."""
    return match_terms(text, list(taxonomy.skills))


def matched_skill_structs(text: Column, taxonomy: Taxonomy) -> Column:
    """Ordered array of struct(skill, skill_category) found in ``text``."""
    values = [F.struct(F.lit(s).alias("skill"), F.lit(c).alias("skill_category"))
              for s, c in zip(taxonomy.skills, taxonomy.categories)]
    if not values:
        return F.array_compact(F.array(F.lit(None).cast("struct<skill:string,skill_category:string>")))
    return match_terms(text, list(taxonomy.skills), values)


def match_tool_skills(jobs: DataFrame, taxonomy: Taxonomy,
                      tools_col: str = "technical_tools") -> DataFrame:
    """(id, matched_skills): skills found in each posting's tools list."""
    return jobs.select("id", matched_skills(tools_text(tools_col), taxonomy).alias("matched_skills"))


def match_text_skills(jobs: DataFrame, taxonomy: Taxonomy, text_col: str = "description") -> DataFrame:
    """(id, matched_skills): skills found in a free-text column such as the
    cleaned description."""
    return jobs.select("id", matched_skills(F.lower(F.col(text_col)), taxonomy).alias("matched_skills"))


JOB_SKILL_COLUMNS = ["id", "title", "posted_date", "workplace_type", "salary_min", "salary_max"]


def explode_job_skills(jobs: DataFrame, taxonomy: Taxonomy,
                       carry: list[str] | None = None,
                       tools_col: str = "technical_tools") -> DataFrame:
    """One row per (posting, matched skill) with the posting's columns and the
    skill's category.  Postings with no skill give no rows."""
    carry = JOB_SKILL_COLUMNS if carry is None else carry
    tagged = jobs.select(*carry, F.explode(matched_skill_structs(tools_text(tools_col), taxonomy)).alias("m"))
    return tagged.select(*carry, F.col("m.skill").alias("skill"),
                         F.col("m.skill_category").alias("skill_category"))


def normalized_tools(jobs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (posting, normalised tool, raw spelling).

    The tool is a non-NULL list element trimmed of white space, inner runs
    collapsed to one space and lower-cased; empty results are dropped.
    """
    keep = ["id"] if keep is None else keep
    return (jobs.select(*keep, F.explode("technical_tools").alias("raw_tool"))
            .where(F.col("raw_tool").isNotNull())
            .withColumn("tool", normalize_name("raw_tool"))
            .where(F.col("tool") != ""))


def taxonomy_frame(spark: SparkSession, taxonomy: Taxonomy) -> DataFrame:
    """The taxonomy as a small DataFrame of (ordinal, skill, category)."""
    return spark.createDataFrame(
        [(i, s, c) for i, (s, c) in enumerate(zip(taxonomy.skills, taxonomy.categories))],
        "ordinal int, skill string, category string")
