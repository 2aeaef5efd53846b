"""Graph jobs: employer name resolution, skill centrality and skill
communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_name
from ..operators import analytics, graph
from ..session import cut_lineage, shared_dir
from . import inputs


def name_link_tokens(records: DataFrame) -> DataFrame:
    """(node = raw employer name, token) pairs linking names.

    A name is linked to its key (trimmed, inner white space collapsed,
    lower-cased) and to the host plus first path segment of each of its
    records' application links.  Names sharing a token belong together.
    """
    named = records.select(F.col("enriched_company_data.name").alias("node"), "apply_url") \
        .where(F.col("node").isNotNull())
    by_key = named.select("node", F.concat(F.lit("k:"), normalize_name("node")).alias("token"))
    host = F.try_parse_url(F.col("apply_url"), F.lit("HOST"))
    segment = F.split(F.try_parse_url(F.col("apply_url"), F.lit("PATH")), "/").getItem(1)
    by_url = (named.select("node", host.alias("host"), segment.alias("segment"))
              .where(F.col("host").isNotNull() & (F.col("host") != "")
                     & F.col("segment").isNotNull() & (F.col("segment") != ""))
              .select("node", F.concat(F.lit("u:"), F.col("host"), F.lit("/"), F.col("segment")).alias("token")))
    return by_key.unionByName(by_url).distinct()


def resolve_company_names(records: DataFrame) -> DataFrame:
    """(company_name, company_id, n_names): each raw employer name with the
    smallest name of its connected component and the component's size."""
    comp = graph.connected_components(name_link_tokens(records))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("n_names"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("company_name"), F.col("component").alias("company_id"),
                    "n_names"))


def company_name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group spelling variants of employer names into one company."""
    return resolve_company_names(inputs.kept(spark, tables_dir))


def skill_graph(spark: SparkSession, tables_dir: str, jobs_path: str | None = None) -> DataFrame:
    """Undirected skill co-occurrence edges (skill_a, skill_b, n_postings)."""
    tagged = analytics.with_tool_skills(inputs.jobs(spark, tables_dir, jobs_path=jobs_path,
                                                    columns=["technical_tools"]),
                                        inputs.taxonomy(spark, tables_dir), "matched_skills")
    return analytics.skill_cooccurrence(tagged)


def skill_pagerank(spark: SparkSession, tables_dir: str, jobs_path: str | None = None) -> DataFrame:
    """Skills ranked by weighted PageRank in the co-occurrence graph."""
    edges = graph.undirected(skill_graph(spark, tables_dir, jobs_path), "skill_a", "skill_b", "n_postings")
    return graph.pagerank(edges).select(F.col("node").alias("skill"), "rank")


def skill_graph_communities(spark: SparkSession, tables_dir: str,
                            jobs_path: str | None = None) -> DataFrame:
    """Communities of skills asked for together.

    Each skill is linked to the skill it is most surely listed with, measured by
    the log-likelihood ratio, and linked skills form a community.  A skill that
    goes with no other is a community of its own.  Returns (skill, community,
    n_skills); a community is named by its smallest skill.
    """
    shared_dir(spark)
    jobs = inputs.jobs(spark, tables_dir, jobs_path=jobs_path, columns=["technical_tools"])
    taxonomy = inputs.taxonomy(spark, tables_dir)
    # Tagged once and checkpointed: the steps below read it several times.
    tagged = cut_lineage(analytics.with_tool_skills(jobs, taxonomy, "matched_skills")
                         .select("matched_skills"))
    n_total = tagged.count()
    counts = (tagged.select(F.explode("matched_skills").alias("skill"))
              .groupBy("skill").agg(F.count(F.lit(1)).alias("n")))
    pairs = analytics.skill_cooccurrence(tagged)
    a = counts.select(F.col("skill").alias("skill_a"), F.col("n").alias("n_a"))
    b = counts.select(F.col("skill").alias("skill_b"), F.col("n").alias("n_b"))
    together = pairs.join(a, "skill_a").join(b, "skill_b").select(
        F.col("skill_a").alias("a"), F.col("skill_b").alias("b"), F.col("n_postings").alias("n_ab"),
        "n_a", "n_b", F.lit(n_total).alias("n"))
    labels = graph.strongest_partner_groups(together).withColumnRenamed("component", "label")
    all_skills = counts.select("skill")
    assigned = (all_skills.join(labels, all_skills["skill"] == labels["node"], "left")
                .select("skill", F.coalesce("label", "skill").alias("label")))
    # Name each community by its smallest member skill.
    sizes = assigned.groupBy("label").agg(F.count(F.lit(1)).alias("n_skills"),
                                          F.min("skill").alias("community"))
    return assigned.join(sizes, "label").select("skill", "community", "n_skills")


def near_duplicate_postings(spark: SparkSession, tables_dir: str, min_similarity: float = 0.85,
                            jobs_path: str | None = None) -> DataFrame:
    """Reposted jobs: pairs of postings whose cleaned descriptions are nearly
    the same (Jaccard similarity of 5-word shingles)."""
    from ..operators.similarity import near_duplicates
    jobs = inputs.jobs(spark, tables_dir, jobs_path=jobs_path, columns=["id", "description"])
    return near_duplicates(jobs, "id", "description", min_similarity=min_similarity)


def near_duplicate_groups(spark: SparkSession, tables_dir: str, min_similarity: float = 0.8,
                          jobs_path: str | None = None) -> DataFrame:
    """Reposted jobs as groups, one row per posting, so that a much reposted job
    doesn't multiply into pairs."""
    from ..operators import similarity
    jobs = inputs.jobs(spark, tables_dir, jobs_path=jobs_path, columns=["id", "description"])
    return similarity.near_duplicate_groups(jobs, "id", "description", min_similarity=min_similarity)
