"""In which order to learn skills, so that each next one opens the most postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def learning_path(tagged: DataFrame) -> DataFrame:
    """(step, skill, n_open, n_new, share_open) for (id, matched_skills) rows.

    A posting is open once all its skills are learned; postings without skills are left
    out.  Each step learns the skill that opens the most postings; ties go to the skill
    that more postings ask for, then to the smaller name.

    Postings are read once, into their distinct skill sets with counts.  A step then only
    looks at the sets that lack a single skill, and returns one count for each skill.
    """
    spark = tagged.sparkSession
    sets = cut_lineage(tagged.where(F.size("matched_skills") > 0)
                       .groupBy(F.array_sort(F.array_distinct("matched_skills")).alias("skills")).agg(F.count("*").alias("n")))
    asked = {r.skill: r.n for r in sets.select(F.explode("skills").alias("skill"), "n").groupBy("skill").agg(F.sum("n").alias("n")).collect()}
    total = sets.agg(F.sum("n")).first()[0]
    steps, learned, n_open = [], [], 0
    while len(learned) < len(asked):
        missing = F.array_except("skills", F.lit(learned).cast("array<string>"))
        opens = {r.skill: r.n for r in sets.select(missing.alias("missing"), "n").where(F.size("missing") == 1)
                 .groupBy(F.col("missing")[0].alias("skill")).agg(F.sum("n").alias("n")).collect()}
        skill = min(asked.keys() - set(learned), key=lambda s: (-opens.get(s, 0), -asked[s], s))
        learned.append(skill)
        n_open += opens.get(skill, 0)
        steps.append((len(learned), skill, n_open, opens.get(skill, 0), n_open / total))
    return spark.createDataFrame(steps, "step int, skill string, n_open long, n_new long, share_open double")
