"""What each skill adds to the salary, all else being equal.

A linear model explains the logarithm of the salary by the posting's skills, title,
seniority and currency, each value with a coefficient of its own, by least squares with a
penalty on the squared coefficients.  It needs only sums over postings of products of
their features, which are counts.

A posting has one title, so titles meet only each other's features through the rest:
their coefficients are eliminated title by title, which also comes down to sums.  What is
left to solve has one row for each skill, seniority and currency, however many postings
and titles there are.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

_SKILL = "skill "


def skill_premiums(postings: DataFrame) -> DataFrame:
    """(skill, n_postings, pay_factor) of (skills, title, seniority, currency, salary) rows
    with salaries above 0.

    The fit minimises the squared errors of ln(salary) plus the squares of all
    coefficients but the intercept.  NULL is a value like any other.  ``pay_factor`` is e to
    the power of the skill's coefficient.
    """
    spark = postings.sparkSession

    def value(kind: str, c: str):
        return F.coalesce(F.concat(F.lit(f"{kind}="), c), F.lit(kind))

    features = F.concat(F.array(F.lit(""), value("seniority", "seniority"), value("currency", "currency")),
                        F.transform(F.array_distinct("skills"), lambda s: F.concat(F.lit(_SKILL), s)))
    # Postings that agree in all features count as one row with their number.
    rows = cut_lineage(postings.select(value("title", "title").alias("title"), F.array_sort(features).alias("features"), F.log("salary").alias("y"))
                       .groupBy("title", "features").agg(F.count("*").alias("n"), F.sum("y").alias("y")))
    each = rows.select("title", "n", "y", "features", F.explode("features").alias("a"))
    pairs = (each.select("a", "n", F.explode("features").alias("b")).where("a <= b")
             .groupBy("a", "b").agg(F.sum("n").alias("x")).collect())
    # The feature "" is in every posting, so its row holds the title's own sums.
    by_title = each.groupBy("title", "a").agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
    own = by_title.where("a = ''").select("title", (F.col("n") + 1).alias("own"), F.col("y").alias("own_y"))
    by_title = by_title.join(own, "title")
    other = by_title.select("title", F.col("a").alias("b"), F.col("n").alias("m"))
    through = by_title.join(other, "title").where("a <= b").groupBy("a", "b").agg(F.sum(F.col("n") * F.col("m") / F.col("own")).alias("x")).collect()
    right = by_title.groupBy("a").agg(F.sum(F.col("y") - F.col("n") * F.col("own_y") / F.col("own")).alias("x"))

    counts = {r.a: r.x for r in pairs if r.a == r.b}
    number = {a: i for i, a in enumerate(sorted(counts))}
    matrix, target = np.zeros((len(number), len(number))), np.zeros(len(number))
    for part, sign in ((pairs, 1), (through, -1)):
        for r in part:
            matrix[number[r.a], number[r.b]] += sign * r.x
    matrix = np.triu(matrix) + np.triu(matrix, 1).T
    for r in right.collect():
        target[number[r.a]] = r.x
    matrix[np.diag_indices(len(number))] += [float(a != "") for a in number]
    weight = np.linalg.solve(matrix, target) if number else target
    return spark.createDataFrame([(a.removeprefix(_SKILL), counts[a], math.exp(weight[i])) for a, i in number.items() if a.startswith(_SKILL)],
                                 "skill string, n_postings long, pay_factor double")
