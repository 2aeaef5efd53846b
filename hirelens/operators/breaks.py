"""Weeks in which the demand for a skill moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

TIE = 1e-9


def level_starts(with_skill: np.ndarray, postings: np.ndarray) -> list[int]:
    """Where the stretches of steady demand begin, in the split of least cost.

    A stretch costs the negative log-likelihood of its postings under one common share; a
    break costs the logarithm of the number of weeks.  Of equal costs, fewer breaks win,
    then the earlier first break.
    """
    weeks = len(postings)
    k, n = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (with_skill, postings))
    cost, breaks, following = np.zeros(weeks + 1), np.zeros(weeks + 1, int), np.full(weeks + 1, weeks)
    for start in range(weeks - 1, -1, -1):
        # Every possible end of the stretch that begins here, with the best split of the rest.
        held, size = k[start + 1:] - k[start], n[start + 1:] - n[start]
        other = size - held
        fit = -held * np.log(np.where(held > 0, held / size, 1)) - other * np.log(np.where(other > 0, other / size, 1))
        more = np.arange(start + 1, weeks + 1) < weeks
        costs = fit + cost[start + 1:] + more * np.log(weeks)
        counts = breaks[start + 1:] + more
        tied = np.flatnonzero(costs <= costs.min() + TIE)
        best = tied[np.argmin(counts[tied])]
        cost[start], breaks[start], following[start] = costs[best], counts[best], start + 1 + best
    starts, at = [], 0
    while at < weeks:
        starts.append(at)
        at = following[at]
    return starts


def demand_levels(tagged: DataFrame) -> DataFrame:
    """(skill, from_week, to_week, n_postings, share) for (posted_date, matched_skills) rows.

    One row per skill and stretch of weeks with steady demand.  Weeks begin on Monday and
    count only if they have postings; postings without a date are left out.  Postings are
    counted per week and skill in one pass; after it, a task sees one row per week of a skill.
    """
    # The missing skill stands for all postings of a week.
    skills = F.concat(F.array(F.lit(None).cast("string")),
                      F.array_distinct(F.coalesce("matched_skills", F.array().cast("array<string>"))))
    counts = cut_lineage(tagged.where("posted_date IS NOT NULL")
                         .select(F.trunc("posted_date", "week").alias("week"), F.explode(skills).alias("skill"))
                         .groupBy("week", "skill").agg(F.count("*").alias("n")))
    totals = counts.where("skill IS NULL").orderBy("week").collect()  # one row per calendar week
    weeks, postings = [r.week for r in totals], np.array([r.n for r in totals])

    def levels(group: pd.DataFrame) -> pd.DataFrame:
        by_week = dict(zip(group["week"], group["n"]))
        held = np.array([by_week.get(w, 0) for w in weeks])
        starts = level_starts(held, postings)
        ends = [*starts[1:], len(weeks)]
        sums = [(int(held[a:b].sum()), int(postings[a:b].sum())) for a, b in zip(starts, ends)]
        return pd.DataFrame({"skill": group["skill"].iloc[0], "from_week": [weeks[a] for a in starts],
                             "to_week": [weeks[b - 1] for b in ends], "n_postings": [k for k, _ in sums],
                             "share": [k / n for k, n in sums]})

    return (counts.where("skill IS NOT NULL").groupBy("skill")
            .applyInPandas(levels, "skill string, from_week date, to_week date, n_postings long, share double"))
