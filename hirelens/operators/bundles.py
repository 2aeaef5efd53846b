"""Sets of skills that are asked for together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

SETS_PER_JOB = 4096


def _shared_counts(sets: DataFrame, asked: list[frozenset[str]], skills: list[str]) -> list[dict[str, int]]:
    """For each asked set: how many postings have it, by every skill that they have."""
    place = {s: i for i, s in enumerate(skills)}
    wanted = np.zeros((len(asked), len(skills)), dtype=np.float32)
    for row, members in enumerate(asked):
        wanted[row, [place[s] for s in members]] = 1
    sizes = wanted.sum(axis=1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(wanted.shape)
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.iloc[start:start + 2048]
                has = np.zeros((len(part), len(skills)), dtype=np.float32)
                for row, members in enumerate(part["skills"]):
                    has[row, [place[s] for s in members]] = 1
                holds = (has @ wanted.T == sizes).astype(float)
                total += holds.T @ (has * part["n"].to_numpy(dtype=float)[:, None])
        row, skill = np.nonzero(total)
        yield pd.DataFrame({"row": row, "skill": skill, "n": total[row, skill].astype("int64")})

    found: list[dict[str, int]] = [{} for _ in asked]
    for r in sets.mapInPandas(count, "row long, skill long, n long").groupBy("row", "skill").agg(F.sum("n").alias("n")).collect():
        found[r["row"]][skills[r["skill"]]] = r["n"]
    return found


def skill_bundles(tagged: DataFrame, min_percent: int = 1) -> DataFrame:
    """(bundle, n_skills, n_postings, share) for (matched_skills) rows.

    A bundle is a set of two or more skills that at least ``min_percent`` percent of all
    postings have, and that no further skill completes: none is shared by all of them.
    Postings without skills count in the total.

    Postings are reduced once to their distinct skill sets with counts.  From each complete
    set, the next step adds every skill that is frequent with it and completes the result
    in turn.  Incomplete sets are never listed, so a long bundle costs no more than its
    length.  The driver holds the complete sets only: their number depends on how varied the
    market is, not on how many postings there are.
    """
    spark = tagged.sparkSession
    sets = cut_lineage(tagged.groupBy(F.array_sort(F.array_distinct(F.coalesce("matched_skills", F.array().cast("array<string>")))).alias("skills"))
                       .agg(F.count("*").alias("n")))
    total = sets.agg(F.sum("n")).first()[0] or 0
    # At most (mean number of skills * 100 / min_percent) skills are this frequent.
    frequent = [r.skill for r in sets.select(F.explode("skills").alias("skill"), "n").groupBy("skill").agg(F.sum("n").alias("n"))
                .where(F.col("n") * 100 >= total * min_percent).orderBy("skill").collect()]
    sets = cut_lineage(sets.select(F.array_intersect("skills", F.lit(frequent).cast("array<string>")).alias("skills"), "n")
                       .where(F.size("skills") > 0).groupBy("skills").agg(F.sum("n").alias("n")))
    complete: dict[frozenset[str], int] = {}
    asked = {frozenset([s]) for s in frequent}
    while asked:
        known, todo = asked, sorted(asked, key=sorted)
        asked = set()
        for start in range(0, len(todo), SETS_PER_JOB):
            block = todo[start:start + SETS_PER_JOB]
            for members, shared in zip(block, _shared_counts(sets, block, frequent)):
                n = shared[next(iter(members))]
                whole = frozenset(s for s, k in shared.items() if k == n)
                if whole not in complete:
                    complete[whole] = n
                    asked |= {whole | {s} for s, k in shared.items() if s not in whole and k * 100 >= total * min_percent}
        asked -= known | complete.keys()
    rows = [(", ".join(sorted(s)), len(s), n, n / total) for s, n in complete.items() if len(s) > 1]
    return spark.createDataFrame(rows, "bundle string, n_skills int, n_postings long, share double")
