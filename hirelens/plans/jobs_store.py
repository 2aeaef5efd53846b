"""Stored tables that grow step by step, each step writing only what it changed.

Layout under a store's folder::

    steps/<name>/<table>    the rows that one step wrote, or several merged together
    log/                    a row for each finished step, with its folder

A step's folder counts once the log names it, so a stop at any point leaves the tables as
they were, and a step that is logged is never applied again.  Nothing is rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators import cleaning, skills
from ..session import cut_lineage
from .inputs import AS_OF

KEY = cleaning.SURVIVOR_ORDER


class StepLog:
    """The finished steps of a store."""

    SCHEMA = "name string, step int, folder string, base boolean, changed long"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def steps(self) -> list[Row]:
        """Finished steps in order: one for each run or batch."""
        try:
            return self.spark.read.schema(self.SCHEMA).parquet(f"{self.path}/log").orderBy("step").collect()
        except AnalysisException:
            return []

    def folder(self, name: str) -> str:
        return f"{self.path}/steps/{name}"

    def add(self, names: list[str], first: int, folder: str, changed: dict, base: bool = False) -> None:
        """Log the steps ``names``, numbered from ``first``, in one file: all of them or none.
        ``changed`` counts the rows of each name."""
        rows = [(name, first + i, folder, base, changed.get(name, 0)) for i, name in enumerate(names)]
        self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def read(self, steps: list[Row], table: str) -> DataFrame:
        """The rows of ``steps``, from the last one on that holds a whole table."""
        first = max((i for i, s in enumerate(steps) if s.base), default=0)
        return self.spark.read.parquet(*dict.fromkeys(f"{self.folder(s.folder)}/{table}" for s in steps[first:]))


def keyed_survivors(records: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per id, the first of ``records``: its order key ``k`` and jobs columns."""
    surv = cleaning.choose_survivors(cleaning.flatten_postings(records, keep=KEY))
    return surv.select(F.struct(*KEY).alias("k"), *cleaning.jobs_columns(as_of))


def first_of(keyed: DataFrame) -> DataFrame:
    """Keep, per id, the row with the smallest key ``k``."""
    cols = [c for c in keyed.columns if c not in ("id", "k")]
    return (keyed.groupBy("id").agg(F.min(F.struct("k", F.struct(*cols).alias("r"))).alias("m"))
            .select("id", F.col("m.k").alias("k"), *[F.col(f"m.r.{c}").alias(c) for c in cols]))


def _replaced(jobs: DataFrame) -> DataFrame:
    return jobs.where("replaces is not null").select(F.col("id").alias("gone_id"), F.col("replaces").alias("gone_step"))


def _is_gone():
    return F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("step") == F.col("gone_step"))


class JobsStore:
    """The ``jobs`` table and its ``job_skills``, kept as changes.

    A step merges kept records: a posting that is new, or whose new record precedes the
    stored one and differs from it, gives a row; one that precedes it with equal values
    only gives its key.  A changed row names the step whose row it replaces, so reading the
    table leaves out the few replaced rows, and needs no sorting or grouping of the others.
    """

    def __init__(self, spark: SparkSession, path: str, taxonomy: skills.Taxonomy, as_of=AS_OF):
        self.spark, self.taxonomy, self.as_of = spark, taxonomy, as_of
        self.log = StepLog(spark, path)

    def merge(self, name: str, records: DataFrame) -> bool:
        """Merge kept records as the step ``name``; False when it was already applied."""
        return self.merge_all([name], records.withColumn("step_name", F.lit(name))) == 1

    def merge_all(self, names: list[str], records: DataFrame) -> int:
        """Merge the steps ``names``, in this order, whose kept records carry their name as
        ``step_name``; returns how many were not applied before.

        Every step stores what it would alone after the ones before it, but all are found in
        one pass, by comparing each posting's records from step to step.
        """
        steps = self.log.steps()
        done = {s.name for s in steps}
        names = [name for name in names if name not in done]
        if not names:
            return 0
        first = steps[-1].step + 1 if steps else 1
        numbers = self.spark.createDataFrame([(name, first + i) for i, name in enumerate(names)], "step_name string, step int")
        flat = cleaning.flatten_postings(records.join(F.broadcast(numbers), "step_name"), keep=["step", *KEY])
        new = cleaning.choose_survivors(flat, key=["id", "step"]).withColumn("k", F.struct(*KEY))
        if steps:
            new = cut_lineage(new)
            ids = new.select(F.col("id").alias("new_id"))
            state = self.log.read(steps, "jobs").select("id", F.struct("step", "k", "digest", "holds").alias("was"))
            known = (state.join(ids, F.col("id").eqNullSafe(F.col("new_id")), "left_semi")
                     .groupBy(F.col("id").alias("old_id")).agg(F.max("was").alias("was")))
            new = new.join(known, F.col("id").eqNullSafe(F.col("old_id")), "left").withColumns(
                {"was_k": F.col("was.k"), "was_digest": F.col("was.digest"), "was_holds": F.col("was.holds")})
        else:
            new = new.withColumns({"was_k": F.lit(None).cast(new.schema["k"].dataType), "was_digest": F.lit(None).cast("string"),
                                   "was_holds": F.lit(None).cast("int")})

        so_far = Window.partitionBy("id").orderBy("step")
        before = so_far.rowsBetween(Window.unboundedPreceding, -1)
        new = (new.withColumn("least", F.min("k").over(before))
               .where("(was_k is null or k < was_k) and (least is null or k < least)")
               .select("step", "k", "was_digest", "was_holds", *cleaning.jobs_columns(self.as_of))
               .withColumn("digest", F.sha2(F.to_json(F.struct(*cleaning.JOBS_COLUMNS)), 256)))
        last = F.coalesce(F.lag("digest").over(so_far), F.col("was_digest"))
        new = new.withColumn("change", F.when(last.isNull(), "added").when(F.col("digest") != last, "changed"))
        written = F.when(F.col("change").isNotNull(), F.col("step"))
        replaced = F.coalesce(F.last(written, ignorenulls=True).over(before), F.col("was_holds"))
        new = new.withColumn("replaced", replaced)
        self._write(steps, names, new.select(
            "step", "k", "digest", "change", F.coalesce(written, "replaced").alias("holds"),
            F.when(F.col("change") == "changed", F.col("replaced")).alias("replaces"), "id",
            *(F.when(F.col("change").isNotNull(), F.col(c)).alias(c) for c in cleaning.JOBS_COLUMNS if c != "id")))
        return len(names)

    def _write(self, steps: list[Row], names: list[str], rows: DataFrame, base: bool = False) -> None:
        first, folder = steps[-1].step + 1 if steps else 1, uuid.uuid4().hex
        path = self.log.folder(folder)
        rows.write.parquet(f"{path}/jobs")
        rows = self.spark.read.parquet(f"{path}/jobs")
        changed = rows.where("change is not null")
        skills.explode_job_skills(changed, self.taxonomy, carry=["step", *skills.JOB_SKILL_COLUMNS]).write.parquet(f"{path}/job_skills")
        tagged = self.spark.read.parquet(f"{path}/job_skills")
        counts = tagged.select("skill", F.lit(1).alias("n"))
        if not base:
            stored = self.log.read(steps, "job_skills").unionByName(tagged) if steps else tagged
            counts = counts.union(stored.join(_replaced(rows), _is_gone(), "left_semi").select("skill", F.lit(-1)))
        counts.groupBy("skill").agg(F.sum("n").alias("n")).write.parquet(f"{path}/skill_counts")
        self.log.add(names, first, folder, {names[r.step - first]: r["count"] for r in changed.groupBy("step").count().collect()}, base)

    def _current(self, table: str, upto: str | None) -> DataFrame:
        steps = self.log.steps()
        if upto is not None:
            steps = steps[: 1 + next((i for i, s in enumerate(steps) if s.name == upto), -1)]
        if not steps:
            raise FileNotFoundError(f"no step {upto or ''} applied under {self.log.path}")
        # Later steps may have been written together with these.
        jobs = self.log.read(steps, "jobs").where(F.col("step") <= steps[-1].step)
        rows = jobs.where("change is not null") if table == "jobs" else self.log.read(steps, table).where(F.col("step") <= steps[-1].step)
        return rows.join(_replaced(jobs), _is_gone(), "left_anti")

    def jobs(self, upto: str | None = None) -> DataFrame:
        """The jobs table after the step ``upto``, by default the last one."""
        return self._current("jobs", upto).select(*cleaning.JOBS_COLUMNS)

    def job_skills(self, upto: str | None = None) -> DataFrame:
        return self._current("job_skills", upto).drop("step")

    def skill_counts(self) -> DataFrame:
        """Postings per skill, from what each step added and took away."""
        return (self.log.read(self.log.steps(), "skill_counts").groupBy("skill").agg(F.sum("n").alias("count")).where("count > 0"))

    def keyed(self) -> DataFrame:
        """The jobs table with the key ``k`` of each posting's first record."""
        keys = self.log.read(self.log.steps(), "jobs").groupBy(F.col("id").alias("key_id")).agg(F.min("k").alias("k"))
        return (self.jobs().join(keys, F.col("id").eqNullSafe(F.col("key_id"))).select("k", *cleaning.JOBS_COLUMNS))

    def changes(self) -> DataFrame:
        """What every step changed: its name, ``added`` or ``changed``, and the posting's row."""
        steps = [s for s in self.log.steps() if not s.base]
        names = self.spark.createDataFrame([(s.step, s.name) for s in steps], "step int, name string")
        rows = self.spark.read.parquet(*dict.fromkeys(f"{self.log.folder(s.folder)}/jobs" for s in steps)).where("change is not null")
        return rows.join(F.broadcast(names), "step").select("name", "change", *cleaning.JOBS_COLUMNS)

    def fold(self) -> None:
        """Write the whole table as one step, so that later reads open fewer files."""
        steps = self.log.steps()
        step = steps[-1].step + 1
        rows = self.keyed().withColumn("digest", F.sha2(F.to_json(F.struct(*cleaning.JOBS_COLUMNS)), 256))
        self._write(steps, [f"fold {step}"], rows.select(
            F.lit(step).alias("step"), "k", "digest", F.lit("added").alias("change"), F.lit(step).alias("holds"),
            F.lit(None).cast("int").alias("replaces"), *cleaning.JOBS_COLUMNS), base=True)
