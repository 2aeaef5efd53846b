"""Streaming ingest: keep jobs, skill counts, run totals and the quarantine
current as records land.

Each job appends what a micro-batch brought under its batch id: a replayed
batch replaces its own rows, a batch costs its own size, and no record is
dropped for landing late.  The page rules come later, and settle a search only
once its page log does (a stop page with all pages before it, or an error).
Until then its records are held.  After the last record of a finished input,
``finished=True`` judges the remaining searches by their page log as it stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..operators import cleaning, paging, reports, skills, validation
from ..plans import inputs
from ..plans.jobs_store import JobsStore, first_of, keyed_survivors
from ..session import cut_lineage
from ..sources import schema, tables

RECORD_KEYS = paging.RECORD_KEYS
RAW_COLUMNS = schema.RAW_POSTINGS.fieldNames()


def landed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed records as a stream, with the declared schema."""
    reader = spark.readStream.schema(schema.RAW_POSTINGS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def start(stream: DataFrame, sink, checkpoint_dir: str, available_now: bool = True,
          output_mode: str = "append") -> StreamingQuery:
    """Feed a ``foreachBatch`` sink with what has landed, or from now on every minute."""
    writer = (stream.writeStream.foreachBatch(sink).outputMode(output_mode)
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="1 minute")).start()


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _last(table: DataFrame | None, column: str = "batch_id") -> int:
    """The largest batch id of a table, -1 when it has none."""
    found = None if table is None else table.agg(F.max(column)).first()[0]
    return -1 if found is None else found


def _log(spark: SparkSession, path: str, column: str, batch_id: int) -> None:
    """Note a finished step; a replayed one may appear twice."""
    spark.range(1).select(F.lit(batch_id).cast("long").alias(column)).write.mode("append").parquet(path)


def page_decisions(spark: SparkSession, tables_dir: str, finished: bool = False) -> DataFrame:
    """Settled searches (fetched_at, query) with ``failed`` and ``last_page``;
    every logged search when the input is ``finished``."""
    outcome = paging.page_outcomes(tables.result_pages(spark, tables_dir), tables.search_runs(spark, tables_dir))
    return (outcome.where(F.lit(finished) | F.col("decided"))
            .select("fetched_at", "query", "failed", "last_page"))


def kept_in(records: DataFrame, decisions: DataFrame) -> DataFrame:
    """Records that a settled search without failure keeps."""
    return (records.join(decisions.where(~F.col("failed")), paging.BATCH_KEYS)
            .where(F.col("page") <= F.col("last_page"))
            .drop("failed", "last_page"))


# --- jobs, skill counts and quarantine ---------------------------------------

class JobsTable:
    """The streamed jobs table under ``out_dir``, and the ``foreachBatch`` sink
    that feeds it.

    Each micro-batch merges the records of settled searches into a store of changes
    (``jobs/``), passes the others on in ``held/``, and appends the problems of malformed
    ones to ``quarantine/`` and the skill counts it changed to ``skill_counts/``.  So a batch
    costs its own size and that of the held records.  Survivors are a minimum per id:
    a replayed batch merges its records again, which changes nothing.  Reads add the
    held records whose searches have been settled since.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str, as_of: str = inputs.AS_OF):
        self.spark, self.tables_dir, self.out_dir, self.as_of = spark, tables_dir, out_dir, as_of
        self.store = JobsStore(spark, f"{out_dir}/jobs", inputs.taxonomy(spark, tables_dir), as_of)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        waiting = batch.select(*RAW_COLUMNS).persist()
        (validation.validate_records(waiting)
         .write.mode("overwrite").parquet(f"{self.out_dir}/quarantine/batch_id={batch_id}"))
        records = waiting
        if batch_id:
            records = waiting.unionByName(self.spark.read.schema(schema.RAW_POSTINGS).parquet(f"{self.out_dir}/held/batch_id={batch_id - 1}"))
        # Taken once: a search that is settled meanwhile must not fall between merging and holding.
        decisions = cut_lineage(page_decisions(self.spark, self.tables_dir))
        self.store.merge(f"batch {batch_id}, step {len(self.store.log.steps()) + 1}", kept_in(records, decisions))
        (records.join(decisions, paging.BATCH_KEYS, "left_anti").select(*RAW_COLUMNS)
         .write.mode("overwrite").parquet(f"{self.out_dir}/held/batch_id={batch_id}"))
        self._tell_counts(batch_id)
        waiting.unpersist()
        _log(self.spark, f"{self.out_dir}/batches", "batch_id", batch_id)

    def _tell_counts(self, batch_id: int) -> None:
        """Append the skills whose count differs from what was told before this batch."""
        now, told = self.store.skill_counts(), _stored(self.spark, f"{self.out_dir}/skill_counts")
        if told is not None:
            last = (told.where(F.col("batch_id") < batch_id).groupBy("skill").agg(F.max_by("count", "batch_id").alias("told")))
            now = (now.join(last, "skill", "full").select("skill", F.coalesce("count", F.lit(0)).alias("count"), "told")
                   .where(~F.col("count").eqNullSafe(F.col("told"))).drop("told"))
        now.write.mode("overwrite").parquet(f"{self.out_dir}/skill_counts/batch_id={batch_id}")

    def jobs(self, finished: bool = False) -> DataFrame:
        """The jobs table as of now, with the page log as it stands now."""
        last = _last(_stored(self.spark, f"{self.out_dir}/batches"))
        if last < 0:
            raise FileNotFoundError(f"no records landed under {self.out_dir}")
        held = self.spark.read.schema(schema.RAW_POSTINGS).parquet(f"{self.out_dir}/held/batch_id={last}")
        settled = keyed_survivors(kept_in(held, page_decisions(self.spark, self.tables_dir, finished)), self.as_of)
        return first_of(self.store.keyed().unionByName(settled)).select(*cleaning.JOBS_COLUMNS)

    def skill_counts(self, finished: bool = False) -> DataFrame:
        """Postings per skill of :meth:`jobs`."""
        return reports.count_by_skill(skills.explode_job_skills(self.jobs(finished), self.store.taxonomy, carry=["id"]))

    def told_skill_counts(self) -> DataFrame:
        """The counts as last appended, one row for each skill that a posting asks for."""
        return (self.spark.read.parquet(f"{self.out_dir}/skill_counts").groupBy("skill")
                .agg(F.max_by("count", "batch_id").alias("count")).where("count > 0"))

    def quarantine(self) -> DataFrame:
        """Problems of malformed records, each once however often it landed."""
        return quarantined(self.spark, f"{self.out_dir}/quarantine").drop("batch_id")


def start_jobs_stream(table: JobsTable, landing_dir: str, checkpoint_dir: str,
                      files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Feed ``table`` from a landing folder."""
    return start(landed_stream(table.spark, landing_dir, files_per_trigger), table, checkpoint_dir, available_now)


def start_quarantine_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                            files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the problems of every landed record to a Parquet table.  The file
    sink's log makes a restart repeat none; read it with :func:`quarantined`."""
    problems = validation.validate_records(landed_stream(spark, landing_dir, files_per_trigger), dedupe=False)
    return (problems.writeStream.format("parquet")
            .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
            .outputMode("append").trigger(availableNow=True).start())


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined problems, one row per record and problem."""
    return spark.read.parquet(out_dir).dropDuplicates([*RECORD_KEYS, "problem"])


# --- run volume alerts ---------------------------------------------------------

class RunVolume:
    """``foreachBatch`` sink that watches how many records each run keeps.

    ``alerts/`` gets a ``warning`` when a run whose searches are all settled and
    landed is first known to be below ``minimum``, a run without any record
    included, and a ``revision`` when the total changes after that.  The stream drops
    records that landed before, by their keys in its state; what is new is stored as one
    count per page.  So a batch costs its own size and that of the page log, and a late
    page log can't leave a total wrong.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str, minimum: int = 500):
        self.spark, self.tables_dir, self.out_dir, self.minimum = spark, tables_dir, out_dir, minimum

    def totals(self) -> DataFrame:
        """Distinct kept records of every logged run: fetched_at, total, below_target."""
        runs = tables.search_runs(self.spark, self.tables_dir).select("fetched_at").distinct()
        landed = _stored(self.spark, f"{self.out_dir}/pages")
        if landed is None:
            counted = runs.withColumn("n", F.lit(None).cast("long"))
        else:
            kept = kept_in(landed, page_decisions(self.spark, self.tables_dir, finished=True))
            counted = runs.join(kept.groupBy("fetched_at").agg(F.sum("n").alias("n")), "fetched_at", "left")
        total = F.coalesce("n", F.lit(0))
        return counted.select("fetched_at", total.alias("total"), (total < self.minimum).alias("below_target"))

    def _expected(self) -> DataFrame:
        """Records each run will keep by its page log, for settled runs."""
        decisions = page_decisions(self.spark, self.tables_dir)
        pages = (tables.result_pages(self.spark, self.tables_dir)
                 .groupBy(*paging.BATCH_KEYS, "page").agg(F.max("n_results").alias("n")))
        sizes = kept_in(pages, decisions).groupBy(*paging.BATCH_KEYS).agg(F.sum("n").alias("n"))
        return (tables.search_runs(self.spark, self.tables_dir).select(*paging.BATCH_KEYS).distinct()
                .join(decisions, paging.BATCH_KEYS, "left").join(sizes, paging.BATCH_KEYS, "left")
                .groupBy("fetched_at")
                .agg(F.sum(F.coalesce("n", F.lit(0))).alias("expected"),
                     F.bool_and(F.col("failed").isNotNull()).alias("settled"))
                .where("settled").drop("settled"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(*paging.BATCH_KEYS, "page").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{self.out_dir}/pages/batch_id={batch_id}"))
        now = self.totals().join(self._expected(), "fetched_at", "left")
        told = _stored(self.spark, f"{self.out_dir}/alerts")
        if told is None:
            now = now.withColumn("told", F.lit(None).cast("long"))
        else:
            now = now.join(told.where(F.col("batch_id") < batch_id).groupBy("fetched_at")
                           .agg(F.max_by("total", "batch_id").alias("told")), "fetched_at", "left")
        kind = (F.when(F.col("told").isNull() & F.col("below_target") & (F.col("total") >= F.col("expected")), "warning")
                .when(F.col("told") != F.col("total"), "revision"))
        (now.select("fetched_at", "total", "below_target", kind.alias("kind")).where("kind is not null")
         .write.mode("overwrite").parquet(f"{self.out_dir}/alerts/batch_id={batch_id}"))

    def alerts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/alerts").select("fetched_at", "total", "below_target", "kind")


def start_run_volume_stream(volume: RunVolume, landing_dir: str, checkpoint_dir: str,
                            files_per_trigger: int | None = None) -> StreamingQuery:
    new = (landed_stream(volume.spark, landing_dir, files_per_trigger)
           .select(*paging.BATCH_KEYS, *RECORD_KEYS).dropDuplicates(RECORD_KEYS))
    return start(new, volume, checkpoint_dir)
