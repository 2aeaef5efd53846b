"""Properties of the published tables: keys, agreement, reruns, partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from hirelens.plans import inputs, publish
from tests.compare import same, spark_rows


def tdir(scale="odd"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_keys_and_laws(spark, scratch_dir):
    jobs = publish.publish_jobs(spark, tdir(), out_dir=scratch_dir)
    assert jobs.count() == jobs.select("id").distinct().count()
    pairs = publish.publish_job_skills(spark, tdir(), out_dir=scratch_dir,
                                       jobs_path=scratch_dir + "/jobs")
    assert pairs.count() == pairs.select("id", "skill").distinct().count()
    assert pairs.where(F.col("skill_category").isNull()).count() == 0
    # Every pair belongs to a published posting (NULL id included).
    orphans = pairs.join(jobs, pairs["id"].eqNullSafe(jobs["id"]), "left_anti")
    assert orphans.count() == 0
    dedup = publish.dedup_postings(spark, tdir())
    assert dedup.agg(F.sum("n_copies")).first()[0] == inputs.kept(spark, tdir()).count()
    # The quarantine table sits beside the jobs table.
    assert spark.read.parquet(scratch_dir + "/quarantine").count() > 0


def test_rerun_writes_identical_table(spark, scratch_dir):
    first = spark_rows(publish.publish_jobs(spark, tdir(), out_dir=scratch_dir))
    second = spark_rows(publish.publish_jobs(spark, tdir(), out_dir=scratch_dir))
    assert same(first, second)


def test_results_do_not_depend_on_partitioning(spark):
    base = spark_rows(publish.top_skills(spark, tdir()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = spark_rows(publish.top_skills(spark, tdir()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_no_input_fails_clearly(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        publish.publish_jobs(spark, scratch_dir + "/nothing-here", out_dir=scratch_dir + "/o")


def test_strict_mode_fails_on_malformed_survivor(spark, scratch_dir):
    with pytest.raises(Exception, match="malformed"):
        publish.publish_jobs(spark, tdir(), strict=True, out_dir=scratch_dir)


def test_latest_snapshot_has_same_ids(spark):
    a = {r.id for r in publish.latest_job_snapshot(spark, tdir()).select("id").collect()}
    b = {r.id for r in publish.publish_jobs(spark, tdir()).select("id").collect()}
    assert a == b


def test_refresh_report_reads_back_tables(spark, scratch_dir):
    out = publish.refresh_report(spark, tdir(), out_dir=scratch_dir)
    assert out["n_jobs"].first()[0] == out["jobs"].count()
    preview = [r.id for r in out["preview"].collect()]
    assert preview == sorted(preview, key=lambda x: (x is not None, x or ""))
    assert len(preview) == 5
    assert len(out["top_skills"].collect()) == 20
