"""Streaming jobs over small landed tables that are made up for these tests."""

import datetime as dt

import pytest

from hirelens.sources import schema
from hirelens.streaming import ingest, sightings

RUN, LATER = "2026-06-01T00:00:00", "2026-06-08T00:00:00"


class Landing:
    """A folder of tables, a landing folder, and the stream's checkpoint."""

    def __init__(self, spark, root):
        self.spark, self.tables, self.out = spark, f"{root}/tables", f"{root}/out"
        self.dirs = f"{root}/landing", f"{root}/checkpoint"
        self.n = 0
        self.write("skill_terms", [{"taxonomy": "default", "ordinal": 1, "term": "python", "category": "language"}])

    def write(self, name, rows):
        (self.spark.createDataFrame(rows, schema.TABLE_SCHEMAS[name])
         .write.mode("overwrite").parquet(f"{self.tables}/{name}.parquet"))

    def log(self, *pages):
        """Pages as (run, number of results or None for an error), in order."""
        seen, rows = {}, []
        for run, n in pages:
            seen[run] = seen.get(run, -1) + 1
            rows.append({"fetched_at": run, "query": "q", "page": seen[run], "n_results": n or 0,
                         "requested_at": dt.datetime(2026, 6, 1), "error": "timeout" if n is None else None})
        self.write("result_pages", rows)
        self.write("search_runs", [{"fetched_at": run, "query": "q"} for run in seen])

    def land(self, *records):
        """Records as (run, page, id, tools)."""
        self.n += 1
        rows = [{"batch_name": run, "fetched_at": run, "query": "q", "page": page, "pos": i, "id": name,
                 "landed_at": dt.datetime(2026, 6, self.n), "job_information": {"title": "Engineer"},
                 "v5_processed_job_data": {"technical_tools": tools}}
                for i, (run, page, name, tools) in enumerate(records)]
        (self.spark.createDataFrame(rows, schema.RAW_POSTINGS).coalesce(1)
         .write.mode("append").parquet(self.dirs[0]))


@pytest.fixture()
def landing(spark, scratch_dir):
    return Landing(spark, scratch_dir)


def ids(df):
    return sorted(r.id for r in df.collect())


def test_records_wait_for_their_page_log(spark, landing):
    table = ingest.JobsTable(spark, landing.tables, landing.out)
    landing.log((RUN, 40))
    landing.land((RUN, 0, "a0", []), (RUN, 1, "a1", []))
    ingest.start_jobs_stream(table, *landing.dirs).awaitTermination()
    assert ids(table.jobs()) == []
    assert ids(table.jobs(finished=True)) == ["a0"]
    landing.log((RUN, 40), (RUN, 40), (RUN, 3))
    assert ids(table.jobs()) == ["a0", "a1"]  # no new file was needed
    landing.land((RUN, 2, "a2", []))
    ingest.start_jobs_stream(table, *landing.dirs).awaitTermination()
    assert ids(table.jobs()) == ["a0", "a1", "a2"]


def test_skill_counts_fall_when_a_late_record_replaces_the_survivor(spark, landing):
    table = ingest.JobsTable(spark, landing.tables, landing.out)
    landing.log((RUN, 1), (LATER, 1))
    landing.land((LATER, 0, "a", ["Python"]))
    ingest.start_jobs_stream(table, *landing.dirs).awaitTermination()
    assert [tuple(r) for r in table.skill_counts().collect()] == [("python", 1)]
    assert [tuple(r) for r in table.told_skill_counts().collect()] == [("python", 1)]  # told with the batch
    landing.land((RUN, 0, "a", []))
    ingest.start_jobs_stream(table, *landing.dirs).awaitTermination()
    assert table.skill_counts().collect() == table.told_skill_counts().collect() == []


def test_postings_are_announced_once_and_released_by_the_page_log(spark, landing):
    feed, told = sightings.SettledRecords(spark, landing.tables, landing.out), f"{landing.out}/told"

    def announced():
        sightings.start_new_posting_alerts(feed, told, f"{landing.out}/reader").awaitTermination()
        return [(r.id, r.first_landed_at.day) for r in spark.read.parquet(told).orderBy("id").collect()]

    landing.log((RUN, 40), (LATER, 2))
    landing.land((RUN, 0, "a", []), (LATER, 0, "b", []), (LATER, 0, None, []))
    sightings.start_settled_stream(feed, *landing.dirs).awaitTermination()
    assert announced() == [("b", 1)]
    landing.land((LATER, 0, "b", []))
    sightings.start_settled_stream(feed, *landing.dirs).awaitTermination()
    assert announced() == [("b", 1)]
    landing.log((RUN, 40), (RUN, 0), (LATER, 2))
    feed.release()
    feed.release(finished=True)
    assert announced() == [("a", 1), ("b", 1)]


def test_returns_are_told_and_late_batches_revise_them(spark, landing):
    runs = [f"202606{day:02}_000000" for day in (1, 2, 3, 4)]
    landing.log(*((run, 2) for run in runs))
    feed = sightings.SettledRecords(spark, landing.tables, landing.out)
    periods = sightings.ListingPeriods(spark, landing.tables, landing.out)

    def told(*records):
        landing.land(*records)
        sightings.start_settled_stream(feed, *landing.dirs).awaitTermination()
        sightings.start_listing_periods(periods, feed, f"{landing.out}/reader").awaitTermination()
        last = periods.changes()
        last = last.where(last.batch_id == landing.n - 1).orderBy("id", "period").collect()
        return [(r.id, r.period, r.first_day.day, r.last_day.day, r.n_days, r.kind) for r in last]

    assert told((runs[0], 0, "a", []), (runs[0], 0, "b", [])) == [("a", 1, 1, 1, 1, "listed"), ("b", 1, 1, 1, 1, "listed")]
    assert told((runs[2], 0, "a", []), (runs[0], 0, "b", [])) == [("a", 2, 3, 3, 1, "returned")]
    assert told((runs[3], 0, "a", [])) == [("a", 2, 3, 4, 2, "continued")]
    assert told((runs[1], 0, "a", [])) == [("a", 1, 1, 4, 4, "revised"), ("a", 2, 3, 4, 2, "withdrawn")]
    assert [(r.id, r.period, r.n_days) for r in periods.periods().orderBy("id").collect()] == [("a", 1, 4), ("b", 1, 1)]


def test_runs_without_records_warn_and_late_records_revise(spark, landing):
    volume = ingest.RunVolume(spark, landing.tables, landing.out, minimum=3)
    empty = "2026-05-25T00:00:00"
    landing.log((empty, 0), (RUN, 1), (LATER, None))
    landing.land((RUN, 0, "a", []))
    ingest.start_run_volume_stream(volume, *landing.dirs).awaitTermination()
    told = [(r.fetched_at, r.total, r.kind) for r in volume.alerts().orderBy("fetched_at").collect()]
    assert told == [(empty, 0, "warning"), (RUN, 1, "warning"), (LATER, 0, "warning")]
    landing.land((RUN, 0, "a", []))  # the same record again
    ingest.start_run_volume_stream(volume, *landing.dirs).awaitTermination()
    assert volume.alerts().count() == 3
    landing.land((RUN, 0, "a", []), (RUN, 0, "b", []))
    ingest.start_run_volume_stream(volume, *landing.dirs).awaitTermination()
    assert [(r.total, r.below_target) for r in volume.alerts().where("kind = 'revision'").collect()] == [(2, True)]
    assert {r.fetched_at: r.total for r in volume.totals().collect()} == {empty: 0, RUN: 2, LATER: 0}


def test_quarantine_keeps_late_records_and_counts_repeats_once(spark, landing):
    old = "2020-01-01T00:00:00"
    for run in (LATER, old, old):
        landing.land((run, 0, None, []))
        ingest.start_quarantine_stream(spark, landing.dirs[0], landing.out, landing.dirs[1]).awaitTermination()
    found = ingest.quarantined(spark, landing.out).groupBy("batch_name", "problem").count().collect()
    assert {r.batch_name for r in found} == {old, LATER} and all(r["count"] == 1 for r in found)
