"""What is known of each posting as its records land: when it was first found,
and when it vanished from the search results and came back.

A first stream passes records on once the page log has settled their search
(:class:`SettledRecords`).  Any number of streams read that feed and keep what they
need of each posting in Spark's own state, so a batch costs its own size however long
the history is.  The feed may repeat records after a restart; its readers don't mind.
State grows with the number of postings: on a cluster, keep it in the RocksDB state
store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.parsing import run_date
from ..operators import history, paging
from ..sources import tables
from .ingest import kept_in, landed_stream, page_decisions, start

FEED = "fetched_at string, query string, page int, id string, landed_at timestamp"
COLUMNS = ["fetched_at", "query", "page", "id", "landed_at"]


class SettledRecords:
    """``foreachBatch`` sink that passes on the kept records of settled searches to
    ``settled/``, and holds the others in ``held/`` until the page log settles them.
    With ``finished`` the page log is taken as complete from the start.  Records
    without an id are left out."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str, finished: bool = False):
        self.spark, self.tables_dir, self.out_dir, self.finished = spark, tables_dir, out_dir, finished

    def _pass_on(self, records: DataFrame, decisions: DataFrame) -> None:
        kept_in(records, decisions).select(*COLUMNS).write.mode("append").parquet(f"{self.out_dir}/settled")

    def _held(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(FEED).parquet(f"{self.out_dir}/held/batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = batch.where("id is not null").select(*COLUMNS)
        if batch_id:
            records = records.unionByName(self._held(batch_id - 1))
        # Taken once: a search that is settled meanwhile must not fall between both writes.
        decisions = page_decisions(self.spark, self.tables_dir, self.finished).persist()
        self._pass_on(records, decisions)
        (records.join(decisions, paging.BATCH_KEYS, "left_anti").select(*COLUMNS)
         .write.mode("overwrite").parquet(f"{self.out_dir}/held/batch_id={batch_id}"))
        decisions.unpersist()

    def release(self, finished: bool = False) -> None:
        """Pass on held records whose search has been settled since, without waiting for
        another record to land.  Call it while the stream is stopped."""
        last = self.spark.read.parquet(f"{self.out_dir}/held").agg(F.max("batch_id")).first()[0]
        if last is not None:
            self._pass_on(self._held(last), page_decisions(self.spark, self.tables_dir, finished))

    def stream(self) -> DataFrame:
        """The feed; it exists from the first batch on."""
        return self.spark.readStream.schema(FEED).parquet(f"{self.out_dir}/settled")


def start_settled_stream(feed: SettledRecords, landing_dir: str, checkpoint_dir: str,
                         files_per_trigger: int | None = None) -> StreamingQuery:
    return start(landed_stream(feed.spark, landing_dir, files_per_trigger), feed, checkpoint_dir)


# --- announcements: each posting once ----------------------------------------

def _announce(key: tuple, records: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    first = min(part["landed_at"].min() for part in records)
    if not state.exists:
        state.update((True,))
        yield pd.DataFrame({"id": [key[0]], "first_landed_at": [first]})


def start_new_posting_alerts(feed: SettledRecords, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append (id, first_landed_at) to a Parquet table when a posting is first passed on.

    The table's log and the state are versioned together: a restart announces nothing
    twice.  A record that was held for its page log can be older than the one announced.
    """
    alerts = feed.stream().select("id", "landed_at").groupBy("id").applyInPandasWithState(
        _announce, "id string, first_landed_at timestamp", "told boolean", "append", GroupStateTimeout.NoTimeout)
    return (alerts.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
            .outputMode("append").trigger(availableNow=True).start())


# --- listing periods -----------------------------------------------------------

def _collect_days(key: tuple, records: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    days, queries = map(list, state.get) if state.exists else ([], [])
    now_days, now_queries = set(days), set(queries)
    for part in records:
        now_days.update(part["day"])
        now_queries.update(part["query"])
    if len(now_days) > len(days) or len(now_queries) > len(queries):
        state.update((sorted(now_days), sorted(now_queries)))
        yield pd.DataFrame({"id": [key[0]] * 2, "now": [False, True], "days": [days, sorted(now_days)],
                            "queries": [queries, sorted(now_queries)]})


class ListingPeriods:
    """``foreachBatch`` sink that keeps the periods in which each posting stayed listed.

    The stream's state holds the dates and searches that found a posting.  When a batch
    adds to them, the posting's periods before and after are compared, and ``changes/``
    gets a row for each period that differs:

    * ``listed``: the posting was found for the first time,
    * ``returned``: it is back after it had vanished,
    * ``continued``: its latest period goes on,
    * ``revised``: a late batch changed what was known, and
    * ``withdrawn``: a late batch closed the gap before this period, so it is none.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str):
        self.spark, self.tables_dir, self.out_dir = spark, tables_dir, out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        outcomes = paging.page_outcomes(tables.result_pages(self.spark, self.tables_dir),
                                        tables.search_runs(self.spark, self.tables_dir))
        batch = batch.withColumn("days", F.transform("days", run_date)).persist()
        before, after = (history.listing_periods(batch.where(F.col("now") == now), outcomes) for now in (False, True))
        a, b = F.col("a"), F.col("b")
        new = F.when(F.col("period") == 1, "listed").otherwise("returned")
        latest = b["last_day"] == F.max(b["last_day"]).over(Window.partitionBy("id"))
        goes_on = latest & (a["first_day"] == b["first_day"]) & (a["last_day"] > b["last_day"])
        kind = F.when(b.isNull(), new).when(a.isNull(), "withdrawn").when(goes_on, "continued").otherwise("revised")
        values = F.struct("first_day", "last_day", "n_days")
        (after.select("id", "period", values.alias("a"))
         .join(before.select("id", "period", values.alias("b")), ["id", "period"], "full")
         .where(~a.eqNullSafe(b)).select("id", "period", F.coalesce(a, b).alias("p"), kind.alias("kind"))
         .select("id", "period", "p.*", "kind")
         .write.mode("overwrite").parquet(f"{self.out_dir}/changes/batch_id={batch_id}"))
        batch.unpersist()

    def changes(self) -> DataFrame:
        """Everything told so far: batch_id, id, period, first_day, last_day, n_days, kind."""
        return self.spark.read.parquet(f"{self.out_dir}/changes")

    def periods(self) -> DataFrame:
        """The periods as last told: id, period, first_day, last_day, n_days."""
        latest = F.max_by(F.struct("first_day", "last_day", "n_days", "kind"), "batch_id")
        return (self.changes().groupBy("id", "period").agg(latest.alias("p"))
                .where("p.kind != 'withdrawn'").select("id", "period", "p.first_day", "p.last_day", "p.n_days"))


def start_listing_periods(periods: ListingPeriods, feed: SettledRecords, checkpoint_dir: str) -> StreamingQuery:
    found = (feed.stream().where(run_date("fetched_at").isNotNull())
             .select("id", F.substring("fetched_at", 1, 8).alias("day"), "query")
             .groupBy("id").applyInPandasWithState(
                 _collect_days, "id string, now boolean, days array<string>, queries array<string>",
                 "days array<string>, queries array<string>", "update", GroupStateTimeout.NoTimeout))
    return start(found, periods, checkpoint_dir, output_mode="update")
