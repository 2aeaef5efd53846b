"""URL filtering against lists that change over time, in DataFrame operations only.

A list is kept as dated entries that add or remove a host or a parent domain.  The
entries become validity intervals, and every capture is judged by the entries that
were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-case host of a URL without user, port and closing dots; null if there is none."""
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)", 1)
    return F.nullif(F.regexp_replace(found, r"\.+$", ""), F.lit(""))


def intervals(entries: DataFrame) -> DataFrame:
    """Turn entries (list, domain, listed boolean, since timestamp) into the spans
    in which a domain is listed: (list, domain, start, end); ``end`` is exclusive, null
    while the entry still holds.  Among entries of one moment a removal wins.
    Entries with a null in any column say nothing."""
    last = F.max_by("listed", F.when(F.col("listed"), 0).otherwise(1))
    moments = (entries.dropna(subset=["list", "domain", "listed", "since"])
               .groupBy("list", F.lower("domain").alias("domain"), "since").agg(last.alias("listed")))
    after = F.lead("since").over(Window.partitionBy("list", "domain").orderBy("since"))
    return (moments.withColumn("end", after).where("listed")
            .select("list", "domain", F.col("since").alias("start"), "end"))


def listed(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The lists that named each capture's host, or a domain above it, when it was
    fetched.

    Takes (page_id, url, fetched_at); returns those and ``lists``, sorted.  A
    capture without a host or time is on no list.  Repeated rows give one row.
    """
    spans = intervals(entries)
    captures = captures.select("page_id", "url", "fetched_at").distinct()
    labels = F.split("host", r"\.")
    # Each host is looked up once for each of its parent domains.
    hosts = captures.select(host(F.col("url")).alias("host")).where("host is not null").distinct()
    by_host = (hosts.select("host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))).alias("domain")).join(spans, "domain")
        .select("host", "list", "start", "end"))
    active = (F.col("fetched_at") >= F.col("start")) & (F.col("end").isNull() | (F.col("fetched_at") < F.col("end")))
    return (captures.withColumn("host", host(F.col("url"))).join(by_host, "host", "left")
            .groupBy("page_id", "url", "fetched_at").agg(F.array_sort(F.collect_set(F.when(active, F.col("list")))).alias("lists")))
