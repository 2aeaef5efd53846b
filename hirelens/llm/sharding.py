"""Shuffled shards of a corpus, in SQL expressions only.

An external shuffle in two passes.  The first scatters the rows into buckets by a seeded
hash, so that a bucket fits in memory.  The second shuffles each bucket and writes it:
Spark's ``shuffle`` function draws a Fisher-Yates permutation of the bucket's places, and
each row moves to its place.  The buckets follow one another, which gives every row of the
corpus its place in one random order.  Shards are equal stretches of that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_output_dir
from .tables import ROW_GROUP_BYTES, read


def shuffled_shards(docs: DataFrame, out_dir: str, shards: int = 16, seed: int = 1, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Write ``docs`` in random order as ``shards`` folders ``shard=<number>`` of Parquet
    files under ``out_dir``, a new folder, and return them read back.

    All columns stay, and (slot long, shard int) come last, replacing columns of these
    names.  Slots count from 0 in each shard without gaps, and the numbers of rows in two
    shards differ by one at most.  The order follows from ``seed``, ``doc_id`` and ``text``
    alone, so reruns agree.  Buckets hold about ``bucket_bytes`` of text; rows without a
    doc_id are spread by their text.  Only rows that are equal in both share a bucket
    however many they are.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    names = [c for c in docs.columns if c.lower() not in ("slot", "shard")]
    total, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = size // bucket_bytes + 1
    spread = F.xxhash64(F.lit(seed), F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text")))
    scattered = docs.select(F.struct(*names).alias("row"), "doc_id", F.pmod(spread, F.lit(buckets)).alias("bucket"), spread.alias("spread"))

    # A fixed layout makes the draws repeatable: each task draws for its buckets in order.
    drawn = (scattered.groupBy("bucket").agg(F.count("*").alias("n"))
             .withColumn("before", F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)))
             .repartition(buckets // 1000 + 1, "bucket").sortWithinPartitions("bucket")
             .select("bucket", F.coalesce("before", F.lit(0)).alias("before"), F.shuffle(F.sequence(F.lit(1).cast("long"), "n"), F.lit(seed)).alias("places")))
    number = F.row_number().over(Window.partitionBy("bucket").orderBy("spread", "doc_id", F.xxhash64("row.text")))
    place = F.col("before") + F.element_at("places", F.col("number")) - 1
    placed = (scattered.withColumn("number", number).join(drawn, "bucket").select("row", place.alias("place"))
              .withColumn("shard", F.expr(f"place * {shards} div {max(1, total)}"))
              .select("row.*", F.expr(f"place - (shard * {total} + {shards - 1}) div {shards}").alias("slot"), F.col("shard").cast("int").alias("shard")))
    (placed.sortWithinPartitions("shard", "slot").write.option("parquet.block.size", ROW_GROUP_BYTES)
     .partitionBy("shard").parquet(out_dir))
    return spark.read.schema(placed.schema).parquet(out_dir)


def sharded_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All documents in 16 shuffled shards with as many rows each: doc_id, size (bytes of
    text and 1), text_crc32, law, shard, slot and grown_shard, which this law leaves null."""
    shards = shuffled_shards(read(spark, tables_dir, "documents"), out_dir or new_output_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
