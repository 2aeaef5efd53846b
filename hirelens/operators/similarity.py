"""Near-duplicate descriptions with MinHash locality-sensitive hashing.

Pipeline:

1. Shingles: the lower-cased text split on white space, every run of
   ``shingle_size`` consecutive words (a shorter text is one shingle).  Each
   shingle is kept as a 64-bit hash; the set of hashes is the posting's
   fingerprint set.
2. Identical shingle sets are collapsed first, so reposts with an identical
   description cost one signature and never crowd an LSH bucket.
3. MinHash: ``bands * rows`` universal hash functions, each the minimum over
   the posting's shingles (a vectorised pandas UDF; NumPy does one matrix
   per row).
4. Banding: postings sharing all ``rows`` values of any band become candidate
   pairs (an equi-join on (band, bucket)).  With the defaults a pair of
   similarity 0.9 becomes a candidate with probability above 0.999.
5. Every candidate's Jaccard similarity is computed exactly on its shingle
   hash sets and pairs below ``min_similarity`` are dropped, so no returned
   pair is a false positive.
"""


import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .graph import connected_components

PRIME = 2147483647  # 2^31 - 1, modulus of the universal hash family


def shingle_hashes(text, shingle_size: int = 5):
    """Distinct 64-bit hashes of the word shingles of ``text``; an empty
    array when the text has no words.

    Shingles are built by zipping ``shingle_size`` shifted slices of the word
    array, which keeps the work linear in the text length (an outer column
    referenced inside a lambda would be re-evaluated for every element).
    """
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    n = F.size(words)
    m = F.greatest(n - shingle_size + 1, F.lit(1))
    parts = [F.slice(words, k + 1, m) for k in range(shingle_size)]
    zipped = F.arrays_zip(*parts)
    runs = F.transform(zipped, lambda z: F.array_join(
        F.array(*[z[str(k)] for k in range(shingle_size)]), " "))
    return F.when(n > 0, F.array_distinct(F.transform(runs, lambda s: F.xxhash64(s)))) \
        .otherwise(F.array().cast("array<bigint>"))


def minhash_signature(hashes, n_hashes: int, seed: int = 7):
    """``n_hashes`` MinHash values of an array of 64-bit hashes.

    An Arrow-batched pandas UDF: per row, one NumPy (shingles x hashes)
    matrix of universal hashes ``(a * x + b) mod (2^31 - 1)`` reduced by a
    column minimum.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    rnd = random.Random(seed)
    a = np.array([rnd.randrange(1, PRIME) for _ in range(n_hashes)], dtype=np.int64)
    b = np.array([rnd.randrange(0, PRIME) for _ in range(n_hashes)], dtype=np.int64)

    @pandas_udf("array<bigint>")
    def signature(col: pd.Series) -> pd.Series:
        out = []
        for arr in col:
            x = np.mod(np.asarray(arr, dtype=np.int64), PRIME)
            if x.size == 0:
                out.append(np.full(n_hashes, PRIME, dtype=np.int64))
                continue
            out.append(np.mod(np.outer(x, a) + b, PRIME).min(axis=0))
        return pd.Series(out)

    return signature(hashes)


def jaccard(a, b):
    """Exact Jaccard similarity of two arrays of distinct values."""
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def _shingled(docs: DataFrame, id_col: str, text_col: str, shingle_size: int) -> DataFrame:
    """(id, h, fp) of documents with words: shingle hashes and their fingerprint."""
    return (docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.col(id_col).alias("id"), shingle_hashes(F.col(text_col), shingle_size).alias("h"))
            .where(F.size("h") > 0)
            .withColumn("h", F.array_sort("h"))
            .withColumn("fp", F.xxhash64("h")))


def _buckets(distinct_sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """(fp, band, bucket) of every distinct shingle set."""
    return _banded(distinct_sets.select("fp", minhash_signature(F.col("h"), bands * rows).alias("sig")), bands, rows)


def _banded(signed: DataFrame, bands: int, rows: int) -> DataFrame:
    """(fp, band, bucket) from (fp, sig): one bucket for each band of a signature."""
    return signed.select("fp", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda j: F.xxhash64(F.slice("sig", j * rows + 1, rows)))).alias("band", "bucket"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "id", text_col: str = "text",
                          min_similarity: float = 0.8, shingle_size: int = 5,
                          bands: int = 12, rows: int = 6) -> DataFrame:
    """(group_id, id) of documents that have a near-duplicate; a group is named by
    its smallest id.

    Each text is first compared with one text of each of its buckets, and the links join
    them to groups.  Only where a bucket still spans several groups are texts of different
    groups compared, after a test of their sizes and signatures within the join.  So copies
    are never compared with each other in pairs, and the number of steps is fixed.
    """
    sets = cut_lineage(_shingled(docs, id_col, text_col, shingle_size))
    distinct_sets = cut_lineage(sets.groupBy("fp", "h").agg(F.min("id").alias("node")))
    signed = cut_lineage(distinct_sets.select("fp", "node", F.size("h").alias("n"), minhash_signature(F.col("h"), bands * rows).alias("sig")))
    buckets = cut_lineage(_banded(signed, bands, rows))
    bodies = distinct_sets.select("fp", "h")
    other_bodies = distinct_sets.select(F.col("fp").alias("other"), F.col("h").alias("other_h"))

    def similar(pairs: DataFrame) -> DataFrame:
        return cut_lineage(pairs.distinct().join(bodies, "fp").join(other_bodies, "other")
                           .where(jaccard(F.col("h"), F.col("other_h")) >= min_similarity).select("fp", F.col("other").alias("token")))

    def grouped(links: DataFrame) -> DataFrame:
        """(node, component) of all texts, each linked with itself at least."""
        own = signed.select("fp", F.col("fp").alias("token"))
        return connected_components(own.union(links).join(signed.select("fp", "node"), "fp").select("node", "token"))

    # Heads differ from band to band, so no one text decides for all bands.
    head = buckets.groupBy("band", "bucket").agg(F.min_by("fp", F.xxhash64("fp", "band")).alias("other"))
    links = similar(buckets.join(head, ["band", "bucket"]).where("fp != other").select("fp", "other"))
    placed = cut_lineage(buckets.join(grouped(links).join(signed.select("fp", "node"), "node"), "fp").select("band", "bucket", "fp", "component"))
    split = (placed.groupBy("band", "bucket").agg(F.min("component").alias("main"), F.max("component").alias("last"))
             .where("main < last").select("band", "bucket", "main"))
    # A signature is larger than all else here, so it is added only where texts are left to compare.
    spread = placed.join(split, ["band", "bucket"]).join(signed.select("fp", "n", "sig"), "fp")
    one, two = spread.where("component != main").alias("one"), spread.alias("two")
    # Of very similar texts, nearly all signature values agree; a sixth may differ by chance.
    agree = F.size(F.filter(F.zip_with("one.sig", "two.sig", lambda x, y: x == y), lambda same: same))
    across = one.join(two, (F.col("one.band") == F.col("two.band")) & (F.col("one.bucket") == F.col("two.bucket"))
                      & (F.col("one.component") != F.col("two.component"))
                      & (F.least("one.n", "two.n") >= F.greatest("one.n", "two.n") * min_similarity)
                      & (agree >= bands * rows * (min_similarity - 1 / 6)))
    links = links.union(similar(across.select(F.least("one.fp", "two.fp").alias("fp"), F.greatest("one.fp", "two.fp").alias("other"))))
    nodes = distinct_sets.select("fp", "node")
    groups = (grouped(links).join(nodes, "node").select("fp", F.col("component").alias("group_id")))
    members = sets.select("fp", "id").join(groups, "fp").select("group_id", "id").distinct()
    shared = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group_id")
    return members.join(shared, "group_id").select("group_id", "id")


def near_duplicates(docs: DataFrame, id_col: str = "id", text_col: str = "text",
                    min_similarity: float = 0.85, shingle_size: int = 5,
                    bands: int = 12, rows: int = 6) -> DataFrame:
    """Pairs (id_a < id_b) of documents whose shingle-set Jaccard similarity
    is at least ``min_similarity``, with that similarity."""
    # The shingle sets feed three branches below; checkpointing them once to
    # the shared checkpoint folder computes them once and cuts the lineage.
    sets = cut_lineage(_shingled(docs, id_col, text_col, shingle_size))
    # One row per distinct shingle set; members keep the mapping back to ids.
    members = sets.select("fp", "h", "id")
    distinct_sets = (sets.groupBy("fp", "h").agg(F.lit(1).alias("_"))
                     .select("fp", "h"))
    buckets = _buckets(distinct_sets, bands, rows)
    left = buckets.select(F.col("fp").alias("fp_a"), "band", "bucket")
    right = buckets.select(F.col("fp").alias("fp_b"), "band", "bucket")
    candidates = (left.join(right, ["band", "bucket"])
                  .where(F.col("fp_a") < F.col("fp_b"))
                  .select("fp_a", "fp_b").distinct())
    ha = distinct_sets.select(F.col("fp").alias("fp_a"), F.col("h").alias("h_a"))
    hb = distinct_sets.select(F.col("fp").alias("fp_b"), F.col("h").alias("h_b"))
    similar_sets = (candidates.join(ha, "fp_a").join(hb, "fp_b")
                    .select("fp_a", "fp_b", jaccard(F.col("h_a"), F.col("h_b")).alias("similarity"))
                    .where(F.col("similarity") >= min_similarity))
    ids = members.select("fp", "id")
    ma = ids.select(F.col("fp").alias("fp_a"), F.col("id").alias("x"))
    mb = ids.select(F.col("fp").alias("fp_b"), F.col("id").alias("y"))
    across = (similar_sets.join(ma, "fp_a").join(mb, "fp_b")
              .select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity"))
    # Documents with the identical shingle set: similarity exactly 1.
    xa = ids.select("fp", F.col("id").alias("id_a"))
    xb = ids.select("fp", F.col("id").alias("id_b"))
    within = (xa.join(xb, "fp").where(F.col("id_a") < F.col("id_b"))
              .select("id_a", "id_b", F.lit(1.0).alias("similarity")))
    return across.unionByName(within).where(F.col("id_a") != F.col("id_b"))
