"""Document fingerprints by spot signatures, in SQL expressions only.

Common words (articles, prepositions, ...) are spread evenly over natural prose but
are rare in menus and boilerplate.  After each of them, the next content words form
a chain, and the chains of a text are its signatures.  Two texts are compared by the
Jaccard similarity of their signatures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .groups import components
from .tables import delete, kept

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be but by for from had has have he in is it of on or that the their they this to was were which with "
    "als am auf aus bei das dem den der des die ein eine einen einer es für ist mit nicht sich sie und von war wird zu zum "
    "au aux ce ces dans de du elle est et il la le les mais ne ou par pas pour que qui se son sur un une "
    "al como con del el en las los más no para pero por su sus una y"
).split()
_MARK = "\u0001"


def signatures(text: Column, chain: int = 3) -> Column:
    """The text's distinct signatures, sorted: hashes of the up to ``chain``
    content words after each common word.  A text without any has the hash of
    the whole text instead; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    marked = F.regexp_replace(plain, rf"(?<![^ ])(?:{'|'.join(ANCHORS)})(?: |$)", _MARK)
    chains = F.regexp_extract_all(marked, F.lit(rf"{_MARK}(?=([^ {_MARK}]+(?:[ {_MARK}]+[^ {_MARK}]+){{0,{chain - 1}}}))"), F.lit(1))
    hashed = F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.xxhash64(F.translate(c, _MARK, "")))))
    return F.when(F.size(hashed) > 0, hashed).otherwise(F.array(F.xxhash64(text)))


def fingerprint(signed: Column) -> Column:
    """Signatures as one string of 16 hexadecimal digits each."""
    return F.array_join(F.transform(signed, lambda s: F.lpad(F.hex(s), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays of signatures, 0 to 1."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Earlier documents that documents nearly repeat: (doc_id, copy_of, likeness).

    The links join all documents that are alike to groups, without listing every
    pair of a group.  Sets are partitioned by their number of signatures, so that
    similar sets lie in one partition or the next.  Of each set only its first
    signatures are looked up, as many as similar sets cannot all miss.  A document is
    first compared with the smallest doc_id behind each of them.  Where documents
    behind a signature are then still in different groups, those are compared with
    each other.  Pairs that their sizes alone rule out are left out.
    """
    made: list[str] = []
    slack = 1e-9  # for products that should be whole numbers
    signed = docs.where("doc_id is not null").select("doc_id", signatures(F.col("text")).alias("s")).withColumn("n", F.size("s"))
    signed = kept(signed.withColumn("band", F.floor(F.log("n") / -F.log(F.lit(least)) + slack)), "signed", made)
    looked_up = signed.select("doc_id", "n", F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"),
                              F.slice("s", 1, (F.col("n") - F.ceil(F.col("n") * least - slack) + 1).cast("int")).alias("s"))
    spots = kept(looked_up.select("doc_id", "n", "band", F.explode("s").alias("spot")), "spots", made)

    def sizes_allow(n: str, m: str) -> Column:
        return F.least(n, m) >= F.greatest(n, m) * least - slack

    def alike(pairs: DataFrame) -> DataFrame:
        other = signed.select(F.col("doc_id").alias("copy_of"), F.col("s").alias("t"), F.col("n").alias("m"))
        return (pairs.join(signed, "doc_id").join(other, "copy_of").where(sizes_allow("n", "m"))
                .select("doc_id", "copy_of", likeness(F.col("s"), F.col("t")).alias("likeness")).where(F.col("likeness") >= least))

    first = spots.groupBy("band", "spot").agg(F.min("doc_id").alias("copy_of"))
    found = kept(alike(spots.join(first, ["band", "spot"]).where("copy_of < doc_id").select("doc_id", "copy_of").distinct()), "found", made)
    groups = components(found.select(F.col("copy_of").alias("a"), F.col("doc_id").alias("b"))).withColumnRenamed("id", "doc_id")
    placed = spots.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    split = (placed.groupBy("band", "spot").agg(F.min("component").alias("main"), F.max("component").alias("last"))
             .where("main < last").select("band", "spot", "main"))
    left = kept(placed.join(split, ["band", "spot"]), "left", made)
    one, other = left.where("component != main").alias("one"), left.alias("other")
    rest = one.join(other, (F.col("one.band") == F.col("other.band")) & (F.col("one.spot") == F.col("other.spot"))
                    & (F.col("one.component") != F.col("other.component")) & sizes_allow("one.n", "other.n"))
    rest = rest.select(F.greatest("one.doc_id", "other.doc_id").alias("doc_id"), F.least("one.doc_id", "other.doc_id").alias("copy_of"))
    out = kept(found.union(alike(rest.distinct())), "copies")
    delete(docs.sparkSession, made)
    return out
