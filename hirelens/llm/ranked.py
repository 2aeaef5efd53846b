"""Ranked lexical search of a whole corpus.

How it runs:

1. *Postings.*  Every text is cut into terms once.  For each document the terms that
   some query asks for are written with their counts, beside the document's length.
2. *Weights.*  Corpus counts over all documents give each term its weight: the rarer,
   the heavier.
3. *Term at a time.*  Each task takes its documents in blocks and a query's terms from
   the rarest on.  A term opens an accumulator for each of its documents and adds to
   those that are open.  Once all terms left together could not lift a new document to
   the ``k``-th best partial score, no more are opened; the open ones are still updated
   with every term, so their scores are exact.  The ``k``-th best score carries over to
   the task's next block.  A task sends on ``k`` rows for each query.

Scores are whole numbers, so they don't depend on the order of additions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import kept, read
from .words import Words, slices, words

_LAST = 2**63 - 1
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_GAPS = np.array([not (chr(b).isalnum() if b < 128 else True) for b in range(256)])
_INDEX = "doc long, size long, terms array<int>, times array<int>"


class Query(NamedTuple):
    """A query's terms, rarest first, with the weight of each times its repeats."""

    terms: np.ndarray
    worth: np.ndarray


def _terms(texts: pa.Array) -> Words:
    return words(texts, lower=True, gaps=_GAPS)


def _postings(vocabulary: np.ndarray):
    def postings(batches):
        for batch in slices(batches, "text"):
            w = _terms(batch.column("text"))
            size = np.diff(w.first)
            at = np.minimum(np.searchsorted(vocabulary, w.code), len(vocabulary) - 1)
            asked = vocabulary[at] == w.code
            doc = np.repeat(np.arange(len(size)), size)
            key, times = np.unique(doc[asked] * len(vocabulary) + at[asked], return_counts=True)
            doc, term = np.divmod(key, len(vocabulary))
            cuts = pa.array(np.searchsorted(doc, np.arange(len(size) + 1)).astype(np.int32))
            yield pa.record_batch({"doc": batch.column("doc"), "size": size,
                                   "terms": pa.ListArray.from_arrays(cuts, pa.array(term.astype(np.int32))),
                                   "times": pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32)))})
    return postings


def _documents_of(count: int):
    """How many of a task's documents hold each term."""
    def documents_of(batches):
        n = np.zeros(count, np.int64)
        for batch in batches:
            n += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=count)
        yield pa.record_batch({"term": np.flatnonzero(n).astype(np.int32), "n": n[n > 0]})
    return documents_of


class Block:
    """Postings of a block of documents, in the order of terms, with what each adds
    to a score for a weight of 1."""

    def __init__(self, size: np.ndarray, terms: pa.Array, times: pa.Array, count: int, documents: int, length: int):
        self.documents = len(size)
        slow = 75 + 25 * size * documents // length
        owner = np.repeat(np.arange(len(size)), terms.value_lengths().to_numpy())
        term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        order = np.argsort(term, kind="stable")
        self.first = np.searchsorted(term[order], np.arange(count + 1))
        self.doc = owner[order]
        self.gain = (1_000_000_000 * tf // (1000 * tf + 12 * slow[owner]))[order]
        self.most = np.zeros(count, np.int64)
        full = np.flatnonzero(np.diff(self.first))
        if len(full):
            self.most[full] = np.maximum.reduceat(self.gain, self.first[full])

    def scores(self, query: Query, k: int, least: int = 0) -> np.ndarray:
        """Score of each document.  Documents that cannot be among the ``k`` best, or
        that score below ``least``, may have less than their score."""
        score = np.zeros(self.documents, np.int64)
        bound = query.worth * self.most[query.terms]
        left = np.cumsum(bound[::-1])[::-1]
        opened = None
        for term, worth, rest in zip(query.terms.tolist(), query.worth.tolist(), left.tolist(), strict=True):
            doc = self.doc[self.first[term]: self.first[term + 1]]
            if not len(doc):
                continue
            gain = self.gain[self.first[term]: self.first[term + 1]]
            if opened is None and rest < least:
                opened = np.flatnonzero(score)
            if opened is None:
                score[doc] += worth * gain
                if self.documents >= k:
                    least = max(least, int(np.partition(score, -k)[-k]))
            elif len(opened):
                at = np.minimum(np.searchsorted(doc, opened), len(doc) - 1)
                hit = doc[at] == opened
                score[opened[hit]] += worth * gain[at[hit]]
        return score


def _search(queries: list[Query], count: int, documents: int, length: int, k: int):
    def search(batches):
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)
        for batch in batches:
            block = Block(batch.column("size").to_numpy(), batch.column("terms"), batch.column("times"), count, documents, length)
            doc = batch.column("doc").to_numpy()
            for i, query in enumerate(queries):
                own, ids = best[i]
                score = block.scores(query, k, int(own[-1]) if len(own) == k else 0)
                some = np.flatnonzero(score >= max(1, int(own[-1]) if len(own) == k else 1))
                own, ids = np.append(own, score[some]), np.append(ids, doc[some])
                top = np.lexsort((ids, -own))[:k]
                best[i] = own[top], ids[top]
        yield pa.record_batch({"query": np.repeat(np.arange(len(queries), dtype=np.int32), [len(s) for s, _ in best]),
                               "doc": np.concatenate([none, *(d for _, d in best)]),
                               "score": np.concatenate([none, *(s for s, _ in best)])})
    return search


def search(docs: DataFrame, queries: DataFrame, k: int = 20, block_queries: int = 10_000) -> DataFrame:
    """The ``k`` best documents of each query: (item_id, rank, doc_id, score).

    ``docs`` has (doc_id long, text), ``queries`` (item_id, text).  A term is a longest run
    of ASCII letters and digits and characters beyond ASCII, with A-Z lower-cased.  A
    document scores, for each term of the query, repeats included, the term's weight
    ``floor(1000 ln((2N + 2) / (2 df + 1)))`` times a share that grows with the term's
    count and falls with the document's length.  Only scores above 0 count; equal ones go
    by doc_id.  Null and empty texts have no terms.  Rows that repeat a doc_id are
    documents of their own, those without one come last.  Queries that repeat both id and
    text count once.  Terms are compared by a 64-bit hash.

    The corpus is read once for every ``block_queries`` queries.
    """
    spark = docs.sparkSession
    queries = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = queries.count() // block_queries + 1
    docs = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), "text")
    found = None
    for b in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toArrow().combine_chunks()
        part = _searched(spark, docs, some, k)
        found = part if found is None else found.union(part)
    return found


def _searched(spark: SparkSession, docs: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    kind = queries.schema.field("item_id").type
    items = pa.table({"query": pa.array(range(queries.num_rows), pa.int32()), "item_id": queries["item_id"].cast(kind)})
    w = _terms(queries["text"].combine_chunks() if queries.num_rows else pa.array([], pa.string()))
    vocabulary = np.unique(w.code) if len(w.code) else np.zeros(1, np.uint64)
    index = kept(docs.mapInArrow(_postings(vocabulary), _INDEX), "postings")
    documents, length = index.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for r in index.select("terms").mapInArrow(_documents_of(len(vocabulary)), "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[r.term] = r.n
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    asked = []
    for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist(), strict=True):
        terms, times = np.unique(np.searchsorted(vocabulary, w.code[a:b]), return_counts=True)
        order = np.lexsort((terms, held[terms]))
        asked.append(Query(terms[order], (weight[terms] * times)[order]))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    return (index.mapInArrow(_search(asked, len(vocabulary), documents, max(1, length), k), "query int, doc long, score long")
            .withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(spark.createDataFrame(items)), "query")
            .select("item_id", "rank", F.nullif("doc", F.lit(_LAST)).alias("doc_id"), "score"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
