"""Removal of passages that repeat across a corpus.

A *window* is ``window`` consecutive words of one document.  Every word that
lies in a window whose word sequence also starts earlier (in a document with a
smaller id, or earlier in the same one) is removed; the first occurrence stays.

How it runs:

1. *Confirm recurring phrases.*  From every window the phrase of ``phrase``
   words with the smallest hash is taken.  Equal windows pick equal phrases, so
   a phrase that turns up once in the whole corpus rules its windows out.
   Repeats within a task are counted before the shuffle.
2. *Sharded automata.*  Documents are dealt into shards of bounded size.  Each
   shard compiles one Aho-Corasick automaton from the recurring phrases its own
   documents hold, and streams every document through it to locate each
   occurrence.  A document visits one automaton, so work grows with the text.
3. *First occurrences.*  Windows around located phrases are compared by a
   64-bit hash of their words, first within the shard, then between shards,
   where each shard sends a window at most once however common it is.
"""

from __future__ import annotations

from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read
from .words import runs, sliding, slices, text_bytes, whole_runs, words

_LAST = 2**63 - 1
_TAG_BITS = 20


def _phrases(w, phrase: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the phrase at each word, whether a window picks it, and for
    each word whether a window of its own text starts there."""
    code = runs(w.code, phrase)
    text = np.repeat(np.arange(len(w.first) - 1), np.diff(w.first))
    starts = np.zeros(len(text), bool)
    picked = np.zeros(len(code), bool)
    if len(text) >= window:
        starts[: len(text) - window + 1] = text[: len(text) - window + 1] == text[window - 1:]
        width = window - phrase + 1
        low = sliding(np.minimum, code, width)
        low = np.where(starts[: len(low)], low, np.uint64(0))
        around = np.concatenate([np.zeros(width - 1, np.uint64), low, np.zeros(width - 1, np.uint64)])
        picked = (sliding(np.maximum, around, width) == code) & (code != 0)
    return code, picked, starts


def _count_phrases(phrase: int, window: int):
    def count(batches):
        for batch in slices(batches, "text"):
            w = words(batch.column("text"))
            code, picked, _ = _phrases(w, phrase, window)
            at = np.flatnonzero(picked)
            shard = np.repeat(batch.column("shard").to_numpy(), np.diff(w.first))[at]
            key = code[at].view(np.int64)
            order = np.lexsort((shard, key))
            key, shard = key[order], shard[order]
            new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (shard[1:] != shard[:-1]))[: len(key)])
            n = np.diff(np.append(new, len(key)))
            yield pa.record_batch({"key": key[new], "shard": shard[new], "n": n.astype(np.int32)})
    return count


def _recurring(batches):
    for batch in whole_runs(batches, "key"):
        key = batch.column("key").to_numpy()
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        total = np.add.reduceat(batch.column("n").to_numpy(), new)
        keep = np.repeat(total > 1, np.diff(np.append(new, len(key))))
        shard = batch.column("shard").to_numpy()[keep]
        yield pa.record_batch({"shard": shard, "key": key[keep]})


def _automaton(w, code: np.ndarray, recurring: np.ndarray, phrase: int):
    """An automaton of the shard's phrases whose hash is among ``recurring``."""
    found = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    text = np.repeat(np.arange(len(w.first) - 1), np.diff(w.first))
    whole = np.flatnonzero(text[: len(code)] == text[phrase - 1:])  # hashes run across texts, phrases don't
    at = whole[np.unique(code[whole], return_index=True)[1]]
    for i in at[np.isin(code[at], recurring)].tolist():
        found.add_word(_plain(w.data[w.start[i]: w.end[i + phrase - 1]]))
    found.make_automaton()
    return found


def _plain(data: np.ndarray) -> str:
    """Words between single spaces, one character per byte."""
    return (b" " + b" ".join(data.tobytes().split()) + b" ").decode("latin-1")


def _locate(phrase: int, window: int):
    spread = window - phrase

    def locate(docs: pa.Table, phrases: pa.Table) -> pa.Table:
        none = pa.table({"key": pa.array([], pa.int64()), "doc": pa.array([], pa.int64()),
                         "spot": pa.array([], pa.int64()), "n": pa.array([], pa.int32())})
        if not docs.num_rows or not phrases.num_rows:
            return none
        docs = docs.combine_chunks()
        texts = docs.column("text").chunk(0)
        w = words(texts)
        code, _, starts = _phrases(w, phrase, window)
        automaton = _automaton(w, code, phrases.column("key").to_numpy().view(np.uint64), phrase)
        if not len(automaton):
            return none
        _, at = text_bytes(texts)
        near = np.zeros(len(w.code) + 1, np.int64)
        for i in np.flatnonzero(np.diff(w.first) >= window).tolist():
            a, b = w.first[i], w.first[i + 1]
            ends = np.fromiter(map(itemgetter(0), automaton.iter(_plain(w.data[at[i]: at[i + 1]]))), np.int64)
            if len(ends):
                last = a + np.searchsorted(np.cumsum(w.end[a:b] - w.start[a:b] + 1), ends)
                first = last - phrase + 1
                np.add.at(near, np.maximum(first - spread, a), 1)
                np.add.at(near, first + 1, -1)
        at = np.flatnonzero((np.cumsum(near)[:-1] > 0) & starts)
        if not len(at):
            return none
        text = np.searchsorted(w.first, at, side="right") - 1
        key = runs(w.code, window, seed=7)[at].view(np.int64)
        doc = docs.column("doc").to_numpy()[text]
        spot = ((at - w.first[text]) << _TAG_BITS) | docs.column("tag").to_numpy()[text]
        order = np.lexsort((spot, doc, key))
        key, doc, spot = key[order], doc[order], spot[order]
        new = np.append(True, key[1:] != key[:-1])
        head = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (doc != doc[head]) | (spot != spot[head])
        run_doc, run_spot, run_n = _spans(doc[later], spot[later])
        key, doc, spot = key[new], doc[new], spot[new]
        order = np.lexsort((spot, doc))  # neighbours compress well
        return pa.table({
            "key": np.concatenate([key[order], run_doc ^ run_spot]),
            "doc": np.concatenate([doc[order], run_doc]), "spot": np.concatenate([spot[order], run_spot]),
            "n": np.concatenate([np.zeros(len(order), np.int32), run_n])})
    return locate


def _spans(doc: np.ndarray, spot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring starts of one document into (document, start, count)."""
    tag = spot & ((1 << _TAG_BITS) - 1)
    order = np.lexsort((spot, tag, doc))
    doc, spot = doc[order], spot[order]
    follows = (doc[1:] == doc[:-1]) & (spot[1:] - spot[:-1] <= 1 << _TAG_BITS) & (tag[order][1:] == tag[order][:-1])
    new = np.flatnonzero(np.append(True, ~follows)[: len(doc)])
    last = np.append(new[1:], len(doc)) - 1 if len(new) else new
    n = ((spot[last] - spot[new]) >> _TAG_BITS) + 1
    return doc[new], spot[new], n.astype(np.int32)


def _later(batches):
    """Of rows sorted by window and place: all but the first of each window,
    and the spans that a shard has already decided."""
    for batch in whole_runs(batches, "key"):
        key, n = batch.column("key").to_numpy(), batch.column("n").to_numpy()
        open_ = n == 0
        rows = np.flatnonzero(open_)
        first = np.append(True, key[rows][1:] != key[rows][:-1])[: len(rows)]
        out = ~open_
        out[rows[~first]] = True
        doc, spot, n_open = _spans(batch.column("doc").to_numpy()[out & open_], batch.column("spot").to_numpy()[out & open_])
        yield pa.record_batch({
            "doc": np.concatenate([doc, batch.column("doc").to_numpy()[~open_]]),
            "spot": np.concatenate([spot, batch.column("spot").to_numpy()[~open_]]),
            "n": np.concatenate([n_open, n[~open_]])})


def _cut(window: int):
    def cut(docs: pa.Table, spots: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        parts = [_cut_batch(batch, spots, window) for batch in slices(iter(docs.to_batches()), "text")]
        return pa.Table.from_batches(parts, _CUT) if parts else _CUT.empty_table()
    return cut


_CUT = pa.schema({"doc": pa.int64(), "text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()})


def _cut_batch(batch: pa.RecordBatch, spots: pa.Table, window: int) -> pa.RecordBatch:
    """Drop the words under the removed windows of each text."""
    w = words(batch.column("text"))
    doc, tag = batch.column("doc").to_numpy(), batch.column("tag").to_numpy()
    gone = np.zeros(len(w.code) + 1, np.int64)
    if spots.num_rows:
        s_doc, spot, n = (spots.column(c).to_numpy() for c in ("doc", "spot", "n"))
        order = np.argsort(s_doc, kind="stable")
        low, high = (np.searchsorted(s_doc, doc, side, sorter=order) for side in ("left", "right"))
        owner = np.repeat(np.arange(len(doc)), high - low)
        row = order[np.arange(len(owner)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)]
        own = (spot[row] & ((1 << _TAG_BITS) - 1)) == tag[owner]
        owner, row = owner[own], row[own]
        start = w.first[owner] + (spot[row] >> _TAG_BITS)
        np.add.at(gone, start, 1)
        np.add.at(gone, start + n[row] + window - 1, -1)
    keep = np.cumsum(gone)[:-1] == 0
    texts = []
    for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist(), strict=True):
        own_words = w.data[w.start[a]: w.end[b - 1]].tobytes().split() if b > a else []
        if not keep[a:b].all():
            own_words = [own_words[j] for j in np.flatnonzero(keep[a:b]).tolist()]
        texts.append(b" ".join(own_words).decode())
    return pa.record_batch([batch.column("doc"), pa.array(texts, pa.string()), pa.array(np.diff(w.first)),
                            pa.array(np.diff(np.append(0, np.cumsum(~keep))[w.first]))], schema=_CUT)


def remove_repeated_passages(docs: DataFrame, window: int = 20, phrase: int = 5,
                             shard_bytes: int = 8 << 20) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus.

    Takes ``doc_id`` (long) and ``text``; other columns are not looked at.
    Returns (doc_id, text, n_words, n_removed), one row per input row; ``text``
    is the kept words joined by one space.  A null or empty text has no words.
    Rows that repeat a whole document (id and text) count as one document and
    get the same result; rows with the same id and other text are separate
    documents in a fixed order; rows without an id come last.
    """
    docs = docs.select(
        F.coalesce("doc_id", F.lit(_LAST)).alias("doc"),
        F.expr(f"xxhash64(text) & {(1 << _TAG_BITS) - 1}").alias("tag"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc"), F.lit(size // shard_bytes + 1)).alias("shard")
    docs = docs.select(shard, "*")
    phrases = (docs.select("text", "shard")
               .mapInArrow(_count_phrases(phrase, window), "key long, shard long, n int")
               .repartition("key").sortWithinPartitions("key")
               .mapInArrow(_recurring, "shard long, key long"))
    # Both steps read the documents from the same exchange.
    spots = (docs.groupBy("shard").cogroup(phrases.groupBy("shard"))
             .applyInArrow(_locate(phrase, window), "key long, doc long, spot long, n int")
             .repartition("key").sortWithinPartitions("key", "doc", "spot")
             .mapInArrow(_later, "doc long, spot long, n int"))
    return (docs.groupBy("shard").cogroup(spots.select(shard, "*").groupBy("shard"))
            .applyInArrow(_cut(window), "doc long, text string, n_words long, n_removed long")
            .select(F.nullif("doc", F.lit(_LAST)).alias("doc_id"), "text", "n_words", "n_removed"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated passages of 20 words: doc_id, n_words,
    n_removed and the SHA-256 of the kept text."""
    return (remove_repeated_passages(read(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
