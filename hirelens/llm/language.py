"""Language identification by prediction by partial matching (PPM).

For each language, the bytes that follow each context of up to three bytes are
counted in a bounded sample of labelled texts.  A context predicts a byte it
has seen with its share of the counts; otherwise it pays an escape probability
and asks the context one byte shorter, down to a uniform guess over all bytes.
The counts are frozen, so the cost in bits of each byte in each context is a
fixed number: the whole tree becomes two lookup tables, and a text's exact code
length under every language is a sum over its bytes.  The language with the
shortest code wins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read
from .words import slices, text_bytes

ORDER = 3
UNKNOWN = "und"


class Model(NamedTuple):
    """``symbol`` maps a byte to its number, 0 for bytes never seen;
    ``context`` maps the three previous symbols, latest first, to a tree node;
    ``bits[node * symbols + symbol]`` is the cost under each language."""

    languages: list[str]
    symbol: np.ndarray
    context: np.ndarray
    bits: np.ndarray


def _grams(x: np.ndarray, at: np.ndarray, order: int) -> np.ndarray:
    """Each byte with the ``order`` bytes before it, packed; none across texts."""
    ok = np.ones(len(x), bool)
    out = x.astype(np.int64)
    for k in range(1, order + 1):
        before = np.concatenate([np.zeros(min(k, len(x)), np.int64), x[:-k]])
        out |= before << (8 * k)
        starts = at[:-1] + k - 1
        ok[starts[starts < at[1:]]] = False
    return out[ok]


def _count(batches):
    for batch in slices(batches, "text"):
        languages = batch.column("lang").to_numpy(zero_copy_only=False)
        for language in sorted(set(languages)):
            x, at = text_bytes(batch.column("text").filter(pa.array(languages == language)))
            for order in range(ORDER + 1):
                gram, n = np.unique(_grams(x, at, order), return_counts=True)
                yield pa.record_batch({"lang": pa.array([language] * len(gram), pa.string()),
                                       "depth": np.full(len(gram), order, np.int32), "gram": gram, "n": n})


def fit(docs: DataFrame, texts_per_language: int = 1500, least: int = 20) -> Model:
    """Learn a model from ``text`` and ``lang`` of labelled documents.

    About ``texts_per_language`` texts of each language are read, whole, picked
    by a hash of the text, so the model's size doesn't grow with the input.
    Contexts seen fewer than ``least`` times in all languages are left out.
    Rows without text or language teach nothing.
    """
    docs = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros(256, np.intp), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / counts[k]))])
    picked = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    grams = (picked.mapInArrow(_count, "lang string, depth int, gram long, n long")
             .groupBy("lang", "depth", "gram").agg(F.sum("n").alias("n")).toArrow())
    return build(languages, *(grams.column(c).to_numpy() for c in ("lang", "depth", "gram", "n")), least)


def build(languages: list[str], lang: np.ndarray, depth: np.ndarray, gram: np.ndarray, n: np.ndarray,
          least: int) -> Model:
    """Turn counts of packed grams into the two lookup tables."""
    which = np.searchsorted(np.array(languages, object), lang)
    symbol = np.zeros(256, np.intp)
    seen = np.unique(gram[depth == 0])
    symbol[seen] = np.arange(1, len(seen) + 1)
    size, k = len(seen) + 1, len(languages)
    context = np.zeros((size,) * ORDER, np.int32)
    cost = [_costs(np.full((1, size, k), 8.0), np.zeros(np.sum(depth == 0), np.intp),
                   symbol[gram[depth == 0]], which[depth == 0], n[depth == 0])]
    for order in range(1, ORDER + 1):
        rows = depth == order
        names, node = np.unique(gram[rows] >> 8, return_inverse=True)
        often = np.bincount(node, n[rows]) >= least
        number = np.cumsum(often) - 1
        inside = often[node]
        path = tuple(symbol[names[often] >> (8 * i) & 255] for i in range(order))
        parent = context[path + (0,) * (ORDER - order)] if order > 1 else np.zeros(often.sum(), np.int32)
        base = np.concatenate(cost)[parent]
        first = sum(map(len, cost))
        cost.append(_costs(base, number[node[inside]], symbol[gram[rows][inside] & 255],
                           which[rows][inside], n[rows][inside]))
        context[path] = (first + np.arange(often.sum())).reshape((-1,) + (1,) * (ORDER - order))
    return Model(languages, symbol, context.ravel(), np.concatenate(cost).reshape(-1, k).astype(np.float32))


def _costs(shorter: np.ndarray, node: np.ndarray, byte: np.ndarray, which: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Bits of each symbol in each node, given the bits in the shorter context.
    A language that never met the context uses the shorter one for free."""
    count = np.zeros(shorter.shape)
    np.add.at(count, (node, byte, which), n)
    total, kinds = count.sum(1, keepdims=True), (count > 0).sum(1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        escaped = np.where(total > 0, shorter - np.log2(kinds / (total + kinds)), shorter)
        return np.where(count > 0, -np.log2(count / (total + kinds)), escaped)


def code_lengths(model: Model, texts: pa.Array) -> np.ndarray:
    """Bits each text takes under each language: one row per text."""
    x, at = text_bytes(texts)
    out = np.zeros((len(texts), len(model.languages)))
    if not len(x):
        return out
    s = model.symbol[x]
    size = round(len(model.context) ** (1 / ORDER))
    node = np.zeros(len(s), np.intp)
    for k in range(1, ORDER + 1):
        before = np.concatenate([np.zeros(min(k, len(s)), np.intp), s[:-k]])
        for i in range(k):  # a text's first bytes have no context further back
            starts = at[:-1] + i
            before[starts[starts < at[1:]]] = 0
        node = node * size + before
    bits = model.bits[model.context[node] * size + s]
    full = np.flatnonzero(np.diff(at))
    out[full] = np.add.reduceat(bits, at[full], axis=0, dtype=np.float64)
    return out


def identify(docs: DataFrame, model: Model, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``columns`` of the documents and (lang_pred, score, bits_per_byte),
    one row for each row in.  ``score`` is the winner's probability among the
    learned languages if all were equally likely before; equal code lengths go to
    the first language by name.  A null text, a text without a letter, and any
    text under an empty model is ``und`` with score 0 and no ``bits_per_byte``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(*dict.fromkeys([*columns, "text"]),  # the text travels once
                       F.coalesce(F.expr(r"text rlike '\\p{L}'"), F.lit(False)).alias("_letters"))
    types = {f.name: f for f in docs.schema}
    schema = ", ".join([f"`{c}` {types[c].dataType.simpleString()}" for c in columns]
                       + ["lang_pred string", "score double", "bits_per_byte double"])

    def run(batches):
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in slices(batches, "text", 1 << 18):
            texts, told = batch.column("text"), batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
            told &= len(known.languages) > 0
            best, score, rate = np.full(len(told), len(names) - 1), np.zeros(len(told)), np.full(len(told), np.nan)
            if told.any():
                bits = code_lengths(known, texts)[told]
                best[told] = bits.argmin(1)
                score[told] = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
                rate[told] = bits.min(1) / np.diff(text_bytes(texts)[1])[told]
            yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(names[best], pa.string()),
                                   pa.array(score), pa.array(rate, from_pandas=True)],
                                  names=[*columns, "lang_pred", "score", "bits_per_byte"])

    return docs.mapInArrow(run, schema)


def familiar(size: str, most_bits: float = 6.5, spare: int = 64) -> Column:
    """Whether a text that :func:`identify` has named is in that language at all.

    Text in a learned language takes two to four bits a byte; in other languages, or as
    random letters, it takes about as many as it has, or more.  ``most_bits`` is the limit,
    ``size`` the column with the text's bytes.  ``spare`` bits are free, so that a few
    odd words aren't enough to reject a short text.
    """
    return F.coalesce((F.col("bits_per_byte") - most_bits) * F.col(size) <= spare, F.lit(False))


def held_out() -> Column:
    """Whether a document is kept from learning: a quarter, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned from the three quarters that are not
    held out: doc_id, held_out, lang_pred, score."""
    docs = read(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
