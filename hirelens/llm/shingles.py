"""Documents whose word n-grams overlap: a Jaccard join by PartEnum signatures.

A document's set is its distinct n-word shingles.  Sets are put into bands of
size; two similar sets lie in one band or in neighbours.  Within a band, the
threshold bounds how many shingles two similar sets can differ in, say k.  The
shingle domain is cut by hash into k/2 + 1 partitions, one of which then holds at
most one difference; each partition is cut again, and leaving out one part at a
time gives subsets, one of which both sets fill alike.  The hash of each such
subset is a signature; similar sets share at least one, and shared signatures are
verified on the whole sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .groups import ROWS, combined, similar_groups
from .tables import read
from .words import mix, runs, slices, words

_NO_ID = -(2**63)
_BITS = 512
_SLICE = 1 << 18  # bytes of text at once; the working arrays take about fifty times as much
_MANY = 8  # differences from which a subset without shingles gives no signature


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle codes of each text, one after another, and where
    each text's begin.  A text of fewer than n words is one shingle."""
    w = words(texts, lower=True)
    count = np.diff(w.first)
    text = np.repeat(np.arange(len(count)), count)
    parts, owners = [], []
    for k in range(1, n + 1):
        code = runs(w.code, k, seed=k)
        at = np.flatnonzero(text[: len(code)] == text[k - 1:]) if k == n else w.first[:-1][count == k]
        parts.append(code[at])
        owners.append(text[at])
    code, owner = np.concatenate(parts), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    code, owner = code[order], owner[order]
    ends = np.searchsorted(owner, np.arange(len(count) + 1)).tolist()
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        code[a:b].sort()
    new = np.append(True, (code[1:] != code[:-1]) | (owner[1:] != owner[:-1]))[: len(code)]
    return code[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


def bands(largest: int, percent: int) -> np.ndarray:
    """Upper ends of the size bands, up to the one after ``largest``."""
    ends = [0]
    while len(ends) < 2 or ends[-2] < largest:
        ends.append((ends[-1] + 1) * 100 // percent)
    return np.array(ends, np.int64)


def signatures(code: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(signature, number of the set) for every set, under its own size band and
    the next one.  Sets of ``percent`` Jaccard similarity or more share one.

    A subset that holds no shingle of a set says nothing about it.  It is still
    a signature where up to seven differences are allowed.  Beyond, it is left
    out: two similar sets would have to have all their differences in different
    partitions and no shingle at all elsewhere, for which the odds are below
    one in a million.
    """
    size = np.diff(first)
    ends = bands(int(size.max(initial=0)), percent)
    owner = np.repeat(np.arange(len(size)), size)
    keys, sets = [], []
    for step in (0, 1):
        band = np.searchsorted(ends, size) + step
        differ = (100 - percent) * 2 * ends[band] // (100 + percent)
        inner = np.where(differ < _MANY, 4, 2)
        parts = np.where(size > 0, (differ // 2 + 1) * inner, 0)
        start = np.cumsum(parts) - parts
        place = start[owner] + (mix(code ^ np.uint64(0x5851F42D4C957F2D)) % parts[owner].astype(np.uint64)).astype(np.int64)
        total = int(parts.sum())
        low = np.bincount(place, (code & np.uint64(0xFFFFFFFF)).astype(np.float64), total).astype(np.uint64)
        high = np.bincount(place, (code >> np.uint64(32)).astype(np.float64), total).astype(np.uint64)
        held = np.bincount(place, minlength=total)
        part_sum = low + (high << np.uint64(32))
        of = np.repeat(np.arange(len(size)), parts)
        number = np.arange(total) - start[of]
        group = np.flatnonzero(number % inner[of] == 0)
        span = np.diff(np.append(group, total))
        if total:
            rest = np.repeat(np.add.reduceat(part_sum, group), span) - part_sum
            left = np.repeat(np.add.reduceat(held, group), span) - held
            use = (left > 0) | (differ[of] < _MANY)
            name = mix(band[of].astype(np.uint64) << np.uint64(40) | number.astype(np.uint64))
            keys.append(mix(rest ^ name)[use])
            sets.append(of[use])
    return np.concatenate([*keys, np.zeros(0, np.uint64)]), np.concatenate([*sets, np.zeros(0, np.int64)])


def _sign(n: int, percent: int, most: int = 1 << 18):
    """Signatures of the documents as rows (key, id, head)."""
    def flush(held):
        return pa.record_batch(combined(*(np.concatenate(x) for x in zip(*held, strict=True))))

    def sign(batches):
        held, signed = [], np.zeros(0, np.uint64)
        for batch in slices(batches, "text", _SLICE):
            ids = batch.column("id").to_numpy()
            code, first = shingle_sets(batch.column("text"), n)
            size = np.diff(first)
            full = np.flatnonzero((size > 0) & (ids != _NO_ID))
            whole = np.zeros(len(size), np.uint64)
            filled = np.flatnonzero(size > 0)
            whole[filled] = np.add.reduceat(code, first[filled]) if len(filled) else 0
            # Of equal sets met between two flushes only one gets signatures; the others share its sum.
            full = full[np.lexsort((ids[full], size[full], whole[full]))]
            new = np.append(True, (whole[full][1:] != whole[full][:-1]) | (size[full][1:] != size[full][:-1]))[: len(full)]
            one = np.zeros(len(size), bool)
            one[full[new]] = True
            name = whole ^ mix(size)
            one &= ~np.isin(name, signed)
            signed = np.concatenate([signed, name[one]])
            key, of = signatures(code, first, percent)
            own = one[of]
            held.append((np.concatenate([key[own].view(np.int64), mix(whole[full]).view(np.int64)]),
                         np.concatenate([ids[of[own]], ids[full]])))
            if sum(len(k) for k, _ in held) > most:
                yield flush(held)
                held, signed = [], signed[:0]
        if held:
            yield flush(held)
    return sign


def _sizes(n: int):
    def count(batches):
        for batch in slices(batches, "text", _SLICE):
            _, first = shingle_sets(batch.column("text"), n)
            yield pa.record_batch([batch.column("id"), pa.array(np.diff(first))], names=["id", "size"])
    return count


def _describe(n: int):
    """Each text with its number of shingles and a parity sketch: bit i tells
    whether an odd number of shingles hash to i.  The sketches of two sets differ
    in at most as many bits as the sets do in shingles."""
    def describe(batches):
        for batch in slices(batches, "text", _SLICE):
            code, first = shingle_sets(batch.column("text"), n)
            size = np.diff(first)
            place = np.repeat(np.arange(len(size)) * _BITS, size) + (mix(code) % np.uint64(_BITS)).astype(np.int64)
            odd = (np.bincount(place, minlength=len(size) * _BITS) & 1).astype(np.uint8)
            sketch = pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(odd).view(np.int64)), _BITS // 64)
            about = pa.StructArray.from_arrays([pa.array(size), sketch.cast(pa.list_(pa.int64()))], names=["size", "sketch"])
            yield pa.record_batch([batch.column("id"), about, batch.column("text")], names=["id", "about", "body"])
    return describe


def _may_match(percent: int):
    def near(p: Column, q: Column) -> Column:
        differ = sum((F.bit_count(p["sketch"][i].bitwiseXOR(q["sketch"][i])) for i in range(_BITS // 64)), F.lit(0))
        return ((100 * F.least(p["size"], q["size"]) >= percent * F.greatest(p["size"], q["size"]))
                & (differ * (100 + percent) <= (100 - percent) * (p["size"] + q["size"])))
    return near


def _similar(n: int, percent: int):
    def check(batches):
        for batch in slices(batches, "x", _SLICE):
            sets = [shingle_sets(batch.column(c), n) for c in ("x", "y")]
            alike = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                a, b = (code[first[i]: first[i + 1]] for code, first in sets)
                both = len(np.intersect1d(a, b, assume_unique=True))
                alike[i] = 100 * both >= percent * (len(a) + len(b) - both)
            yield pa.record_batch([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(alike))
    return check


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least
    ``percent`` of their distinct n-word shingles, A-Z folded to a-z.

    Takes ``doc_id`` (long) and ``text``; other columns are not looked at.
    Returns one row for each row in: doc_id, n_shingles and component_id, the
    smallest doc_id reachable by links.  A null text or one without words has no
    shingles and no links.  Rows that share a doc_id are one document.  A row
    without a doc_id is linked with nothing and has no component.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), "text")
    sizes = docs.mapInArrow(_sizes(n), "id long, size long")

    groups = similar_groups(
        docs.mapInArrow(_sign(n, percent), ROWS),
        lambda ids: docs.join(ids, "id", "left_semi").mapInArrow(
            _describe(n), "id long, about struct<size: long, sketch: array<long>>, body string"),
        _may_match(percent), lambda pairs: pairs.mapInArrow(_similar(n, percent), "a long, b long"))
    return (sizes.join(groups, "id", "left")
            .select(F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.coalesce("component", F.nullif("id", F.lit(_NO_ID))).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their number of distinct 4-word shingles and the
    group of documents at least 85 % alike: doc_id, n_shingles, component_id."""
    return near_duplicates(read(spark, tables_dir, "documents"), n=4, percent=85)
