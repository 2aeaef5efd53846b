"""Removal of lines that a corpus repeats, also with small edits.

Lines are compared by edit distance over their UTF-8 bytes; how many edits are
allowed follows the length of the shorter line.  If two lines are at most t edits apart and one is cut into t + 1 segments, at least one segment occurs
unchanged in the other, near its own place.  So each line is indexed by its
segments, under its length, and looked up by the few substrings that could match a
segment of a line as long or up to t bytes shorter.  Candidates are verified with
a bit-parallel edit distance that follows only the 2t + 1 diagonals in reach.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .groups import ROWS, combined, similar_groups
from .tables import kept, read
from .words import mix, slices, text_bytes

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LAST = 2**63 - 1
_SLICE = 1 << 18  # bytes of text at once; the working arrays then stay in a core's cache


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)]), dtype=np.uint64)
                 for b in (_BASE, pow(_BASE, -1, 2**64)))


class _Lines:
    """Lines of a text column, and hashes of any of their substrings."""

    def __init__(self, texts: pa.Array):
        self.data, at = text_bytes(texts)
        breaks = np.flatnonzero(self.data == 10)
        of = np.concatenate([np.arange(len(texts)), np.searchsorted(at, breaks, "right") - 1])
        end = np.concatenate([at[1:], breaks])
        order = np.lexsort((end, of))
        self.text, self.end = of[order], end[order]
        first = np.append(True, self.text[1:] != self.text[:-1])[: len(self.text)]
        self.start = np.where(first, at[self.text], np.append(0, self.end[:-1] + 1)[: len(self.end)])
        self.number = np.arange(len(self.text)) - np.flatnonzero(first)[np.cumsum(first) - 1]
        power, self.inverse = _powers(1 << max(_SLICE.bit_length(), len(self.data).bit_length()))
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[self.data] * power[: len(self.data)], out=self.sums[1:])
        self.id = self.hash(self.start, self.end).view(np.int64)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def segments(start: np.ndarray, length: np.ndarray, most: int, bytes_per_edit: int):
    """Substrings to look up for lines at ``start``: yields (chosen lines, length
    of the indexed line, segment number, substring start, its length).  Those of
    the line's own segments are the index entries."""
    for shorter in range(most + 1):
        allowed = np.minimum(most, (length - shorter) // bytes_per_edit)
        for edits in range(max(shorter, 1), most + 1):
            of = np.flatnonzero(allowed == edits)
            indexed = length[of] - shorter
            size, longer = indexed // (edits + 1), indexed % (edits + 1)
            for i in range(edits + 1):
                size_i = size + (i >= edits + 1 - longer)
                place = size * i + np.maximum(0, i - (edits + 1 - longer))
                for move in range(-i, i + 1):
                    if abs(move - shorter) <= edits - i:
                        fits = (place + move >= 0) & (place + move + size_i <= length[of]) & (size_i > 0)
                        yield of[fits], indexed[fits], i, (start[of] + place + move)[fits], size_i[fits]


def _sign(most: int, bytes_per_edit: int, rows: int = 1 << 19):
    def sign(batches):
        keys, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in slices(batches, "text", _SLICE):
            lines = _Lines(batch.column("text"))
            _, one = np.unique(lines.id, return_index=True)
            one = one[(lines.end - lines.start)[one] >= bytes_per_edit]
            start, length, item = lines.start[one], (lines.end - lines.start)[one], lines.id[one]
            for at, indexed, i, begin, size in segments(start, length, most, bytes_per_edit):
                name = mix(indexed.astype(np.uint64) << np.uint64(8) | np.uint64(i))
                keys.append(mix(lines.hash(begin, begin + size) ^ name).view(np.int64))
                items.append(item[at])
            if sum(map(len, keys)) > rows:
                yield pa.record_batch(combined(np.concatenate(keys), np.concatenate(items)))
                keys, items = keys[:1], items[:1]
        yield pa.record_batch(combined(np.concatenate(keys), np.concatenate(items)))
    return sign


def _bodies(bytes_per_edit: int):
    """Distinct lines with their length and a parity sketch: 256 bits that tell
    which pairs of neighbouring bytes occur an odd number of times.  One edit
    changes at most four of them, three if it inserts or deletes a byte."""
    def bodies(batches):
        for batch in slices(batches, "text", _SLICE):
            lines = _Lines(batch.column("text"))
            _, one = np.unique(lines.id, return_index=True)
            one = one[(lines.end - lines.start)[one] >= bytes_per_edit]
            data = lines.data.tobytes()
            pair = (lines.data[:-1].astype(np.uint32) * np.uint32(257) + lines.data[1:]) * np.uint32(2654435761) >> np.uint32(24)
            spans = list(zip(lines.start[one].tolist(), lines.end[one].tolist(), strict=True))
            odd = np.array([np.bincount(pair[a: b - 1], minlength=256) & 1 for a, b in spans], np.uint8).reshape(-1, 256)
            sketch = pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(odd).view(np.int64)), 4).cast(pa.list_(pa.int64()))
            about = pa.StructArray.from_arrays([pa.array((lines.end - lines.start)[one]), sketch], names=["size", "sketch"])
            yield pa.record_batch({"id": pa.array(lines.id[one]), "about": about, "body": pa.array([data[a:b] for a, b in spans], pa.binary())})
    return bodies


def _may_match(most: int, bytes_per_edit: int):
    def near(p: Column, q: Column) -> Column:
        longer = F.abs(p["size"] - q["size"])
        differ = sum((F.bit_count(p["sketch"][i].bitwiseXOR(q["sketch"][i])) for i in range(4)), F.lit(0))
        edits = F.least(F.lit(most), F.floor(F.least(p["size"], q["size"]) / bytes_per_edit))
        return (longer <= edits) & (differ <= 4 * edits - longer)
    return near


def within(a: bytes, b: bytes, most: int) -> bool:
    """Whether a and b are at most ``most`` single-byte edits apart.

    Word d holds, as bits, the diagonals on which d edits suffice so far; a byte
    of b moves all diagonals at once.
    """
    if abs(len(a) - len(b)) > most:
        return False
    band = (1 << 2 * most + 1) - 1
    where: dict[int, int] = {}
    for i, byte in enumerate(a):
        where[byte] = where.get(byte, 0) | 1 << i + most
    reach = [(1 << most + d + 1) - (1 << most) & band for d in range(most + 1)]
    for j, byte in enumerate(b):
        same = where.get(byte, 0) >> j & band
        before = after = 0
        for d, now in enumerate(reach):
            after = (now & same | before | before >> 1 | after << 1) & band
            before, reach[d] = now, after
        if not after:
            return False
    return bool(reach[most] >> len(a) - len(b) + most & 1)


def _verify(most: int, bytes_per_edit: int):
    def verify(batches):
        for batch in slices(batches, "x", 1 << 20):
            alike = [within(x, y, min(most, min(len(x), len(y)) // bytes_per_edit)) for x, y in zip(*(batch.column(c).to_pylist() for c in ("x", "y")), strict=True)]
            yield pa.record_batch([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(alike, pa.bool_()))
    return verify


def _occurrences(batches):
    for batch in slices(batches, "text", _SLICE):
        lines = _Lines(batch.column("text"))
        data = lines.data.tobytes()
        use = np.array([i for i, (a, b) in enumerate(zip(lines.start.tolist(), lines.end.tolist(), strict=True))
                        if not data[a:b].isspace() and a < b], np.int64)
        of = lines.text[use]
        yield pa.record_batch({"doc": batch.column("doc").to_numpy()[of], "tag": batch.column("tag").to_numpy()[of],
                               "line": lines.number[use], "id": lines.id[use], "size": (lines.end - lines.start)[use]})


def _without(text: str):
    """Drop the lines numbered in ``gone`` from the column ``text``."""
    def cut(batches):
        for batch in slices(batches, text):
            new = []
            for t, gone in zip(batch.column(text).to_pylist(), batch.column("gone").to_pylist(), strict=True):
                drop = set(gone or ())
                new.append("\n".join(x for i, x in enumerate(t.split("\n")) if i not in drop) if drop and t is not None else t)
            names = [c for c in batch.schema.names if c != "gone"]
            yield pa.record_batch([pa.array(new, pa.string()) if c == text else batch.column(c) for c in names], names=names)
    return cut


def remove_repeated_lines(docs: DataFrame, edits: int = 2, copies: int | None = None, bytes_per_edit: int = 12,
                          repeated_bytes: int = 40) -> DataFrame:
    """Documents without the lines that the corpus repeats.

    Two lines are linked if one byte edit for every ``bytes_per_edit`` bytes of the
    shorter line, and at most ``edits``, turns one into the other; links make groups.
    Of a group whose further places hold at least ``repeated_bytes`` bytes (places times
    its longest line), only the first place (smallest doc_id, then line) stays: a long
    line goes when it is found again, a short one, which may recur by chance, when it is
    found again and again.  With ``copies``, groups found in more places than that are
    thinned instead.  Blank lines always stay.

    Returns all columns of ``docs`` with the new ``text``, and ``removed_lines``;
    a column of that name is replaced.  A null text stays null.  Rows that repeat a
    document (id and text) count as further places, and get the same result; rows
    without an id come last.
    """
    names = [c for c in docs.columns if c != "removed_lines"]
    docs = docs.select(F.struct(*names).alias("row"), F.coalesce("doc_id", F.lit(_LAST)).alias("doc"),
                       F.xxhash64("text").alias("tag"))
    texts = docs.select("doc", "tag", F.col("row.text").alias("text"))
    groups = similar_groups(
        texts.select("text").mapInArrow(_sign(edits, bytes_per_edit), ROWS),
        lambda ids: (texts.select("text").mapInArrow(_bodies(bytes_per_edit), "id long, about struct<size: long, sketch: array<long>>, body binary")
                     .join(ids, "id", "left_semi").dropDuplicates(["id"])),
        _may_match(edits, bytes_per_edit), lambda pairs: pairs.mapInArrow(_verify(edits, bytes_per_edit), "a long, b long"))
    places = kept(texts.mapInArrow(_occurrences, "doc long, tag long, line long, id long, size long")
                  .join(groups, "id", "left").select("doc", "tag", "line", "size", F.coalesce("component", "id").alias("group")), "places")
    repeated = (F.col("n") - 1) * F.col("size") >= repeated_bytes if copies is None else F.col("n") > copies
    often = (places.groupBy("group").agg(F.count("*").alias("n"), F.min(F.struct("doc", "tag", "line")).alias("first"),
                                         F.max("size").alias("size"))
             .where(repeated).select("group", "first"))
    gone = (places.join(often, "group").where(F.struct("doc", "tag", "line") != F.col("first"))
            .groupBy("doc", "tag").agg(F.collect_set("line").alias("gone")))
    # Columns travel under plain numbers, as ``docs`` may use any names.
    carried = {c: f"c{i}" for i, c in enumerate(names)}
    rows = docs.join(gone, ["doc", "tag"], "left").select(
        *(F.col("row")[c].alias(k) for c, k in carried.items()),
        F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("removed_lines"), "gone")
    return (rows.mapInArrow(_without(carried["text"]), rows.drop("gone").schema)
            .select(*(F.col(k).alias(c) for c, k in carried.items()), "removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents after line dedup: doc_id, text, removed_lines."""
    return remove_repeated_lines(read(spark, tables_dir, "documents")).select("doc_id", "text", "removed_lines")
