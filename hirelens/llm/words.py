"""Vectorised words of Arrow text columns.

A *word* is a longest run of bytes other than space and the ASCII controls
tab to carriage return.  Whole Arrow buffers are cut and hashed at once with
NumPy, so the cost is a few nanoseconds per byte and no Python object is made
per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
#: A fixed odd 64-bit number for each byte value; white space counts nothing.
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[_WHITE] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Words(NamedTuple):
    """Words of a text column, in order: where each starts and ends in
    ``data``, its 64-bit hash, and for text i its words
    ``first[i]:first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts; null is an empty text."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def words(texts: pa.Array, lower: bool = False, gaps: np.ndarray = _WHITE) -> Words:
    """Cut a text column into words; ``lower`` folds A-Z to a-z first.  ``gaps`` tells
    for each byte value whether it lies between words."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = ~gaps[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < at[1:]]  # texts next to each other share no word
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(at), np.int64))
    span = np.diff(np.append(start, n))
    length = np.add.reduceat(inside, start, dtype=np.int64)
    place = np.arange(n - start[0]) - np.repeat(start - start[0], span)
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(int(span.max()), _BASE)]), dtype=np.uint64)
    byte_code = np.where(gaps, np.uint64(0), _BYTE_CODE)
    code = np.add.reduceat(byte_code[data[start[0]:]] * power[place], start - start[0])
    return Words(data, start, start + length, mix(code + length.astype(np.uint64)), np.searchsorted(start, at))


def runs(code: np.ndarray, k: int, seed: int = 1) -> np.ndarray:
    """Hash of each k consecutive codes; one value per start, across texts too."""
    if len(code) < k:
        return np.zeros(0, np.uint64)
    base = np.uint64((0xD6E8FEB86659FD93 * (2 * seed + 1)) & 0xFFFFFFFFFFFFFFFF | 1)
    out = np.zeros(len(code) - k + 1, np.uint64)
    for i in range(k):
        out *= base
        out += code[i: i + len(out)]
    return mix(out)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of ``column``, or a
    single longer text, which bounds the memory of vectorised steps."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // most_bytes
        cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), batch.num_rows)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(a, b - a)


def sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each ``width`` neighbours."""
    out, done = x, 1
    while done < width and len(out) > 0:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Re-cut batches sorted by ``key`` so that rows of one key stay together.
    Only the rows of the key at a batch's end are held back."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        k = batch.column(key).to_numpy()
        if held and held[0].column(key)[0].as_py() != k[0]:
            yield _joined(held)
            held = []
        cut = int(np.searchsorted(k, k[-1]))
        if cut:
            yield _joined([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
