"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut by the tokenizer's split pattern.  A piece that is itself a
token is resolved by a minimal perfect hash over the vocabulary; any other
piece is merged from its bytes, lowest rank first and leftmost among equals,
with a heap of candidate merges over a linked list of its parts.  The tables are
bounded by the vocabulary and sent to the executors once.
"""

from __future__ import annotations

import base64
import os
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .tables import read
from .words import slices

#: How the byte-level vocabularies split a text into pieces.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces a worker remembers before it starts afresh; this bounds memory only.
_REMEMBERED = 200_000


class PerfectHash:
    """Minimal perfect hash of byte strings: n keys, n slots, no collision.

    Keys fall into buckets of about three; each bucket, largest first, gets the
    first displacement that puts its keys into free slots.  Buckets of one key
    name their slot directly, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        buckets: list[list[int]] = [[] for _ in range(n // 3 + 1)]
        codes = [xxh3_64_intdigest(k) for k in keys]
        for i, code in enumerate(codes):
            buckets[code % len(buckets)].append(i)
        self.shift = [0] * len(buckets)
        self.slots = [-1] * n
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            members = buckets[b]
            if len(members) < 2:
                break
            d = 0
            while True:
                at = {(codes[i] >> 20 ^ d * 0x9E3779B97F4A7C15) % n for i in members}
                if len(at) == len(members) and all(self.slots[s] < 0 for s in at):
                    break
                d += 1
            self.shift[b] = d
            for i in members:
                self.slots[(codes[i] >> 20 ^ d * 0x9E3779B97F4A7C15) % n] = i
        free = (s for s in range(n) if self.slots[s] < 0)
        for b, members in enumerate(buckets):
            if len(members) == 1:
                s = next(free)
                self.shift[b], self.slots[s] = -1 - s, members[0]

    def index(self, key: bytes) -> int:
        """The key's number in the list; any number for a string not in it."""
        code = xxh3_64_intdigest(key)
        d = self.shift[code % len(self.shift)]
        return self.slots[-1 - d if d < 0 else (code >> 20 ^ d * 0x9E3779B97F4A7C15) % len(self.slots)]


class ByteBPE:
    """A byte-level BPE vocabulary: token bytes by rank, and their perfect hash."""

    def __init__(self, tokens: dict[bytes, int]):
        if any(bytes([b]) not in tokens for b in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for each of the 256 bytes")
        self.known = list(tokens)
        self.ids = list(tokens.values())
        self.hash = PerfectHash(self.known)
        self.bytes_of = {i: t for t, i in tokens.items()}
        self.single = [self.known.index(bytes([b])) for b in range(256)]
        #: The token that two neighbouring tokens make, by both their ids.
        self.merged = {tokens[t[:k]] << 32 | tokens[t[k:]]: i for t, i in tokens.items()
                       for k in range(1, len(t)) if t[:k] in tokens and t[k:] in tokens}

    @classmethod
    def from_file(cls, path: str) -> ByteBPE:
        """Read a rank file: a token in base64 and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, filter(bytes.strip, lines))})

    def rank(self, piece: bytes) -> int:
        """The token's id, or -1 where the piece is no token."""
        i = self.hash.index(piece)
        return self.ids[i] if self.known[i] == piece else -1

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of a piece that is no token itself."""
        n, merged = len(piece), self.merged.get
        token = [self.ids[self.single[b]] for b in piece]
        after = list(range(1, n + 1))
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := merged(token[i] << 32 | token[i + 1])) is not None]
        heapify(heap)
        while heap:
            r, a, c = heappop(heap)
            b = after[a]
            if b < 0 or b >= n or after[b] != c:
                continue  # one of the two parts has been merged meanwhile
            token[a], after[a], after[b], before[c] = r, c, -1, a
            if c < n and (r := merged(token[a] << 32 | token[c])) is not None:
                heappush(heap, (r, a, after[c]))
            if a and (r := merged(token[before[a]] << 32 | token[a])) is not None:
                heappush(heap, (r, before[a], c))
        ids, a = [], 0
        while a < n:
            ids.append(token[a])
            a = after[a]
        return ids

    def encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.rank(data)
        return np.array([whole] if whole >= 0 else self.merge(data), "<u4").tobytes()


class _Pieces(dict):
    """Packed ids of the pieces met lately."""

    def __init__(self, bpe: ByteBPE):
        self.bpe = bpe

    def __missing__(self, piece: str) -> bytes:
        ids = self.bpe.encode_piece(piece)
        if len(piece) <= 64:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def encode(docs: DataFrame, tokenizer: ByteBPE, split: str = SPLIT) -> DataFrame:
    """Token ids of every whole text.

    Takes ``doc_id`` and ``text``, one row out for each row in, and returns
    (doc_id, n_tokens, ids); ``ids`` packs the ids as little-endian unsigned
    32-bit integers (``numpy.frombuffer(ids, "<u4")``).  A null text counts as
    empty and has no ids.  No special tokens are added or recognised.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # bounded by the vocabulary

    def run(batches):
        find = regex.compile(split).findall
        known = _Pieces(shared.value)
        for batch in slices(batches, "text"):
            ids = [b"".join(map(known.__getitem__, find(t))) if t else b"" for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "n_tokens": np.array([len(x) // 4 for x in ids], np.int64),
                                   "ids": pa.array(ids, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(tokens: DataFrame, tokenizer: ByteBPE) -> DataFrame:
    """Adds ``decoded``, the bytes that packed ``ids`` stand for, to the rows
    of :func:`encode`.  An id outside the vocabulary raises ``KeyError``."""
    shared = tokens.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        of = shared.value.bytes_of.__getitem__
        for batch in batches:
            texts = [b"".join(map(of, np.frombuffer(x, "<u4").tolist())) for x in batch.column("ids").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": batch.column("n_tokens"),
                                   "ids": batch.column("ids"), "decoded": pa.array(texts, pa.binary())})

    return (tokens.select("doc_id", "n_tokens", "ids")
            .mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents encoded and decoded again: doc_id, n_tokens and the
    SHA-256 of the ids and of the decoded bytes."""
    bpe = ByteBPE.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return (decode(encode(read(spark, tables_dir, "documents"), bpe), bpe)
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
