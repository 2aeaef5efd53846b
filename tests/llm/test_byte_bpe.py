import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelens.llm.byte_bpe import SPLIT, ByteBPE, PerfectHash, _Pieces, decode, encode

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def bpe():
    return ByteBPE.from_file(RANKS)


@pytest.fixture(scope="module")
def reference(bpe):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=dict(zip(bpe.known, bpe.ids, strict=True)),
                             special_tokens={})


def ids_of(bpe, text):
    import regex
    return np.frombuffer(b"".join(map(_Pieces(bpe).__getitem__, regex.findall(SPLIT, text))), "<u4").tolist()


def test_perfect_hash_fills_every_slot():
    keys = [str(i * i).encode() for i in range(5000)]
    table = PerfectHash(keys)
    assert sorted(table.slots) == list(range(5000))
    assert [table.index(k) for k in keys] == list(range(5000))


@settings(max_examples=400, deadline=None)
@given(text=st.text(max_size=60))
def test_equals_tiktoken(bpe, reference, text):
    assert ids_of(bpe, text) == reference.encode_ordinary(text)


def test_hard_pieces(bpe, reference):
    rng = random.Random(3)
    for text in ["a" * 3000, "ab" * 999, " " * 50 + "x", "\u001c\u001d\u0085 ​ x", "don't we'll <|endoftext|>",
                 "".join(rng.choices("aeinst", k=2000)), "日本語のテキスト👩‍👩‍👧", "x\r\n\r\n  y \t"]:
        assert ids_of(bpe, text) == reference.encode_ordinary(text)


def test_frame_round_trip(spark, bpe, reference):
    rows = [(1, "Hello wörld\n"), (1, "Hello wörld\n"), (None, "x"), (3, None), (4, ""), (5, "lorem ipsum " * 20_000)]
    df = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, ids int")
    out = decode(encode(df, bpe), bpe).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded).decode()) for r in out) == sorted((str(d), t or "") for d, t in rows)
    assert all(np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(bytes(r.decoded).decode())
               and r.n_tokens == len(r.ids) // 4 for r in out)
    assert encode(df.limit(0), bpe).collect() == []


def test_needs_all_bytes():
    with pytest.raises(ValueError, match="256"):
        ByteBPE({b"a": 0})
