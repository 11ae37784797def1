"""Wavelet matrices against plain arrays, and shard files read back."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from turnscribe.llm.token_shards import TOKENIZER_FILE, WordwiseEncoder, read_token_shards, unpack_shard, write_token_shards
from turnscribe.llm.wavelet import WaveletMatrix


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    t.encode_special_tokens = True
    return t


@pytest.mark.parametrize("tokens", [[], [0], [5, 5, 5], list(range(70)) * 3, np.random.default_rng(1).integers(0, 90_000, 150_000).tolist()])
def test_matrix(tokens):
    m = WaveletMatrix.from_bytes(WaveletMatrix.build(np.array(tokens, dtype=np.uint32)).to_bytes())
    assert m.tokens().tolist() == tokens
    a = np.array(tokens)
    for i in range(0, len(tokens), max(1, len(tokens) // 50)):
        token, where = tokens[i], np.flatnonzero(a == tokens[i])
        assert m[i] == token and m.count(token) == len(where) and m.count(token, i) == (a[:i] == token).sum()
        assert [m.find(token, k) for k in (0, len(where) - 1)] == [where[0], where[-1]]
    assert m.count(1 << 20) == 0
    with pytest.raises(ValueError):
        m.find(1 << 20)


TEXTS = ["", " ", "a  b", "a b\n c", " lead", "trail ", "x\u00a0 y", "it's  we'll", "<|endoftext|> a <|endoftext|>", "é  日本 🙂\t z",
         "One.\nTwo,\n\nthree!?\n", "it's 5.0% of x_y (we'll) a'street 'quoted' \n\tend.", "\n", "a \nb", "ª. ½. ß, Ж. 日. ...", "a\r\nb.\n"]


@pytest.mark.parametrize("texts", [*([t] for t in TEXTS), TEXTS, TEXTS[::-1]])
def test_wordwise_encoding(tokenizer, texts):
    encode = WordwiseEncoder(tokenizer, remember=2)
    wanted = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        ids, lengths = encode(pa.array(texts))
        assert ids.tolist() == sum(wanted, []) and lengths.tolist() == list(map(len, wanted))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(st.sampled_from("aé'sZ7 ²\n\t.,!\u00a0日ʼ"), max_size=30), min_size=1, max_size=5))
def test_wordwise_encoding_of_any_text(tokenizer, texts):
    ids, _ = WordwiseEncoder(tokenizer)(pa.array(texts))
    assert ids.tolist() == [i for t in texts for i in tokenizer.encode(t, add_special_tokens=False).ids]


def test_files(odd_documents, no_documents, tokenizer, scratch):
    shards = write_token_shards(odd_documents, tokenizer, f"file://{scratch}/odd", shard_tokens=50)
    got = sorted(read_token_shards(shards).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in odd_documents.collect()), key=lambda d: (d is not None, d or 0))
    wanted = sorted(zlib.crc32(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], dtype="<u4")) for r in odd_documents.collect())
    assert sorted(r.ids_crc32 for r in got) == wanted
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    listed = sorted(shards.collect(), key=lambda r: (r.part, r.seq))
    assert sorted(os.listdir(f"{scratch}/odd")) == [os.path.basename(r.path) for r in listed]
    with open(listed[0].path.removeprefix("file://"), "rb") as f:
        ids, lengths, matrix = unpack_shard(f.read())
    assert ids[0] is None and matrix[int(lengths[0]) - 1] == 2
    assert read_token_shards(write_token_shards(no_documents, tokenizer, f"{scratch}/none")).count() == 0
