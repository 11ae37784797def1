"""Chunked encoding equals encoding at once, and decoding gives the text back."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from turnscribe.llm import chunked_bpe
from turnscribe.llm.chunked_bpe import ChunkedEncoder, decode_ids, encode_text, encode_texts, round_trip

PIECES = ["word", " and", "  ", "\n", "\n\n", " \n ", "'s", "'", "'re", "l", "123", " 4", "!", "...", "é", "日本", "\t", "\x1c", " ", "x" * 40, " " * 30]


@pytest.mark.parametrize("threads", [1, 3])
def test_pieces_encode_like_the_whole(encoding, threads):
    pick = random.Random(threads)
    encode = ChunkedEncoder(encoding, chunk=48, overlap=16, threads=threads)
    for _ in range(400):
        text = "".join(pick.choice(PIECES) for _ in range(pick.randrange(120)))
        assert encode(text).tolist() == encoding.encode_ordinary(text), repr(text)


@pytest.mark.parametrize("text", ["x" * 5000, " " * 5000 + "y", "ab " * 3000, "\n" * 4000, "a" * 1000 + " b" * 1000])
def test_long_runs(encoding, text):
    assert ChunkedEncoder(encoding, chunk=64, overlap=20)(text).tolist() == encoding.encode_ordinary(text)


def test_white_space_beyond_the_splitter(encoding, monkeypatch):
    text = "a" + " " * 1_000_000 + "b"
    assert encoding.decode_bytes(ChunkedEncoder(encoding)(text).tolist()) == text.encode()
    monkeypatch.setattr(chunked_bpe, "LONG_SPACE", 3)
    monkeypatch.setattr(chunked_bpe, "LONG_SPACES", re.compile(r"[^\S\x1c-\x1f]{3,}"))
    pick = random.Random(8)
    for _ in range(2000):
        text = "".join(pick.choice(PIECES) for _ in range(pick.randrange(20)))
        assert encode_text(encoding, text).tolist() == encoding.encode_ordinary(text), repr(text)


def test_odd_rows(odd_documents, no_documents, encoding):
    got = round_trip(odd_documents, encoding).collect()
    texts = [r.text or "" for r in odd_documents.select("text").collect()]
    assert sorted(r.decoded_sha256 for r in got) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in texts)
    assert sorted(r.n_tokens for r in got) == sorted(len(encoding.encode_ordinary(t)) for t in texts)
    assert round_trip(no_documents, encoding).count() == 0


def test_bytes_are_joined_before_they_are_read(spark, encoding):
    docs = spark.createDataFrame([(1, "🙂日")], "doc_id long, text string")
    ids = encode_texts(docs, encoding, ["doc_id"])
    assert ids.first().ids == encoding.encode_ordinary("🙂日")
    assert decode_ids(ids, encoding, []).first().data == "🙂日".encode()
