"""Estimated likeness against the true share of common shingles."""

from __future__ import annotations

import random

import pytest

from turnscribe.llm.bin_minhash import BinSketcher, fingerprints, likeness, likenesses


def true_likeness(a: str, b: str) -> float:
    x, y = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.split(), b.split()))
    return len(x & y) / len(x | y)


@pytest.mark.parametrize("length", [6, 30, 400, 5000])
def test_likeness(length):
    pick, sketch, errors = random.Random(length), BinSketcher(), []
    for _ in range(30):
        words = [str(pick.random()) for _ in range(length)]
        cut = pick.randrange(length)
        a, b = " ".join(words), " ".join([*words[:cut], *(str(pick.random()) for _ in range(length - cut))])
        errors.append(abs(likeness(sketch(a), sketch(b)) - true_likeness(a, b)))
    assert max(errors) < 0.16 and sum(errors) / len(errors) < 0.05


def test_white_space_does_not_count():
    sketch = BinSketcher()
    assert sketch("a b  c\nd e f") == sketch(" a b c d e f ") != sketch("ab c d e f")
    assert likeness("", "") == 1 and likeness("", sketch("a")) == 0 == likeness(sketch("a"), "")


def test_odd_rows(odd_documents, no_documents):
    prints = fingerprints(odd_documents, ["doc_id"], {"text": "mark"})
    assert prints.count() == odd_documents.count()
    assert prints.where("doc_id IN (1, 2)").select("mark").distinct().count() == 1
    assert {r.mark for r in prints.where("doc_id IN (3, 4, 5)").collect()} == {""}
    assert {r.same for r in likenesses(prints, ["doc_id"], {"same": ("mark", "mark")}).collect()} == {1.0}
    assert fingerprints(no_documents, ["doc_id"], {"text": "mark"}).count() == 0
