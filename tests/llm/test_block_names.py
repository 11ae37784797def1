"""Groups of equal texts against grouping by the text itself."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from turnscribe.llm.block_names import exact_groups


def solid(text) -> str:
    return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")


def by_hand(rows) -> set:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[solid(text)].append((-len(text or ""), doc_id))
    best = {key: min(members)[1] for key, members in groups.items()}
    digest = lambda key: hashlib.sha256(key.encode()).hexdigest()
    return {(doc_id, best[solid(text)], len(groups[solid(text)]), doc_id == best[solid(text)], digest(solid(text))) for doc_id, text in rows}


@pytest.mark.parametrize("known_bytes", [1 << 20, 5])
def test_like_grouping_by_text(spark, known_bytes):
    """Small blocks send texts through several steps; texts share beginnings, ends and middles."""
    pick = random.Random(3)
    parts = ["ab cd", "abcd", "é\tü", "xyz" * 5, "x", " ", "ab", "cd\n"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(400)] + ["same long text " * 40] * 60 + [None, "", "\t"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = exact_groups(docs, block_bytes=4, known_bytes=known_bytes)
    assert {tuple(r) for r in got.collect()} == by_hand(rows) and got.count() == len(rows)


def test_odd_rows(odd_documents, no_documents):
    got = exact_groups(odd_documents, ["doc_id", "lang", "size", "key"]).collect()
    assert len(got) == odd_documents.count()
    groups = defaultdict(list)
    for r in got:
        groups[r.text_sha256].append(r)
    assert all(sum(r.kept for r in g) == 1 and {r.group_size for r in g} == {len(g)} and len({r.keep_id for r in g}) == 1 for g in groups.values())
    assert {r.keep_id for r in got if r.doc_id in (1, 2)} == {1}
    assert {r.keep_id for r in got if r.doc_id in (3, 4, 5)} == {5}
    assert exact_groups(no_documents).count() == 0
