"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from turnscribe.llm.phrase_trees import collocations, grouped, phrase_counts


def counted(rows, longest) -> dict[str, Counter]:
    seen = defaultdict(Counter)
    for lang, text in rows:
        own = seen[lang or "und"]
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            own[""] += len(words)
            own.update(" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return seen


def by_hand(rows, top, least, longest=5) -> set:
    out = set()
    for lang, seen in counted(rows, longest).items():
        several = {p: a for p, a in seen.items() if " " in p and a >= least}
        ranked = []
        for phrase, a in several.items():
            if any(seen[q] >= a and f" {phrase} " in f" {q} " and q != phrase for q in several):
                continue
            words = phrase.split(" ")
            cuts = [(seen[" ".join(words[:k])], seen[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * seen[""] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked.append((-score, -a, phrase.encode(), l, r))
        out |= {(lang, k + 1, p.decode(), -a, l, r, seen[""], -s) for k, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])}
    return out


def made_up(seed: int) -> list[tuple[str | None, str | None]]:
    """Short words with a skewed frequency, odd bytes inside words, and phrases that recur."""
    pick = random.Random(seed)
    words = ["a", "A", "b", "é", "a\x00", "a\x01", "\x00", "ab", "\x1f", "ß", *(f"w{k}" for k in range(30))]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", "? "]
    phrases = ["new york city", "as soon as possible", "b a b a b"]
    rows = []
    for _ in range(300):
        text = "".join(pick.choice(phrases if pick.random() < 0.1 else words[:pick.randint(2, len(words))]) + pick.choice(gaps) for _ in range(pick.randint(0, 40)))
        rows.append((pick.choice(["en", "en", "en", "de", None]), text))
    return [*rows, ("en", None), ("xx", ""), (None, None)]


@pytest.mark.parametrize(("counters", "budget"), [(1 << 16, 1 << 25), (1 << 8, 40)])
def test_like_counting_every_phrase(spark, counters, budget):
    """Few counters prune nothing, and a small budget makes many groups and splits frequent pairs."""
    rows = made_up(counters)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    for least in (2, 5):
        got = collocations(docs, top=50, least=least, counters=counters, budget=budget)
        assert {tuple(r) for r in got.collect()} == by_hand(rows, 50, least)


def test_counts_of_a_long_text_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr("turnscribe.llm.phrase_trees.PARSED_BYTES", 64)
    monkeypatch.setattr("turnscribe.llm.phrase_trees.HELD_SUFFIXES", 10)
    rows = [("en", "one two three. " * 500)] * 3 + [("en", "unbroken words without any stop " * 50)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    want = {p: n for p, n in counted(rows, 5)["en"].items() if n >= 40 or p == ""}
    assert {r.phrase: r.seen for r in phrase_counts(docs, least=40, counters=1 << 12).collect()} == want


def test_scores_beyond_64_bits(spark, monkeypatch):
    """A million million words would overflow a long; the counts are given instead of made."""
    a, n = 10**10, 10**13
    rows = [("en", "", n), ("en", "x", a), ("en", "y", a + 3), ("en", "x y", a)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, seen long")
    monkeypatch.setattr("turnscribe.llm.phrase_trees.phrase_counts", lambda *_: counts)
    assert [tuple(r) for r in collocations(counts).collect()] == [("en", 1, "x y", a, a, a + 3, n, 1000 * a * n // (a * (a + 3)))]


def test_groups_hold_the_budget():
    group, split = grouped(np.array([3, 4, 5, 30, 1, 9, 0, 2]), 10)
    assert group.tolist() == [0, 0, 1, 2, 5, 5, 5, 6] and split.tolist() == [1, 1, 1, 3, 1, 1, 1, 1]


def test_odd_rows(odd_documents, no_documents):
    got = {(r.lang, r.phrase): r.a for r in collocations(odd_documents, least=3).collect()}
    assert ("en", "the quick brown fox jumps") in got and got["en", "word word word word word"] == 59_996
    assert collocations(no_documents).count() == 0
