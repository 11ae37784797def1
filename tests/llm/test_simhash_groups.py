"""Fingerprints by their definition, the masks' guarantee, and groups against all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from turnscribe.llm.components import connected_components
from turnscribe.llm.simhash_groups import covering_masks, fingerprint_links, near_duplicate_groups, signed, simhash, without_near_duplicates


def groups_by_hand(pairs, nodes) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("text", ["", "one", "A b C d e", "x " * 9, "Ünï code ÄÖ words stay as they are"])
def test_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    assert simhash(text) == signed(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_masks_leave_every_choice_untouched_somewhere(radius):
    masks = covering_masks(radius)
    pick = random.Random(radius)
    choices = list(combinations(range(64), radius)) if radius < 3 else [pick.sample(range(64), radius) for _ in range(20_000)]
    assert all(any(not m & sum(1 << p for p in c) for m in masks) for c in choices)


@pytest.mark.parametrize("largest", [1 << 16, 3])
def test_links_connect_like_all_pairs(spark, largest):
    """Clusters, chains and scattered values; a small ``largest`` sends most buckets through the finer split."""
    pick = random.Random(1)
    prints = {pick.getrandbits(64) for _ in range(150)}
    for _ in range(8):
        value = pick.getrandbits(64)
        for _ in range(25):
            value ^= sum(1 << p for p in pick.sample(range(64), pick.randint(1, 5)))
            prints.add(value)
    prints = sorted(prints)
    near = [(a, b) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    wanted = groups_by_hand(near, range(len(prints)))
    rows = spark.createDataFrame([(i, signed(p)) for i, p in enumerate(prints)], "id long, print long")
    got = {r.id: r.component for r in connected_components(fingerprint_links(rows, 4, largest)).collect()}
    assert {i: got.get(i, i) for i in range(len(prints))} == wanted


def test_components_of_chains_and_hubs(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(5, k) for k in range(200, 260)] + [(9, 9), (3, 5), (None, 4)]
    links = spark.createDataFrame(pairs, "id long, linked long")
    wanted = groups_by_hand([p for p in pairs if None not in p and p[0] != p[1]], {n for p in pairs if None not in p for n in p} - {9})
    assert {r.id: r.component for r in connected_components(links).collect()} == wanted
    assert connected_components(links.limit(0)).count() == 0


def test_odd_rows(odd_documents, no_documents):
    groups = near_duplicate_groups(odd_documents)
    assert groups.count() == odd_documents.count()
    assert {r.group for r in groups.where("doc_id IN (1, 2)").collect()} == {1}
    assert groups.where("doc_id IN (3, 4, 5)").select("group").distinct().count() == 1
    kept = without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 1 in ids and 2 not in ids and ids.count(3) == 1 and 4 not in ids and ids.count(None) == 1
    assert ids.count(10) == 2  # unlike texts that share an id
    assert near_duplicate_groups(no_documents).count() == 0 and without_near_duplicates(no_documents).count() == 0


def test_stage_keeps_one_of_each_group(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("text number "), (F.col("id") % 30).cast("string"), F.lit(" with more words behind it")).alias("text"))
    assert sorted(r.doc_id for r in without_near_duplicates(docs, radius=0).collect()) == list(range(30))
