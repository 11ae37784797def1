"""Cheapest repairs against a search over all edits; all turns are made up."""

from __future__ import annotations

import random
import re
from functools import lru_cache

import pytest

from turnscribe.llm import conversation_repair as C

FAULTS = (None, "blank", "duplicate", "truncated")


def cheapest(turns: tuple[tuple[str, str | None], ...]) -> tuple[int, str]:
    """By trying every edit of every turn and up to two insertions between turns."""
    @lru_cache(None)
    def rest(k: int, roles: str) -> tuple[int, str]:
        """``roles`` holds the last two roles at most: an allowed ending depends on no more."""
        found = []
        for inserted in ("", "u", "a", "ua", "au"):
            now = roles + inserted
            if not all(ok(now[:i]) for i in range(len(roles), len(now) + 1)):
                continue
            price, letters = 5 * len(inserted), "I" * len(inserted)
            if k == len(turns):
                if re.fullmatch("(s?(ua)+)?", now):
                    found.append((price, letters))
                continue
            role, fault = turns[k]
            options = [("D", 2, "")]
            if fault not in ("blank", "duplicate"):
                short = 5 * (fault == "truncated")
                options += [("K", short, role or "?"), ("R", 1 + short, "u"), ("R", 1 + short, "a")]
            for letter, cost, new in options:
                if ok(now + new):
                    tail = rest(k + 1, shortened(now + new))
                    found.append((price + cost + tail[0], letters + letter + tail[1]))
        return min(found, default=(10**9, ""))

    return rest(0, "")


def ok(roles: str) -> bool:
    return re.fullmatch("s?(ua)*u?", roles) is not None


def shortened(roles: str) -> str:
    return roles if len(roles) < 5 else re.sub("^(s?)(ua)+(ua)", r"\1\3", roles)


def audit(turns) -> tuple[int, str]:
    conversation = C.Conversation(C.Search())
    for k, (role, fault) in enumerate(turns):
        conversation.add(k, role, "text", fault)
    rows = list(conversation.repaired())
    assert re.fullmatch("(s?(ua)+)?", "".join(r[4][0] for r in rows if r[1] != "D"))
    assert [r[0] for r in rows if r[1] != "I"] == list(range(len(turns)))
    return sum(C.price(r[1], r[2]) for r in rows), "".join(r[1] for r in rows)


def test_cheapest_and_first_in_the_alphabet():
    pick = random.Random(5)
    for _ in range(4000):
        turns = tuple((pick.choice("uuuaaast"), pick.choice((None, None, *FAULTS))) for _ in range(pick.randint(0, 9)))
        assert audit(turns) == cheapest(turns), turns


def test_long_conversations_go_to_disk(monkeypatch):
    """The same edits whether pointers and turns are held in memory or on disk, in many blocks."""
    pick = random.Random(6)
    turns = [(pick.choice("uas"), pick.choice(FAULTS)) for _ in range(5000)]
    held = audit(turns)
    monkeypatch.setattr(C, "HELD_BYTES", 64)
    assert audit(turns) == held


def test_reports(spark):
    rows = [
        (1, None, "system", "Be brief."), (1, 0, "user", "Hi?"), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."), (1, 4, "user", " \t"),
        (2, 7, "user", "Why"), (2, 8, "assistant", "So."), (3, None, None, None), (None, 1, "user", "Nobody?"), (None, 2, "assistant", "No.\n"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r.conv_id: r for r in C.repair_reports(C.repair_conversations(turns)).collect()}
    first = {"gaps": 2, "blank": 1, "duplicate": 1, "truncated": 0, "illegal": 1, "cost": 4, "audit": "KKKDD"}
    assert {k: got[1][k] for k in first} == first
    assert (got[2].truncated, got[2].cost, got[2].audit) == (1, 4, "DD")
    assert (got[3].blank, got[3].audit, got[3].gaps) == (1, "D", 0)
    assert (got[None].cost, got[None].audit) == (0, "KK")
    repaired = C.repair_conversations(turns)
    assert [tuple(r) for r in repaired.where("conv_id = 2 AND edit <> 'D'").select("role", "text").collect()] == []
    assert C.repair_reports(C.repair_conversations(turns.limit(0))).count() == 0


@pytest.mark.parametrize("batch_rows", [1, 4096])
def test_batches_do_not_matter(spark, monkeypatch, batch_rows):
    monkeypatch.setattr(C, "BATCH_ROWS", batch_rows)
    rows = [(c, t, "user" if (t + c) % 3 else "assistant", f"turn {t % 7}{'.' * (t % 5 > 0)}") for c in range(20) for t in range(c * 3)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for conv, total in C.repair_conversations(turns).where("edit <> 'I'").groupBy("conv_id").count().collect():
        assert total == 3 * conv
