"""Repairs the turn structure of conversations with the cheapest edits.

A repaired conversation is empty or has an optional system turn followed by user and assistant
turns in alternation. Turns are kept, given another role, deleted or inserted, each at a price. The
turns of a conversation stream through one task in order; the search keeps only the best way
into each of four states, and for every turn a two-byte pointer back. Pointers and turns go to
disk when a conversation is long, so memory does not grow with it.
"""

from __future__ import annotations

import hashlib
import pickle
from array import array
from collections.abc import Iterator
from io import StringIO
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

# The price of every edit, and of leaving a turn in that breaks off before a sentence end.
RENAME, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5

# States of the repaired conversation so far: nothing, a system turn, a user turn that waits for its
# answer, an answered one. NEXT[state] says which role initials may follow and where they lead.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
NEXT = ({"s": SYSTEM, "u": ASKED}, {"u": ASKED}, {"a": ANSWERED}, {"u": ASKED})
WHOLE = (EMPTY, ANSWERED)
ROLES = {"u": "user", "a": "assistant"}
INITIALS = frozenset("sua")

# Bytes of one conversation's turns or pointers held in memory.
HELD_BYTES = 1 << 22

# Result rows sent on at a time.
BATCH_ROWS = 4_096


def price(edit: str, fault: str | None) -> int:
    return {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[edit] + CUT_SHORT * (edit in "KR" and fault == "truncated")


def insertions(state: int, most: int = 2) -> list[tuple[int, int]]:
    """How many turns may be inserted from ``state``, and the state after them."""
    out = [(0, state)]
    for count in range(1, most + 1):
        state = next(NEXT[state][r] for r in "ua" if r in NEXT[state])
        out.append((count, state))
    return out


class Search:
    """The cheapest edits of one turn after another, ties to the alphabetically first letters.

    A position is the cost of the best way into each state, less the lowest, and the
    alphabetical order of these ways. There are few positions, so the step from each for each
    kind of turn is worked out once. Ways into different states always differ before either ends,
    since every way has one letter for each turn and ends with one; so their order never changes.
    """

    def __init__(self):
        self.positions = {((0, None, None, None), (0,)): 0}
        self.listed = list(self.positions)
        self.steps: dict[tuple, tuple[int, int]] = {}
        self.pointers: list[tuple] = []

    def step(self, position: int, role: str, fault: str | None) -> tuple[int, int]:
        """The next position and the number of the pointers back."""
        role = role if role in INITIALS else ""
        key = position, role, fault
        if key not in self.steps:
            costs, order = self.listed[position]
            best: dict[int, tuple] = {}
            for rank, state in enumerate(order):
                for count, after in insertions(state):
                    for letter, cost, to in self.edits(after, role, fault):
                        way = costs[state] + count * INSERT + cost, rank, "I" * count + letter, state
                        best[to] = min(way, best.get(to, way))
            low = min(way[0] for way in best.values())
            following = tuple(best[s][0] - low if s in best else None for s in range(4)), tuple(sorted(best, key=lambda s: best[s][1:3]))
            if following not in self.positions:
                self.positions[following] = len(self.listed)
                self.listed.append(following)
            self.pointers.append(tuple(best[s][2:] if s in best else None for s in range(4)))
            self.steps[key] = self.positions[following], len(self.pointers) - 1
        return self.steps[key]

    @staticmethod
    def edits(state: int, role: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
        """Letter, cost and next state of what can be done with a turn."""
        yield "D", price("D", fault), state
        if fault not in ("blank", "duplicate"):
            if role in NEXT[state]:
                yield "K", price("K", fault), NEXT[state][role]
            yield from (("R", price("R", fault), NEXT[state][r]) for r in ROLES if r in NEXT[state])

    def end(self, position: int) -> tuple[int, int]:
        """The last state of the best way, and the number of insertions that close it."""
        costs, order = self.listed[position]
        ways = [(costs[s] + n * INSERT, rank, n, s) for rank, s in enumerate(order) for n, to in insertions(s) if to in WHOLE]
        _, _, count, state = min(ways)
        return state, count


class Conversation:
    """Turns of one conversation and the pointers of its search, on disk beyond ``HELD_BYTES``."""

    def __init__(self, search: Search):
        self.search, self.position, self.size = search, 0, 0
        self.turns, self.pointers = SpooledTemporaryFile(HELD_BYTES), SpooledTemporaryFile(HELD_BYTES)

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        self.position, pointer = self.search.step(self.position, role[:1], fault)
        self.size += 1
        self.pointers.write(pointer.to_bytes(2, "little"))
        pickle.dump((turn, role, text, fault), self.turns)

    def letters(self) -> Iterator[str]:
        """The edits of every turn in order, with insertions before it, then those at the end.

        Pointers are followed from the end, block by block; each is overwritten by the state
        that the best way comes from, and a second pass reads them forwards.
        """
        state, closing = self.search.end(self.position)
        chunk = HELD_BYTES // 4
        for start in range((2 * self.size - 1) // chunk * chunk, -1, -chunk) if self.size else ():
            self.pointers.seek(start)
            block = array("H", self.pointers.read(min(chunk, 2 * self.size - start)))
            for i in range(len(block) - 1, -1, -1):
                before = self.search.pointers[block[i]][state][1]
                block[i] = block[i] * 4 + state
                state = before
            self.pointers.seek(start)
            self.pointers.write(block.tobytes())
        self.pointers.seek(0)
        for _ in range(0, 2 * self.size, chunk):
            for x in array("H", self.pointers.read(chunk)):
                yield self.search.pointers[x >> 2][x & 3][0]
        yield "I" * closing

    def repaired(self) -> Iterator[tuple]:
        """``turn``, ``edit``, ``fault``, ``was_role``, ``role`` and ``text`` of every turn and insertion."""
        state = EMPTY
        letters = self.letters()
        first = next(letters)
        self.turns.seek(0)
        for k in range(self.size + 1):
            edits = first if k == 0 else next(letters)
            turn, role, text, fault = pickle.load(self.turns) if k < self.size else (None,) * 4
            for edit in edits:
                now = role if edit == "K" else ROLES["a" if state == ASKED else "u"]
                if edit != "D":
                    state = NEXT[state][now[:1]]
                yield (None, edit, None, None, now, "") if edit == "I" else (turn, edit, fault, role, None if edit == "D" else now, text)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn of ``conv_id, turn, role, text`` with its edit, and the inserted turns.

    Returns ``conv_id``, ``turn``, ``edit`` (``K`` kept, ``R`` given another role, ``D`` deleted,
    ``I`` inserted), ``fault`` (``blank``, ``duplicate`` of an earlier turn, ``truncated`` before a
    sentence end, or null), ``was_role``, and ``role`` and ``text`` after the repair (no role where deleted). Blank
    and repeated turns are always deleted. Turns follow their number, null first, ties by role
    and text; a null role or text is empty, and rows without ``conv_id`` form one conversation. The rows of a
    conversation follow each other in order within one partition.
    """
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                 F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # One shuffle by conversation serves both the search for repeated turns and the ordered pass.
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "again"]
    dealt = turns.repartition("conv_id").withColumn("again", again).sortWithinPartitions(*order)
    types = {"conv_id": pa.int64(), "turn": pa.int64(), "edit": pa.string(), "fault": pa.string(), "was_role": pa.string(),
             "role": pa.string(), "text": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search()

        def finished() -> Iterator[pa.RecordBatch]:
            rows = []
            for row in conversation.repaired():
                rows.append((current, *row))
                if len(rows) == BATCH_ROWS:
                    yield batch(rows)
                    rows = []
            if rows:
                yield batch(rows)

        current, conversation = None, None
        for b in batches:
            for conv, turn, role, text, copy in zip(*(b.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "again"))):
                if conversation is None or conv != current:
                    if conversation:
                        yield from finished()
                    current, conversation = conv, Conversation(search)
                solid = text.rstrip(WHITE_SPACE)
                fault = "blank" if not solid else "duplicate" if copy else None if solid[-1] in SENTENCE_ENDS else "truncated"
                conversation.add(turn, role, text, fault)
        if conversation:
            yield from finished()

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types.values())], names=list(types))

    return dealt.mapInArrow(run, "conv_id bigint, turn bigint, edit string, fault string, was_role string, role string, text string")


class Report:
    """What was found in one conversation and done to it, turn by turn."""

    def __init__(self):
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.audit, self.digest, self.begun = StringIO(), hashlib.sha256(), False
        self.role = self.turn = None

    def add(self, turn: int | None, edit: str, fault: str | None, was_role: str | None, role: str | None, text: str) -> None:
        self.audit.write(edit)
        self.counts["cost"] += price(edit, fault)
        if fault:
            self.counts[fault] += 1
        if edit != "I":
            if self.role is not None:
                self.counts["illegal"] += self.role[:1] + was_role[:1] not in ("su", "ua", "au")
            self.role = was_role
            if turn is not None:
                self.counts["gaps"] += max(0, turn - self.turn - 1) if self.turn is not None else 0
                self.turn = turn
        if edit != "D":
            self.digest.update(f"{chr(10) * self.begun}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        return *self.counts.values(), self.audit.getvalue(), self.digest.hexdigest()


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation from the ordered rows of ``repair_conversations``.

    ``gaps`` (turn numbers missing between the first and the last), turns that are ``blank``,
    ``duplicate`` and ``truncated``, ``illegal`` (neighbours other than system and user, user and
    assistant, assistant and user), the ``cost`` of the repair, its letters in order as ``audit``, and
    ``repaired_sha256`` of the lines ``role:text`` after it.
    """
    names = ["conv_id", *Report().counts, "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, report = None, None
        for b in batches:
            done = []
            for conv, *row in zip(*(column.to_pylist() for column in b.columns)):
                if report is None or conv != current:
                    if report:
                        done.append((current, *report.row()))
                    current, report = conv, Report()
                report.add(*row)
            if done:
                yield batch(done)
        if report:
            yield batch([(current, *report.row())])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names=names)

    counts = ", ".join(f"{c} bigint" for c in names[:-2])
    return repaired.mapInArrow(run, f"{counts}, audit string, repaired_sha256 string")
