"""Conversations as token sequences with a loss mask.

Role and text of every turn are encoded on their own and joined with reserved ids that no
text can produce, so nothing written in a conversation can open or close a turn. For the
rendered form, where the reserved ids appear as strings, such strings inside a text are
escaped with a backslash. The loss mask marks the texts of chosen roles; it is the running
sum of +1 where such a text starts and -1 where it ends.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnscribe.llm.chunked_bpe import encode_text
from turnscribe.llm.texts import per_document

# What the three reserved ids stand for in the rendered form: a turn opens, its role ends,
# the turn closes. The line breaks keep a text's last backslash apart from the template.
TEMPLATE = ("<turn>", "\n</role>", "\n</turn>")
CONTROL = "|".join(re.escape(t.strip()) for t in TEMPLATE)
UNESCAPED = re.compile(rf"(\\*)({CONTROL})")
ESCAPED = re.compile(rf"\\(\\*)({CONTROL})")

LEARNED_ROLES = ("assistant",)

# A row of the result is closed at the first turn end beyond this many tokens.
ROW_TOKENS = 1 << 18


def escape(text: str) -> str:
    """One more backslash before every control string, also where there are some already."""
    return UNESCAPED.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def reserved_ids(encoding: tiktoken.Encoding) -> tuple[int, int, int]:
    """The first three ids behind the encoding's own."""
    first = encoding.max_token_value + 1
    return first, first + 1, first + 2


def assemble(turns: Sequence[tuple[np.ndarray, np.ndarray, bool]], marks: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and loss mask of turns given as role ids, text ids and whether the text is learned."""
    opens, says, closes = (np.array([m], dtype=np.int32) for m in marks)
    ids = np.concatenate([x for role, text, _ in turns for x in (opens, role, says, text, closes)])
    ends = np.cumsum([len(role) + len(text) + 3 for role, text, _ in turns]) - 1
    steps = np.zeros(len(ids) + 1, dtype=np.int8)
    for end, (_, text, learned) in zip(ends, turns):
        if learned and len(text):
            steps[end - len(text)] += 1
            steps[end] -= 1
    return ids, np.cumsum(steps[:-1], dtype=np.int8)


def format_conversations(conversations: DataFrame, encoding: tiktoken.Encoding, learned: Sequence[str] = LEARNED_ROLES,
                         row_tokens: int = ROW_TOKENS) -> DataFrame:
    """``conv_id``, ``part``, ``ids`` and ``loss`` (1 where learned) from ``conv_id, turn, role, text``.

    Turns follow their number (null last, ties by role and text; repeated rows stay). Null
    roles and texts are empty, rows without ``conv_id`` form one conversation. A long
    conversation gives several rows; the rows of a conversation follow each other in order
    within one partition, where turns stream through without being gathered.
    """
    shared = conversations.sparkSession.sparkContext.broadcast(encoding)
    learned = frozenset(learned)

    def make():
        def ids_of(text: str) -> np.ndarray:
            return encode_text(shared.value, escape(text))

        ids_of_role = lru_cache(1024)(ids_of)
        return lambda role, text: (ids_of_role(role), ids_of(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = reserved_ids(shared.value)
        rows: list[tuple] = []
        held: list[tuple] = []
        current, part, size = None, 0, 0

        def close() -> None:
            nonlocal part, size
            if held:
                rows.append((current, part, *assemble(held, marks)))
                held.clear()
                part, size = part + 1, 0

        def batch() -> pa.RecordBatch:
            conv, number, ids, loss = zip(*rows)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(conv, pa.int64()), pa.array(number, pa.int32()), pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.int8()))],
                names=["conv_id", "part", "ids", "loss"])

        for b in batches:
            for conv, role, role_ids, text_ids in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2), b.column(3)):
                if conv != current:
                    close()
                    current, part = conv, 0
                held.append((role_ids.values.to_numpy(), text_ids.values.to_numpy(), role in learned))
                size += len(held[-1][1])
                if size >= row_tokens:
                    close()
                    yield batch()
            if rows:
                yield batch()
        close()
        if rows:
            yield batch()

    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "role", "text", "turn")
    order = ["conv_id", F.col("turn").asc_nulls_last(), "role", "text"]
    # Turns are encoded where they are read, so only ready ids pass through the ordered step.
    encoded = per_document(turns, turns.columns, make, {"role_ids": pa.list_(pa.int32()), "text_ids": pa.list_(pa.int32())}, ("role", "text"))
    dealt = encoded.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "role_ids", "text_ids")
    return dealt.mapInArrow(run, "conv_id bigint, part int, ids array<int>, loss array<tinyint>")


def read_conversations(formatted: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """Reads conversations back from their tokens and describes each.

    ``n_turns``; ``turns_sha256`` of role, line break, text, line break per turn;
    ``loss_chars`` and ``loss_sha256`` of all text under the loss mask; ``formatted_chars``
    of the rendered form. Expects rows as ``format_conversations`` leaves them.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(encoding)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opens, says, closes = reserved_ids(shared.value)
        template = sum(map(len, TEMPLATE))

        def text_of(ids: np.ndarray) -> str:
            return shared.value.decode_bytes(ids.tolist()).decode("utf-8", "replace")

        open_conversation: list | None = None

        def finished(c: list) -> tuple:
            return c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5]

        for b in batches:
            done = []
            for conv, part, ids, loss in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2), b.column(3)):
                if part == 0:
                    if open_conversation:
                        done.append(finished(open_conversation))
                    open_conversation = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                c = open_conversation
                ids = ids.values.to_numpy(zero_copy_only=False)
                edges = np.flatnonzero(np.diff(loss.values.to_numpy(zero_copy_only=False), prepend=0, append=0))
                for start, end in zip(edges[::2], edges[1::2]):
                    learned = unescape(text_of(ids[start:end]))
                    c[3] += len(learned)
                    c[4].update(learned.encode())
                for start, middle, end in zip(*(np.flatnonzero(ids == m) for m in (opens, says, closes))):
                    role, text = text_of(ids[start + 1:middle]), text_of(ids[middle + 1:end])
                    c[1] += 1
                    c[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                    c[5] += len(role) + len(text) + template
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(v) if k else pa.array(v, pa.int64()) for k, v in enumerate(zip(*done))], names=names)
        if open_conversation:
            yield pa.RecordBatch.from_arrays(
                [pa.array([v]) if k else pa.array([v], pa.int64()) for k, v in enumerate(finished(open_conversation))], names=names)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.mapInArrow(run, schema)
