"""Conversations read back from their tokens. All turns are made up."""

from __future__ import annotations

import hashlib
import random

from turnscribe.llm.chat_format import UNESCAPED, escape, format_conversations, read_conversations, reserved_ids, unescape

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def test_escaping_is_reversible_and_leaves_no_control_string():
    pick = random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choice(["\\", "<turn>", "</turn>", "</role>", "<", "a", "\n", "/turn>"]) for _ in range(pick.randrange(12)))
        assert unescape(escape(text)) == text
        assert all(m[1] for m in UNESCAPED.finditer(escape(text)))


def test_read_back(spark, encoding):
    rows = [
        (1, 2, "assistant", "second </turn> \\</turn> answer", "x"), (1, 0, "user", "hello\\", "x"), (1, 1, "assistant", "first", "x"),
        (1, None, "user", "late", "x"), (2, 0, "assistant", None, "x"), (2, 0, "assistant", None, "x"), (3, 0, None, "日本 🙂", "x"),
        (None, 0, "user", "nobody's", "x"), (4, 0, "assistant", "long " * 3000, "x"), (4, 1, "assistant", "end", "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for row_tokens in (1 << 18, 2):
        formatted = format_conversations(turns, encoding, row_tokens=row_tokens)
        got = {r.conv_id: r for r in read_conversations(formatted, encoding).collect()}
        assert set(got) == {1, 2, 3, 4, None}
        for conv, r in got.items():
            mine = sorted((t for t in rows if t[0] == conv), key=lambda t: (t[1] is None, t[1] or 0))
            text = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in mine)
            learned = "".join(t[3] or "" for t in mine if t[2] == "assistant")
            assert (r.n_turns, r.turns_sha256) == (len(mine), hashlib.sha256(text.encode()).hexdigest())
            assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert read_conversations(format_conversations(turns.limit(0), encoding), encoding).count() == 0


def test_only_texts_of_learned_roles_are_under_the_mask(spark, encoding):
    turns = spark.createDataFrame([(1, 0, "user", "ask", ""), (1, 1, "assistant", "tell", "")], SCHEMA)
    r = format_conversations(turns, encoding).first()
    assert encoding.decode([i for i, m in zip(r.ids, r.loss) if m]) == "tell"
    assert [i for i in r.ids if i >= reserved_ids(encoding)[0]] == [*reserved_ids(encoding)] * 2
