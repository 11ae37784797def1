"""Hand-traced cases of the transcript rules, one recording each."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from turnscribe.operators import transcript as T
from turnscribe.operators.words import ordered_words

# (words as (word, speaker_tag, confidence), expected as (raw n, refined n, text, mean))
CASES = {
    "plain": ([("hello", 1, 0.9), ("there", 1, 1.0), ("hi", 2, 0.9)], [(1, 1, "hello there", 0.95), (2, 2, "hi", 0.9)]),
    "inclusive": ([("keep", 1, 0.8), ("drop", 1, 0.79), ("this", 1, 1.0)], [(1, 1, "keep this", 0.9)]),
    "dropped_splits": ([("one", 1, 0.9), ("uh", 2, 0.5), ("two", 1, 0.9)], [(1, 1, "one", 0.9), (1, 2, "two", 0.9)]),
    "shared_mean": ([("ready?", 1, 1.0), ("yes", 1, 0.8)], [(1, 1, "ready?", 0.9), (2, 2, "yes", 0.9)]),
    "first_mark": ([("who?", 1, 0.9), ("me?", 1, 0.9), ("yes", 1, 0.9)], [(1, 1, "who?", 0.9), (2, 2, "me? yes", 0.9)]),
    "question_beats_continuation": (
        [("why?", 1, 0.9), ("so", 2, 0.9), ("what", 2, 0.9)],
        [(1, 1, "why?", 0.9), (2, 2, "so what", 0.9)],
    ),
    "prefix_and_case": (
        [("tea", 1, 0.9), ("and", 2, 0.9), ("sorry", 1, 0.9), ("But", 2, 0.9), ("order", 1, 0.9), ("button", 2, 0.9)],
        [(1, 1, "tea", 0.9), (2, 1, "and", 0.9), (1, 1, "sorry", 0.9), (2, 2, "But", 0.9), (1, 2, "order", 0.9), (2, 2, "button", 0.9)],
    ),
    "odd_tags": (
        [("a?b", 3, 0.9), ("c?d", 4, 0.9), ("e?f", 0, 0.9)],
        [(3, 1, "a?", 0.9), (0, 2, "b", 0.9), (4, 1, "c?", 0.9), (-1, 2, "d", 0.9), (0, 1, "e?", 0.9), (3, 2, "f", 0.9)],
    ),
    "doubled_mark": ([("what??", 2, 0.9), ("and", 1, 0.9)], [(2, 1, "what?", 0.9), (1, 2, "?", 0.9), (1, 1, "and", 0.9)]),
    "all_dropped": ([("um", 1, 0.1), ("er", 2, 0.2)], []),
    "empty_word_and_tab": ([("", 1, 0.9), ("\tok ", 2, 0.9)], [(1, 1, "", 0.9), (2, 2, "ok", 0.9)]),
}


def _words(spark, rows, rid="r.wav", block_bits=15):
    data = [(rid, i, w, t, c) for i, (w, t, c) in enumerate(rows)]
    df = spark.createDataFrame(data, "recording_id string, word_idx long, word string, speaker_tag int, confidence double")
    return ordered_words(df, block_bits)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("block_bits", [15, 1])
def test_golden(spark, name, block_bits):
    rows, expected = CASES[name]
    u = T.utterances(_words(spark, rows, block_bits=block_bits)).orderBy("utt_idx").collect()
    got = [(int(r.raw_speaker.split()[1]), int(r.speaker.split()[1]), r.text, r.avg_confidence) for r in u]
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    for g, e in zip(got, expected):
        assert abs(g[3] - e[3]) < 1e-9
    assert [r.utt_idx for r in u] == list(range(len(expected)))


def test_nulls_read_as_defaults(spark):
    # A null word reads as '', a null tag as 0 and a null confidence as 0.0 (dropped).
    data = [("n.wav", 0, None, 1, 0.9), ("n.wav", 1, "x", None, 0.9), ("n.wav", 2, "y", 0, None), ("n.wav", 1, "x", None, 0.9)]
    df = spark.createDataFrame(data, "recording_id string, word_idx long, word string, speaker_tag int, confidence double")
    u = T.utterances(ordered_words(df)).orderBy("utt_idx").collect()
    assert [(r.text, r.raw_speaker) for r in u] == [("", "speaker 1"), ("x", "speaker 0")]


def test_refining_twice_changes_nothing(spark):
    rows = CASES["prefix_and_case"][0] + CASES["odd_tags"][0]
    t = T.refined_transcript(_words(spark, rows))
    again = T.refine_speakers(t, block_bits=1)
    a = sorted((r.utt_idx, r.speaker) for r in t.collect())
    b = sorted((r.utt_idx, r.speaker) for r in again.collect())
    assert a == b


def test_recordings_do_not_affect_each_other(spark):
    a_rows, b_rows = CASES["first_mark"][0], CASES["prefix_and_case"][0]
    both = _words(spark, a_rows, "a.wav").unionByName(_words(spark, b_rows, "b.wav"))
    together = T.refined_transcript(both).collect()
    alone = T.refined_transcript(_words(spark, a_rows, "a.wav")).collect() + T.refined_transcript(_words(spark, b_rows, "b.wav")).collect()
    assert sorted(map(tuple, together)) == sorted(map(tuple, alone))


def test_runs_keep_ids_numbered_before_filtering(spark):
    runs = T.keep_confident(T.number_runs(_words(spark, CASES["dropped_splits"][0]))).orderBy("word_idx").collect()
    assert [(r.word, r.run_id) for r in runs] == [("one", 1), ("two", 3)]


def test_words_plan_shuffles_once_before_segments(spark):
    seg = T.run_segments(_words(spark, CASES["plain"][0]))
    plan = seg._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
