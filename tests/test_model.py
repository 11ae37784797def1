"""Properties of the transcript jobs on random recordings.

Random recordings mix tags, null fields, copies of rows, shuffled row order, question marks
inside and at the ends of words, continuation prefixes and white space. Small blocks make
runs, utterances and turns cross block borders.
"""

from __future__ import annotations

import random

import pytest

from tests.conftest import frames_equal
from turnscribe.operators import transcript as T
from turnscribe.operators.words import ordered_words

WORDS = ["hello", "why?", "why?not", "??", "and", "And", "so", "sorry", "order", "but", "button", "or", "",
         "\tok ", "\u3000wide", "no-break\u00a0", "em\u2003", "\x1c", "fine.", "é", "what?!", None]
TAGS = [1, 2, 1, 2, 3, 0, 4, None]
CONFIDENCES = [0.79, 0.8, 0.81, 0.5, 1.0, 0.95, 0.0, None]


def random_corpus(seed: int, n_recordings: int):
    rng = random.Random(seed)
    rows = []
    for r in range(n_recordings):
        rid = f"rec_{r}.wav"
        n = rng.choice([0, 1, 2, 5, 17, 40, 120])
        positions = sorted(rng.sample(range(3 * n + 1), n))  # gaps in word_idx
        tag = rng.choice(TAGS)
        for idx in positions:
            if rng.random() < 0.35:
                tag = rng.choice(TAGS)
            row = (rid, idx, rng.choice(WORDS), tag, rng.choice(CONFIDENCES))
            rows.append(row)
            if rng.random() < 0.05:
                rows.append(row)
    rng.shuffle(rows)
    return rows


COLUMNS = ["recording_id", "run_id", "part", "utt_idx", "text", "avg_confidence", "raw_speaker", "speaker", "turn_change"]


def squeezed(text: str) -> str:
    return "".join(text.split())


@pytest.fixture(scope="module", params=[1, 2, 3])
def corpus(request, spark):
    rows = random_corpus(request.param, 120)
    df = spark.createDataFrame(rows, "recording_id string, word_idx long, word string, speaker_tag int, confidence double")
    return df.repartition(5)


def test_block_size_changes_nothing(corpus):
    small, large = (T.utterances(ordered_words(corpus, bits)).select(*COLUMNS).toPandas() for bits in (2, 15))
    assert len(small) > 200
    frames_equal(small, large, ["recording_id", "utt_idx"])


def test_parts_of_a_run_hold_its_kept_words(corpus):
    words = ordered_words(corpus, 3)
    utterances = T.utterances(words).select(*COLUMNS, "speaker_tag").toPandas()
    kept = T.keep_confident(T.number_runs(words)).toPandas().sort_values("word_idx")
    spoken = {key: squeezed("".join(g["word"])) for key, g in kept.groupby(["recording_id", "run_id"])}
    parts = utterances.sort_values("part").groupby(["recording_id", "run_id"])
    assert {key: squeezed("".join(g["text"])) for key, g in parts} == spoken
    for u in utterances.itertuples():
        assert u.part or "?" not in u.text[:-1]
        assert u.raw_speaker == f"speaker {3 - u.speaker_tag if u.part else u.speaker_tag}"


def test_speakers_change_exactly_at_turn_changes(corpus):
    utterances = T.utterances(ordered_words(corpus, 2)).select(*COLUMNS).toPandas().sort_values(["recording_id", "utt_idx"])
    for _, g in utterances.groupby("recording_id"):
        assert g["utt_idx"].tolist() == list(range(len(g))) and g["speaker"].iloc[0] == "speaker 1"
        changed = (g["speaker"] != g["speaker"].shift()).tolist()[1:]
        assert changed == g["turn_change"].tolist()[1:]
