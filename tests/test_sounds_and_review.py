"""Jobs on sounds, reviewed speakers, store repair, erasure and topics against plain Python. All audio is made up."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from turnscribe.plans import recovery, retention, review, sounds, subjects
from turnscribe.operators.words import ordered_words
from turnscribe.sources.tables import read_table


def write_tables(spark, folder: str, audio=(), words=(), times=(), cache=()) -> None:
    """Rows of (file_id, path, day, content), (recording, word), (recording, index, start, end) and (recording, day, payload)."""
    day = "timestamp_seconds(86400 * (20000 + day)) AS"
    spark.createDataFrame(list(audio), "file_id long, path string, day int, content binary").selectExpr(
        "file_id", "path", "length(content) AS length", f"{day} modified_at", "content").write.parquet(f"{folder}/audio_files.parquet")
    numbered, seen = [], defaultdict(int)
    for recording, word in words:
        numbered.append((recording, seen[recording], word, 1, 0.9))
        seen[recording] += 1
    spark.createDataFrame(numbered, "recording_id string, word_idx long, word string, speaker_tag int, confidence double").write.parquet(
        f"{folder}/recognized_words.parquet")
    spark.createDataFrame(list(times), "recording_id string, word_idx long, start_ms long, end_ms long").write.parquet(f"{folder}/word_timings.parquet")
    spark.createDataFrame(list(cache), "recording_id string, day int, payload string").selectExpr(
        "recording_id", "1L AS version", f"{day} written_at", "payload").write.parquet(f"{folder}/response_cache.parquet")


def test_best_pairing_is_that_of_all_pairings():
    pick = np.random.default_rng(2)
    for _ in range(300):
        weights = pick.integers(0, 20, pick.integers(1, 6, 2))
        wide = weights if weights.shape[0] <= weights.shape[1] else weights.T
        want = max(sum(wide[i, c] for i, c in enumerate(p)) for p in permutations(range(wide.shape[1]), wide.shape[0]))
        assert review.best_pairing(weights) == want


def test_corrected_documents_are_written(spark, data_dir, scratch):
    out = review.corrected_transcripts(spark, f"{data_dir}/odd", f"{scratch}/docs").toPandas()
    documents = [json.load(open(f"{scratch}/docs/{name}", encoding="utf-8")) for name in os.listdir(f"{scratch}/docs")]
    assert sum(map(len, documents)) == len(out) > 0


def final_words(payload: str | None) -> list:
    try:
        return json.loads(payload)["results"][-1]["alternatives"][0]["words"] or []
    except (TypeError, ValueError, LookupError):
        return []


def test_store_is_repaired_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.1"
    entries = {(r.recording_id, r.version): r for r in read_table(spark, folder, "response_cache").collect()}
    top = {recording: max(v for r, v in entries if r == recording) for recording in {r for r, _ in entries}}
    broken = {r for r, v in top.items() if not final_words(entries[r, v].payload)}
    found = [(r, e.written_at, 0, v, len(final_words(e.payload))) for (r, v), e in entries.items()]
    for e in read_table(spark, folder, "recognizer_responses").collect():
        alternatives = e.results[-1].alternatives if e.results else None
        found.append((e.recording_id, e.received_at, 1, e.response_id, len((alternatives[0].words if alternatives else None) or [])))
    want = {}
    for r, at, delivered, number, n in sorted(found):
        if r in broken and n:
            want[r] = (top[r] + 1, "delivered" if delivered else "stored", number, n)
    repaired = recovery.repair_response_store(spark, folder, f"{scratch}/store").collect()
    assert {r.recording_id: tuple(r)[1:5] for r in repaired} == want and want
    assert all(len(final_words(r.payload)) == r.n_words for r in repaired)
    assert recovery.repair_response_store(spark, folder, f"{scratch}/store").count() == 0


def test_expired_recordings_are_gone_from_all_tables(spark, data_dir, scratch):
    folder, new = f"{data_dir}/odd", f"{scratch}/kept"
    log = retention.erase_expired_recordings(spark, folder, output_dir=new).toPandas()
    for name, rows in log.groupby("table_name")["n_rows"].sum().items():
        before, after = (spark.read.parquet(f"{f}/{name}.parquet").count() for f in (folder, new))
        assert before - after == rows > 0
    assert retention.erase_expired_recordings(spark, new).count() == 0


def test_topics_gather_recordings_on_one_subject(spark, scratch):
    pick = random.Random(3)
    subjects_of = {"farm": "cow milk barn field tractor hay".split(), "sea": "ship sail wave harbour captain fish".split()}
    words = [(f"{name}{k}.wav", w) for name, terms in subjects_of.items() for k in range(12) for w in pick.choices(terms, k=60)] + [("blank.wav", "?")]
    write_tables(spark, scratch, words=words)
    got = {r.recording_id: r.topic for r in subjects.recording_topics(spark, scratch, topics=2).collect()}
    assert len(got) == 24 and len({got[f"farm{k}.wav"] for k in range(12)}) == len({got[f"sea{k}.wav"] for k in range(12)}) == 1
    assert got["farm0.wav"] != got["sea0.wav"]
