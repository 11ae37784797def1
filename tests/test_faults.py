"""Cases that once gave wrong results. All recordings are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from turnscribe.operators import store as S
from turnscribe.operators.words import ordered_words
from turnscribe.plans import annotations, requests, store
from turnscribe.sources.tables import read_or_empty
from turnscribe.streaming import jobs

WORDS = "recording_id string, word_idx long, word string, speaker_tag int, confidence double"


@pytest.mark.parametrize("payload,state", [
    ("{}garbage", "unreadable"), ("{} ]", "unreadable"), ("{} }", "unreadable"), ("{}, {}", "unreadable"), ("[1]", "unreadable"),
    (None, "unreadable"), ("", "unreadable"), ("{}", "empty"), ('{"results": []}', "empty"), ('{"results": 3}', "empty"),
    ('{"results":[1]}', "hit"), (' {"results": [{"alternatives": []}]} ', "hit"),
])
def test_payload_states(spark, payload, state):
    row = spark.createDataFrame([(payload,)], "payload string").select(S.entry_state(F.col("payload")).alias("s"))
    assert row.first().s == state


def test_stored_words_equal_the_word_table(spark, scratch):
    words = [("a.wav", i, w, 1, 0.9) for i, w in enumerate(["one", "two"])] + [("b.wav", 4, "one", 1, 0.9)]
    spark.createDataFrame(words, WORDS).write.parquet(f"{scratch}/recognized_words.parquet")
    stored = [{"word": w, "speaker_tag": 1, "confidence": 0.9} for w in ("one", "two")]
    payload = json.dumps({"results": [{"alternatives": [{"words": stored}]}]})
    entries = spark.createDataFrame([(r, 1, payload) for r in ("a.wav", "b.wav")], "recording_id string, version long, payload string")
    entries.withColumn("written_at", F.timestamp_seconds(F.lit(0))).write.parquet(f"{scratch}/response_cache.parquet")
    assert {r.recording_id: r.equal for r in store.store_word_mismatch(spark, scratch).collect()} == {"a.wav": True, "b.wav": False}


def test_lateness_follows_file_order(spark, scratch):
    """Later files are larger, and Spark reads large files first."""
    k = 0
    os.mkdir(f"{scratch}/recognizer_responses.parquet")
    for number, hours in enumerate([[10], [11, 1], [12, 13, 14, 5, 15]]):
        rows = [(k := k + 1, f"r{k}.wav", h) for h in hours]
        part = spark.createDataFrame(rows, "response_id long, recording_id string, h long").coalesce(1)
        part = part.select("response_id", "recording_id", F.timestamp_seconds(F.col("h") * 3600).alias("completed_at"))
        part.toPandas().to_parquet(f"{scratch}/recognizer_responses.parquet/part-{number}.parquet", coerce_timestamps="us")
    late = jobs.watermarked_rows(jobs.arrivals(spark, scratch)).where("late").collect()
    assert sorted(r.recording_id for r in late) == ["r3.wav", "r7.wav"]


def test_recording_with_null_tags_has_none(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    request = spark.read.parquet(f"{folder}/recognition_requests.parquet").limit(1)
    for name in ("recognition_requests", "recognition_profiles"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    recording = request.first().recording_id
    spark.createDataFrame([(recording, 0, "w", None, 0.9)], WORDS).write.parquet(f"{scratch}/recognized_words.parquet")
    assert [(r.recording_id, r.n_tags) for r in requests.excess_speaker_tags(spark, scratch).collect()] == [(recording, 0)]


def test_every_word_gets_a_speaker(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    words = spark.read.parquet(f"{folder}/recognized_words.parquet").select("recording_id", "word_idx").distinct()
    predicted = annotations.speaker_attribution_model(spark, folder)
    assert predicted.count() == words.count() and predicted.where("predicted_speaker IS NULL").count() == 0


def test_stop_after_the_store_append_adds_no_row_twice(spark, data_dir, scratch, monkeypatch):
    tables, run_dir, store_path = f"{scratch}/tables", f"{scratch}/run", f"{scratch}/store"
    responses = spark.read.parquet(f"{data_dir}/sf0.001/recognizer_responses.parquet")
    responses.write.parquet(f"{tables}/recognizer_responses.parquet")
    append = S.append_versions

    def append_and_stop(rows, path):
        append(rows, path)
        raise RuntimeError("stopped")

    monkeypatch.setattr(S, "append_versions", append_and_stop)
    with pytest.raises(Exception, match="stopped"):
        jobs.streaming_response_ingest(spark, tables, run_dir=run_dir, store_path=store_path)
    monkeypatch.setattr(S, "append_versions", append)
    jobs.streaming_response_ingest(spark, tables, run_dir=run_dir, store_path=store_path)
    recordings = responses.select("recording_id").distinct().count()
    assert spark.read.parquet(store_path).count() == recordings


def test_only_a_missing_path_reads_as_an_empty_table(spark, scratch):
    assert read_or_empty(spark, f"{scratch}/none", "a long").count() == 0
    with open(f"{scratch}/broken.parquet", "w") as f:
        f.write("made-up text that is no Parquet file")
    with pytest.raises(Exception):
        read_or_empty(spark, f"{scratch}/broken.parquet", "a long").count()
