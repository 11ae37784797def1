"""Jobs with side effects: store appends, documents, merges, staged audio and resumed streams.

Each test works in a fresh scratch folder and checks what was written by reading it
back, against a brute-force model of the expected content.
"""

from __future__ import annotations

import datetime
import io
import json
import os
import struct
import wave

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import frames_equal
from turnscribe.plans import store as S
from turnscribe.operators import store as OS
from turnscribe.streaming import jobs as ST

U = ["recording_id", "utt_idx"]


def _copy(spark, src, dst, names, parts=1):
    for n in names:
        spark.read.parquet(f"{src}/{n}.parquet").repartition(parts).write.parquet(f"{dst}/{n}.parquet")


def _stem(recording_id: str) -> str:
    root, ext = os.path.splitext(recording_id)
    return root if ext else recording_id


# ---------------------------------------------------------------------------
# Corpus run: store, documents, status, repeatability


def test_upsert_last_write_wins_and_corrupt_latest_is_a_miss(spark, scratch):
    # Made-up store rows: r1 gets a newer good version, r2's newest version is corrupt.
    ts = datetime.datetime(2026, 1, 1)
    good = '{"results": [{"alternatives": [{"words": [{"word": "hi", "speaker_tag": 1, "confidence": 0.9}]}]}]}'
    newer = '{"results": [{"alternatives": [{"words": [{"word": "bye", "speaker_tag": 2, "confidence": 0.95}]}]}]}'
    rows = [("r1", 1, ts, good), ("r2", 3, ts, good), ("r2", 3, ts, good)]
    store_path = f"{scratch}/store"
    schema = "recording_id string, version long, written_at timestamp, payload string"
    spark.createDataFrame(rows, schema).write.parquet(store_path)
    OS.append_versions(spark.createDataFrame([("r1", 2, ts, newer), ("r2", 4, ts, "{bad")], schema), store_path)

    hits = OS.store_hits(spark.read.parquet(store_path)).collect()
    assert [(h.recording_id, h.version) for h in hits] == [("r1", 2)]
    assert hits[0].results[0].alternatives[0].words[0].word == "bye"
    corrupt = OS.corrupt_entries(spark.read.parquet(store_path)).collect()
    assert [(c.recording_id, c.version, c.reason, c.superseded) for c in corrupt] == [("r2", 4, "malformed", False)]


def test_response_upsert_appends_next_versions(spark, data_dir, scratch):
    tables = f"{scratch}/tables"
    _copy(spark, f"{data_dir}/sf0.001", tables, ["response_cache", "recognizer_responses"])
    store_path = f"{tables}/response_cache.parquet"
    top = spark.read.parquet(store_path).groupBy("recording_id").agg(F.max("version").alias("top")).toPandas()
    new = S.response_upsert(spark, tables, store_path=f"{scratch}/store_copy").toPandas()
    top = dict(zip(top["recording_id"], top["top"]))
    assert all(r.version == top.get(r.recording_id, 0) + 1 for r in new.itertuples())
    assert spark.read.parquet(f"{scratch}/store_copy").count() == len(new)


# ---------------------------------------------------------------------------
# Audio batch: staging, quarantine, duplicates


def _wav(samples: np.ndarray, rate: int, width: int = 2) -> bytes:
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(samples.shape[1])
        w.setsampwidth(width)
        w.setframerate(rate)
        dtype = {1: np.uint8, 2: "<i2"}[width]
        w.writeframes(samples.astype(dtype).tobytes())
    return buf.getvalue()


# ---------------------------------------------------------------------------
# Streams: resumption from the checkpoint


def test_word_counts_resume_without_double_counting(spark, data_dir, scratch):
    tables = f"{scratch}/tables"
    words_path = f"{tables}/recognized_words.parquet"
    words = spark.read.parquet(f"{data_dir}/sf0.001/recognized_words.parquet")
    words.repartition(3).write.parquet(words_path)
    run_dir = f"{scratch}/run"
    ST.streaming_word_counts(spark, tables, run_dir=run_dir).collect()

    # After a stop, new files arrive: copies of rows already counted and words of a made-up recording.
    extra = words.limit(50).unionByName(
        spark.createDataFrame([("new.wav", i, "w", 1, 0.9 if i % 2 else 0.5) for i in range(7)], words.schema)
    )
    extra.write.mode("append").parquet(words_path)
    got = ST.streaming_word_counts(spark, tables, run_dir=run_dir).toPandas()

    everything = spark.read.parquet(words_path).dropDuplicates(["recording_id", "word_idx"])
    want = everything.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_words"), F.count(F.when(F.col("confidence") >= 0.8, 1)).alias("n_kept")
    ).toPandas()
    frames_equal(got, want, ["recording_id"])
    assert got.set_index("recording_id").loc["new.wav"].tolist() == [7, 3]


def test_response_ingest_resumes_and_drops_repeated_deliveries(spark, data_dir, scratch):
    tables = f"{scratch}/tables"
    path = f"{tables}/recognizer_responses.parquet"
    responses = spark.read.parquet(f"{data_dir}/sf0.001/recognizer_responses.parquet")
    responses.repartition(2).write.parquet(path)
    run_dir, store_path = f"{scratch}/run", f"{scratch}/store"
    first = ST.streaming_response_ingest(spark, tables, run_dir=run_dir, store_path=store_path).toPandas()
    n_store = spark.read.parquet(store_path).count()

    responses.write.mode("append").parquet(path)  # every response delivered again
    again = ST.streaming_response_ingest(spark, tables, run_dir=run_dir, store_path=store_path).toPandas()
    frames_equal(again, first, ["recording_id"])
    assert spark.read.parquet(store_path).count() == n_store

    # The store's current version of every recording is its newest response.
    cur = OS.store_responses(spark.read.parquet(store_path)).toPandas().set_index("recording_id")["n_results"]
    ingested = first.set_index("recording_id")["n_results"]
    assert cur.reindex(ingested.index).fillna(-1).tolist() == ingested.fillna(-1).tolist()

    # Brute force: the newest delivery per recording by (received_at, response_id).
    rows = responses.select("recording_id", "response_id", "received_at").toPandas()
    newest = rows.sort_values(["received_at", "response_id"]).groupby("recording_id").tail(1)
    assert dict(zip(first["recording_id"], first["response_id"])) == dict(zip(newest["recording_id"], newest["response_id"]))
