"""Queries whose result SQL cannot state exactly, checked against brute force or bounds.

Approximate statistics are compared with exact values computed in pandas; the
per-row watermark with a sequential loop in file order; the threshold sweep with the
DuckDB transcript statement at each threshold; the learned model by held-out accuracy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import frames_equal
from turnscribe.functions.text import WHITESPACE
from turnscribe.plans import analytics as A
from turnscribe.plans import annotations as AN
from turnscribe.streaming import jobs as ST


def _distinct_words(data_dir, sf="sf0.01"):
    w = pd.read_parquet(f"{data_dir}/{sf}/recognized_words.parquet")
    return w.drop_duplicates(["recording_id", "word_idx"])


def _terms(w: pd.DataFrame) -> pd.DataFrame:
    w = w.assign(word=w["word"].fillna(""), confidence=w["confidence"].fillna(0.0))
    w = w[w["confidence"] >= 0.8]
    terms = w["word"].map(lambda s: s.strip(WHITESPACE).replace("?", "").lower())
    return w.assign(term=terms)[terms != ""]


def test_approx_confidence_quantiles_within_rank_bounds(spark, data_dir):
    got = A.approx_confidence_quantiles(spark, f"{data_dir}/sf0.01").toPandas()
    w = _distinct_words(data_dir).dropna(subset=["confidence"])
    assert len(got) == w["speaker_tag"].nunique(dropna=False)
    for row in got.itertuples():
        tag = row.speaker_tag
        c = np.sort(w[w["speaker_tag"].isna()]["confidence"] if pd.isna(tag) else w[w["speaker_tag"] == tag]["confidence"])
        n = len(c)
        assert row.n == n
        for x, v in ((50, row.p50), (90, row.p90), (99, row.p99)):
            lo = min(max(math.ceil((x / 100 - 0.01) * n), 1), n)
            hi = min(max(math.ceil((x / 100 + 0.01) * n), 1), n)
            assert c[lo - 1] <= v <= c[hi - 1], (tag, x, v, c[lo - 1], c[hi - 1])


def test_approx_distinct_terms_within_five_percent(spark, data_dir):
    got = A.approx_distinct_terms(spark, f"{data_dir}/sf0.01").toPandas().set_index("recording_id")["n_terms_est"]
    exact = _terms(_distinct_words(data_dir)).groupby("recording_id")["term"].nunique()
    assert set(got.index) == set(exact.index)
    rel = (got[exact.index] - exact).abs() / exact
    assert (rel <= 0.05).all(), rel.max()


def test_approx_top_terms_support_bounds(spark, data_dir):
    got = A.approx_top_terms(spark, f"{data_dir}/sf0.01").toPandas().set_index("term")["n_est"]
    terms = _terms(_distinct_words(data_dir))
    n = len(terms)
    exact = terms.groupby("term").size()
    assert set(exact[exact >= 0.002 * n].index) <= set(got.index)
    assert not set(exact[exact < 0.001 * n].index) & set(got.index)
    assert ((got - exact[got.index]).abs() <= 0.001 * n).all()


def test_hourly_completions_follow_the_per_row_watermark(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = ST.hourly_completions_watermarked(spark, folder).toPandas()
    rows = pd.read_parquet(f"{folder}/recognizer_responses.parquet", columns=["response_id", "recording_id", "completed_at"])
    seen, top, kept, late = set(), None, [], 0
    for r in rows.itertuples():
        mark = None if top is None else top - pd.Timedelta(hours=6)
        if r.response_id not in seen:
            seen.add(r.response_id)
            if mark is not None and r.completed_at < mark:
                late += 1
            else:
                kept.append((r.completed_at.floor("h"), r.recording_id))
        top = r.completed_at if top is None else max(top, r.completed_at)
    k = pd.DataFrame(kept, columns=["window_start", "recording_id"])
    want = k.groupby("window_start").agg(n_responses=("recording_id", "size"), n_recordings=("recording_id", "nunique"))
    want = want.reset_index()
    want["window_start"] = want["window_start"].dt.tz_localize(None) if want["window_start"].dt.tz else want["window_start"]
    got["window_start"] = pd.to_datetime(got["window_start"])
    frames_equal(got, want.astype({"n_responses": "int64", "n_recordings": "int64"}), ["window_start"])
    assert ST.late_rows_dropped(spark, folder) == late


def test_live_hourly_completions_write_closed_hours_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    got = ST.hourly_completions_stream(spark, folder, run_dir=f"{scratch}/run").toPandas()
    assert got["window_start"].is_unique
    again = ST.hourly_completions_stream(spark, folder, run_dir=f"{scratch}/run").toPandas()
    frames_equal(again, got, ["window_start"])
    rows = pd.read_parquet(f"{folder}/recognizer_responses.parquet", columns=["response_id", "recording_id", "completed_at"])
    rows = rows.drop_duplicates("response_id")
    hour = rows["completed_at"].dt.tz_localize(None).dt.floor("h")
    want = rows.groupby(hour)["recording_id"].agg(["size", "nunique"])
    want = want[want.index + pd.Timedelta(hours=1) <= rows["completed_at"].dt.tz_localize(None).max() - pd.Timedelta(hours=6)]
    got = got.set_index("window_start").sort_index()
    assert len(got) > 0 and got["n_responses"].to_dict() == want["size"].to_dict()
    assert np.allclose(got["n_recordings"], want["nunique"], rtol=0.1)


def test_speaker_model_beats_the_recognizer_on_unseen_recordings(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    pred = AN.speaker_attribution_model(spark, folder, train_share=0.7)
    ann = spark.read.parquet(f"{folder}/word_annotations.parquet").dropDuplicates(["recording_id", "word_idx"])
    held = pred.join(ann.filter(AN.held_out(0.7)), ["recording_id", "word_idx"])
    acc = held.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_speaker") == F.col("true_speaker")).cast("double")).alias("model"),
        F.avg((F.col("refined_speaker") == F.col("true_speaker")).cast("double")).alias("refined"),
        F.avg((F.col("speaker_tag") == F.col("true_speaker")).cast("double")).alias("tag"),
    ).first()
    assert acc.n > 1000
    assert acc.model > acc.refined
    assert acc.model > acc.tag, acc


def test_turn_changes_are_learned_from_neighbours_only(spark):
    """Utterances 1 and 3 have different speakers, but the unannotated one between them makes no example."""
    columns = "recording_id string, utt_idx long, turn_change boolean, speaker_tag int, asks boolean, continues boolean, true_speaker int"
    rows = [("a", 0, False, 1, False, False, 1), ("a", 1, True, 1, False, False, 1), ("a", 2, True, 1, False, False, None),
            ("a", 3, True, 1, False, False, 2), ("b", 0, False, 1, True, False, 1), ("b", 1, False, 1, False, True, 2),
            ("b", 2, True, 2, False, False, None)]
    got = {(r.recording_id, r.utt_idx): r for r in AN.learned_turns(spark.createDataFrame(rows, columns)).collect()}
    assert len(got) == len(rows)
    # The only pair of neighbours without a question kept its speaker, so the rule's changes there are unlearned.
    assert [got["a", i].learned_change for i in range(4)] == [False] * 4
    # After a question the annotated speaker changed; a changed tag was never seen, so the fixed rule stands.
    assert [got["b", i].learned_change for i in range(3)] == [False, True, True]
    assert [got["b", i].speaker for i in range(3)] == ["speaker 1", "speaker 2", "speaker 1"]


def test_equal_values_share_a_rank(spark):
    rows = [(i, share) for i, share in enumerate([1.0] * 50 + [0.5, 0.5, 0.999999, 0.0])]
    ranked = A.dense_rank_desc(spark.createDataFrame(rows, "i int, share double"), "share")
    assert sorted((r.i, r["rank"]) for r in ranked.collect()) == [(i, 1) for i in range(50)] + [(50, 3), (51, 3), (52, 2), (53, 4)]
