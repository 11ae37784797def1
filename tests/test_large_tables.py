"""Jobs over words keep their tasks and the driver small, however many words there are."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from turnscribe.operators import words as W
from turnscribe.operators.scan import prefix_max_before, running_sums
from turnscribe.plans import analytics, annotations, review, store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _collected(plan: str) -> list[str]:
    """Joins by word, segment or run that collect one side on the driver."""
    return re.findall(r"BroadcastHashJoin \[[^\]]*(?:word_idx|seg|run_id)#[^\]]*\]", plan)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(W, "WORDS_PER_TASK", 100)


def _partitions(plan: str) -> int:
    """Of the words as they are first dealt out."""
    return min(map(int, re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", plan)), default=0)


def test_partitions_follow_the_number_of_words(spark, small_tasks):
    raw = spark.range(5000).selectExpr("'r' AS recording_id", "id AS word_idx", "'w' AS word", "1 AS speaker_tag", "0.9D AS confidence")
    for words in (W.ordered_words(raw), W.distinct_words(raw)):
        assert _partitions(_plan(words)) == 50
        assert words.count() == 5000
    assert _partitions(_plan(W.ordered_words(raw.limit(3)))) == spark.sparkContext.defaultParallelism


def test_error_rate_collects_no_words_on_the_driver(spark, data_dir):
    assert not _collected(_plan(review.diarization_error_rate(spark, f"{data_dir}/sf0.001")))


def test_speaker_accuracy_collects_no_words_on_the_driver(spark, data_dir):
    assert not _collected(_plan(annotations.refined_speaker_accuracy(spark, f"{data_dir}/sf0.001")))


def test_attribution_model_collects_no_words_on_the_driver(spark, data_dir):
    assert not _collected(_plan(annotations.speaker_attribution_model(spark, f"{data_dir}/sf0.001")))


def test_attribution_model_takes_little_room_on_the_driver(spark, scratch, capsys):
    """Tags 1 and 2 speak 5 words in turn. Speakers are swapped in all confident words and right in the doubtful ones."""
    words = spark.range(1000).selectExpr("'r' AS recording_id", "id AS word_idx", "'w' AS word", "int(1 + id div 5 % 2) AS speaker_tag", "IF(id % 5 = 0, 0.5D, 0.9D) AS confidence")
    words.write.parquet(f"{scratch}/recognized_words.parquet")
    truth = "IF(word_idx % 5 = 0, speaker_tag, 3 - speaker_tag)"
    words.where("word_idx < 500").selectExpr("recording_id", "word_idx", f"{truth} AS true_speaker").write.parquet(f"{scratch}/word_annotations.parquet")
    checked = annotations.speaker_attribution_model(spark, scratch).selectExpr(f"predicted_speaker = {truth} AS right")
    rows = checked.collect()
    assert len(rows) == 1000 and all(r.right for r in rows)
    checked.explain("formatted")
    broadcasts = re.findall(r"BroadcastQueryStage \(\d+\), Statistics\(sizeInBytes=[\d.]+ (\w+)", capsys.readouterr().out)
    assert broadcasts and set(broadcasts) == {"KiB"}  # not MiB


@pytest.mark.parametrize("job", [
    analytics.approx_confidence_quantiles,
    analytics.annotation_tag_accuracy,
    analytics.confidence_histogram,
    store.store_word_mismatch,
])
def test_tasks_hold_a_bounded_number_of_words(spark, data_dir, small_tasks, job):
    folder = f"{data_dir}/sf0.001"
    n = spark.read.parquet(f"{folder}/recognized_words.parquet").count()
    assert _partitions(_plan(job(spark, folder))) >= n / 100


def _dealt_by(plan: str, key: str) -> set[int]:
    """Numbers of partitions into which rows are dealt by recording and ``key``."""
    return set(map(int, re.findall(rf"hashpartitioning\(recording_id#\d+, {key}#\d+L, (\d+)\)", plan)))


@pytest.mark.parametrize("scan", [
    lambda rows: running_sums(rows, "g", "id", "b", ["id"], {"n": lambda prev, cur: F.lit(1)}),
    lambda rows: prefix_max_before(rows, "g", "id", "b", "id", "n"),
])
def test_scans_collect_no_blocks_on_the_driver(spark, scan):
    scanned = scan(spark.range(1000).selectExpr("id", "id % 100 AS g", "id div 100 AS b"))
    assert len(scanned.collect()) == 1000
    plan = _plan(scanned)  # as it was run, with the sizes of all shuffles known
    assert "isFinalPlan=true" in plan and "Broadcast" not in plan
