"""Physical plans: what moves across the network and where Python runs."""

from __future__ import annotations

from pyspark.sql import functions as F
from turnscribe.operators.joins import filter_by_keys
from turnscribe.plans import analytics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_term_filter_reaches_the_scan_and_words_move_once_per_key(spark, data_dir):
    plan = _plan(analytics.word_frequency(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(confidence,0.8)" in plan
    assert plan.count("FileScan") == 1


def test_word_counts_come_from_stored_segments(spark, data_dir):
    for job in (analytics.speaker_documents, analytics.recording_status):
        assert "FileScan" not in _plan(job(spark, f"{data_dir}/sf0.001"))


def test_filter_by_keys_leaves_wide_rows_in_place(spark):
    wide = spark.range(1000).withColumn("content", F.expr("repeat('x', 100)")).withColumnRenamed("id", "file_id")
    keys = spark.range(0, 1000, 7).withColumnRenamed("id", "file_id")
    some = filter_by_keys(wide, keys, "file_id")
    assert "BroadcastExchange" in _plan(some) and "hashpartitioning" not in _plan(some)
    assert sorted(r.file_id for r in some.collect()) == list(range(0, 1000, 7))
    assert filter_by_keys(wide, keys, "file_id", how="left_anti").count() == 1000 - len(range(0, 1000, 7))


def test_threshold_sweep_reads_its_words_once(spark, data_dir):
    assert "FileScan" not in _plan(analytics.confidence_threshold_sweep(spark, f"{data_dir}/sf0.001"))
