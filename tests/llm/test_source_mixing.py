"""Targets against resharing by hand, and the copies that the mix makes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from turnscribe.llm.source_mixing import copies_per_document, mixed_documents, source_targets, word_count


def reshared(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Gives out the excess over the stops again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    target, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in target]
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not over:
            return target | share
        target |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, "c": 10}, {"a": 1, "b": 1000, "c": 3, None: 50, "B": 7, "é": 400}, {"a": 5}, {"a": 0, "b": 9}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(reshared(sizes))
    assert sum(got.values()) == pytest.approx(sum(sizes.values()))


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 7 == 0, "b").otherwise("c").alias("source"),
        F.expr("repeat('w ', int(1 + id % 50))").alias("text"))
    mix = copies_per_document(docs)
    for r in mix.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.1)
    assert mix.agg(F.max("copies")).first()[0] <= 3
    counted = mixed_documents(docs).groupBy("doc_id").count()
    wanted = mix.where("copies > 0").select("doc_id", F.col("copies").alias("count"))
    assert counted.exceptAll(wanted).count() == 0 and wanted.exceptAll(counted).count() == 0


def test_odd_rows(odd_documents, no_documents):
    assert copies_per_document(odd_documents).count() == odd_documents.count()
    mixed = mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns and set(mixed.collect()) <= set(odd_documents.collect())
    assert copies_per_document(no_documents).count() == 0 and mixed_documents(no_documents).count() == 0


def test_words_are_cut_at_six_separators(spark):
    texts = [("a b\tc\nd\x0be\x0cf\rg", 7), ("a\u00a0b\x1cc", 1), ("", 0), (None, 0), ("  ", 0)]
    got = spark.createDataFrame(texts, "text string, n long").select(word_count(F.col("text")).alias("got"), "n").collect()
    assert all(r.got == r.n for r in got)


def test_plan_has_no_python(odd_documents):
    plan = mixed_documents(odd_documents)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
