"""Text statistics by hand, monotone trees, and held-out accuracy of both quality models."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from turnscribe.llm import quality_classifier, quality_trees
from turnscribe.llm.quality_trees import TextStatistics, fit_trees

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str) -> tuple:
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_statistics():
    pick, measure = random.Random(6), TextStatistics()
    for _ in range(500):
        text = "".join(pick.choice(["a ", "b ", "c ", "ä\t", "#", "\n", "\x0b", "\u00a0", "a b c d e ", "<x> "]) for _ in range(pick.randrange(60)))
        assert measure(text)[:5] == counted(text), repr(text)


def test_scores_fall_along_monotone_features():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    y = (rng.random(3000) < np.clip(0.9 - x[:, 0] + 0.4 * np.sin(9 * x[:, 0]) + 0.3 * x[:, 1], 0, 1)).astype(float)
    trees = fit_trees(x, y, [-1, 1, 0])
    line = np.linspace(-0.5, 1.5, 200)
    for rest in rng.random((20, 3)):
        for feature, sign in ((0, -1), (1, 1)):
            rows = np.tile(rest, (200, 1))
            rows[:, feature] = line
            assert (sign * np.diff(trees.score(rows)) >= -1e-12).all()
    assert np.mean((trees.score(x) > 0.5) == (y > 0)) > 0.7


def corpus(n: int) -> list[tuple]:
    """Made-up prose (label 1), and symbols or repeated phrases (label 0)."""
    pick, rows = random.Random(n), []
    for i in range(n):
        words = ["".join(pick.choice(["ta", "re", "on", "ing", "s"]) for _ in range(pick.randint(1, 4))) for _ in range(pick.randint(20, 200))]
        bad = i % 4 == 0
        if bad:
            words = [w + "###" for w in words] if pick.random() < 0.5 else [words[0], words[1]] * 40
        rows.append((i, " ".join(words) + ".", int(not bad)))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(corpus(600), "doc_id long, text string, quality int").repartition(4)


def test_held_out_accuracy(labelled):
    train, test = labelled.where("doc_id % 3 <> 0"), labelled.where("doc_id % 3 = 0")
    judged = quality_trees.judge_documents(test, quality_trees.learn_rules(train), ["quality"]).collect()
    assert np.mean([r.kept == bool(r.quality) for r in judged]) > 0.97
    scored = quality_classifier.score_quality(test, quality_classifier.learn_quality(train), ["quality"]).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in scored]) > 0.95


def test_weights_have_the_least_hinge_loss():
    """Three indicators and a constant: the fitted weights are as good as the best of ever finer grids."""
    pick = np.random.default_rng(4)
    labels = (pick.random(40) < 0.6).astype(float)
    rows = [np.flatnonzero(pick.random(3) < np.where(label, [0.8, 0.3, 0.5], [0.2, 0.6, 0.4])) for label in labels]
    model = quality_classifier.fit_model(rows, labels, columns=3, epochs=2000)

    seen = {label: [1 + sum(c in r for r, y in zip(rows, labels) if y == label) for c in range(3)] for label in (0, 1)}
    ratio = np.array([np.log(seen[1][c] / sum(seen[1])) - np.log(seen[0][c] / sum(seen[0])) for c in range(3)])
    x = np.array([[ratio[c] / len(r) ** 0.5 if c in r else 0.0 for c in range(3)] + [1.0] for r in rows])
    share = (labels.sum() + 1) / (len(labels) + 2)
    cost = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))

    def loss(w):
        return (w * w).sum(axis=1) / 2 + np.maximum(0, 1 - np.where(labels > 0, 1, -1) * (w @ x.T)) @ cost

    best, width = np.zeros(4), 4.0
    steps = np.array(list(itertools.product(np.linspace(-1, 1, 9), repeat=4)))
    for _ in range(40):
        grid = best + width * steps
        best, width = grid[loss(grid).argmin()], width * 0.7
    fitted = np.append(model.weights / ratio, model.constant)
    assert np.isclose(loss(fitted[None])[0], loss(best[None])[0], rtol=1e-3)
    for r, row in zip(rows, x):
        assert np.isclose(model.margin(r), row @ fitted)


def test_held_out_labels_are_never_learned(spark, scratch):
    rows = corpus(200)
    held = {i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    scores = []
    for name, turned in (("as_given", set()), ("turned", held)):
        folder = f"{scratch}/{name}"
        spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        labels = [(i, 1 - q if i in turned else q) for i, _, q in rows]
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        scores.append({r.doc_id: r for r in quality_classifier.quality_scores(spark, folder).collect()})
    assert scores[0] == scores[1] and {i for i, r in scores[0].items() if r.held_out} == held


def test_learning_without_arrow_collection(spark, labelled):
    name = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(name)
    models = []
    for value in ("true", "false"):
        spark.conf.set(name, value)
        models.append(quality_classifier.learn_quality(labelled))
    spark.conf.set(name, before)
    assert np.array_equal(models[0].weights, models[1].weights)


def test_sample_is_bounded(labelled):
    docs, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "quality")
    sample = quality_trees.labelled_sample(docs.unionAll(docs), labels.unionAll(labels), 100)
    assert sample.count() == 100


def test_odd_rows(labelled, odd_documents, no_documents):
    rules, model = quality_trees.learn_rules(labelled), quality_classifier.learn_quality(labelled)
    judged = quality_trees.judge_documents(odd_documents, rules, ["doc_id"]).collect()
    assert len(judged) == odd_documents.count() and not any(r.kept for r in judged if r.n_words < 10)
    assert all(0 <= r.score <= 1 for r in quality_classifier.score_quality(odd_documents, model, []).collect())
    assert quality_trees.judge_documents(no_documents, rules, []).count() == 0
    nothing = labelled.limit(0)
    assert {r.score for r in quality_trees.judge_documents(odd_documents, quality_trees.learn_rules(nothing), []).collect()} == {0.5}
    assert {r.score for r in quality_classifier.score_quality(odd_documents, quality_classifier.learn_quality(nothing), []).collect()} == {0.5}
