"""Text quality with naive Bayes support vectors.

A text is the set of its character n-grams, each with the order of magnitude of its count.
Every indicator is scaled by the log ratio of its smoothed counts in the two classes, and a
linear model with the hinge loss is fitted on the scaled indicators by dual coordinate
descent. Its margin is turned into a probability with a logistic curve.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscribe.llm.quality_trees import labelled_sample
from turnscribe.llm.texts import mixed, per_document, read_documents

# Character n-gram lengths, and the number of indicator columns that they are hashed to.
LENGTHS = (1, 2, 3)
COLUMNS = 1 << 18
LONG = 8

# Labelled documents that the model learns from, chosen by a hash of their id.
TRAINING_ROWS = 12_000

# Score from which a text is predicted to have the label 1.
ACCEPTED_SCORE = 0.3


def indicators(text: str, lengths: tuple[int, ...] = LENGTHS, columns: int = COLUMNS) -> np.ndarray:
    """Sorted columns of the text's n-grams.

    An n-gram that comes three times or more sets a second column for the order of magnitude
    of its rate in the text, and so does the commonest n-gram whichever it is; the latter
    also for long n-grams, which only come often where a text repeats itself.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint64)
    out = []
    for n in (*lengths, LONG):
        if len(raw) < n:
            break
        grams = sum(raw[k:len(raw) - n + 1 + k] << np.uint64(8 * k) for k in range(n))
        found, counts = np.unique(grams, return_counts=True)
        level = np.where(counts > 2, np.maximum(0, np.log2(counts / len(grams) * 1024)), 0).astype(np.uint64)
        kind = np.uint64(n) << np.uint64(40)
        out.append(np.array([np.uint64(1) << np.uint64(56) | level.max() << np.uint64(48) | kind]))
        if n != LONG:
            out += [found | kind, (found | kind | level << np.uint64(48))[level > 0]]
    if not out:
        return np.zeros(0, dtype=np.int64)
    return np.unique(mixed(np.concatenate(out)) % np.uint64(columns)).astype(np.int64)


@dataclass
class LinearModel:
    """Weight per indicator column, a constant, and the logistic curve of the margin."""

    weights: np.ndarray
    constant: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum()) / max(len(found), 1) ** 0.5 + self.constant

    def __call__(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(indicators(text)) + self.offset, -30, 30))))


def fit_model(rows: list[np.ndarray], labels: np.ndarray, columns: int = COLUMNS, cost: float = 1.0, smoothing: float = 1.0,
              epochs: int = 12, seed: int = 3) -> LinearModel:
    """Fits the model to indicator sets and labels 0 or 1.

    Without both labels every text scores the labels' share (one half without any row).
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    if not 0 < labels.sum() < len(labels):
        return LinearModel(np.zeros(columns), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = [np.full(columns, smoothing), np.full(columns, smoothing)]
    for found, label in zip(rows, labels):
        counts[int(label)][found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    # Each row is scaled to its indicators' ratios over the root of their number.
    values = [(ratio[found] / max(len(found), 1) ** 0.5).astype(np.float32) for found in rows]
    sign = np.where(labels > 0, 1.0, -1.0)
    square = np.array([v @ v + 1.0 for v in values])
    # The rarer class counts as much as the other.
    limit = cost * np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
    weights, constant, dual = np.zeros(columns), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            found, v = rows[i], values[i]
            gradient = sign[i] * (weights[found] @ v + constant) - 1
            new = min(max(dual[i] - gradient / square[i], 0.0), limit[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[found] += step * v
                constant += step
                dual[i] = new
    margins = np.array([weights[found] @ v + constant for found, v in zip(rows, values)])
    return LinearModel(weights * ratio, constant, *logistic_curve(margins, labels))


def logistic_curve(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Newton steps on softened labels)."""
    ones = labels.sum()
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x, at = np.stack([margins, np.ones_like(margins)], axis=1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at = at + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * at)
    return max(float(at[0]), 0.0), float(at[1])


def learn_quality(sample: DataFrame) -> LinearModel:
    """A model from rows of ``text`` and ``quality`` (0 or 1), which must be a bounded sample."""
    # As bytes, the driver holds four per indicator whichever way the session collects rows.
    def make():
        return lambda text: (indicators(text).astype("<i4").tobytes(),)

    rows = per_document(sample, ["quality"], make, {"found": pa.binary()}).toPandas()
    rows = rows.sort_values(["quality", "found"], key=lambda c: c.map(bytes) if c.name == "found" else c)
    return fit_model([np.frombuffer(f, dtype="<i4") for f in rows["found"]], rows["quality"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: LinearModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and each whole text's ``score`` (0 to 1); a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        return lambda text: (model(text),)

    return per_document(docs, keep, make, {"score": pa.float64()})


def quality_scores(spark: SparkSession, tables_dir: str, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Quality score and prediction of every document.

    Documents whose checksum modulo 5 is 0 are held out of the learning, to measure it.
    """
    docs = read_documents(spark, tables_dir, "doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    model = learn_quality(labelled_sample(docs, labels.where(~held_out), training_rows))
    scored = score_quality(docs.withColumn("held_out", held_out), model, ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
