"""Quality rules as gradient-boosted trees over document statistics.

Statistics of every whole text feed boosted regression trees that learn from labelled
documents. Chosen statistics are monotone: more repetition or more symbols can only lower
the score. The fitted trees are flattened into numpy node arrays, so a batch of documents
descends all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from turnscribe.llm.texts import Shingler, per_document, read_documents, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Fixed rules: fewer words fail, and so does a larger share of words in repeated windows.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

# Statistics in the order of the feature columns, and the direction in which each may move
# the score (-1: more can only be worse, 0: free).
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "repeated_bigram_share": -1,
    "capital_share": -1,
    "digit_share": 0,
    "punctuation_share": 0,
    "distinct_word_share": 0,
    "words_per_line": 0,
}

# Labelled documents that the trees learn from, chosen by a hash of their id.
TRAINING_ROWS = 20_000
KEPT_SCORE = 0.5


class TextStatistics:
    """Counts of a text and its feature values."""

    def __init__(self):
        self.windows, self.pairs = Shingler(WINDOW), Shingler(2)

    @staticmethod
    def covered(hashes: np.ndarray, n_words: int, size: int) -> int:
        """Words inside a window of ``size`` words whose hash occurs more than once."""
        if n_words < size:
            return 0
        _, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
        again = count[place] > 1
        marks = np.zeros(n_words + 1, dtype=np.int64)
        marks[:-size] += again
        marks[size:] -= again
        return int((np.cumsum(marks[:-1]) > 0).sum())

    def __call__(self, text: str) -> tuple[int, int, int, int, int, list[float]]:
        """Words, code points in them, symbols, repeated lines, repeated words, features."""
        found = words(text)
        n = len(found)
        word_chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
        symbols = sum(map(text.count, SYMBOLS))
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
        repeated_lines = len(lines) - len(set(lines))
        repeated = self.covered(self.windows(text), n, WINDOW) if n >= WINDOW else 0
        some = max(n, 1)
        raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        kinds = np.bincount(BYTE_KINDS[raw], minlength=4) / max(len(raw), 1)
        features = [
            float(np.log1p(n)), word_chars / some, symbols / some, repeated_lines / max(len(lines), 1), repeated / some,
            self.covered(self.pairs(text), n, 2) / some, *kinds[1:].tolist(), len(set(found)) / some, n / max(len(lines), 1),
        ]
        return n, word_chars, symbols, repeated_lines, repeated, features


BYTE_KINDS = np.zeros(256, dtype=np.uint8)
BYTE_KINDS[65:91] = 1
BYTE_KINDS[48:58] = 2
BYTE_KINDS[[*b".,;:!?"]] = 3


@dataclass
class FlatTrees:
    """All trees' nodes one after another: a leaf has its own number as both children."""

    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of ``x``."""
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.low[at], self.high[at])
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(axis=1))))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2,
              bins: int = 64, least_rows: float = 5.0, ridge: float = 1.0) -> FlatTrees:
    """Boosted trees for the logistic loss, split at histogram borders.

    A split on a monotone feature needs leaf values in the right order, and its middle value
    bounds all leaves below it, so the whole sum is monotone. Without both labels the score
    is the labels' share (one half without any row).
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    borders = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for f in range(len(directions))]
    cells = np.stack([np.searchsorted(b, x[:, f], side="left") for f, b in enumerate(borders)], axis=1)
    margin = np.full(len(x), base)

    def grow(rows: np.ndarray, gradient: np.ndarray, weight: np.ndarray, level: int, lowest: float, highest: float) -> int:
        g, h = gradient[rows].sum(), weight[rows].sum()
        value = float(np.clip(g / (h + ridge), lowest, highest))
        me = len(nodes)
        nodes.append([0, 0.0, me, me, rate * value])
        best = (1e-6, None)
        for f, direction in enumerate(directions if level else ()):
            gs = np.cumsum(np.bincount(cells[rows, f], gradient[rows], len(borders[f]) + 1))[:-1]
            hs = np.cumsum(np.bincount(cells[rows, f], weight[rows], len(borders[f]) + 1))[:-1]
            ns = np.cumsum(np.bincount(cells[rows, f], minlength=len(borders[f]) + 1))[:-1]
            left, right = np.clip(gs / (hs + ridge), lowest, highest), np.clip((g - gs) / (h - hs + ridge), lowest, highest)
            gain = gs * left - hs * left**2 / 2 + (g - gs) * right - (h - hs) * right**2 / 2 - (g * value - h * value**2 / 2)
            gain[(ns < least_rows) | (len(rows) - ns < least_rows) | (direction * (right - left) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = gain[k], (f, k, (left[k] + right[k]) / 2)
        if best[1]:
            f, k, middle = best[1]
            below = cells[rows, f] <= k
            low_bounds = (lowest, middle) if directions[f] > 0 else (middle, highest) if directions[f] < 0 else (lowest, highest)
            high_bounds = (middle, highest) if directions[f] > 0 else (lowest, middle) if directions[f] < 0 else (lowest, highest)
            low = grow(rows[below], gradient, weight, level - 1, *low_bounds)
            high = grow(rows[~below], gradient, weight, level - 1, *high_bounds)
            nodes[me] = [f, float(borders[f][k]), low, high, 0.0]
        else:
            margin[rows] += rate * value
        return me

    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-margin))
        roots.append(grow(np.arange(len(x)), y - p, p * (1 - p), depth, -np.inf, np.inf))
    table = np.array(nodes).reshape(-1, 5)
    whole = [table[:, k].astype(np.int64) for k in (0, 2, 3)]
    return FlatTrees(whole[0], table[:, 1], whole[1], whole[2], table[:, 4], np.array(roots, dtype=np.int64), depth, base)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``quality`` of at most ``rows`` labelled documents, the same ones each time.

    Of texts that share an id, the one with the smallest hash is taken.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    found = docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min(F.struct(F.xxhash64("text").alias("hash"), "text", "quality")).alias("d"))
    return found.select("d.text", "d.quality")


def learn_rules(sample: DataFrame, **params) -> FlatTrees:
    """Trees fitted to rows of ``text`` and ``quality`` (0 or 1), which must be a bounded sample."""
    def make():
        measure = TextStatistics()
        return lambda text: (measure(text)[-1],)

    rows = per_document(sample, ["quality"], make, {"features": pa.list_(pa.float64())}).toPandas()
    x = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    order = np.lexsort([*x.T, rows["quality"]])
    return fit_trees(x[order], rows["quality"].to_numpy(dtype=float)[order], list(FEATURES.values()), **params)


def judge_documents(docs: DataFrame, rules: FlatTrees, keep: list[str], least: float = KEPT_SCORE) -> DataFrame:
    """The ``keep`` columns, the text's counts, ``base_failed``, the trees' ``score`` and ``kept``.

    Every row is measured over its whole text; a null text has no words and fails.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rules)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replaces the features of a batch's documents by the trees' score."""
        for b in batches:
            features = b.column("features").flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1)
            yield b.drop_columns(["features"]).append_column("score", pa.array(shared.value.score(features), pa.float64()))

    measured = per_document(docs, keep, TextStatistics, {**dict.fromkeys(names, pa.int64()), "features": pa.list_(pa.float64())})
    scored = measured.mapInArrow(score, StructType([*measured.schema.fields[:-1], StructField("score", DoubleType())]))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return scored.select(*keep, *names, failed.alias("base_failed"), "score", (~failed & (F.col("score") >= least)).alias("kept"))


def quality_verdicts(spark: SparkSession, tables_dir: str, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Counts and verdict of every document, with trees learned from labelled documents."""
    docs = read_documents(spark, tables_dir, "doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    judged = judge_documents(docs, learn_rules(labelled_sample(docs, labels, training_rows)), ["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
