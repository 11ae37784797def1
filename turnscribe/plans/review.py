"""Transcripts and scores of recordings whose speakers were annotated by human reviewers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from turnscribe.functions.text import CONFIDENCE_THRESHOLD
from turnscribe.operators import transcript as T
from turnscribe.operators.documents import write_speaker_documents
from turnscribe.operators.scan import running_sums
from turnscribe.operators.placement import utterance_words
from turnscribe.operators.words import ordered_words, spread_words
from turnscribe.plans.transcripts import WS
from turnscribe.session import materialize, stored
from turnscribe.sources.tables import read_table

WORD = ["recording_id", "word_idx"]


def _annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_annotations", [*WORD, "true_speaker"]).dropDuplicates(WORD)


def corrected_transcripts(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Transcripts of the reviewed recordings with the speakers that the reviewers heard.

    A word without annotation keeps the recognizer's speaker. Since speakers are known, questions
    are not split off and nobody is relabelled. With ``output_dir`` each recording's speaker-level
    document is written there, in place of an older one.
    """
    heard = _annotations(spark, tables_dir)
    words = read_table(spark, tables_dir, "recognized_words").join(heard.select("recording_id").distinct(), "recording_id", "left_semi")
    words = stored(words.join(heard.hint("merge"), WORD, "left").withColumn("speaker_tag", F.coalesce("true_speaker", "speaker_tag")))
    reviewed = words.filter(F.col("true_speaker").isNotNull()).select("recording_id").distinct()
    runs = materialize(T.runs_of(ordered_words(words), threshold).withColumn("_blk", F.shiftright("run_id", T.RUN_BLOCK_BITS)))
    numbered = running_sums(runs, "recording_id", "run_id", "_blk", ["run_id"], {"_n": lambda prev, cur: F.lit(1)})
    out = numbered.join(reviewed, "recording_id", "left_semi").select(
        "recording_id", (F.col("_n") - 1).alias("utt_idx"), F.concat(F.lit("speaker "), F.col("speaker_tag").cast("string")).alias("speaker"),
        "text", "avg_confidence")
    if output_dir:
        write_speaker_documents(reviewed, out, output_dir)
    return out


def best_pairing(weights: np.ndarray) -> float:
    """The largest sum of ``weights`` (rows by columns) with at most one entry from each row and column.

    Rows are placed one after another; a row that wants a taken column moves others along the
    cheapest chain of exchanges (the Hungarian method).
    """
    cost = -(weights if len(weights) <= weights.shape[1] else weights.T).astype(float)
    n, m = cost.shape
    row_price, column_price, holder = np.zeros(n), np.zeros(m), np.full(m, -1)
    for new in range(n):
        slack, came_from, done = np.full(m, np.inf), np.full(m, -1), np.zeros(m, dtype=bool)
        row, last = new, -1
        while row >= 0:
            offer = cost[row] - row_price[row] - column_price
            better = ~done & (offer < slack)
            slack[better], came_from[better] = offer[better], last
            column = int(np.where(done, np.inf, slack).argmin())
            step = slack[column]
            row_price[new] += step
            row_price[holder[done]] += step
            column_price[done] -= step
            slack[~done] -= step
            done[column] = True
            row, last = holder[column], column
        while last >= 0:
            before = came_from[last]
            holder[last] = holder[before] if before >= 0 else new
            last = before
    return float(-cost[holder[holder >= 0], np.flatnonzero(holder >= 0)].sum())


@F.pandas_udf(LongType())
def _paired_ms(cells: pd.Series) -> pd.Series:
    """Time of words whose label is paired with their true speaker, from (label, true_speaker, ms) cells."""
    def paired(found) -> int:
        labels, speakers = (sorted({c[k] for c in found}) for k in ("label", "true_speaker"))
        weights = np.zeros((len(labels), len(speakers)))
        for c in found:
            weights[labels.index(c["label"]), speakers.index(c["true_speaker"])] = c["ms"]
        return int(best_pairing(weights)) if len(labels) else 0

    return cells.map(paired)


def diarization_error_rate(spark: SparkSession, tables_dir: str, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Share of annotated speaking time with a missing or wrong speaker, for the recognizer's tags and the refined speakers.

    Labels are only names, so each recording's labels are first paired one-to-one with its true
    speakers as well as they can be. A recording is reduced to one cell per label and true
    speaker before it is scored.
    """
    raw = read_table(spark, tables_dir, "recognized_words")
    times = spread_words(read_table(spark, tables_dir, "word_timings"), *WORD).filter(F.col("start_ms") < F.col("end_ms")).dropDuplicates(WORD)
    # Merged, since annotations take so little room in files that Spark would collect millions of them on the driver.
    tags = spread_words(raw.select(*WORD, "speaker_tag"), *WORD).dropDuplicates(WORD)
    counted = tags.join(_annotations(spark, tables_dir).hint("merge"), WORD).join(times.hint("merge"), WORD)
    refined = utterance_words(ordered_words(raw), threshold).select(*WORD, "speaker")
    systems = F.array(F.struct(F.lit("recognizer").alias("system"), F.col("speaker_tag").cast("string").alias("label")),
                      F.struct(F.lit("refined").alias("system"), F.col("speaker").alias("label")))
    labelled = counted.join(refined.hint("merge"), WORD, "left").select("recording_id", "true_speaker", (F.col("end_ms") - F.col("start_ms")).alias("ms"), F.inline(systems))
    cells = labelled.groupBy("recording_id", "system", "label", "true_speaker").agg(F.sum("ms").alias("ms"))
    known = F.col("label").isNotNull()
    out = cells.groupBy("recording_id", "system").agg(
        F.sum("ms").alias("total_ms"), F.coalesce(F.sum(F.when(~known, F.col("ms"))), F.lit(0)).alias("missed_ms"),
        F.collect_list(F.when(known, F.struct("label", "true_speaker", "ms"))).alias("cells"))
    out = out.withColumn("confused_ms", F.col("total_ms") - F.col("missed_ms") - _paired_ms("cells"))
    return out.select("recording_id", "system", "total_ms", "missed_ms", "confused_ms",
                      ((F.col("missed_ms") + F.col("confused_ms")) / F.col("total_ms")).alias("error_rate"))


# ---------------------------------------------------------------------------
# DuckDB statement of the same result, over views named after the tables.

CORRECTED_TRANSCRIPTS_SQL = f"""WITH
words AS (SELECT DISTINCT ON (recording_id, word_idx) recording_id, word_idx, coalesce(word, '') AS word, coalesce(speaker_tag, 0) AS tag,
                 coalesce(confidence, 0.0) AS confidence FROM recognized_words),
heard AS (SELECT DISTINCT recording_id, word_idx, true_speaker FROM word_annotations),
spoken AS (SELECT words.*, true_speaker, coalesce(true_speaker, tag) AS speaker FROM words LEFT JOIN heard USING (recording_id, word_idx)
           WHERE recording_id IN (SELECT recording_id FROM words JOIN heard USING (recording_id, word_idx))),
changes AS (SELECT *, (speaker IS DISTINCT FROM lag(speaker) OVER (PARTITION BY recording_id ORDER BY word_idx))::INT AS change FROM spoken),
runs AS (SELECT *, sum(change) OVER (PARTITION BY recording_id ORDER BY word_idx) AS run FROM changes)
SELECT recording_id, row_number() OVER (PARTITION BY recording_id ORDER BY run) - 1 AS utt_idx, 'speaker ' || any_value(speaker) AS speaker,
       trim(string_agg(word, ' ' ORDER BY word_idx), '{WS}') AS text, avg(confidence) AS avg_confidence
FROM runs WHERE confidence >= 0.8 GROUP BY recording_id, run"""
