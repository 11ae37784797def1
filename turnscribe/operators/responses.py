"""Recognizer responses: delivery deduplication, the final hypothesis and its words.

Only the first alternative of the last result is the final hypothesis; earlier
results and later alternatives are partial or competing guesses. A response may be
delivered more than once as identical rows sharing a ``response_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnscribe.operators.words import WORD_BLOCK_BITS


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id (repeated deliveries are identical copies)."""
    return responses.dropDuplicates(["response_id"])


def final_words(results: Column) -> Column:
    """Words of the first alternative of the last result, or null when there is none.

    ``try_element_at`` returns null for an empty or null array instead of failing.
    """
    last = F.try_element_at(results, F.lit(-1))
    first_alt = F.try_element_at(last["alternatives"], F.lit(1))
    return first_alt["words"]


def final_hypothesis(responses: DataFrame) -> DataFrame:
    """(response_id, recording_id, words, n_words) for every distinct response."""
    r = distinct_responses(responses.select("response_id", "recording_id", final_words(F.col("results")).alias("words")))
    return r.withColumn("n_words", F.coalesce(F.size("words"), F.lit(0)))


def explode_words(df: DataFrame, words_col: str = "words", keep=("recording_id",)) -> DataFrame:
    """One row per element of ``words_col``: its 0-based ``word_idx`` and fields, nulls filled.

    Null ``word``, ``speaker_tag`` and ``confidence`` read as ``''``, ``0`` and ``0.0``.
    """
    x = df.select(*keep, F.posexplode(words_col).alias("word_idx", "w"))
    return x.select(
        *keep,
        F.col("word_idx").cast("long").alias("word_idx"),
        F.coalesce(F.col("w.word"), F.lit("")).alias("word"),
        F.coalesce(F.col("w.speaker_tag"), F.lit(0)).alias("speaker_tag"),
        F.coalesce(F.col("w.confidence"), F.lit(0.0)).alias("confidence"),
    )


def as_ordered_words(words: DataFrame, block_bits: int = WORD_BLOCK_BITS) -> DataFrame:
    """Words exploded from responses, partitioned like ``operators.words.ordered_words``.

    Positions within one response are unique, so no deduplication is needed.
    """
    return words.withColumn("block", F.shiftright(F.col("word_idx"), block_bits)).repartition("recording_id", "block")


def newest_responses(responses: DataFrame) -> DataFrame:
    """Each recording's newest delivered response: latest received_at, ties to the highest response_id.

    Repeated deliveries are identical, so any copy may win and none has to be removed first.
    """
    order = F.struct("received_at", "response_id")
    agg = responses.groupBy("recording_id").agg(
        F.max_by(F.struct("response_id", "request_id", "completed_at", "received_at", "results"), order).alias("r")
    )
    return agg.select("recording_id", "r.*")


def delivery_counts(responses: DataFrame) -> DataFrame:
    """One row per response_id with its fields and the number of deliveries."""
    return responses.groupBy("response_id").agg(
        F.first("recording_id").alias("recording_id"),
        F.first("request_id").alias("request_id"),
        F.first("completed_at").alias("completed_at"),
        F.first("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, microseconds included, independent of the session time zone."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def late(responses: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Distinct responses received more than ``max_delay_seconds`` after completion."""
    r = distinct_responses(responses).select(
        "response_id", "recording_id", "completed_at", "received_at",
        seconds_between(F.col("completed_at"), F.col("received_at")).alias("delay_seconds"),
    )
    return r.filter(F.col("delay_seconds") > F.lit(float(max_delay_seconds)))


def runner_up_disagreement(responses: DataFrame) -> DataFrame:
    """Compare the first two alternatives of the last result of every distinct response."""
    last = F.try_element_at(F.col("results"), F.lit(-1))
    alts = F.slice(last["alternatives"], 1, 2)
    r = distinct_responses(responses.select("response_id", "recording_id", alts.alias("alts")))
    r = r.filter(F.coalesce(F.size("alts"), F.lit(0)) >= 2)
    w1 = F.coalesce(F.col("alts")[0]["words"], F.array().cast("array<struct<word:string,speaker_tag:int,confidence:double>>"))
    w2 = F.coalesce(F.col("alts")[1]["words"], F.array().cast("array<struct<word:string,speaker_tag:int,confidence:double>>"))
    return r.select(
        "response_id",
        "recording_id",
        F.size(w1).alias("n_first"),
        F.size(w2).alias("n_second"),
        F.transform(w1, lambda x: x["word"]).eqNullSafe(F.transform(w2, lambda x: x["word"])).alias("same_words"),
        F.transform(w1, lambda x: x["speaker_tag"]).eqNullSafe(F.transform(w2, lambda x: x["speaker_tag"])).alias("same_tags"),
    )
