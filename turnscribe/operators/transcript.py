"""Transcript rules: from ordered recognizer words to speaker-attributed utterances.

The rules, per recording, in word order:

1. Speaker runs are maximal stretches of consecutive words with the same speaker tag,
   found over *all* words, so a dropped interjection still splits the speech around it.
2. Words below the confidence threshold (inclusive: exactly 0.8 stays) are dropped.
3. A run with kept words becomes one utterance: its kept words joined by single spaces
   and stripped of Unicode whitespace, with the plain mean of their confidences. A run
   without kept words gives nothing; a kept empty word still counts.
4. Text holding a '?' is cut after the first one into a question (part 0) and, when
   the stripped rest is non-empty, an answer (part 1). Both keep the run's mean. The
   raw label of an answer is ``3 - tag`` (unguarded), of anything else ``tag``.
5. Utterances are numbered from 0 by run, question first (``utt_idx``).
6. Refinement discards the recognizer labels: the first utterance is speaker 1 and the
   speaker flips before utterance i when utterance i-1 ends with '?' or utterance i
   does not start with a continuation ('and', 'but', 'or', 'so'; case-sensitive prefix).

Every step is a built-in expression, aggregate or window; no Python runs per row. The
sequence steps use ``operators.scan.running_sums`` so one long recording is split over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnscribe.functions.text import CONFIDENCE_THRESHOLD, CONTINUATIONS, starts_with_any, strip_ws
from turnscribe.operators.scan import running_sums
from turnscribe.session import materialize

# Utterances are ordered within blocks of 2**RUN_BLOCK_BITS consecutive run ids.
RUN_BLOCK_BITS = 12


def _tag_changes(prev: Column, cur: Column) -> Column:
    return F.when(prev.isNull() | (prev["speaker_tag"] != cur["speaker_tag"]), 1).otherwise(0)


def number_runs(words: DataFrame) -> DataFrame:
    """Add ``run_id`` (1-based, per recording) and ``run_start`` to ordered words.

    ``words`` comes from ``operators.words.ordered_words``.
    """
    out = running_sums(words, "recording_id", "word_idx", "block", ["speaker_tag"], {"run_id": _tag_changes})
    return out.withColumn("run_start", F.col("run_id_flag") == 1).drop("run_id_flag")


def keep_confident(runs: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Words with ``confidence >= threshold``; run ids keep the values found before filtering."""
    return runs.filter(F.col("confidence") >= F.lit(threshold))


def _ordered_join(items: Column, text_field: str, sep: str) -> Column:
    """Join ``text_field`` of an array of (order, text) structs, sorted by order."""
    return F.array_join(F.transform(F.array_sort(items), lambda x: x[text_field]), sep)


def run_segments(words: DataFrame, threshold: float = CONFIDENCE_THRESHOLD, **also: Column) -> DataFrame:
    """Collapse ordered words into segments: stretches of one speaker tag inside a block.

    A segment is a run, or the part of a run that falls in one (recording, block). It
    also carries the count and confidence total of all its words (``n_all``,
    ``conf_all``) for word statistics. Its kept words are joined here, where ``words`` is already partitioned, so nothing
    larger than one string per segment travels further. Segments without kept words
    stay: they still separate runs. ``also`` names further aggregates of a segment's words.
    """
    x = segment_ids(words)
    kept = F.col("confidence") >= F.lit(threshold)
    return x.groupBy("recording_id", "block", "seg").agg(
        F.min("word_idx").alias("first_idx"),
        F.min("speaker_tag").alias("speaker_tag"),
        _ordered_join(F.collect_list(F.when(kept, F.struct("word_idx", "word"))), "word", " ").alias("piece"),
        F.sum(F.when(kept, F.col("confidence")).otherwise(F.lit(0.0))).alias("conf_sum"),
        F.count(F.when(kept, F.lit(1))).alias("n_kept"),
        F.count(F.lit(1)).alias("n_all"),
        F.sum("confidence").alias("conf_all"),
        *[value.alias(name) for name, value in also.items()],
    )


def segment_ids(words: DataFrame) -> DataFrame:
    """Add ``seg``: the number of the stretch of one speaker tag inside the word's (recording, block)."""
    local = Window.partitionBy("recording_id", "block").orderBy("word_idx")
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("speaker_tag").over(local)
    x = words.withColumn("_chg", F.when(prev.isNull() | (prev != F.col("speaker_tag")), 1).otherwise(0))
    return x.withColumn("seg", F.sum("_chg").over(upto))


def run_segments_at(words: DataFrame, thresholds) -> DataFrame:
    """Segments as in ``run_segments``, with their kept-word piece at several thresholds at once.

    Segments do not depend on the threshold, so the words are windowed and grouped
    once; ``at`` holds one (t, piece, conf_sum, n_kept) struct per threshold, computed
    from the segment's ordered words without another shuffle.
    """
    agg = segment_ids(words).groupBy("recording_id", "block", "seg").agg(
        F.min("word_idx").alias("first_idx"),
        F.min("speaker_tag").alias("speaker_tag"),
        F.array_sort(F.collect_list(F.struct("word_idx", "word", "confidence"))).alias("_items"),
    )

    def at(t: float) -> Column:
        kept = F.filter("_items", lambda i: i["confidence"] >= F.lit(t))
        return F.struct(
            F.lit(float(t)).alias("t"),
            F.array_join(F.transform(kept, lambda i: i["word"]), " ").alias("piece"),
            F.aggregate(kept, F.lit(0.0), lambda acc, i: acc + i["confidence"]).alias("conf_sum"),
            F.size(kept).cast("long").alias("n_kept"),
        )

    return agg.select("recording_id", "block", "seg", "first_idx", "speaker_tag", F.array(*[at(t) for t in thresholds]).alias("at"))


# Segments are numbered within blocks of 2**SEGMENT_BLOCK_BITS word blocks.
SEGMENT_BLOCK_BITS = 3


def number_segments(segments: DataFrame) -> DataFrame:
    """Give every segment the 1-based id of the speaker run it belongs to."""
    x = segments.withColumn("_sblk", F.shiftright(F.col("block"), SEGMENT_BLOCK_BITS))
    out = running_sums(x, "recording_id", "first_idx", "_sblk", ["speaker_tag"], {"run_id": _tag_changes})
    return out.drop("_sblk", "run_id_flag")


def run_utterances(segments: DataFrame) -> DataFrame:
    """One row per run with a kept word: text, mean confidence and kept-word count.

    ``segments`` comes from ``number_segments``; a run spanning several blocks is
    assembled from its segments' joined pieces in word order.
    """
    kept = segments.filter(F.col("n_kept") > 0)
    per_run = kept.groupBy("recording_id", "run_id").agg(
        _ordered_join(F.collect_list(F.struct("first_idx", "piece")), "piece", " ").alias("joined"),
        F.sum("conf_sum").alias("conf_sum"),
        F.sum("n_kept").alias("n_kept"),
        F.min("speaker_tag").alias("speaker_tag"),
    )
    return per_run.select(
        "recording_id",
        "run_id",
        "speaker_tag",
        strip_ws("joined").alias("text"),
        (F.col("conf_sum") / F.col("n_kept")).alias("avg_confidence"),
        "n_kept",
    )


def runs_of(words: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Runs with kept words, from ordered words; segments are materialized once."""
    return run_utterances(number_segments(materialize(run_segments(words, threshold))))


def split_questions(utterances: DataFrame) -> DataFrame:
    """Cut each run's text after its first '?' into part 0 and an optional part 1.

    Text without '?' gives part 0 unchanged. Otherwise part 0 is the text up to and
    including the first '?', stripped, and part 1 the stripped rest, only when
    non-empty. Both parts keep the run's mean confidence.
    """
    pos = F.instr(F.col("text"), "?")
    question = strip_ws(F.substring(F.col("text"), F.lit(1), pos))
    answer = strip_ws(F.substring(F.col("text"), pos + 1, F.length(F.col("text")) + 1))
    parts = (
        F.when(pos == 0, F.array(F.struct(F.lit(0).alias("part"), F.col("text").alias("t"))))
        .when(
            answer != F.lit(""),
            F.array(
                F.struct(F.lit(0).alias("part"), question.alias("t")),
                F.struct(F.lit(1).alias("part"), answer.alias("t")),
            ),
        )
        .otherwise(F.array(F.struct(F.lit(0).alias("part"), question.alias("t"))))
    )
    cols = [c for c in utterances.columns if c != "text"]
    return utterances.select(*cols, F.inline(parts)).withColumnRenamed("t", "text")


def raw_label(tag: Column, part: Column) -> Column:
    """'speaker <tag>', or 'speaker <3 - tag>' for a split-off answer (no guard on the tag)."""
    n = F.when(part == 1, F.lit(3) - tag).otherwise(tag)
    return F.concat(F.lit("speaker "), n.cast("string"))


def attribute_speakers(parts: DataFrame) -> DataFrame:
    """Add ``raw_speaker``, the recognizer-based label of each part."""
    return parts.withColumn("raw_speaker", raw_label(F.col("speaker_tag"), F.col("part")))


def _turn_change(continuations):
    def flag(prev: Column, cur: Column) -> Column:
        return (
            F.when(prev.isNull(), 0)
            .when(prev["text"].endswith("?") | ~starts_with_any(cur["text"], continuations), 1)
            .otherwise(0)
        )

    return flag


def refined_label(turns: Column) -> Column:
    """'speaker 1' after an even number of turn changes, else 'speaker 2'."""
    return F.concat(F.lit("speaker "), (F.lit(1) + turns % 2).cast("string"))


def sequence_utterances(parts: DataFrame, continuations=CONTINUATIONS, block_bits: int | None = None) -> DataFrame:
    """Number the parts of each recording (``utt_idx``) and refine their speakers.

    Adds ``utt_idx`` (0-based, by run then part), ``turn_change``, ``turn_idx`` (turn
    changes so far, so consecutive utterances of one refined speaker share it) and
    ``speaker``.
    """
    x = parts.withColumns(
        {
            "_ord": F.col("run_id") * 2 + F.col("part"),
            "_blk": F.shiftright(F.col("run_id"), RUN_BLOCK_BITS if block_bits is None else block_bits),
        }
    )
    out = running_sums(
        x,
        "recording_id",
        "_ord",
        "_blk",
        ["text"],
        {"_utt_n": lambda p, c: F.lit(1), "_turns": _turn_change(continuations)},
    )
    return out.select(
        *[c for c in parts.columns],
        (F.col("_utt_n") - 1).alias("utt_idx"),
        (F.col("_turns_flag") == 1).alias("turn_change"),
        F.col("_turns").alias("turn_idx"),
        refined_label(F.col("_turns")).alias("speaker"),
    )


def refine_speakers(transcript: DataFrame, continuations=CONTINUATIONS, block_bits: int | None = None) -> DataFrame:
    """Relabel an ordered transcript (recording_id, utt_idx, text, ...) as speakers 1 and 2.

    The incoming ``speaker`` column, if any, is replaced and never read, so refining a
    refined transcript changes nothing.
    """
    bits = RUN_BLOCK_BITS if block_bits is None else block_bits
    x = transcript.withColumn("_blk", F.shiftright(F.col("utt_idx"), bits))
    out = running_sums(x, "recording_id", "utt_idx", "_blk", ["text"], {"_turns": _turn_change(continuations)})
    cols = [c for c in transcript.columns if c != "speaker"]
    return out.select(*cols, refined_label(F.col("_turns")).alias("speaker"))


def utterances(words: DataFrame, threshold: float = CONFIDENCE_THRESHOLD, continuations=CONTINUATIONS) -> DataFrame:
    """All utterance columns from ordered words.

    Columns: recording_id, run_id, part, speaker_tag, text, avg_confidence, n_kept,
    raw_speaker, utt_idx, turn_change, turn_idx, speaker.

    The parts table (one row per utterance) is materialized before sequencing, whose
    two branches would otherwise each rebuild it from the segments.
    """
    return utterances_of(materialize(run_segments(words, threshold)), continuations)


def utterances_of(segments: DataFrame, continuations=CONTINUATIONS) -> DataFrame:
    """``utterances`` from materialized ``run_segments``."""
    parts = materialize(attribute_speakers(split_questions(run_utterances(number_segments(segments)))))
    return sequence_utterances(parts, continuations)


TRANSCRIPT_COLUMNS = ["recording_id", "utt_idx", "speaker", "text", "avg_confidence"]


def refined_transcript(words: DataFrame, threshold: float = CONFIDENCE_THRESHOLD, continuations=CONTINUATIONS) -> DataFrame:
    """Who said what, in order: (recording_id, utt_idx, speaker, text, avg_confidence)."""
    return utterances(words, threshold, continuations).select(*TRANSCRIPT_COLUMNS)


def transcript_and_sizes(words: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """The refined transcript, and (recording_id, n_words) of all recordings, from one pass over the words."""
    segments = materialize(run_segments(words, threshold))
    sizes = segments.groupBy("recording_id").agg(F.sum("n_all").alias("n_words"))
    return utterances_of(segments).select(*TRANSCRIPT_COLUMNS), sizes


def raw_transcript(words: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Utterances labelled with the recognizer's own speakers, before refinement."""
    return utterances(words, threshold).select(
        "recording_id", "utt_idx", F.col("raw_speaker").alias("speaker"), "text", "avg_confidence"
    )
