"""Speaker attribution measured and learned against human word annotations.

Annotations name the true speaker (1, 2 or 3) of some words. Refined labels only
say which of two voices speaks, not which person, so scores are given both as is
and with the two labels swapped per recording.

The learned models are count tables: for each cell of a few discrete features the
most frequent annotated outcome. Counting is a distributed group-by, and a model
has at most one row per cell (a bounded handful), so applying it is a join against
a table of known small size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscribe.functions.text import CONFIDENCE_THRESHOLD, starts_with_any
from turnscribe.operators import placement as P
from turnscribe.operators import transcript as T
from turnscribe.operators.scan import running_sums
from turnscribe.operators.words import ordered_words, word_tasks
from turnscribe.session import stored
from turnscribe.sources.tables import read_table


def _annotations(spark, tables_dir):
    """One annotation per annotated word, in as many partitions as all words need, since these come to them in joins."""
    keys = ["recording_id", "word_idx"]
    tasks = word_tasks(read_table(spark, tables_dir, "recognized_words"))
    return read_table(spark, tables_dir, "word_annotations", [*keys, "true_speaker"]).repartition(tasks, *keys).dropDuplicates(keys)


def _annotated(words: DataFrame, annotations: DataFrame) -> DataFrame:
    """The annotated words with their segment numbers and ``true_speaker``; only these are placed in utterances."""
    # Annotations take so little room in files that Spark would collect millions of them on the driver.
    return T.segment_ids(words).drop("word").join(annotations.hint("merge"), ["recording_id", "word_idx"])


def _speaker_number(speaker: str | Column) -> Column:
    return F.substring_index(speaker, " ", -1).cast("int")


def refined_speaker_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recording: annotated words inside utterances and how often the refined speaker matches.

    ``accuracy`` compares 'speaker n' with true speaker n; ``best_accuracy`` also tries
    the swapped labelling, since refinement only separates two voices.
    """
    words = ordered_words(read_table(spark, tables_dir, "recognized_words"))
    places = P.segment_places(*P.segments_and_utterances(words))
    lab = P.within_utterances(P.place_words(_annotated(words, _annotations(spark, tables_dir)), places))
    n = _speaker_number("speaker")
    agg = lab.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.count(F.when(n == F.col("true_speaker"), F.lit(1))).alias("n_match"),
        F.count(F.when((3 - n) == F.col("true_speaker"), F.lit(1))).alias("n_match_swapped"),
    )
    return agg.select(
        "recording_id",
        "n_words",
        "n_match",
        (F.col("n_match") / F.col("n_words")).alias("accuracy"),
        (F.greatest("n_match", "n_match_swapped") / F.col("n_words")).alias("best_accuracy"),
    )


def _majority(counts: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Most frequent ``label`` per ``keys`` (ties to the smallest label), from rows counted in ``n``."""
    totals = counts.groupBy(*keys, label).agg(F.sum("n").alias("n"))
    best = totals.groupBy(*keys).agg(F.max(F.struct(F.col("n"), (-F.col(label)).alias("_neg"))).alias("_b"))
    return best.select(*keys, (-F.col("_b._neg")).alias("predicted"))


def word_features(placed: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Adds whether each placed word is confident, and the part and refined speaker it falls in.

    A word too uncertain for its run's utterance still lies beside it and takes its speaker;
    ``refined`` is null in runs without an utterance. A blank answer counts to the question.
    """
    behind = F.col("later") & F.col("answer").isNotNull()
    return placed.withColumns({
        "confident": F.coalesce(F.col("confidence") >= F.lit(threshold), F.lit(False)),
        "part": behind.cast("int"),
        "refined": _speaker_number(F.when(behind, F.col("answer.speaker")).otherwise(F.col("question.speaker"))),
    }).drop("later", "question", "answer")


def held_out(train_share: float) -> Column:
    """True for recordings outside the training share (a fixed hash of the recording)."""
    h = F.xxhash64("recording_id").bitwiseAND(F.lit(0x7FFFFFFF)) / F.lit(float(0x7FFFFFFF))
    return h >= F.lit(train_share)


def speaker_attribution_model(spark: SparkSession, tables_dir: str, train_share: float = 1.0) -> DataFrame:
    """Predicted true speaker of every word, learned from annotated words.

    Model: the most frequent annotated speaker per (speaker_tag, refined speaker, part,
    whether the word is confident), falling back to per speaker_tag. ``train_share`` < 1 trains on
    the annotations of that share of recordings (chosen by a hash, so the split is the same on
    every run), leaving the others for scoring with ``held_out``.
    """
    words = ordered_words(read_table(spark, tables_dir, "recognized_words"))
    places = P.segment_places(*P.segments_and_utterances(words))
    ann = _annotations(spark, tables_dir)
    if train_share < 1.0:
        ann = ann.filter(~held_out(train_share))
    # Joined on two integers, the model takes 1 MB on the driver and every executor; on all the features, up to 64 MB.
    cells = ["speaker_tag", "_cell"]
    cell = F.coalesce("refined", F.lit(0)) * 4 + F.col("part") * 2 + F.col("confident").cast("int")
    train = word_features(P.place_words(_annotated(words, ann), places)).withColumn("_cell", cell)
    counts = stored(train.groupBy(*cells, "true_speaker").agg(F.count(F.lit(1)).alias("n")))
    fine = _majority(counts, cells, "true_speaker").withColumnRenamed("predicted", "p_fine")
    coarse = _majority(counts, ["speaker_tag"], "true_speaker").withColumnRenamed("predicted", "p_coarse")
    every = word_features(P.place_words(T.segment_ids(words), places)).withColumn("_cell", cell)
    return every.join(fine, cells, "left").join(coarse, ["speaker_tag"], "left").select(
        "recording_id",
        "word_idx",
        "speaker_tag",
        F.col("refined").alias("refined_speaker"),
        F.coalesce("p_fine", "p_coarse", "refined", "speaker_tag").cast("int").alias("predicted_speaker"),
    )


def turn_change_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn changes learned from annotations, with the speakers they give.

    An utterance's annotated speaker is the most frequent true speaker of its
    annotated words. Where an utterance and the one right before it are both annotated, a
    change of that speaker is a true turn change. For each cell of (previous text ends with '?',
    text starts with a continuation, recognizer tag changed) the learned rule flips
    when most such examples change speaker; cells without examples keep the
    fixed rule. Output per utterance: the fixed rule's flag, the learned flag and the
    speaker obtained by flipping at learned changes.
    """
    words = ordered_words(read_table(spark, tables_dir, "recognized_words"))
    segments, spoken = P.segments_and_utterances(words)
    spoken = stored(spoken.select(
        "recording_id", "utt_idx", "run_id", "part", "speaker", "speaker_tag", "turn_change",
        F.endswith("text", F.lit("?")).alias("asks"), starts_with_any(F.col("text")).alias("continues"),
    ))
    heard = P.within_utterances(P.place_words(_annotated(words, _annotations(spark, tables_dir)), P.segment_places(segments, spoken)))
    heard = heard.groupBy("recording_id", "utt_idx", "true_speaker").agg(F.count(F.lit(1)).alias("n"))
    truth = _majority(heard, ["recording_id", "utt_idx"], "true_speaker")
    return learned_turns(stored(spoken.join(truth.withColumnRenamed("predicted", "true_speaker"), ["recording_id", "utt_idx"], "left")))


def learned_turns(utterances: DataFrame) -> DataFrame:
    """The rule of ``turn_change_model``, learned from and applied to stored utterances.

    Their columns: recording_id, utt_idx, turn_change, speaker_tag, asks, continues and true_speaker (null if unknown).
    """
    block = F.shiftright("utt_idx", T.RUN_BLOCK_BITS)
    seq = running_sums(
        utterances.withColumn("_blk", block), "recording_id", "utt_idx", "_blk", ["asks", "speaker_tag", "true_speaker"],
        {"_q": lambda p, c: F.when(p["asks"], 1).otherwise(0),
         "_tag": lambda p, c: F.when(p["speaker_tag"] != c["speaker_tag"], 1).otherwise(0),
         "_same": lambda p, c: F.when(p["true_speaker"] == c["true_speaker"], 1).otherwise(0),
         "_new": lambda p, c: F.when(p["true_speaker"] != c["true_speaker"], 1).otherwise(0)},
    )
    seq = seq.select(
        "recording_id", "utt_idx", "turn_change", "continues", "_same_flag", "_new_flag",
        (F.col("_q_flag") == 1).alias("prev_question"), (F.col("_tag_flag") == 1).alias("tag_changed"),
    )
    cells = ["prev_question", "continues", "tag_changed"]
    # At most one row for each of the eight combinations of three flags.
    model = seq.groupBy(*cells).agg((F.sum("_new_flag") > F.sum("_same_flag")).alias("flips"), F.sum(F.col("_new_flag") + F.col("_same_flag")).alias("n"))
    out = seq.join(F.broadcast(model.filter(F.col("n") > 0)), cells, "left").withColumn(
        "learned_change",
        F.when(F.col("utt_idx") == 0, F.lit(False)).otherwise(F.coalesce("flips", "turn_change")),
    )
    out = running_sums(
        stored(out.select("recording_id", "utt_idx", "turn_change", "learned_change", block.alias("_blk"))),
        "recording_id", "utt_idx", "_blk", ["learned_change"], {"_turns": lambda p, c: F.when(c["learned_change"], 1).otherwise(0)},
    )
    return out.select(
        "recording_id", "utt_idx", F.col("turn_change").alias("rule_change"), "learned_change",
        T.refined_label(F.col("_turns")).alias("speaker"),
    )
