"""Question marks for recognizer output without punctuation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscribe.functions.text import CONTINUATIONS, starts_with_any
from turnscribe.operators.scan import running_sums
from turnscribe.session import stored
from turnscribe.sources.tables import read_table

# Occurrences that a cell is given at the rate of the cell it refines, so rare cells say little.
SMOOTHING = 200.0

# What a word's probability depends on, from coarse to fine; each level refines the one before.
LEVELS = (["turn_ends"], ["turn_ends", "next_continues"], ["turn_ends", "next_continues", "is_asking"])
ASKING = ("what", "why", "who", "how", "when", "where", "which")


def _held_out() -> Column:
    return F.crc32("recording_id") % 5 == 0


def question_signs(words: DataFrame) -> DataFrame:
    """Distinct words without question marks, with signs of a question's end beside them.

    The next word is found by number, so a long recording is spread over many tasks.
    """
    distinct = words.dropDuplicates(["recording_id", "word_idx"]).select(
        "recording_id", "word_idx", F.coalesce("word", F.lit("")).alias("raw"), F.coalesce("speaker_tag", F.lit(0)).alias("tag"))
    plain = distinct.withColumns({"word": F.replace("raw", F.lit("?"), F.lit("")), "asks": F.contains("raw", F.lit("?")), "_b": F.shiftright("word_idx", 15)})
    numbered = running_sums(plain, "recording_id", "word_idx", "_b", ["tag"], {"n": lambda prev, cur: F.lit(1)})
    numbered = stored(numbered.select("recording_id", "word_idx", "word", "asks", "tag", "n"))
    following = numbered.select("recording_id", (F.col("n") - 1).alias("n"), F.col("tag").alias("next_tag"), F.col("word").alias("next_word"))
    signs = numbered.join(following, ["recording_id", "n"], "left")
    return signs.select(
        "recording_id", "word_idx", "word", "asks", _held_out().alias("held_out"),
        (~F.col("tag").eqNullSafe(F.col("next_tag"))).alias("turn_ends"),
        F.coalesce(starts_with_any(F.lower("next_word"), CONTINUATIONS), F.lit(False)).alias("next_continues"),
        F.lower("word").isin(*ASKING).alias("is_asking"),
    )


def learn_questions(signs: DataFrame) -> DataFrame:
    """The probability of a question's end for every combination of signs, from recordings that are not held out."""
    finest = LEVELS[-1]
    cells = signs.filter(~F.col("held_out")).groupBy(*finest).agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("q"))
    grid = reduce(lambda df, c: df.withColumn(c, F.explode(F.array(F.lit(False), F.lit(True)))), finest, signs.sparkSession.range(1).drop("id"))
    total = cells.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("q"), F.lit(0)).alias("q"))
    # One imagined occurrence of each outcome keeps every probability between 0 and 1.
    model = grid.crossJoin(total.select(((F.col("q") + 1) / (F.col("n") + 2)).alias("p")))
    for level in LEVELS:
        seen = cells.groupBy(*level).agg(F.sum("n").alias("n"), F.sum("q").alias("q"))
        share = (F.coalesce("q", F.lit(0)) + SMOOTHING * F.col("p")) / (F.coalesce("n", F.lit(0)) + SMOOTHING)
        model = model.join(seen, level, "left").withColumn("p", share).drop("n", "q")
    return stored(model.withColumnRenamed("p", "p_question"))


def restore_question_marks(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """For every word, without its question marks, the learned probability that a question ends with it.

    A fifth of the recordings is held out of the learning, to measure it. The model is a table of a few
    rows, saved to ``model_path`` when given; ``question_signs`` of further recordings joined with it
    are judged alike.
    """
    signs = stored(question_signs(read_table(spark, tables_dir, "recognized_words", ["recording_id", "word_idx", "word", "speaker_tag"])))
    model = learn_questions(signs)
    if model_path:
        model.write.mode("overwrite").parquet(model_path)
    return signs.join(F.broadcast(model), LEVELS[-1]).select("recording_id", "word_idx", "word", "held_out", "p_question")
