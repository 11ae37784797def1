"""Mixing sources to target weights: sources are repeated or thinned to given shares.

Words are summed per source, a target is set for each, and target divided by size is the
source's repetition rate. A document is then taken floor(rate) times, plus once more with
the fraction as probability, drawn from a hash of the document so that reruns agree.
Everything is built from DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnscribe.llm.texts import free_name, read_documents
from turnscribe.session import stored

# Shares of the sources in the order of their names, repeating, and the most that a source
# may be repeated.
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEED = 17


def word_count(text: Column) -> Column:
    """Words between the characters space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(seed: int, *of: Column) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the values of ``of``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *of), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources ordered by name (null last) weigh ``weights`` in turn and share the sum of all
    sizes. A target stops at ``most`` times its source's size and the excess goes to the
    others by weight. All targets below their stop are then one level times the weight; the
    level is the largest of the levels found by filling up the sources in the order in
    which they reach their stop. These steps see one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = per_source.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * float(most)).alias("stop"),
    )
    filling = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("stop").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = weighed.withColumn("level", level)
    return levels.select(
        "source", "source_size",
        F.least("stop", F.max("level").over(Window.partitionBy()) * F.col("weight")).alias("target"),
    )


def copies_per_document(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS,
                        seed: int = SEED) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``picked`` and ``copies``.

    ``picked`` is the document's hash draw. A null text has size 0; a source without words
    is taken once, as nothing can be gained by repeating it. Repeated rows are drawn alike.
    """
    thin = stored(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), draw(seed, F.col("doc_id"), F.col("text")).alias("picked")))
    targets = source_targets(thin, weights, most).withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    whole = F.floor(rate)
    return (
        thin.join(targets, F.col("source").eqNullSafe(F.col("of_source")), "left")
        .withColumn("copies", (whole + (F.col("picked") < rate - whole).cast("long")).cast("long"))
        .drop("of_source")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS,
                    seed: int = SEED) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with the same columns.

    The rates are stored first, so that their true size is known when the join is planned:
    a small table of sources is then broadcast and no text is shuffled.
    """
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    own, rate = free_name(docs, "of_source"), free_name(docs, "rate")
    rates = stored(source_targets(sizes, weights, most).select(
        F.col("source").alias(own),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0)).alias(rate)))
    whole = F.floor(F.col(rate))
    copies = (whole + (draw(seed, docs["doc_id"], docs["text"]) < F.col(rate) - whole).cast("long")).cast("int")
    return (
        docs.join(rates, docs["source"].eqNullSafe(rates[own]), "left")
        .select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), copies)).alias(rate))
        .drop(rate)
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target."""
    mix = copies_per_document(read_documents(spark, tables_dir, "doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
