"""The corpus word table: one row per distinct (recording_id, word_idx).

Recognized words may be delivered more than once (identical copies) and may have null
fields. Every transcript rule reads the same cleaned view: copies count once and null
``word``, ``speaker_tag`` and ``confidence`` read as ``''``, ``0`` and ``0.0``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are ordered within blocks of 2**WORD_BLOCK_BITS consecutive word_idx values, so
# one long recording is spread over many tasks (see operators.scan).
WORD_BLOCK_BITS = 15

# Words that one task sorts or deduplicates: a few hundred MB of memory.
WORDS_PER_TASK = 1 << 19

WORD_COLUMNS = ["recording_id", "word_idx", "word", "speaker_tag", "confidence"]


def _fill_nulls(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "word": F.coalesce(F.col("word"), F.lit("")),
            "speaker_tag": F.coalesce(F.col("speaker_tag"), F.lit(0)),
            "confidence": F.coalesce(F.col("confidence"), F.lit(0.0)),
        }
    )


def word_tasks(raw: DataFrame) -> int:
    """Partitions that hold about ``WORDS_PER_TASK`` rows of ``raw`` each, however many there are.

    Left to itself, Spark sizes partitions by their compressed bytes, and words compress so well
    that a task would hold millions of them. The rows are counted; for a Parquet table this reads
    only the files' footers.
    """
    return max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // WORDS_PER_TASK))


def spread_words(raw: DataFrame, *keys: str) -> DataFrame:
    """``raw`` hash-partitioned by ``keys`` into ``word_tasks`` partitions."""
    return raw.repartition(word_tasks(raw), *keys)


def distinct_words(raw: DataFrame) -> DataFrame:
    """Distinct words with nulls filled, for aggregates that need no order.

    Deduplication hashes on (recording_id, word_idx), which spreads a long recording
    over all partitions. Words are dealt out before it, since few are copies and a
    reading task would gain nothing from remembering all its words.
    """
    keys = ["recording_id", "word_idx"]
    return _fill_nulls(spread_words(raw.select(*WORD_COLUMNS), *keys).dropDuplicates(keys))


def ordered_words(raw: DataFrame, block_bits: int = WORD_BLOCK_BITS) -> DataFrame:
    """Distinct words with nulls filled, hash-partitioned by (recording_id, block).

    ``block`` is ``word_idx >> block_bits``. Sequence operators window over
    (recording_id, block), so the one shuffle here serves deduplication and every
    later window.
    """
    blocks = raw.select(*WORD_COLUMNS).withColumn("block", F.shiftright(F.col("word_idx"), block_bits))
    return _fill_nulls(spread_words(blocks, "recording_id", "block").dropDuplicates(["recording_id", "block", "word_idx"]))
