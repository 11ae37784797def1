"""Erasing recordings that are past their retention period, from every table."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscribe.functions.names import base_name
from turnscribe.session import stored
from turnscribe.sources.tables import read_table

# Tables with rows of recordings, and the columns that tell when something happened to one.
TIMES = {
    "audio_files": ["modified_at"],
    "recognition_requests": ["submitted_at", "completed_at"],
    "recognizer_responses": ["completed_at", "received_at"],
    "response_cache": ["written_at"],
    "recognized_words": [],
    "word_annotations": ["annotated_at"],
    "word_timings": [],
}

CUTOFF = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _recording(name: str) -> Column:
    return base_name("path") if name == "audio_files" else F.col("recording_id")


def erase_expired_recordings(spark: SparkSession, tables_dir: str, cutoff: datetime = CUTOFF, output_dir: str | None = None) -> DataFrame:
    """What is erased of every recording whose last activity in any table is before ``cutoff``.

    A recording without any date is kept, since its age is unknown. With ``output_dir``, a new
    folder, all tables are written there without the expired recordings, and this log as
    ``erased.parquet``; the tables given stay as they are. Rows are counted per recording where
    they are read, so only counts are shuffled.
    """
    def summed(name: str) -> DataFrame:
        times = [F.max(c) for c in TIMES[name]] or [F.lit(None).cast("timestamp")]
        latest = F.greatest(*times) if len(times) > 1 else times[0]
        rows = read_table(spark, tables_dir, name, ["path" if name == "audio_files" else "recording_id", *TIMES[name]])
        return rows.groupBy(_recording(name).alias("recording_id")).agg(F.count(F.lit(1)).alias("n_rows"), latest.alias("last")).withColumn("table_name", F.lit(name))

    counts = stored(reduce(DataFrame.unionByName, map(summed, TIMES)))
    activity = counts.groupBy("recording_id").agg(F.max("last").alias("last_activity"))
    expired = stored(activity.filter(F.col("last_activity") < F.lit(cutoff)))
    log = counts.join(expired, "recording_id").select("recording_id", "table_name", "n_rows", "last_activity")
    if output_dir:
        root = output_dir.rstrip("/")
        for name in TIMES:
            rows = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
            gone = expired.select(F.col("recording_id").alias("_expired"))
            rows.join(gone, _recording(name) == F.col("_expired"), "left_anti").write.parquet(f"{root}/{name}.parquet")
        log.write.parquet(f"{root}/erased.parquet")
    return log


# ---------------------------------------------------------------------------
# DuckDB statement of the same result, over views named after the tables.

_ROWS_SQL = " UNION ALL ".join(
    "SELECT {} AS recording_id, '{}' AS table_name, {} AS active_at FROM {}".format(
        "regexp_replace(path, '(?s)^.*/', '')" if name == "audio_files" else "recording_id", name,
        f"greatest({', '.join(times)})" if times else "NULL::TIMESTAMPTZ", name)
    for name, times in TIMES.items())

ERASE_EXPIRED_RECORDINGS_SQL = f"""WITH found AS ({_ROWS_SQL}),
expired AS (SELECT recording_id, max(active_at) AS last_activity FROM found GROUP BY 1 HAVING max(active_at) < TIMESTAMPTZ '2026-03-01 00:00:00+00')
SELECT recording_id, table_name, count(*) AS n_rows, any_value(last_activity) AS last_activity
FROM found JOIN expired USING (recording_id) GROUP BY recording_id, table_name"""
