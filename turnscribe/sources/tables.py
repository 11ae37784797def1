"""Readers for the service's Parquet tables.

Every reader selects only the columns its callers use, so the Parquet scan reads
those columns alone (``ReadSchema`` in the plan) and filters reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Table name -> columns in stored order.
TABLES = {
    "recognition_profiles": [
        "profile_id",
        "language_code",
        "min_speaker_count",
        "max_speaker_count",
        "encoding",
        "enable_speaker_diarization",
        "enable_word_confidence",
    ],
    "audio_files": ["file_id", "path", "length", "modified_at", "content"],
    "recognition_requests": [
        "request_id",
        "recording_id",
        "profile_id",
        "uri",
        "submitted_at",
        "completed_at",
        "status",
        "error",
    ],
    "recognizer_responses": [
        "response_id",
        "request_id",
        "recording_id",
        "completed_at",
        "received_at",
        "results",
    ],
    "response_cache": ["recording_id", "version", "written_at", "payload"],
    "recognized_words": ["recording_id", "word_idx", "word", "speaker_tag", "confidence"],
    "word_annotations": ["recording_id", "word_idx", "true_speaker", "annotator", "annotated_at"],
    "word_timings": ["recording_id", "word_idx", "start_ms", "end_ms"],
    "conversations": ["conv_id", "turn", "role", "text"],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    """Read one table of ``tables_dir``, keeping ``columns`` (all known ones by default)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    cols = list(columns) if columns is not None else TABLES.get(name, df.columns)
    return df.select(*cols)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, without rows while nothing has been written there.

    Only a missing path counts as empty; any other read error is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
