"""The versioned response store: one JSON payload per (recording_id, version).

A later version replaces an earlier one, so a recording's entry is always its
highest version, even when that version cannot be read. Readable means the payload
is non-null and parses as a JSON object; a hit is a readable entry whose
``results`` is a non-empty array. Copies of one (recording_id, version) are
identical, so any copy stands for all.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from turnscribe.functions.edits import edit_distance
from turnscribe.functions.text import strip_ws
from turnscribe.operators.responses import final_words
from turnscribe.operators.scan import running_sums
from turnscribe.session import stored
from turnscribe.sources.tables import read_or_empty

STORE_SCHEMA = "recording_id string, version long, written_at timestamp, payload string"
WORD_TYPE = "struct<word: string, speaker_tag: int, confidence: double>"
ALTERNATIVE_TYPE = f"struct<transcript: string, confidence: double, words: array<{WORD_TYPE}>>"
RESULT_TYPE = f"struct<alternatives: array<{ALTERNATIVE_TYPE}>, language_code: string>"
RESULTS_TYPE = f"array<{RESULT_TYPE}>"
PAYLOAD_TYPE = f"struct<results: {RESULTS_TYPE}>"


def is_readable(payload: Column) -> Column:
    """Payload is non-null and is one JSON object (not another JSON value, bad text, or text behind the object).

    The JSON functions stop reading at the end of the first value, so the payload is also
    read as the only element of an array and as the only value of an object. A value that
    opens with a brace is an object.
    """
    opens = F.startswith(F.ltrim(payload, F.lit(" \t\r\n")), F.lit("{"))
    alone = (F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"v":'), payload, F.lit("}")))) == 1
    )
    return payload.isNotNull() & F.coalesce(opens & alone, F.lit(False))


def parsed_results(payload: Column) -> Column:
    """The payload's ``results`` read as the nested results type; null when absent or not an array."""
    return F.from_json(payload, PAYLOAD_TYPE)["results"]


def result_count(payload: Column) -> Column:
    """Elements of the payload's ``results`` whatever their form; null when absent or not an array."""
    results = F.from_json(payload, "struct<results: array<string>>")["results"]
    return F.when(results.isNotNull(), F.size(results))


def entry_state(payload: Column) -> Column:
    """'unreadable', 'empty' (readable, results absent, not an array or empty) or 'hit'."""
    return (
        F.when(~F.coalesce(is_readable(payload), F.lit(False)), F.lit("unreadable"))
        .when(F.coalesce(result_count(payload), F.lit(0)) == 0, F.lit("empty"))
        .otherwise(F.lit("hit"))
    )


def distinct_entries(store: DataFrame) -> DataFrame:
    """One row per (recording_id, version)."""
    return store.dropDuplicates(["recording_id", "version"])


def current_entries(store: DataFrame) -> DataFrame:
    """Each recording's highest-version row, with ``n_versions`` (distinct versions).

    ``max`` over a (version, written_at, payload) struct picks the row of the highest
    version and aggregates partially before the shuffle, so a recording with many
    versions costs no more than one with few.
    """
    agg = store.groupBy("recording_id").agg(
        F.max(F.struct("version", "written_at", "payload")).alias("e"),
        F.size(F.collect_set("version")).cast("long").alias("n_versions"),
    )
    return agg.select(
        "recording_id",
        F.col("e.version").alias("version"),
        F.col("e.written_at").alias("written_at"),
        F.col("e.payload").alias("payload"),
        "n_versions",
    )


def store_responses(store: DataFrame) -> DataFrame:
    """Readable current entries with their parsed results and ``n_results``."""
    cur = current_entries(store).filter(is_readable(F.col("payload")))
    results = parsed_results(F.col("payload"))
    return cur.select(
        "recording_id",
        "version",
        "written_at",
        results.alias("results"),
        result_count(F.col("payload")).alias("n_results"),
    )


def store_hits(store: DataFrame) -> DataFrame:
    """Recordings whose current entry is a hit: (recording_id, version, results)."""
    return store_responses(store).filter(F.col("n_results") > 0).select("recording_id", "version", "written_at", "results")


def compact(store: DataFrame) -> DataFrame:
    """The store's current state: one row per recording, payload as stored, and its readability."""
    return current_entries(store).select(
        "recording_id",
        "version",
        "written_at",
        "payload",
        is_readable(F.col("payload")).alias("readable"),
        "n_versions",
    )


def history(store: DataFrame) -> DataFrame:
    """Per recording: version range, time span, unreadable versions and the state of the latest."""
    e = distinct_entries(store).withColumn("state", entry_state(F.col("payload")))
    return e.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
        F.count(F.when(F.col("state") == "unreadable", F.lit(1))).alias("n_unreadable"),
        F.max_by("state", "version").alias("latest_state"),
    )


def corrupt_entries(store: DataFrame) -> DataFrame:
    """Unreadable entries with a reason ('null', 'blank', 'malformed') and whether a newer version exists."""
    e = distinct_entries(store)
    bad = e.filter(~is_readable(F.col("payload"))).select(
        "recording_id",
        "version",
        "written_at",
        F.when(F.col("payload").isNull(), F.lit("null"))
        .when(strip_ws("payload") == "", F.lit("blank"))
        .otherwise(F.lit("malformed"))
        .alias("reason"),
    )
    newest = store.groupBy("recording_id").agg(F.max("version").alias("max_version"))
    return bad.join(newest, "recording_id").select(
        "recording_id", "version", "written_at", "reason", (F.col("version") < F.col("max_version")).alias("superseded")
    )


@F.pandas_udf(LongType())
def _edits(old: pd.Series, new: pd.Series) -> pd.Series:
    return pd.Series([edit_distance(a, b) for a, b in zip(old, new)], dtype="int64")


def version_changes(store: DataFrame) -> DataFrame:
    """Each usable version with a usable one before it: words of both and the edits between them.

    Usable versions are numbered in blocks, without their words, and neighbours are joined by
    number, so a recording with very many versions is spread over many tasks.
    """
    words = F.transform(final_words(parsed_results(F.col("payload"))), lambda w: F.coalesce(w["word"], F.lit("")))
    usable = distinct_entries(store.filter(entry_state(F.col("payload")) == "hit"))
    usable = stored(usable.select("recording_id", "version", F.coalesce(words, F.array().cast("array<string>")).alias("words")))
    keys = usable.select("recording_id", "version", F.shiftright("version", 15).alias("_b"))
    keys = running_sums(keys, "recording_id", "version", "_b", ["version"], {"_n": lambda p, c: F.lit(1)}).drop("_b")
    pairs = keys.join(keys.select("recording_id", (F.col("_n") + 1).alias("_n"), F.col("version").alias("old_version")), ["recording_id", "_n"])
    old = usable.select("recording_id", F.col("version").alias("old_version"), F.col("words").alias("old_words"))
    both = pairs.join(usable, ["recording_id", "version"]).join(old, ["recording_id", "old_version"])
    n_old, n_new = (F.size(c).cast("long") for c in ("old_words", "words"))
    out = both.select("recording_id", "version", "old_version", n_old.alias("n_old"), n_new.alias("n_new"),
                      _edits("old_words", "words").alias("n_edits"))
    return out.withColumn("change_rate", F.when(F.col("n_old") > 0, F.col("n_edits") / F.col("n_old")))


def new_versions(store: DataFrame, newest: DataFrame) -> DataFrame:
    """Store rows for ``newest`` responses: version = the recording's highest stored version + 1.

    ``payload`` is ``{"results": ...}`` with null results kept as null.
    """
    top = store.groupBy("recording_id").agg(F.max("version").alias("top"))
    return newest.join(top, "recording_id", "left").select(
        "recording_id",
        (F.coalesce(F.col("top"), F.lit(0)) + 1).cast("long").alias("version"),
        "response_id",
        F.to_json(F.struct("results"), {"ignoreNullFields": "false"}).alias("payload"),
        F.current_timestamp().alias("written_at"),
    )


def append_versions(new_rows: DataFrame, store_path: str) -> None:
    """Append new (recording_id, version, written_at, payload) rows to a Parquet store.

    New versions only ever add rows; readers pick the highest version, so a retried
    append of the same rows leaves the current state unchanged.
    """
    new_rows.select("recording_id", "version", "written_at", "payload").write.mode("append").parquet(store_path)


def store_newest(store: DataFrame, newest: DataFrame, store_path: str) -> DataFrame:
    """Append ``newest`` responses to the store at ``store_path`` and return the rows written.

    A version follows the highest one in ``store`` and in ``store_path``, which may differ.
    The rows are kept apart first, so the append cannot change them.
    """
    keys = ["recording_id", "version"]
    known = store.select(*keys).unionByName(read_or_empty(store.sparkSession, store_path, STORE_SCHEMA).select(*keys))
    rows = stored(new_versions(known, newest))
    append_versions(rows, store_path)
    return rows
