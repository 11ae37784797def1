"""Jobs over the response store (``response_cache``) and delivered responses.

The store is read as a set of versioned rows; its current state is always derived
by picking each recording's highest version, so appends never need a rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscribe.functions.names import base_name
from turnscribe.operators import responses as R
from turnscribe.operators import store as S
from turnscribe.operators.scan import running_sums
from turnscribe.operators.words import ordered_words
from turnscribe.sources.tables import read_table
from turnscribe.plans.transcripts import WS


def _store(spark, tables_dir):
    return read_table(spark, tables_dir, "response_cache")


def _responses(spark, tables_dir, columns=None):
    return read_table(spark, tables_dir, "recognizer_responses", columns)


def response_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readable current entry of every recording with its parsed results."""
    return S.store_responses(_store(spark, tables_dir)).select("recording_id", "version", "results", "n_results")


def store_compaction(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The store reduced to one current row per recording; written to ``output_path`` when given."""
    out = S.compact(_store(spark, tables_dir))
    if output_path:
        out.write.mode("overwrite").parquet(output_path)
    return out


def store_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions, time span, unreadable count and latest state of every recording's store history."""
    return S.history(_store(spark, tables_dir))


def corrupt_store_entries(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Unreadable store entries with a reason; written apart to ``quarantine_path`` when given."""
    out = S.corrupt_entries(_store(spark, tables_dir))
    if quarantine_path:
        out.write.mode("overwrite").parquet(quarantine_path)
    return out


def store_word_table(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """One row per word of every hit's final hypothesis; written to ``output_path`` when given."""
    hits = S.store_hits(_store(spark, tables_dir))
    hyp = hits.select("recording_id", "version", R.final_words(F.col("results")).alias("words"))
    out = R.explode_words(hyp, keep=("recording_id", "version")).select(
        "recording_id", "word_idx", "version", "word", "speaker_tag", "confidence"
    )
    if output_path:
        out.write.mode("overwrite").parquet(output_path)
    return out


def store_word_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hit recording with words: sizes of the stored hypothesis and the word table, and whether they agree.

    The word table is compared by position, its distinct words numbered in word_idx
    order with a blocked running count (one long recording is spread over many tasks).
    Both sides are then joined on (recording_id, position), which also spreads a long
    recording, and the comparison aggregates map-side to one row per recording.
    """
    hits = S.store_hits(_store(spark, tables_dir))
    stored = R.explode_words(hits.select("recording_id", R.final_words(F.col("results")).alias("words")))
    stored = stored.select(
        "recording_id",
        F.col("word_idx").alias("pos"),
        F.struct("word", "speaker_tag", "confidence").alias("s"),
    )
    table = ordered_words(read_table(spark, tables_dir, "recognized_words"))
    table = running_sums(table, "recording_id", "word_idx", "block", ["word_idx"], {"_n": lambda prev, cur: F.lit(1)})
    table = table.select(
        "recording_id",
        (F.col("_n") - 1).alias("pos"),
        F.struct("word", "speaker_tag", "confidence").alias("t"),
    )
    both = stored.join(table, ["recording_id", "pos"], "full_outer")
    agg = both.groupBy("recording_id").agg(
        F.count("s").alias("n_store"),
        F.count("t").alias("n_table"),
        F.count(F.when(~F.col("s").eqNullSafe(F.col("t")), F.lit(1))).alias("n_diff"),
    )
    return agg.join(hits.select("recording_id"), "recording_id", "left_semi").filter(F.col("n_table") > 0).select(
        "recording_id", "n_store", "n_table", (F.col("n_diff") == 0).alias("equal")
    )


def stale_store_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings whose current entry predates a delivered response; the latest such response."""
    cur = S.current_entries(_store(spark, tables_dir)).select("recording_id", "version", "written_at")
    resp = R.distinct_responses(_responses(spark, tables_dir, ["response_id", "recording_id", "received_at"]))
    newer = resp.join(cur, "recording_id").filter(F.col("received_at") > F.col("written_at"))
    agg = newer.groupBy("recording_id").agg(
        F.max_by(F.struct("response_id", "received_at"), F.struct("received_at", "response_id")).alias("r"),
        F.first("version").alias("version"),
        F.first("written_at").alias("written_at"),
    )
    return agg.select("recording_id", "version", "written_at", "r.response_id", "r.received_at")


def cache_routes(audio: DataFrame, store: DataFrame, use_cache: bool = True) -> DataFrame:
    """(file_id, recording_id, route): 'hit' when the file's base name has a store hit, else 'miss'.

    The audio content plays no part, so only file ids and paths are read. Hits are
    distinct recording ids; the join is left to the optimizer, which broadcasts them
    when their measured size allows.
    """
    files = audio.select("file_id", base_name("path").alias("recording_id"))
    if not use_cache:
        return files.withColumn("route", F.lit("miss"))
    hits = S.store_hits(store).select("recording_id").withColumn("route", F.lit("hit"))
    return files.join(hits, "recording_id", "left").select(
        "file_id", "recording_id", F.coalesce(F.col("route"), F.lit("miss")).alias("route")
    )


def cache_routing(spark: SparkSession, tables_dir: str, use_cache: bool = True) -> DataFrame:
    """Every recording file routed to 'hit' (reuse the stored response) or 'miss'."""
    audio = read_table(spark, tables_dir, "audio_files", ["file_id", "path"])
    return cache_routes(audio, _store(spark, tables_dir), use_cache)


def cache_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of recording files whose stored response can be reused."""
    routes = cache_routing(spark, tables_dir)
    agg = routes.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("route") == "hit", F.lit(1))).alias("n_hits"),
    )
    return agg.select(
        "n_files",
        "n_hits",
        (F.col("n_files") - F.col("n_hits")).alias("n_misses"),
        F.when(F.col("n_files") > 0, F.col("n_hits") / F.col("n_files")).alias("hit_rate"),
    )


def response_upsert(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Each recording's newest delivered response as the next store version; appended when a path is given."""
    newest = R.newest_responses(_responses(spark, tables_dir))
    store = _store(spark, tables_dir)
    out = S.store_newest(store, newest, store_path) if store_path else S.new_versions(store, newest)
    return out.select("recording_id", "version", "response_id", "payload")


def final_hypothesis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final word hypothesis of every delivered response."""
    return R.final_hypothesis(_responses(spark, tables_dir))


def word_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word of each response's final hypothesis, in order, unfiltered."""
    hyp = R.final_hypothesis(_responses(spark, tables_dir)).filter(F.col("words").isNotNull())
    return R.explode_words(hyp, keep=("response_id", "recording_id"))


def response_delivery_dedup(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """One row per response with its delivery count; written to ``output_path`` when given."""
    cols = ["response_id", "recording_id", "request_id", "completed_at", "received_at"]
    out = R.delivery_counts(_responses(spark, tables_dir, cols))
    if output_path:
        out.write.mode("overwrite").parquet(output_path)
    return out


def late_responses(spark: SparkSession, tables_dir: str, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Responses that arrived more than ``max_delay_seconds`` after the recognizer finished them."""
    cols = ["response_id", "recording_id", "completed_at", "received_at"]
    return R.late(_responses(spark, tables_dir, cols), max_delay_seconds)


def alternative_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the runner-up alternative of the last result differs from the chosen one."""
    return R.runner_up_disagreement(_responses(spark, tables_dir, ["response_id", "recording_id", "results"]))


def outdated_cache_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files changed after the response stored under their name was written; reusing it would give the wrong transcript."""
    files = read_table(spark, tables_dir, "audio_files", ["file_id", "path", "modified_at"])
    hits = S.store_hits(_store(spark, tables_dir)).select("recording_id", "version", "written_at")
    found = files.withColumn("recording_id", base_name("path")).join(hits, "recording_id")
    return found.filter(F.col("modified_at") > F.col("written_at")).select(
        "file_id", "recording_id", "modified_at", "version", "written_at"
    )


def retranscription_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words changed between each usable stored version of a recording and the usable one before it."""
    return S.version_changes(_store(spark, tables_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.


READABLE = "(payload IS NOT NULL AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)"
HIT = (f"({READABLE} AND CASE WHEN json_valid(payload) THEN coalesce(json_type(payload, '$.results') = 'ARRAY' "
       "AND json_array_length(payload, '$.results') > 0, false) ELSE false END)")

CURRENT_CTE = """
entries AS (SELECT DISTINCT recording_id, version, written_at, payload FROM response_cache),
current AS (
  SELECT recording_id, max(version) AS version, arg_max(written_at, version) AS written_at,
         arg_max(payload, version) AS payload, count(DISTINCT version) AS n_versions
  FROM entries GROUP BY recording_id
)"""

STORE_COMPACTION_SQL = f"""WITH {CURRENT_CTE}
SELECT recording_id, version, written_at, payload, {READABLE} AS readable, n_versions FROM current"""

STORE_HISTORY_AUDIT_SQL = f"""WITH {CURRENT_CTE},
states AS (SELECT *, CASE WHEN NOT {READABLE} THEN 'unreadable' WHEN {HIT} THEN 'hit' ELSE 'empty' END AS state FROM entries)
SELECT recording_id, count(*) AS n_versions, min(version) AS first_version, max(version) AS last_version,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at,
       count(*) FILTER (WHERE state = 'unreadable') AS n_unreadable, arg_max(state, version) AS latest_state
FROM states GROUP BY recording_id"""

CORRUPT_STORE_ENTRIES_SQL = f"""WITH {CURRENT_CTE}
SELECT e.recording_id, e.version, e.written_at,
       CASE WHEN e.payload IS NULL THEN 'null' WHEN trim(e.payload, '{WS}') = '' THEN 'blank' ELSE 'malformed' END AS reason,
       e.version < c.version AS superseded
FROM entries e JOIN current c USING (recording_id)
WHERE NOT (e.payload IS NOT NULL AND CASE WHEN json_valid(e.payload) THEN json_type(e.payload) = 'OBJECT' ELSE false END)"""

HITS_CTE = f"""{CURRENT_CTE},
hits AS (SELECT recording_id FROM current WHERE {HIT})"""

CACHE_ROUTING_SQL = f"""WITH {HITS_CTE}
SELECT file_id, regexp_replace(path, '^.*/', '') AS recording_id,
       CASE WHEN regexp_replace(path, '^.*/', '') IN (SELECT recording_id FROM hits) THEN 'hit' ELSE 'miss' END AS route
FROM audio_files"""

CACHE_HIT_RATE_SQL = f"""WITH {HITS_CTE},
r AS (SELECT regexp_replace(path, '^.*/', '') IN (SELECT recording_id FROM hits) AS hit FROM audio_files)
SELECT count(*) AS n_files, count(*) FILTER (WHERE hit) AS n_hits, count(*) FILTER (WHERE NOT hit) AS n_misses,
       count(*) FILTER (WHERE hit) / count(*) AS hit_rate FROM r"""

STALE_STORE_ENTRIES_SQL = f"""WITH {CURRENT_CTE},
resp AS (SELECT DISTINCT response_id, recording_id, received_at FROM recognizer_responses),
newer AS (SELECT c.recording_id, c.version, c.written_at, r.response_id, r.received_at
          FROM current c JOIN resp r USING (recording_id) WHERE r.received_at > c.written_at)
SELECT recording_id, any_value(version) AS version, any_value(written_at) AS written_at,
       arg_max(response_id, (received_at, response_id)) AS response_id, max(received_at) AS received_at
FROM newer GROUP BY recording_id"""

RESPONSE_DELIVERY_DEDUP_SQL = """
SELECT response_id, any_value(recording_id) AS recording_id, any_value(request_id) AS request_id,
       any_value(completed_at) AS completed_at, any_value(received_at) AS received_at, count(*) AS n_deliveries
FROM recognizer_responses GROUP BY response_id"""

LATE_RESPONSES_SQL = """WITH r AS (SELECT DISTINCT response_id, recording_id, completed_at, received_at FROM recognizer_responses)
SELECT response_id, recording_id, completed_at, received_at, (epoch_us(received_at) - epoch_us(completed_at)) / 1e6 AS delay_seconds
FROM r WHERE (epoch_us(received_at) - epoch_us(completed_at)) / 1e6 > 3600"""

FINAL_WORDS = "results[-1].alternatives[1].words"

WORD_TABLE_SQL = f"""WITH r AS (SELECT response_id, any_value(recording_id) AS recording_id, any_value(results) AS results
                          FROM recognizer_responses GROUP BY response_id),
h AS (SELECT response_id, recording_id, {FINAL_WORDS} AS words FROM r),
e AS (SELECT response_id, recording_id, unnest(range(len(words))) AS i, unnest(words) AS w FROM h WHERE words IS NOT NULL)
SELECT response_id, recording_id, CAST(i AS BIGINT) AS word_idx, coalesce(w.word, '') AS word,
       coalesce(w.speaker_tag, 0) AS speaker_tag, coalesce(w.confidence, 0.0) AS confidence FROM e"""

ALTERNATIVE_DISAGREEMENT_SQL = """WITH r AS (SELECT response_id, any_value(recording_id) AS recording_id,
                                                any_value(results)[-1].alternatives AS alts
                                         FROM recognizer_responses GROUP BY response_id),
w AS (SELECT response_id, recording_id, coalesce(alts[1].words, []) AS w1, coalesce(alts[2].words, []) AS w2
      FROM r WHERE len(alts) >= 2)
SELECT response_id, recording_id, CAST(len(w1) AS INTEGER) AS n_first, CAST(len(w2) AS INTEGER) AS n_second,
       list_transform(w1, lambda x: x.word) IS NOT DISTINCT FROM list_transform(w2, lambda x: x.word) AS same_words,
       list_transform(w1, lambda x: x.speaker_tag) IS NOT DISTINCT FROM list_transform(w2, lambda x: x.speaker_tag) AS same_tags
FROM w"""

STORE_WORD_MISMATCH_SQL = f"""WITH {HITS_CTE},
hit_words AS (
  SELECT recording_id,
         CASE WHEN json_valid(payload) THEN json_transform(payload, '{{"results": [{{"alternatives": [{{"words": [
           {{"word": "VARCHAR", "speaker_tag": "INTEGER", "confidence": "DOUBLE"}}]}}]}}]}}').results[-1].alternatives[1].words END
           AS words
  FROM current WHERE recording_id IN (SELECT recording_id FROM hits)
),
s AS (SELECT recording_id, CAST(i AS BIGINT) AS pos, coalesce(w.word, '') AS word, coalesce(w.speaker_tag, 0) AS speaker_tag,
             coalesce(w.confidence, 0.0) AS confidence
      FROM (SELECT recording_id, unnest(range(len(words))) AS i, unnest(words) AS w FROM hit_words WHERE words IS NOT NULL)),
d AS (SELECT DISTINCT ON (recording_id, word_idx) recording_id, word_idx, coalesce(word, '') AS word,
             coalesce(speaker_tag, 0) AS speaker_tag, coalesce(confidence, 0.0) AS confidence FROM recognized_words),
t AS (SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY word_idx) - 1 AS pos FROM d),
j AS (SELECT coalesce(s.recording_id, t.recording_id) AS recording_id, s.pos AS spos, t.pos AS tpos,
             coalesce(s.word = t.word AND s.speaker_tag = t.speaker_tag AND s.confidence = t.confidence, false) AS same
      FROM s FULL OUTER JOIN t ON s.recording_id = t.recording_id AND s.pos = t.pos)
SELECT recording_id, count(spos) AS n_store, count(tpos) AS n_table, bool_and(same) AS equal
FROM j WHERE recording_id IN (SELECT recording_id FROM hits)
GROUP BY recording_id HAVING count(tpos) > 0"""

FINAL_HYPOTHESIS_SQL = f"""WITH r AS (SELECT response_id, any_value(recording_id) AS recording_id, any_value(results) AS results
                          FROM recognizer_responses GROUP BY response_id)
SELECT response_id, recording_id, {FINAL_WORDS} AS words, CAST(coalesce(len({FINAL_WORDS}), 0) AS INTEGER) AS n_words
FROM r"""

FULL_RESULTS_SHAPE = (
    '{"results": [{"alternatives": [{"transcript": "VARCHAR", "confidence": "DOUBLE", "words": '
    '[{"word": "VARCHAR", "speaker_tag": "INTEGER", "confidence": "DOUBLE"}]}], "language_code": "VARCHAR"}]}'
)

RESPONSE_SCAN_SQL = f"""WITH {CURRENT_CTE},
readable AS (SELECT recording_id, version, json_transform(payload, '{FULL_RESULTS_SHAPE}').results AS results
             FROM current WHERE {READABLE})
SELECT recording_id, version, results, CAST(len(results) AS INTEGER) AS n_results FROM readable"""


OUTDATED_CACHE_HITS_SQL = f"""WITH {HITS_CTE}
SELECT file_id, recording_id, modified_at, version, written_at
FROM (SELECT file_id, modified_at, regexp_replace(path, '(?s)^.*/', '') AS recording_id FROM audio_files)
JOIN current USING (recording_id) JOIN hits USING (recording_id) WHERE modified_at > written_at"""
