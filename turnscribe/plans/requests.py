"""Recognition bookkeeping: requests, their outcomes, retries and what is still pending.

Statuses are compared upper-cased ('done' and 'DONE' are one status). A
recording's last request is the one submitted latest, ties to the highest
request_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscribe.functions.names import base_name
from turnscribe.functions.text import CONFIDENCE_THRESHOLD
from turnscribe.operators import store as S
from turnscribe.operators.audio import profile, seconds, valid
from turnscribe.operators.responses import distinct_responses, final_words, seconds_between
from turnscribe.operators.scan import running_sums
from turnscribe.sources.tables import read_table
from turnscribe.plans.store import FINAL_WORDS, HITS_CTE


def _requests(spark, tables_dir):
    return read_table(spark, tables_dir, "recognition_requests").withColumn("status", F.upper(F.col("status")))


def last_requests(requests: DataFrame) -> DataFrame:
    """Each recording's last request (latest submitted_at, ties to the highest request_id)."""
    order = F.struct("submitted_at", "request_id")
    agg = requests.groupBy("recording_id").agg(
        F.max_by(F.struct("request_id", "profile_id", "submitted_at", "status"), order).alias("r")
    )
    return agg.select("recording_id", "r.*")


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct recordings per (settings profile, normalized status)."""
    req = _requests(spark, tables_dir)
    profiles = read_table(spark, tables_dir, "recognition_profiles", ["profile_id", "language_code"])
    agg = req.groupBy("profile_id", "status").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("recording_id").alias("n_recordings")
    )
    return agg.join(profiles, "profile_id", "left").select(
        "profile_id", "status", "language_code", "n_requests", "n_recordings"
    )


def lower_median(df: DataFrame, group: str, value: str, tiebreak: str) -> DataFrame:
    """Exact lower median of ``value`` per ``group``: the value at rank ceil(n/2), ascending.

    Ranks are running counts in (value, tiebreak) order, computed in blocks of equal
    whole seconds of ``value`` so one large group is spread over many tasks; only the
    per-block counts are gathered per group.
    """
    x = df.select(group, value, tiebreak).withColumns(
        {"_ord": F.struct(value, tiebreak), "_blk": F.floor(F.col(value)).cast("long")}
    )
    ranked = running_sums(x, group, "_ord", "_blk", [value], {"_rank": lambda p, c: F.lit(1)})
    n = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    pick = ranked.join(n, group).filter(F.col("_rank") == F.ceil(F.col("_n") / 2))
    return pick.select(group, F.col(value).alias("median"))


def recognition_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submission-to-completion time of finished requests per settings profile."""
    req = _requests(spark, tables_dir).filter((F.col("status") == "DONE") & F.col("completed_at").isNotNull())
    lat = req.select("profile_id", "request_id", seconds_between(F.col("submitted_at"), F.col("completed_at")).alias("s"))
    agg = lat.groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("n_done"), F.avg("s").alias("mean_seconds"), F.max("s").alias("max_seconds")
    )
    med = lower_median(lat, "profile_id", "s", "request_id").withColumnRenamed("median", "p50_seconds")
    return agg.join(med, "profile_id").select("profile_id", "n_done", "mean_seconds", "max_seconds", "p50_seconds")


def request_retry_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings with two or more requests, their failures and distinct error texts."""
    req = _requests(spark, tables_dir)
    agg = req.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("status") == "FAILED", F.lit(1))).alias("n_failed"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max_by("status", F.struct("submitted_at", "request_id")).alias("last_status"),
        F.array_sort(F.collect_set("error")).alias("errors"),
    )
    return agg.filter(F.col("n_requests") >= 2)


def resume_after_stop(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Recordings whose last request never finished, are not store hits and got no response.

    Written as a resubmission manifest to ``output_path`` when given.
    """
    last = last_requests(_requests(spark, tables_dir)).filter(F.col("status") != "DONE")
    hits = S.store_hits(read_table(spark, tables_dir, "response_cache")).select("recording_id")
    answered = read_table(spark, tables_dir, "recognizer_responses", ["request_id"]).filter(
        F.col("request_id").isNotNull()
    ).distinct()
    out = (
        last.join(hits, "recording_id", "left_anti")
        .join(answered, "request_id", "left_anti")
        .select("recording_id", "request_id", "submitted_at", "status")
    )
    if output_path:
        out.write.mode("overwrite").parquet(output_path)
    return out


def excess_speaker_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings whose distinct speaker tags fall outside the range their last request asked for.

    Null tags are none, so a recording with nothing but null tags has the count 0.
    """
    words = read_table(spark, tables_dir, "recognized_words", ["recording_id", "speaker_tag"])
    per_rec = words.groupBy("recording_id").agg(F.array_sort(F.collect_set("speaker_tag")).alias("tags"))
    last = last_requests(_requests(spark, tables_dir)).select("recording_id", "profile_id")
    profiles = read_table(spark, tables_dir, "recognition_profiles", ["profile_id", "min_speaker_count", "max_speaker_count"])
    x = per_rec.join(last, "recording_id").join(profiles, "profile_id")
    x = x.withColumn("n_tags", F.size("tags"))
    return x.filter((F.col("n_tags") < F.col("min_speaker_count")) | (F.col("n_tags") > F.col("max_speaker_count"))).select(
        "recording_id", "n_tags", "min_speaker_count", "max_speaker_count", "tags"
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def unrecognized_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with neither a store hit nor any request, counted by UTC day of modification."""
    files = read_table(spark, tables_dir, "audio_files", ["path", "length", "modified_at"]).withColumn(
        "recording_id", base_name("path")
    )
    hits = S.store_hits(read_table(spark, tables_dir, "response_cache")).select("recording_id")
    requested = read_table(spark, tables_dir, "recognition_requests", ["recording_id"]).distinct()
    pending = files.join(hits, "recording_id", "left_anti").join(requested, "recording_id", "left_anti")
    return pending.groupBy(utc_day(F.col("modified_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("total_bytes")
    )


def recognition_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audio sent to the recognizer per UTC month of submission, and how much had been recognized before.

    A request repeats when another one for its recording was done by the time it was submitted.
    A recording's audio is its newest valid file; requests without one add no seconds.
    """
    files = profile(read_table(spark, tables_dir, "audio_files", ["file_id", "path", "modified_at", "content"]), "path", "modified_at")
    audio = valid(files).groupBy(base_name("path").alias("recording_id")).agg(
        F.max_by(seconds(), F.struct("modified_at", "file_id")).alias("seconds")
    )
    requests = _requests(spark, tables_dir).select("request_id", "recording_id", "submitted_at", "completed_at", "status")
    done = requests.filter((F.col("status") == "DONE") & F.col("completed_at").isNotNull())
    first = done.groupBy("recording_id").agg(F.min(F.struct("completed_at", "request_id")).alias("first"))
    # The first one done cannot repeat itself, so it is compared with the second.
    second = done.join(first, "recording_id").filter(F.col("request_id") != F.col("first.request_id"))
    second = second.groupBy("recording_id").agg(F.min("completed_at").alias("second_at"))
    x = requests.join(first, "recording_id", "left").join(second, "recording_id", "left").join(audio, "recording_id", "left")
    other = F.when(F.col("request_id") == F.col("first.request_id"), F.col("second_at")).otherwise(F.col("first.completed_at"))
    repeat = other <= F.col("submitted_at")
    return x.groupBy(F.trunc(utc_day(F.col("submitted_at")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(repeat).alias("n_repeats"),
        F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("audio_seconds"),
        F.coalesce(F.sum(F.when(repeat, F.col("seconds"))), F.lit(0.0)).alias("repeat_seconds"),
        F.count_if(F.col("seconds").isNull()).alias("n_without_audio"),
    )


def recognition_profile_quality(spark: SparkSession, tables_dir: str, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Recognizer settings compared by their responses: empty ones, word confidence and speaker counts out of range.

    Each response is reduced to a few numbers where it is read; only those are shuffled.
    """
    responses = read_table(spark, tables_dir, "recognizer_responses", ["response_id", "request_id", "results"])
    responses = responses.filter(F.col("request_id").isNotNull()).withColumn("words", final_words(F.col("results")))
    confidence = F.transform("words", lambda w: F.coalesce(w["confidence"], F.lit(0.0)))
    tags = F.array_distinct(F.filter(F.transform("words", lambda w: w["speaker_tag"]), lambda t: t.isNotNull()))
    facts = distinct_responses(responses.select(
        "response_id", "request_id",
        F.coalesce(F.size("words"), F.lit(0)).cast("long").alias("n"),
        F.size(F.filter(confidence, lambda c: c >= F.lit(threshold))).alias("n_kept"),
        F.aggregate(confidence, F.lit(0.0), lambda total, c: total + c).alias("total"),
        F.size(tags).alias("n_tags"),
    ))
    requests = read_table(spark, tables_dir, "recognition_requests", ["request_id", "profile_id"])
    ranges = read_table(spark, tables_dir, "recognition_profiles", ["profile_id", "min_speaker_count", "max_speaker_count"])
    x = facts.join(requests, "request_id").join(ranges, "profile_id", "left")
    outside = (F.col("n") > 0) & ~F.col("n_tags").between(F.col("min_speaker_count"), F.col("max_speaker_count"))
    n_words = F.sum("n")
    return x.groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("n") == 0).alias("n_empty"),
        n_words.alias("n_words"),
        F.when(n_words > 0, F.sum(F.when(F.col("n") > 0, F.col("n_kept"))) / n_words).alias("kept_share"),
        F.when(n_words > 0, F.sum("total") / n_words).alias("mean_confidence"),
        F.when(F.count("min_speaker_count") > 0, F.count_if(outside)).alias("n_outside_range"),
    )


def staged_audio_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations of staged audio that no recognition request needs any more, with their number of requests.

    A location is listed when every request for it is done, failed or cancelled. The job only
    lists; deleting is left to the owner of the staging area.
    """
    ended = F.col("status").isin("DONE", "FAILED", "CANCELLED")
    per_uri = _requests(spark, tables_dir).groupBy("uri").agg(F.count(F.lit(1)).alias("n_requests"), F.bool_and(ended).alias("ended"))
    return per_uri.filter("ended").select("uri", "n_requests")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.


REQUESTS_CTE = """req AS (SELECT request_id, recording_id, profile_id, submitted_at, completed_at, upper(status) AS status, error
                          FROM recognition_requests)"""

LAST_CTE = f"""{REQUESTS_CTE},
last AS (SELECT recording_id, arg_max(request_id, (submitted_at, request_id)) AS request_id,
                arg_max(profile_id, (submitted_at, request_id)) AS profile_id,
                max(submitted_at) AS submitted_at, arg_max(status, (submitted_at, request_id)) AS status
         FROM req GROUP BY recording_id)"""

REQUEST_OUTCOMES_SQL = f"""WITH {REQUESTS_CTE}
SELECT r.profile_id, r.status, any_value(p.language_code) AS language_code, count(*) AS n_requests,
       count(DISTINCT r.recording_id) AS n_recordings
FROM req r LEFT JOIN recognition_profiles p USING (profile_id) GROUP BY r.profile_id, r.status"""

RECOGNITION_LATENCY_SQL = f"""WITH {REQUESTS_CTE},
l AS (SELECT profile_id, (epoch_us(completed_at) - epoch_us(submitted_at)) / 1e6 AS s FROM req
      WHERE status = 'DONE' AND completed_at IS NOT NULL)
SELECT profile_id, count(*) AS n_done, avg(s) AS mean_seconds, max(s) AS max_seconds, quantile_disc(s, 0.5) AS p50_seconds
FROM l GROUP BY profile_id"""

REQUEST_RETRY_CHAINS_SQL = f"""WITH {REQUESTS_CTE}
SELECT recording_id, count(*) AS n_requests, count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       min(submitted_at) AS first_submitted_at, arg_max(status, (submitted_at, request_id)) AS last_status,
       coalesce(list_sort(list(DISTINCT error) FILTER (WHERE error IS NOT NULL)), []) AS errors
FROM req GROUP BY recording_id HAVING count(*) >= 2"""

RESUME_AFTER_STOP_SQL = f"""WITH {LAST_CTE}, {HITS_CTE}
SELECT recording_id, request_id, submitted_at, status FROM last
WHERE status <> 'DONE' AND recording_id NOT IN (SELECT recording_id FROM hits)
  AND request_id NOT IN (SELECT request_id FROM recognizer_responses WHERE request_id IS NOT NULL)"""

EXCESS_SPEAKER_TAGS_SQL = f"""WITH {LAST_CTE},
t AS (SELECT recording_id, coalesce(list_sort(list(DISTINCT speaker_tag) FILTER (speaker_tag IS NOT NULL)), []) AS tags
      FROM recognized_words GROUP BY recording_id)
SELECT t.recording_id, CAST(len(tags) AS INTEGER) AS n_tags, p.min_speaker_count, p.max_speaker_count, tags
FROM t JOIN last USING (recording_id) JOIN recognition_profiles p ON p.profile_id = last.profile_id
WHERE len(tags) < p.min_speaker_count OR len(tags) > p.max_speaker_count"""

UNRECOGNIZED_BACKLOG_SQL = f"""WITH {HITS_CTE},
f AS (SELECT regexp_replace(path, '^.*/', '') AS recording_id, length, CAST(timezone('UTC', modified_at) AS DATE) AS day
      FROM audio_files)
SELECT day, count(*) AS n_files, CAST(sum(length) AS BIGINT) AS total_bytes FROM f
WHERE recording_id NOT IN (SELECT recording_id FROM hits)
  AND recording_id NOT IN (SELECT recording_id FROM recognition_requests)
GROUP BY day"""


STAGED_AUDIO_CLEANUP_SQL = """
SELECT uri, count(*) AS n_requests FROM recognition_requests
GROUP BY uri HAVING bool_and(upper(status) IN ('DONE', 'FAILED', 'CANCELLED'))"""

RECOGNITION_PROFILE_QUALITY_SQL = f"""WITH
r AS (SELECT response_id, any_value(request_id) AS request_id, any_value(results) AS results FROM recognizer_responses GROUP BY response_id),
h AS (SELECT profile_id, response_id, {FINAL_WORDS} AS words FROM r JOIN recognition_requests USING (request_id)),
w AS (SELECT response_id, coalesce(w.confidence, 0.0) AS c, w.speaker_tag AS tag FROM (SELECT response_id, unnest(words) AS w FROM h)),
f AS (SELECT response_id, count(*) AS n, count(*) FILTER (c >= 0.8) AS kept, sum(c) AS total, count(DISTINCT tag) AS tags FROM w GROUP BY ALL)
SELECT profile_id, count(*) AS n_responses, count(*) FILTER (n IS NULL) AS n_empty, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_words,
       sum(kept) / sum(n) AS kept_share, sum(total) / sum(n) AS mean_confidence,
       CASE WHEN count(min_speaker_count) > 0
            THEN count(*) FILTER (tags < min_speaker_count OR tags > max_speaker_count) END AS n_outside_range
FROM h LEFT JOIN f USING (response_id) LEFT JOIN recognition_profiles USING (profile_id) GROUP BY profile_id"""
