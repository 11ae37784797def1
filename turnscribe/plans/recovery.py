"""Recovering paid recognizer responses that the store holds no more in its current entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscribe.operators import store as S
from turnscribe.operators.responses import distinct_responses, final_words
from turnscribe.session import stored
from turnscribe.sources.tables import read_or_empty, read_table


def _word_count(results: Column) -> Column:
    return F.coalesce(F.size(final_words(results)), F.lit(0)).cast("long")


def repair_response_store(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """The latest usable response of every recording whose current store entry gives no words.

    It comes from an older version or from a delivered response (first on equal dates) and
    becomes the recording's next version, appended to ``store_path`` when given. That store is read
    together with the table, so a second run finds nothing left to repair. Payloads are
    reduced to word counts where they are read; only those taken are fetched.
    """
    store = read_table(spark, tables_dir, "response_cache")
    if store_path:
        store = store.unionByName(read_or_empty(spark, store_path, S.STORE_SCHEMA))
    payload = F.col("payload")
    n_words = F.when(S.is_readable(payload), _word_count(S.parsed_results(payload))).otherwise(0).alias("n_words")
    entries = stored(store.select("recording_id", "version", "written_at", n_words))
    current = entries.groupBy("recording_id").agg(F.max(F.struct("version", "n_words")).alias("top"))
    broken = stored(current.filter("top.n_words = 0").select("recording_id", F.col("top.version").alias("top")))

    responses = read_table(spark, tables_dir, "recognizer_responses", ["response_id", "recording_id", "received_at", "results"])
    delivered = responses.select("recording_id", F.col("received_at").alias("at"), F.lit("delivered").alias("source"),
                                 F.col("response_id").alias("source_id"), _word_count(F.col("results")).alias("n_words"))
    older = entries.select("recording_id", F.col("written_at").alias("at"), F.lit("stored").alias("source"), F.col("version").alias("source_id"), "n_words")
    usable = delivered.unionByName(older).filter("n_words > 0").join(broken, "recording_id")
    latest = F.max_by(F.struct("source", "source_id", "n_words"), F.struct("at", F.col("source") == "delivered", "source_id"))
    taken = stored(usable.groupBy("recording_id", "top").agg(latest.alias("s")).select("recording_id", (F.col("top") + 1).alias("version"), "s.*"))

    fresh = distinct_responses(responses.join(taken.filter("source = 'delivered'").select(F.col("source_id").alias("response_id")), "response_id", "left_semi"))
    as_json = F.to_json(F.struct("results"), {"ignoreNullFields": "false"})
    fresh = fresh.select(F.lit("delivered").alias("source"), "recording_id", F.col("response_id").alias("source_id"), as_json.alias("payload"))
    old = S.distinct_entries(store).select(F.lit("stored").alias("source"), "recording_id", F.col("version").alias("source_id"), "payload")
    out = taken.join(fresh.unionByName(old), ["source", "recording_id", "source_id"]).select("recording_id", "version", "source", "source_id", "n_words", "payload")
    if store_path:
        out = stored(out)
        S.append_versions(out.withColumn("written_at", F.current_timestamp()), store_path)
    return out
