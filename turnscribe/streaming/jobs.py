"""Structured Streaming jobs over delivered responses and recognized words.

Each job reads its table as a stream, keeps its state in a checkpoint folder under
the session's shared checkpoint root, and writes through ``foreachBatch`` into
append-only tables keyed by batch id. Rewriting a batch's folder is idempotent, so a
batch replayed after a failure or a stop overwrites itself instead of counting twice.
Current state is derived on read (latest row per key), so no table is ever updated
in place.

The public functions run the stream to the end of the available input
(``trigger(availableNow=True)``) and return the resulting current state, which is
what a scheduled incremental job does; ``run_dir`` lets a caller resume an earlier
run from its checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnscribe.functions.text import CONFIDENCE_THRESHOLD
from turnscribe.operators import responses as R
from turnscribe.operators import store as S
from turnscribe.operators import transcript as T
from turnscribe.operators.scan import prefix_max_before
from turnscribe.plans.corpus import response_words
from turnscribe.session import scratch_path
from turnscribe.sources.tables import read_or_empty, table_path


# Batches after which a run's newest entries are summed up.
SUMMED_BATCHES = 16


def _stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """``name`` as a file stream; all files that are there form one micro-batch unless a number is given.

    The table may be one Parquet file or a folder of them (new files appended over
    time). The one-letter character class turns the table path into a glob that
    matches exactly that file or folder; a stream source needs a glob or a folder.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    glob = f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(glob)


def _run(query_builder, run_dir: str) -> None:
    q = query_builder.option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ---------------------------------------------------------------------------


def streaming_response_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None, files_per_batch: int | None = None,
                              store_path: str | None = None) -> DataFrame:
    """Keep each recording's newest delivered response current as responses stream in.

    Repeated deliveries are dropped by response id with stream state (one id per
    response, kept in RocksDB; no watermark, so a late arrival is never lost). Every
    new response is logged per batch. A thin table of each recording's newest
    (received_at, response_id) is kept as per-batch deltas; a batch's response
    becomes a recording's newest only when it beats that entry, and only then is it
    appended to the store at ``store_path`` as the recording's next version, so the
    store's current version is always the newest response. A replayed batch
    overwrites its own folders and appends no store row a second time.
    """
    run_dir = run_dir or scratch_path(spark, "response_ingest")
    log = f"{run_dir}/responses"
    stream = _stream(spark, tables_dir, "recognizer_responses", files_per_batch).dropDuplicates(["response_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
        order = F.struct("received_at", "response_id")
        before = _newest_so_far(s, run_dir, batch_id)
        changed = (
            R.newest_responses(batch)
            .join(before.withColumnRenamed("order", "_before"), "recording_id", "left")
            .filter(F.col("_before").isNull() | (order > F.col("_before")))
            .drop("_before")
            .persist()
        )
        try:
            n_results = F.when(F.col("results").isNull(), F.lit(None)).otherwise(F.size("results")).cast("int")
            changed.select("recording_id", order.alias("order"), "response_id", "received_at", n_results.alias("n_results")).write.mode(
                "overwrite"
            ).parquet(f"{run_dir}/newest/batch_id={batch_id}")
            if store_path:
                _append_batch(changed, batch_id, run_dir, store_path)
        finally:
            changed.unpersist()

    _run(stream.writeStream.foreachBatch(write_batch), run_dir)
    newest = spark.read.parquet(f"{run_dir}/newest").groupBy("recording_id").agg(
        F.max_by(F.struct("response_id", "received_at", "n_results"), "order").alias("n")
    )
    return newest.select("recording_id", "n.response_id", "n.received_at", "n.n_results")


def _append_batch(changed: DataFrame, batch_id: int, run_dir: str, store_path: str) -> None:
    """Append a batch's responses to the store once, however often the batch is replayed.

    The rows, with their versions and time, are kept in the run folder before the append. A
    replay takes them from there and appends only those that the store does not hold yet.
    """
    spark = changed.sparkSession
    rows, ready = f"{run_dir}/versions/batch_id={batch_id}", f"{run_dir}/versions_ready/batch_id={batch_id}"
    if read_or_empty(spark, ready, "done long").isEmpty():
        store = read_or_empty(spark, store_path, S.STORE_SCHEMA)
        S.new_versions(store, changed).drop("response_id").write.mode("overwrite").parquet(rows)
        spark.createDataFrame([(batch_id,)], "done long").write.mode("overwrite").parquet(ready)
    held = read_or_empty(spark, store_path, S.STORE_SCHEMA).select("recording_id", "version", "written_at")
    waiting = spark.read.schema(S.STORE_SCHEMA).parquet(rows)
    S.append_versions(waiting.join(held, ["recording_id", "version", "written_at"], "left_anti"), store_path)


def streaming_word_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None, files_per_batch: int | None = None,
                          threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Running distinct-word and kept-word counts per recording over a word stream.

    The state is one row per block of 32,768 positions with two bitmaps, of the words seen and of
    those kept. A copy of a word sets the same bit again, so it never counts twice. Each
    batch's changed blocks are logged; the result adds up the latest counts of every block.
    """
    run_dir = run_dir or scratch_path(spark, "word_counts")
    log = f"{run_dir}/counts"
    words = _stream(spark, tables_dir, "recognized_words", files_per_batch).select("recording_id", "word_idx", "confidence")
    bit = F.bitmap_bit_position("word_idx")
    counts = (
        words.groupBy("recording_id", F.bitmap_bucket_number("word_idx").alias("block"))
        .agg(
            F.bitmap_construct_agg(bit).alias("seen"),
            F.bitmap_construct_agg(F.when(F.col("confidence") >= F.lit(threshold), bit)).alias("kept"),
        )
        .select("recording_id", "block", F.bitmap_count("seen").alias("n_words"), F.bitmap_count("kept").alias("n_kept"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    _run(counts.writeStream.outputMode("update").foreachBatch(write_batch), run_dir)
    latest = spark.read.parquet(log).groupBy("recording_id", "block").agg(
        F.max_by(F.struct("n_words", "n_kept"), "batch_id").alias("c")
    )
    return latest.groupBy("recording_id").agg(F.sum("c.n_words").alias("n_words"), F.sum("c.n_kept").alias("n_kept"))


# ---------------------------------------------------------------------------


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses with ``_pos``, their place in file order: by file name, then by row in the file."""
    rows = spark.read.parquet(table_path(tables_dir, "recognizer_responses")).select(
        "response_id", "recording_id", "completed_at",
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"),
    )
    files = rows.select("_file").distinct().withColumn("_k", F.row_number().over(Window.orderBy("_file")).cast("long"))
    return rows.join(files, "_file").withColumn("_pos", F.shiftleft("_k", 40) + F.col("_row")).drop("_file", "_row", "_k")


def watermarked_rows(responses: DataFrame, delay_hours: int = 6) -> DataFrame:
    """Responses in arrival order with ``late``: completed_at below the running watermark.

    The watermark at a row is the largest completed_at among earlier rows minus the
    delay. Arrival order is the ``_pos`` that ``arrivals`` gives; the running
    maximum is computed in blocks of positions so the whole stream is never one task.
    Only the first delivery of a response_id is kept.
    """
    pos = responses
    first = pos.groupBy("response_id").agg(F.min("_pos").alias("_pos"))
    pos = pos.withColumns({"_g": F.lit(0), "_blk": F.shiftright(F.col("_pos"), 16)})
    marked = prefix_max_before(pos, "_g", "_pos", "_blk", "completed_at", "_max_before")
    late = F.coalesce(
        F.col("completed_at") < F.col("_max_before") - F.expr(f"INTERVAL {int(delay_hours)} HOURS"), F.lit(False)
    )
    return marked.join(first, ["response_id", "_pos"], "left_semi").withColumn("late", late).drop("_g", "_blk", "_max_before")


def hourly_completions_watermarked(spark: SparkSession, tables_dir: str, delay_hours: int = 6) -> DataFrame:
    """Hourly completions of first deliveries, leaving out rows later than the watermark."""
    rows = watermarked_rows(arrivals(spark, tables_dir), delay_hours)
    kept = rows.filter(~F.col("late"))
    return kept.groupBy(F.window("completed_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_responses"), F.count_distinct("recording_id").alias("n_recordings")
    )


def late_rows_dropped(spark: SparkSession, tables_dir: str, delay_hours: int = 6) -> int:
    """How many first deliveries the watermark drops."""
    rows = watermarked_rows(arrivals(spark, tables_dir), delay_hours)
    return rows.filter(F.col("late")).count()


def hourly_completions_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None, files_per_batch: int | None = None,
                              delay_hours: int = 6) -> DataFrame:
    """The live form: Spark's event-time watermark on a response stream, hourly windows in append mode.

    Spark advances the watermark between micro-batches, so rows are judged late
    against earlier batches only; on a stream that arrives in many small batches
    this approaches the per-row rule of ``hourly_completions_watermarked``. An hour is
    written once, when the watermark has passed it; later hours are still open.
    ``n_recordings`` is approximate, as a stream keeps a sketch instead of all names.
    """
    run_dir = run_dir or scratch_path(spark, "hourly_completions")
    out = f"{run_dir}/windows"
    s = (
        _stream(spark, tables_dir, "recognizer_responses", files_per_batch)
        .select("response_id", "recording_id", "completed_at")
        .withWatermark("completed_at", f"{int(delay_hours)} hours")
        .dropDuplicatesWithinWatermark(["response_id"])
        .groupBy(F.window("completed_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_responses"), F.approx_count_distinct("recording_id").alias("n_recordings"))
        .select(F.col("window.start").alias("window_start"), "n_responses", "n_recordings")
    )
    _run(s.writeStream.outputMode("append").format("parquet").option("path", out), run_dir)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------


TRANSCRIPT_SCHEMA = "recording_id string, utt_idx long, speaker string, text string, avg_confidence double"


def streaming_transcripts(spark: SparkSession, tables_dir: str, run_dir: str | None = None, files_per_batch: int | None = None,
                          threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Keep refined transcripts current as responses stream in.

    A run keeps a thin table of each recording's newest response so far (recording_id,
    response_id, received_at), written as per-batch deltas. A batch compares its own
    newest response per recording with that table; only recordings whose newest
    response changed are rebuilt, from the results in the batch itself, so no batch
    rereads earlier responses. The batch writes the changed recording ids, their new
    transcript rows and their new newest entries under its batch id; nothing written
    earlier is rewritten, and a replayed batch overwrites its own folders. The current
    table is derived on read (``current_transcripts``).
    """
    run_dir = run_dir or scratch_path(spark, "streaming_transcripts")
    # No stream state: a repeated delivery never beats the newest entry (equal order),
    # and responses arriving out of received_at order are compared, not dropped.
    stream = _stream(spark, tables_dir, "recognizer_responses", files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        newest = R.newest_responses(batch)
        before = _newest_so_far(s, run_dir, batch_id)
        order = F.struct("received_at", "response_id")
        changed = (
            newest.join(before.withColumnRenamed("order", "_before"), "recording_id", "left")
            .filter(F.col("_before").isNull() | (order > F.col("_before")))
            .drop("_before")
            .persist()
        )
        try:
            changed.select("recording_id", order.alias("order")).write.mode("overwrite").parquet(
                f"{run_dir}/newest/batch_id={batch_id}"
            )
            changed.select("recording_id").write.mode("overwrite").parquet(f"{run_dir}/touched/batch_id={batch_id}")
            fresh = T.refined_transcript(response_words(changed.select("recording_id", "results")), threshold)
            fresh.write.mode("overwrite").parquet(f"{run_dir}/transcripts/batch_id={batch_id}")
        finally:
            changed.unpersist()

    _run(stream.writeStream.foreachBatch(write_batch), run_dir)
    return current_transcripts(spark, run_dir)


def _newest_so_far(spark: SparkSession, run_dir: str, batch_id: int) -> DataFrame:
    """(recording_id, order): the largest (received_at, response_id) seen before ``batch_id``.

    Every ``SUMMED_BATCHES`` batches the entries so far are summed up in one table, so a batch
    reads that and the few batches since, however many there have been.
    """
    schema = "recording_id string, order struct<received_at: timestamp, response_id: long>"

    def newest(base: int, end: int) -> DataFrame:
        since = [read_or_empty(spark, f"{run_dir}/newest/batch_id={k}", schema) for k in range(base, end)]
        rows = reduce(DataFrame.unionByName, since, read_or_empty(spark, f"{run_dir}/newest_before/{base}", schema))
        return rows.groupBy("recording_id").agg(F.max("order").alias("order"))

    base = batch_id - batch_id % SUMMED_BATCHES
    if base == batch_id > 0:
        newest(base - SUMMED_BATCHES, base).write.mode("overwrite").parquet(f"{run_dir}/newest_before/{base}")
    return newest(base, batch_id)


def current_transcripts(spark: SparkSession, run_dir: str) -> DataFrame:
    """The transcript table of a ``streaming_transcripts`` run: each recording's rows from its last touch."""
    touched = read_or_empty(spark, f"{run_dir}/touched", "recording_id string, batch_id long")
    rows = read_or_empty(spark, f"{run_dir}/transcripts", f"{TRANSCRIPT_SCHEMA}, batch_id long")
    last = touched.groupBy("recording_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["recording_id", "batch_id"], "left_semi").drop("batch_id")
