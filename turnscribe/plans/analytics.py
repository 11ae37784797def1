"""Transcript and vocabulary analytics over ``recognized_words``.

Word-level statistics read the distinct-word view (hash-partitioned on
(recording_id, word_idx), so a long recording spreads over all tasks) and aggregate
with map-side partial aggregation. Utterance-level statistics read the refined
transcript built by ``operators.transcript``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnscribe.functions.text import CONFIDENCE_THRESHOLD, CONTINUATIONS, pieces, starts_with_any, term
from turnscribe.operators import transcript as T
from turnscribe.operators.documents import recording_status as status_of
from turnscribe.operators.documents import speaker_documents as speaker_docs
from turnscribe.operators.documents import word_documents as word_docs
from turnscribe.operators.scan import running_sums
from turnscribe.operators.words import distinct_words, ordered_words, spread_words
from turnscribe.operators.documents import write_speaker_documents, write_word_documents
from turnscribe.session import materialize, stored
from turnscribe.sources.tables import read_table
from turnscribe.plans.transcripts import TRANSCRIPT_CTES, WORDS_CTE, WS


def _raw_words(spark, tables_dir):
    return read_table(spark, tables_dir, "recognized_words")


def _words(spark, tables_dir):
    return distinct_words(_raw_words(spark, tables_dir))


def _ordered(spark, tables_dir):
    return ordered_words(_raw_words(spark, tables_dir))


def _utterances(spark, tables_dir, threshold=CONFIDENCE_THRESHOLD):
    return T.utterances(_ordered(spark, tables_dir), threshold)


def _terms(spark, tables_dir):
    """Confident words as normalized terms; empty terms dropped.

    Copies of a word are identical, so the filter comes before their removal and reaches the scan.
    """
    w = distinct_words(_raw_words(spark, tables_dir).filter(F.col("confidence") >= F.lit(CONFIDENCE_THRESHOLD)))
    return w.select("recording_id", "speaker_tag", term("word").alias("term")).filter(F.col("term") != "")


# ---------------------------------------------------------------------------
# documents and status


def word_documents(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One word-level JSON document per recording; written under ``output_dir`` when given."""
    words = _ordered(spark, tables_dir)
    if output_dir:
        write_word_documents(words, output_dir)
    return word_docs(words)


def speaker_documents(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One speaker-level JSON document per recording ('[]' without utterances); written when a folder is given."""
    transcript, sizes = T.transcript_and_sizes(_ordered(spark, tables_dir))
    if output_dir:
        write_speaker_documents(sizes, transcript, output_dir)
    return speaker_docs(sizes, transcript)


def recording_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether both outputs of every recording are non-empty."""
    transcript, sizes = T.transcript_and_sizes(_ordered(spark, tables_dir))
    return status_of(sizes, transcript)


# ---------------------------------------------------------------------------
# vocabulary


def word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and distinct recordings of every confident normalized term."""
    return _terms(spark, tables_dir).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.count_distinct("recording_id").alias("n_recordings")
    )


def top_words_per_speaker(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent confident terms per recognizer speaker tag.

    The rank filter lets Spark keep only the top ``k`` per tag in each task before the
    shuffle (a window group limit), so a tag with a huge vocabulary stays cheap.
    """
    counts = _terms(spark, tables_dir).groupBy("speaker_tag", "term").agg(F.count(F.lit(1)).alias("n_occurrences"))
    w = Window.partitionBy("speaker_tag").orderBy(F.col("n_occurrences").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("speaker_tag", F.col("rank").cast("int").alias("rank"), "term", "n_occurrences")


def recording_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` terms that set each recording apart: occurrences times ln(recordings / recordings using the term).

    Weights that agree to nine digits are ties, ordered by term. A term that every recording
    uses weighs nothing and never appears.
    """
    counts = stored(_terms(spark, tables_dir).groupBy("recording_id", "term").agg(F.count(F.lit(1)).alias("n_occurrences")))
    n_recordings = counts.select(F.count_distinct("recording_id")).scalar()
    using = counts.groupBy("term").agg(F.count(F.lit(1)).alias("n_using")).withColumn("n", n_recordings)
    rare = using.filter(F.col("n_using") < F.col("n"))
    weight = F.col("n_occurrences") * F.ln(F.col("n") / F.col("n_using"))
    weighed = counts.join(rare, "term").withColumn("weight", weight)
    best = Window.partitionBy("recording_id").orderBy(F.round(F.ln("weight"), 9).desc(), F.col("term").asc())
    ranked = weighed.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("recording_id", "rank", "term", "n_occurrences", "weight")


def vocabulary_per_recording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confident tokens, distinct terms and their ratio per recording."""
    agg = _terms(spark, tables_dir).groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.count_distinct("term").alias("n_terms")
    )
    return agg.withColumn("type_token_ratio", F.col("n_terms") / F.col("n_tokens"))


def approx_distinct_terms(spark: SparkSession, tables_dir: str, log2_buckets: int = 14) -> DataFrame:
    """Estimate of distinct confident terms per recording from a HyperLogLog sketch.

    The sketch keeps few terms one by one, so short recordings are counted almost exactly.
    """
    agg = _terms(spark, tables_dir).groupBy("recording_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("term", log2_buckets)).alias("n")
    )
    return agg.select("recording_id", F.col("n").cast("double").alias("n_terms_est"))


def approx_confidence_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of word confidence per speaker tag (null tag is a group)."""
    w = _raw_words(spark, tables_dir).select("recording_id", "word_idx", "speaker_tag", "confidence")
    keys = ["recording_id", "word_idx"]
    w = spread_words(w, *keys).dropDuplicates(keys).filter(F.col("confidence").isNotNull())
    agg = w.groupBy("speaker_tag").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("confidence", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select("speaker_tag", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_terms(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Heavy-hitter terms: every term counted at least ``support * N`` times, N all counted terms.

    Counts are exact (a distributed, partially aggregated group-by), which is within
    any approximation bound; N is the sum of the stored counts.
    """
    counts = stored(_terms(spark, tables_dir).groupBy("term").agg(F.count(F.lit(1)).alias("n_est")))
    total = counts.select(F.sum("n_est")).scalar()
    return counts.filter(F.col("n_est") >= F.lit(support) * total)


def confidence_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per speaker tag and twentieth of confidence, with the share kept by the filter."""
    w = _words(spark, tables_dir).filter((F.col("confidence") >= 0.0) & (F.col("confidence") <= 1.0))
    b = F.least(F.floor(F.col("confidence") * 20), F.lit(19)).cast("int")
    return w.groupBy("speaker_tag", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_words"),
        F.avg((F.col("confidence") >= F.lit(CONFIDENCE_THRESHOLD)).cast("double")).alias("kept_share"),
    )


def dropped_word_rate_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of words the confidence filter drops, per speaker tag."""
    agg = _words(spark, tables_dir).groupBy("speaker_tag").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.count(F.when(F.col("confidence") < F.lit(CONFIDENCE_THRESHOLD), F.lit(1))).alias("n_dropped"),
        F.count_distinct("recording_id").alias("n_recordings"),
    )
    return agg.select("speaker_tag", "n_words", "n_dropped", (F.col("n_dropped") / F.col("n_words")).alias("drop_rate"), "n_recordings")


def dense_rank_desc(df: DataFrame, value: str, bits: int = 16) -> DataFrame:
    """Add ``rank``: dense rank of ``value`` (in [0, 1]) descending over the whole DataFrame.

    A global window would move every row into one task. Here only the distinct values are
    ranked, within buckets of the value, so rows that share one are never sorted together.
    ``df`` is read twice.
    """
    values = df.select(value).distinct().withColumns({
        "_g": F.lit(0), "_ord": -F.col(value), "_blk": F.floor((F.lit(1.0) - F.col(value)) * (1 << bits)).cast("long"),
    })
    ranks = running_sums(values, "_g", "_ord", "_blk", [value], {"rank": lambda p, c: F.lit(1)})
    return df.join(ranks.select(value, F.col("rank").cast("int").alias("rank")), value)


def low_confidence_recordings(spark: SparkSession, tables_dir: str, threshold: float = CONFIDENCE_THRESHOLD,
                              min_share: float = 0.3) -> DataFrame:
    """Recordings with at least ``min_share`` of their words below ``threshold``, worst first."""
    agg = _words(spark, tables_dir).groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.count(F.when(F.col("confidence") < F.lit(threshold), F.lit(1))).alias("n_low"),
    )
    agg = agg.withColumn("low_share", F.col("n_low") / F.col("n_words")).filter(F.col("low_share") >= F.lit(min_share))
    return dense_rank_desc(stored(agg), "low_share").select("recording_id", "n_words", "n_low", "low_share", "rank")


def annotation_tag_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the recognizer's tag equals the annotated speaker, per recording."""
    keys = ["recording_id", "word_idx"]
    words = spread_words(_raw_words(spark, tables_dir).select(*keys, "speaker_tag"), *keys).dropDuplicates(keys)
    ann = read_table(spark, tables_dir, "word_annotations", [*keys, "true_speaker"]).dropDuplicates(keys)
    # Annotations take so little room in files that Spark would collect millions of them on the driver.
    j = words.join(ann.hint("merge"), keys)
    agg = j.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_annotated"),
        F.count(F.when(F.col("speaker_tag") == F.col("true_speaker"), F.lit(1))).alias("n_match"),
    )
    return agg.withColumn("accuracy", F.col("n_match") / F.col("n_annotated"))


# ---------------------------------------------------------------------------
# utterances


def confidence_threshold_sweep(spark: SparkSession, tables_dir: str, thresholds=None) -> DataFrame:
    """Refined-transcript totals at thresholds 0.50, 0.55, ..., 0.95, from one pass over the words.

    Speaker runs do not depend on the threshold, so words are shuffled, windowed and
    grouped into segments once, each segment carrying its kept-word piece at every
    threshold; runs are numbered once. Only the segments (not the words) are then
    repeated per threshold, with the threshold in the recording key, to assemble the
    ten sets of utterances. Refinement changes no count, so it is not run.
    """
    ts = thresholds or [round(0.5 + 0.05 * i, 2) for i in range(10)]
    segs = T.number_segments(materialize(T.run_segments_at(_ordered(spark, tables_dir), ts)))
    per_t = segs.select("recording_id", "run_id", "first_idx", "speaker_tag", F.inline("at")).withColumn(
        "recording_id", F.concat(F.col("t").cast("string"), F.lit("|"), F.col("recording_id"))
    )
    parts = T.split_questions(T.run_utterances(per_t))
    utt = parts.withColumn("threshold", F.substring_index(F.col("recording_id"), "|", 1).cast("double")).groupBy(
        "threshold"
    ).agg(
        F.count(F.lit(1)).alias("n_utterances"),
        F.count(F.when(F.col("text").endswith("?"), F.lit(1))).alias("n_questions"),
        F.count_distinct("recording_id").alias("n_recordings"),
        # Both parts of a split run carry the run's number of kept words.
        F.sum(F.when(F.col("part") == 0, F.col("n_kept"))).alias("n_kept_words"),
    )
    grid = spark.createDataFrame([(float(t),) for t in ts], "threshold double")
    return grid.join(utt, "threshold", "left").select(
        "threshold",
        F.coalesce("n_utterances", F.lit(0)).cast("long").alias("n_utterances"),
        F.coalesce("n_questions", F.lit(0)).cast("long").alias("n_questions"),
        F.coalesce("n_recordings", F.lit(0)).cast("long").alias("n_recordings"),
        F.coalesce("n_kept_words", F.lit(0)).cast("long").alias("n_kept_words"),
    )


def review_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of refined utterances, each kept with probability ``fraction``.

    The draw is a hash of (seed, recording_id, utt_idx), so a rerun with the same seed
    gives the same sample however the data is partitioned.
    """
    t = T.refined_transcript(_ordered(spark, tables_dir))
    u = (F.xxhash64(F.lit(seed), "recording_id", "utt_idx").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63)))
    return t.filter(u < F.lit(fraction))


def utterance_search(spark: SparkSession, tables_dir: str, term_: str = "sorry") -> DataFrame:
    """Refined utterances holding ``term_`` as a whole piece, ignoring case and '?'."""
    t = T.refined_transcript(_ordered(spark, tables_dir))
    target = F.lower(F.lit(term_))
    hit = F.exists(pieces("text"), lambda p: F.lower(F.replace(p, F.lit("?"), F.lit(""))) == target)
    return t.filter(hit).select("recording_id", "utt_idx", "speaker", "text")


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent lower-cased piece pairs within refined utterances, with recordings using them."""
    t = T.refined_transcript(_ordered(spark, tables_dir))
    p = t.select("recording_id", F.transform(pieces("text"), lambda x: F.lower(x)).alias("p"))
    n = F.size("p")
    pairs = p.filter(n >= 2).select(
        "recording_id",
        F.explode(F.arrays_zip(F.slice("p", 1, n - 1).alias("first"), F.slice("p", 2, n - 1).alias("second"))).alias("z"),
    )
    pairs = pairs.select("recording_id", F.col("z.first").alias("first"), F.col("z.second").alias("second"))
    return pairs.groupBy("first", "second").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.count_distinct("recording_id").alias("n_recordings")
    )


def full_text_per_recording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable dialogue text per recording: 'speaker: text' lines in order."""
    t = T.refined_transcript(_ordered(spark, tables_dir)).withColumn("_blk", F.shiftright("utt_idx", T.RUN_BLOCK_BITS))
    line = F.concat(F.col("speaker"), F.lit(": "), F.col("text"))
    per_block = t.groupBy("recording_id", "_blk").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("utt_idx", line.alias("l")))), lambda x: x["l"]), "\n").alias("frag"),
        F.count(F.lit(1)).alias("n"),
    )
    per_rec = per_block.groupBy("recording_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_blk", "frag"))), lambda x: x["frag"]), "\n").alias("transcript"),
        F.sum("n").alias("n_lines"),
    )
    return per_rec


def longest_utterances(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` longest refined utterances by code points; a top-k, each task keeps only its best ``k``."""
    t = T.refined_transcript(_ordered(spark, tables_dir)).withColumn("n_chars", F.char_length("text").cast("int"))
    top = t.orderBy(F.col("n_chars").desc(), F.col("recording_id").asc(), F.col("utt_idx").asc()).limit(k)
    w = Window.orderBy(F.col("n_chars").desc(), F.col("recording_id").asc(), F.col("utt_idx").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "recording_id", "utt_idx", "speaker", "n_chars")


def continuation_openers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening words the continuation test treats as continuing a turn, per matched prefix."""
    u = _utterances(spark, tables_dir).filter((F.col("utt_idx") > 0) & starts_with_any(F.col("text")))
    prefix = F.lit(None).cast("string")
    for p in reversed(CONTINUATIONS):
        prefix = F.when(F.col("text").startswith(p), F.lit(p)).otherwise(prefix)
    u = u.select(prefix.alias("prefix"), F.substring_index("text", " ", 1).alias("first_word"), "turn_change")
    return u.groupBy("prefix", "first_word").agg(
        F.count(F.lit(1)).alias("n_utterances"), F.count(F.when(~F.col("turn_change"), F.lit(1))).alias("n_kept_speaker")
    )


def speaker_talk_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utterances, words and share of words of each refined speaker per recording."""
    t = T.refined_transcript(_ordered(spark, tables_dir))
    per = t.groupBy("recording_id", "speaker").agg(
        F.count(F.lit(1)).alias("n_utterances"), F.sum(F.size(pieces("text"))).cast("long").alias("n_words")
    )
    tot = per.groupBy("recording_id").agg(F.sum("n_words").alias("_tot"))
    return per.join(tot, "recording_id").select(
        "recording_id", "speaker", "n_utterances", "n_words",
        F.when(F.col("_tot") > 0, F.col("n_words") / F.col("_tot")).alias("word_share"),
    )


def recording_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, kept words, runs, utterances, questions and turns of every recording.

    The words are scanned and windowed once: word counts and the mean confidence are
    sums over the speaker segments, which are materialized and also feed the runs
    and utterances.
    """
    seg0 = materialize(T.run_segments(_ordered(spark, tables_dir)))
    wstats = seg0.groupBy("recording_id").agg(
        F.sum("n_all").alias("n_words"),
        F.sum("n_kept").alias("n_kept"),
        (F.sum("conf_all") / F.sum("n_all")).alias("mean_confidence"),
    )
    segs = T.number_segments(seg0)
    runs = segs.groupBy("recording_id").agg(F.max("run_id").alias("n_runs"))
    u = T.sequence_utterances(T.attribute_speakers(T.split_questions(T.run_utterances(segs))))
    ustats = u.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_utterances"),
        F.count(F.when(F.col("text").endswith("?"), F.lit(1))).alias("n_questions"),
        (F.lit(1) + F.count(F.when(F.col("turn_change"), F.lit(1)))).alias("n_turns"),
    )
    out = wstats.join(runs, "recording_id", "left").join(ustats, "recording_id", "left")
    return out.select(
        "recording_id", "n_words", "n_kept",
        F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_runs"),
        F.coalesce("n_utterances", F.lit(0)).cast("long").alias("n_utterances"),
        F.coalesce("n_questions", F.lit(0)).cast("long").alias("n_questions"),
        F.coalesce("n_turns", F.lit(0)).cast("long").alias("n_turns"),
        "mean_confidence",
    )


def question_answer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every question split off a run with the answer that followed it (null when blank)."""
    runs = T.runs_of(_ordered(spark, tables_dir)).filter(F.instr("text", "?") > 0)
    parts = T.split_questions(runs)
    return parts.groupBy("recording_id", "run_id").agg(
        F.first("speaker_tag").alias("speaker_tag"),
        F.max(F.when(F.col("part") == 0, F.col("text"))).alias("question"),
        F.max(F.when(F.col("part") == 1, F.col("text"))).alias("answer"),
        F.first("avg_confidence").alias("avg_confidence"),
    ).select("recording_id", "run_id", "speaker_tag", "question", "answer", "avg_confidence")


def speaker_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive refined utterances of one speaker merged into turns.

    The refined speaker flips exactly at turn changes, so a turn's index is the
    running count of turn changes already computed by refinement.
    """
    u = _utterances(spark, tables_dir).withColumn("_blk", F.shiftright("utt_idx", T.RUN_BLOCK_BITS))
    per_block = u.groupBy("recording_id", "turn_idx", "_blk").agg(
        F.first("speaker").alias("speaker"),
        F.min("utt_idx").alias("first_utt_idx"),
        F.max("utt_idx").alias("last_utt_idx"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("utt_idx", "text"))), lambda x: x["text"]), " ").alias("frag"),
        F.count(F.lit(1)).alias("n"),
    )
    per_turn = per_block.groupBy("recording_id", "turn_idx").agg(
        F.first("speaker").alias("speaker"),
        F.min("first_utt_idx").alias("first_utt_idx"),
        F.max("last_utt_idx").alias("last_utt_idx"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_blk", "frag"))), lambda x: x["frag"]), " ").alias("text"),
        F.sum("n").alias("n_utterances"),
    )
    return per_turn.select("recording_id", "turn_idx", "speaker", "first_utt_idx", "last_utt_idx", "text", "n_utterances")


def speaker_label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often refinement overrides the recognizer's labels, per recording."""
    u = _utterances(spark, tables_dir)
    return u.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_utterances"),
        F.count(F.when(F.col("speaker") != F.col("raw_speaker"), F.lit(1))).alias("n_changed"),
        F.count_distinct("raw_speaker").alias("n_raw_speakers"),
        F.count(F.when(~F.col("raw_speaker").isin("speaker 1", "speaker 2"), F.lit(1))).alias("n_odd_labels"),
    )


def utterance_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refined utterances per length in words, with recordings and mean confidence."""
    t = T.refined_transcript(_ordered(spark, tables_dir)).withColumn("n_words", F.size(pieces("text")).cast("long"))
    return t.groupBy("n_words").agg(
        F.count(F.lit(1)).alias("n_utterances"),
        F.count_distinct("recording_id").alias("n_recordings"),
        F.avg("avg_confidence").alias("mean_confidence"),
    )


def speaker_turn_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn lengths in words per refined speaker of every recording, to find monologues.

    A turn is a stretch of consecutive refined utterances of one speaker; its length
    is the number of space-separated words of its utterances. Turns are summed on
    (recording_id, turn_idx), which spreads a long recording over many tasks, before
    the per-speaker totals.
    """
    u = _utterances(spark, tables_dir).withColumn("_n", F.size(pieces("text")).cast("long"))
    turns = u.groupBy("recording_id", "turn_idx").agg(F.min("speaker").alias("speaker"), F.sum("_n").alias("n_words"))
    return turns.groupBy("recording_id", "speaker").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.sum("n_words").alias("n_words"),
        F.avg("n_words").alias("mean_words_per_turn"),
        F.max("n_words").alias("max_words_per_turn"),
    )


def annotation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotated words per recording and recognizer speaker tag, to judge how representative training data is.

    Every distinct word counts once (null tag read as 0); an annotation counts when its
    (recording_id, word_idx) is a word. Both sides are deduplicated on that key, so
    the join reuses their partitioning and the totals aggregate map-side.
    """
    words = _words(spark, tables_dir).select("recording_id", "word_idx", "speaker_tag")
    ann = read_table(spark, tables_dir, "word_annotations", ["recording_id", "word_idx"]).dropDuplicates(
        ["recording_id", "word_idx"]
    ).withColumn("_a", F.lit(1))
    agg = words.join(ann, ["recording_id", "word_idx"], "left").groupBy("recording_id", "speaker_tag").agg(
        F.count(F.lit(1)).alias("n_words"), F.count("_a").alias("n_annotated")
    )
    return agg.withColumn("annotated_share", F.col("n_annotated") / F.col("n_words"))


def word_index_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing word positions per recording, to find words lost by the recognizer export or flattening.

    Positions run from 0 to the recording's largest word_idx; every position without a
    word is missing. The count aggregates map-side on the distinct-word view, which
    spreads a long recording over all tasks.
    """
    w = _words(spark, tables_dir)
    agg = w.groupBy("recording_id").agg(F.count(F.lit(1)).alias("n_words"), F.max("word_idx").alias("max_word_idx"))
    return agg.select(
        "recording_id",
        "n_words",
        "max_word_idx",
        (F.col("max_word_idx") + 1 - F.col("n_words")).alias("n_missing"),
        ((F.col("max_word_idx") + 1 - F.col("n_words")) / (F.col("max_word_idx") + 1)).alias("missing_share"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.


TERMS_CTE = f"""
terms AS (
  SELECT recording_id, speaker_tag, lower(replace(trim(word, '{WS}'), '?', '')) AS term
  FROM words WHERE confidence >= 0.8
),
kept_terms AS (SELECT * FROM terms WHERE term <> '')"""

PIECES = "list_filter(string_split(text, ' '), lambda x: x <> '')"

WORD_FREQUENCY_SQL = f"""WITH {WORDS_CTE}, {TERMS_CTE}
SELECT term, count(*) AS n_occurrences, count(DISTINCT recording_id) AS n_recordings FROM kept_terms GROUP BY term"""

TOP_WORDS_PER_SPEAKER_SQL = f"""WITH {WORDS_CTE}, {TERMS_CTE},
counts AS (SELECT speaker_tag, term, count(*) AS n_occurrences FROM kept_terms GROUP BY speaker_tag, term),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY speaker_tag ORDER BY n_occurrences DESC, term ASC) AS INTEGER) AS rank
           FROM counts)
SELECT speaker_tag, rank, term, n_occurrences FROM ranked WHERE rank <= 10"""

VOCABULARY_PER_RECORDING_SQL = f"""WITH {WORDS_CTE}, {TERMS_CTE}
SELECT recording_id, count(*) AS n_tokens, count(DISTINCT term) AS n_terms,
       count(DISTINCT term) / count(*) AS type_token_ratio
FROM kept_terms GROUP BY recording_id"""

CONFIDENCE_HISTOGRAM_SQL = f"""WITH {WORDS_CTE}
SELECT speaker_tag, CAST(least(floor(confidence * 20), 19) AS INTEGER) AS bin, count(*) AS n_words,
       avg(CASE WHEN confidence >= 0.8 THEN 1.0 ELSE 0.0 END) AS kept_share
FROM words WHERE confidence >= 0.0 AND confidence <= 1.0 GROUP BY 1, 2"""

DROPPED_WORD_RATE_BY_TAG_SQL = f"""WITH {WORDS_CTE}
SELECT speaker_tag, count(*) AS n_words, count(*) FILTER (WHERE confidence < 0.8) AS n_dropped,
       count(*) FILTER (WHERE confidence < 0.8) / count(*) AS drop_rate, count(DISTINCT recording_id) AS n_recordings
FROM words GROUP BY speaker_tag"""

LOW_CONFIDENCE_RECORDINGS_SQL = f"""WITH {WORDS_CTE},
per AS (SELECT recording_id, count(*) AS n_words, count(*) FILTER (WHERE confidence < 0.8) AS n_low FROM words GROUP BY 1),
low AS (SELECT *, n_low / n_words AS low_share FROM per WHERE n_low / n_words >= 0.3)
SELECT recording_id, n_words, n_low, low_share, CAST(dense_rank() OVER (ORDER BY low_share DESC) AS INTEGER) AS rank FROM low"""

ANNOTATION_TAG_ACCURACY_SQL = """WITH
w AS (SELECT recording_id, word_idx, any_value(speaker_tag) AS speaker_tag FROM recognized_words GROUP BY 1, 2),
a AS (SELECT recording_id, word_idx, any_value(true_speaker) AS true_speaker FROM word_annotations GROUP BY 1, 2)
SELECT recording_id, count(*) AS n_annotated, count(*) FILTER (WHERE w.speaker_tag = a.true_speaker) AS n_match,
       count(*) FILTER (WHERE w.speaker_tag = a.true_speaker) / count(*) AS accuracy
FROM a JOIN w USING (recording_id, word_idx) GROUP BY recording_id"""

RECORDING_STATUS_SQL = f"""WITH {TRANSCRIPT_CTES},
nw AS (SELECT recording_id, count(*) AS n_words FROM words GROUP BY 1),
nu AS (SELECT recording_id, count(*) AS n_utterances FROM utterances GROUP BY 1)
SELECT recording_id, n_words, coalesce(n_utterances, 0) AS n_utterances, n_words > 0 AND coalesce(n_utterances, 0) > 0 AS ok
FROM nw LEFT JOIN nu USING (recording_id)"""

SPEAKER_TALK_SHARE_SQL = f"""WITH {TRANSCRIPT_CTES},
per AS (SELECT recording_id, speaker, count(*) AS n_utterances, CAST(sum(len({PIECES})) AS BIGINT) AS n_words
        FROM utterances GROUP BY 1, 2)
SELECT recording_id, speaker, n_utterances, n_words,
       CASE WHEN sum(n_words) OVER (PARTITION BY recording_id) > 0
            THEN n_words / sum(n_words) OVER (PARTITION BY recording_id) END AS word_share
FROM per"""

UTTERANCE_LENGTH_HISTOGRAM_SQL = f"""WITH {TRANSCRIPT_CTES}
SELECT CAST(len({PIECES}) AS BIGINT) AS n_words, count(*) AS n_utterances, count(DISTINCT recording_id) AS n_recordings,
       avg(avg_confidence) AS mean_confidence
FROM utterances GROUP BY 1"""

SPEAKER_LABEL_CHANGES_SQL = f"""WITH {TRANSCRIPT_CTES}
SELECT recording_id, count(*) AS n_utterances, count(*) FILTER (WHERE speaker <> raw_speaker) AS n_changed,
       count(DISTINCT raw_speaker) AS n_raw_speakers,
       count(*) FILTER (WHERE raw_speaker NOT IN ('speaker 1', 'speaker 2')) AS n_odd_labels
FROM utterances GROUP BY recording_id"""

QUESTION_ANSWER_PAIRS_SQL = f"""WITH {TRANSCRIPT_CTES}
SELECT recording_id, run_id, speaker_tag,
       trim(substr(text, 1, strpos(text, '?')), '{WS}') AS question,
       nullif(trim(substr(text, strpos(text, '?') + 1), '{WS}'), '') AS answer, avg_confidence
FROM run_text WHERE strpos(text, '?') > 0"""

FULL_TEXT_PER_RECORDING_SQL = f"""WITH {TRANSCRIPT_CTES}
SELECT recording_id, string_agg(speaker || ': ' || text, chr(10) ORDER BY utt_idx) AS transcript, count(*) AS n_lines
FROM utterances GROUP BY recording_id"""

LONGEST_UTTERANCES_SQL = f"""WITH {TRANSCRIPT_CTES},
ranked AS (SELECT recording_id, utt_idx, speaker, CAST(length(text) AS INTEGER) AS n_chars,
                  row_number() OVER (ORDER BY length(text) DESC, recording_id, utt_idx) AS rank FROM utterances)
SELECT CAST(rank AS INTEGER) AS rank, recording_id, utt_idx, speaker, n_chars FROM ranked WHERE rank <= 20"""

CONTINUATION_OPENERS_SQL = f"""WITH {TRANSCRIPT_CTES},
c AS (
  SELECT CASE WHEN prefix(text, 'and') THEN 'and' WHEN prefix(text, 'but') THEN 'but'
              WHEN prefix(text, 'or') THEN 'or' WHEN prefix(text, 'so') THEN 'so' END AS prefix,
         split_part(text, ' ', 1) AS first_word, tc
  FROM utterances WHERE utt_idx > 0
)
SELECT prefix, first_word, count(*) AS n_utterances, count(*) FILTER (WHERE tc = 0) AS n_kept_speaker
FROM c WHERE prefix IS NOT NULL GROUP BY 1, 2"""

SPEAKER_TURNS_SQL = f"""WITH {TRANSCRIPT_CTES}
SELECT recording_id, turn_idx, any_value(speaker) AS speaker, min(utt_idx) AS first_utt_idx, max(utt_idx) AS last_utt_idx,
       string_agg(text, ' ' ORDER BY utt_idx) AS text, count(*) AS n_utterances
FROM utterances GROUP BY recording_id, turn_idx"""

RECORDING_SUMMARY_SQL = f"""WITH {TRANSCRIPT_CTES},
ws AS (SELECT recording_id, count(*) AS n_words, count(*) FILTER (WHERE confidence >= 0.8) AS n_kept,
              avg(confidence) AS mean_confidence FROM words GROUP BY 1),
rs AS (SELECT recording_id, max(run_id) AS n_runs FROM runs GROUP BY 1),
us AS (SELECT recording_id, count(*) AS n_utterances, count(*) FILTER (WHERE suffix(text, '?')) AS n_questions,
              1 + sum(tc) AS n_turns FROM utterances GROUP BY 1)
SELECT recording_id, n_words, n_kept, coalesce(n_runs, 0) AS n_runs, coalesce(n_utterances, 0) AS n_utterances,
       coalesce(n_questions, 0) AS n_questions, CAST(coalesce(n_turns, 0) AS BIGINT) AS n_turns, mean_confidence
FROM ws LEFT JOIN rs USING (recording_id) LEFT JOIN us USING (recording_id)"""

BIGRAM_COUNTS_SQL = f"""WITH {TRANSCRIPT_CTES},
p AS (SELECT recording_id, list_transform({PIECES}, lambda x: lower(x)) AS p FROM utterances),
pairs AS (SELECT recording_id, p[i] AS first, p[i + 1] AS second FROM p, range(1, len(p)) AS r(i))
SELECT first, second, count(*) AS n_occurrences, count(DISTINCT recording_id) AS n_recordings FROM pairs GROUP BY 1, 2"""

UTTERANCE_SEARCH_SQL = f"""WITH {TRANSCRIPT_CTES}
SELECT recording_id, utt_idx, speaker, text FROM utterances
WHERE list_contains(list_transform({PIECES}, lambda x: lower(replace(x, '?', ''))), 'sorry')"""

SPEAKER_TURN_DURATIONS_SQL = f"""WITH {TRANSCRIPT_CTES},
turns AS (SELECT recording_id, turn_idx, min(speaker) AS speaker, CAST(sum(len({PIECES})) AS BIGINT) AS n_words
          FROM utterances GROUP BY recording_id, turn_idx)
SELECT recording_id, speaker, count(*) AS n_turns, CAST(sum(n_words) AS BIGINT) AS n_words,
       avg(n_words) AS mean_words_per_turn, max(n_words) AS max_words_per_turn
FROM turns GROUP BY recording_id, speaker"""

ANNOTATION_COVERAGE_SQL = f"""WITH {WORDS_CTE},
ann AS (SELECT DISTINCT recording_id, word_idx FROM word_annotations)
SELECT w.recording_id, w.speaker_tag, count(*) AS n_words, count(a.word_idx) AS n_annotated,
       count(a.word_idx) / count(*) AS annotated_share
FROM words w LEFT JOIN ann a ON w.recording_id = a.recording_id AND w.word_idx = a.word_idx
GROUP BY w.recording_id, w.speaker_tag"""

WORD_INDEX_GAPS_SQL = f"""WITH {WORDS_CTE}
SELECT recording_id, count(*) AS n_words, max(word_idx) AS max_word_idx, max(word_idx) + 1 - count(*) AS n_missing,
       (max(word_idx) + 1 - count(*)) / (max(word_idx) + 1) AS missing_share
FROM words GROUP BY recording_id"""


RECORDING_KEYWORDS_SQL = f"""WITH {WORDS_CTE}, {TERMS_CTE},
counts AS (SELECT recording_id, term, count(*) AS n_occurrences FROM kept_terms GROUP BY ALL),
weighed AS (SELECT *, n_occurrences * ln((SELECT count(DISTINCT recording_id) FROM counts) / count(*) OVER (PARTITION BY term)) AS weight
            FROM counts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY round(ln(weight), 9) DESC, term) AS rank
           FROM weighed WHERE weight > 0)
SELECT recording_id, CAST(rank AS INTEGER) AS rank, term, n_occurrences, weight FROM ranked WHERE rank <= 10"""
