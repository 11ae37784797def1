"""Jobs over what is heard in the recordings: equal sounds, channels of speakers, and silenced words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscribe.functions import wav
from turnscribe.functions.names import base_name
from turnscribe.functions.text import term
from turnscribe.operators import audio as A
from turnscribe.operators import store as S
from turnscribe.operators import transcript as T
from turnscribe.operators.documents import write_speaker_documents, write_word_documents
from turnscribe.operators.joins import filter_by_keys
from turnscribe.operators.scan import prefix_max_before
from turnscribe.operators.timings import valid_timings
from turnscribe.operators.words import ordered_words
from turnscribe.plans.audio import recognizer_settings, stage_audio, staged_files
from turnscribe.session import stored
from turnscribe.sources.tables import read_table

WORD = ["recording_id", "word_idx"]

# Sample bytes that are compared with the words spoken meanwhile in one piece.
SLICE_BYTES = 1 << 20


def recognize_sounds_once(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """For every valid file, where its response comes from, so that no sound is recognized twice.

    Files hold the same sound when their rate and mono samples are equal. ``action`` is 'reuse' where a
    file with the sound has a response that is surely its own, 'recognize' for one file of every
    other sound, and 'share' for the rest. With ``output_dir`` the files to recognize are staged
    there and listed in the recognizer's ``manifest``.
    """
    audio = read_table(spark, tables_dir, "audio_files")
    sounds = stored(A.downmix(audio).select("file_id", "recording_id", F.sha2("content", 256).alias("sound")))
    # A stored response belongs to a sound only if all files under its name hold that one.
    single = sounds.groupBy("recording_id").agg(F.count_distinct("sound").alias("n")).filter("n = 1").select("recording_id")
    responses = S.store_hits(read_table(spark, tables_dir, "response_cache")).select("recording_id", "written_at").join(single, "recording_id")
    answered = sounds.join(audio.select("file_id", "modified_at"), "file_id").join(responses, "recording_id").filter("modified_at <= written_at")
    marked = stored(sounds.join(answered.select("file_id", "written_at"), "file_id", "left"))
    known = F.col("written_at").isNotNull()
    sources = stored(marked.groupBy("sound").agg(
        F.max(F.when(known, F.struct("written_at", (-F.col("file_id")).alias("earliest")))).alias("held"), F.min("file_id").alias("first")))
    held = F.col("held").isNotNull()
    out = marked.join(sources, "sound").select(
        "file_id", "recording_id",
        F.when(held, "reuse").when(F.col("file_id") == F.col("first"), "recognize").otherwise("share").alias("action"),
        F.when(known, F.col("file_id")).when(held, -F.col("held.earliest")).otherwise(F.col("first")).alias("source_file_id"))
    if output_dir:
        root = output_dir.rstrip("/")
        chosen = filter_by_keys(audio, out.filter("action = 'recognize'"), "file_id")
        profiles = A.profile(chosen, "path", "length")
        stage_audio(chosen, profiles, root)
        recognizer_settings(staged_files(profiles, f"{root}/staging")).write.mode("overwrite").parquet(f"{root}/manifest")
    return out


def newest_audio(audio: DataFrame) -> DataFrame:
    """Each recording's newest valid file with a sample rate: ``file_id``, ``sample_rate``, ``channels`` and ``frames``."""
    files = A.valid(A.profile(audio, "path", "modified_at"))
    newest = F.max_by(F.struct("file_id", "sample_rate", "channels", "frames"), F.struct("modified_at", "file_id"))
    return stored(files.groupBy(base_name("path").alias("recording_id")).agg(newest.alias("f")).select("recording_id", "f.*").filter("sample_rate > 0"))


def first_frame(ms: str) -> Column:
    """The first frame at or after a time, from the start of the audio."""
    return F.expr(f"(greatest({ms}, 0) * sample_rate + 999) div 1000")


def channel_speakers(spark: SparkSession, tables_dir: str, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The loudest channel while each word is spoken, which tells speakers apart that were recorded separately.

    Audio and words are cut into slices of time, and only those of one slice meet in a task,
    so neither a long recording nor its words are ever held as a whole.
    """
    audio = read_table(spark, tables_dir, "audio_files", ["file_id", "path", "modified_at", "content"])
    width = F.greatest(F.lit(1), F.expr(f"{slice_bytes} div (2 * channels)"))
    files = newest_audio(audio).filter("channels >= 2").withColumn("width", width)
    words = read_table(spark, tables_dir, "recognized_words", [*WORD, "speaker_tag"]).dropDuplicates(WORD)
    times = read_table(spark, tables_dir, "word_timings").filter("start_ms IS NOT NULL AND end_ms IS NOT NULL").dropDuplicates(WORD)
    spoken = words.join(times, WORD).join(files, "recording_id").withColumns(
        {"begin": first_frame("start_ms"), "end": F.least("frames", first_frame("end_ms"))}).filter("begin < end")
    spoken = spoken.select(*WORD, "speaker_tag", (F.col("end") - F.col("begin")).alias("n_frames"), "begin", "end", "width",
                           F.explode(F.expr("sequence(begin div width, (end - 1) div width)")).alias("slice"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for recording, frames, content in zip(b.column("recording_id").to_pylist(), b.column("width").to_pylist(), b.column("content")):
                data = memoryview(content.as_buffer())
                _, _, channels, total, offset = wav.parse_header(bytes(data[:A.HEADER_BYTES]), len(data))
                if total is None:  # a long header
                    _, _, channels, total, offset = wav.parse_header(data.tobytes(), len(data))
                for k, start in enumerate(range(0, total, frames)):
                    part = data[offset + 2 * channels * start:offset + 2 * channels * min(total, start + frames)]
                    yield pa.RecordBatch.from_pydict({"recording_id": [recording], "slice": pa.array([k], pa.int64()),
                                                      "channels": pa.array([channels], pa.int32()), "samples": [part.tobytes()]})

    chosen = audio.select("file_id", "content").join(files.select("file_id", "recording_id", "width"), "file_id")
    slices = chosen.mapInArrow(cut, "recording_id string, slice bigint, channels int, samples binary")

    def loudness(words: pa.Table, sound: pa.Table) -> pa.Table:
        """Sum of squared samples of every channel in the part of each word that lies in the slice."""
        channels = sound.column("channels")[0].as_py() if sound.num_rows else 1
        samples = np.frombuffer(sound.column("samples")[0].as_py() if sound.num_rows else b"", dtype="<i2").reshape(-1, channels).astype(np.int64)
        sums = np.concatenate([np.zeros((1, channels), dtype=np.int64), np.cumsum(samples * samples, axis=0)])
        first = words.column("slice").to_numpy() * words.column("width").to_numpy()
        begin, end = (np.clip(words.column(c).to_numpy() - first, 0, len(samples)) for c in ("begin", "end"))
        rows = words.select([*WORD, "speaker_tag", "n_frames"]).take(np.repeat(np.arange(words.num_rows), channels))
        rows = rows.append_column("channel", pa.array(np.tile(np.arange(channels, dtype=np.int32), words.num_rows)))
        return rows.append_column("energy", pa.array((sums[end] - sums[begin]).ravel()))

    keys = ["recording_id", "slice"]
    heard = spoken.groupBy(*keys).cogroup(slices.groupBy(*keys)).applyInArrow(
        loudness, "recording_id string, word_idx bigint, speaker_tag int, n_frames bigint, channel int, energy bigint")
    word = [*WORD, "speaker_tag", "n_frames"]
    channels = heard.groupBy(*word, "channel").agg(F.sum("energy").alias("energy"))
    best = channels.groupBy(*word).agg(F.sum("energy").alias("total"), F.max(F.struct("energy", (-F.col("channel")).alias("lowest"))).alias("best"))
    return best.select(*word, (-F.col("best.lowest")).alias("channel"), F.try_divide("best.energy", "total").alias("share"))


def redact_recordings(spark: SparkSession, tables_dir: str, terms: Sequence[str] = ("sorry",), output_dir: str | None = None) -> DataFrame:
    """Every recording's newest audio with the given terms silenced, and how much that took.

    A word without a known time is silenced from the word before it to the word after it that have
    one. With ``output_dir`` the word- and speaker-level documents are written there without
    the removed words.
    """
    audio = read_table(spark, tables_dir, "audio_files", ["file_id", "path", "modified_at", "content"])
    words = ordered_words(read_table(spark, tables_dir, "recognized_words"))
    unwanted = F.array_contains(F.array(*[term(F.lit(t)) for t in terms]), term("word")) & (term("word") != "")
    timed = words.select(*WORD, "block", unwanted.alias("removed")).join(valid_timings(read_table(spark, tables_dir, "word_timings")).hint("merge"), WORD, "left")
    is_timed = F.col("start_ms").isNotNull()
    timed = stored(timed.withColumns({
        "back": -F.col("word_idx"), "back_block": -F.col("block"),
        "begins": F.when(is_timed, F.struct("word_idx", "start_ms")), "ends": F.when(is_timed, F.struct((-F.col("word_idx")).alias("back"), "end_ms"))}))
    timed = prefix_max_before(timed, "recording_id", "word_idx", "block", "begins", "before")
    timed = prefix_max_before(timed, "recording_id", "back", "back_block", "ends", "after")
    files = newest_audio(audio)
    spans = timed.filter("removed").join(files, "recording_id").withColumns(
        {"start_ms": F.coalesce("start_ms", "before.start_ms", F.lit(0)), "end_ms": F.coalesce("end_ms", "after.end_ms")})
    end = F.when(F.col("end_ms").isNull(), F.col("frames")).otherwise(F.least("frames", first_frame("end_ms")))
    silent = spans.groupBy("recording_id").agg(F.count(F.lit(1)).alias("n_removed"), F.collect_set(F.struct(first_frame("start_ms").alias("a"), end.alias("z"))).alias("spans"))
    plan = stored(files.select("file_id", "recording_id").join(silent, "recording_id", "left"))

    def silence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for recording, removed, spans, content in zip(*(b.column(c).to_pylist() for c in ("recording_id", "n_removed", "spans")), b.column("content")):
                data = content.as_py()
                _, rate, channels, frames, offset = wav.parse_header(data, len(data))
                samples, quiet, last = bytearray(data[offset:offset + 2 * channels * frames]), 0, 0
                for a, z in sorted((s["a"], s["z"]) for s in spans or ()):
                    a = max(a, last)
                    if a < z:
                        samples[2 * channels * a:2 * channels * z] = bytes(2 * channels * (z - a))
                        quiet, last = quiet + z - a, z
                yield pa.RecordBatch.from_pydict({
                    "recording_id": [recording], "n_removed": pa.array([removed or 0], pa.int64()), "n_silent": pa.array([quiet], pa.int64()),
                    "content": [wav.pcm_header(rate, frames, channels) + bytes(samples)]})

    out = audio.select("file_id", "content").join(plan, "file_id").mapInArrow(silence, "recording_id string, n_removed bigint, n_silent bigint, content binary")
    if output_dir:
        kept = words.filter(~unwanted)
        write_word_documents(kept, output_dir, words)
        write_speaker_documents(words.select("recording_id").distinct(), T.refined_transcript(kept), output_dir)
    return out
