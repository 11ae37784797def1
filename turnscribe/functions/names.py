"""File-name expressions: recording ids and document stems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Drop the last '.'-extension unless that dot belongs to a leading run of dots,
# the way os.path.splitext names a file's root ('.hidden' stays, 'a.b.wav' -> 'a.b').
STEM_PATTERN = r"(?s)^(\.*[^.].*)\.[^.]*$"


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/', which identifies a recording."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def stem(recording_id: Column | str) -> Column:
    """Recording id without its last extension."""
    c = F.col(recording_id) if isinstance(recording_id, str) else recording_id
    return F.regexp_replace(c, STEM_PATTERN, "$1")


def word_document_name(recording_id: Column | str) -> Column:
    return F.concat(stem(recording_id), F.lit("_word_level_transcription.json"))


def speaker_document_name(recording_id: Column | str) -> Column:
    return F.concat(stem(recording_id), F.lit("_speaker_level_transcription.json"))
