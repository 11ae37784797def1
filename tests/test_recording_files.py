"""Recording files with odd headers, of any length, and in folders. All audio is made up."""

from __future__ import annotations

import io
import os
import random
import struct
import time

import numpy as np
import pytest
from turnscribe.functions.edits import edit_distance
from turnscribe.sources.documents import file_system, resolved


def stereo(frames: int, rate: int = 8000, before: bytes = b"") -> bytes:
    """A two-channel file; ``before`` is a chunk that stands in front of the format."""
    samples = np.arange(2 * frames, dtype="<i2").tobytes()
    fmt = struct.pack("<4sIHHIIHH", b"fmt ", 16, 1, 2, rate, (4 * rate) % 2**32, 4, 16)
    return b"RIFF" + struct.pack("<I", 0) + b"WAVE" + before + fmt + struct.pack("<4sI", b"data", len(samples)) + samples


@pytest.fixture
def odd_rates(spark, scratch):
    """Files that declare no rate, one that no integer column holds, and a usual one."""
    rows = [(k, f"/in/r{k}.wav", stereo(80, rate)) for k, rate in enumerate([0, 3_000_000_000, 8000])]
    table = spark.createDataFrame(rows, "file_id long, path string, content binary").selectExpr(
        "file_id", "path", "length(content) AS length", "timestamp_seconds(86400 * 20000) AS modified_at", "content")
    table.write.parquet(f"{scratch}/audio_files.parquet")
    request = "array(named_struct('request_id', 1L, 'recording_id', 'r0.wav', 'profile_id', 1, 'uri', '', 'status', 'DONE', 'error', ''))"
    spark.range(1).selectExpr(f"explode({request}) AS r").selectExpr(
        "r.*", "timestamp_seconds(1728000000) AS submitted_at", "timestamp_seconds(1728000001) AS completed_at").write.parquet(
        f"{scratch}/recognition_requests.parquet")
    return scratch


def test_paths_without_address_lie_where_spark_puts_them(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    assert file_system(resolved(spark, f"{scratch}/a b"))[1] == f"{scratch}/a b"
    conf.set("fs.viewfs.mounttable.store.link./data", f"file://{scratch}")
    conf.set("fs.defaultFS", "viewfs://store/")
    try:
        spark.range(3).write.parquet("/data/numbers")
        (part, *_) = spark.read.parquet("/data/numbers").inputFiles()
        assert part.startswith(resolved(spark, "/data/numbers")) and part.startswith("viewfs://store/")
        assert resolved(spark, "file:///tmp/x") == "file:/tmp/x"
    finally:
        conf.set("fs.defaultFS", before)


def test_edit_distance_of_any_sequences():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    pick = random.Random(1)
    for _ in range(500):
        a = pick.choices("abc", k=pick.randint(0, 30))
        b = [w for w in a if pick.random() < 0.9] if pick.random() < 0.6 else pick.choices("abcd", k=pick.randint(0, 30))
        assert edit_distance(a, b) == plain(a, b), (a, b)
    words = [str(k % 5000) for k in range(1_000_000)]
    start = time.time()
    assert edit_distance(words, ["new", *words[1:-5], *words[-4:]]) == 2
    assert time.time() - start < 20
