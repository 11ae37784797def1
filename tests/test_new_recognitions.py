"""Audio levels, usage, changed recognitions and captions against brute force on small tables."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
from turnscribe.functions.edits import edit_distance
from turnscribe.plans import store


def test_edit_distance():
    for old, new, n in [("", "", 0), ("a b", "a b", 0), ("", "a b", 2), ("a b c", "", 3), ("a b c", "a x c", 1),
                        ("a b c d", "b c d e", 2), ("A", "a", 1), ("a a a", "a a", 1), ("k i t t e n", "s i t t i n g", 3)]:
        assert edit_distance(old.split(), new.split()) == n


def test_changes_follow_usable_versions(spark, data_dir):
    folder = f"{data_dir}/odd"
    changes = store.retranscription_changes(spark, folder).toPandas()
    history = spark.read.parquet(f"{folder}/response_cache.parquet").dropDuplicates(["recording_id", "version"])
    usable = history.filter("json_array_length(get_json_object(payload, '$.results')) > 0").toPandas()
    assert len(changes) == len(usable) - usable["recording_id"].nunique() > 0
    assert (changes["n_edits"] <= changes[["n_old", "n_new"]].max(axis=1)).all()
    assert (changes["n_edits"] >= (changes["n_old"] - changes["n_new"]).abs()).all()
