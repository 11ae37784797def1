"""Restored question marks on recordings that were held out of the learning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from turnscribe.plans.questions import restore_question_marks
from turnscribe.sources.tables import read_table


def test_held_out_loss_beats_the_common_rate(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.1"
    found = restore_question_marks(spark, folder, f"{scratch}/model").toPandas()
    key = ["recording_id", "word_idx"]
    asked = read_table(spark, folder, "recognized_words").dropDuplicates(key).select(*key, F.coalesce(F.contains("word", F.lit("?")), F.lit(False)).alias("asks"))
    words = found.merge(asked.toPandas(), on=key)
    assert len(words) == len(found) and not found["word"].str.contains("?", regex=False).any()

    def loss(p, y) -> float:
        return -np.log(np.where(y, p, 1 - p).clip(1e-6)).mean()

    held = words[words["held_out"]]
    rate = words.loc[~words["held_out"], "asks"].mean()
    assert held["asks"].sum() >= 100 and loss(held["p_question"], held["asks"]) < 0.9 * loss(rate, held["asks"])
    assert spark.read.parquet(f"{scratch}/model").count() == 8
