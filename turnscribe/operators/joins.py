"""Joins that leave wide rows (whole file contents) on the executors that read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnscribe.session import stored


def filter_by_keys(wide: DataFrame, keys: DataFrame, on: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``wide`` whose ``on`` is (``left_semi``) or is not (``left_anti``) in ``keys``.

    The thin key table is stored first, so its true size is known when the join is planned:
    below ``spark.sql.autoBroadcastJoinThreshold`` each task of the wide scan filters its own
    rows and no file content crosses the network.
    """
    return wide.join(stored(keys.select(on).distinct()), on, how)
