"""Session settings and the shared scratch folder.

Jobs that must cut lineage or keep streaming state write under the cluster's
checkpoint folder (``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs assume: UTC session time, adaptive execution with partition
# coalescing and skew-join splitting, Arrow batches limited by rows and bytes since audio
# rows carry whole files, and stream state in RocksDB (off-heap, spills to local disk) because
# deduplication state grows with the number of distinct words seen.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "67108864",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "turnscribe",
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the session
    names one; otherwise a folder inside the warehouse (``spark.sql.warehouse.dir``),
    which a cluster also keeps on shared storage. Never a machine-local temp folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root and hasattr(sc, "getCheckpointDir") and sc.getCheckpointDir():
        # The context's folder is a per-application sub folder; use its parent.
        root = sc.getCheckpointDir().rsplit("/", 1)[0]
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_turnscribe_checkpoints"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/turnscribe/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the reliable checkpoint folder and read it back, keeping its partitioning.

    Used for intermediates that several branches of one plan consume, so the large
    input behind them is scanned and shuffled once, and so a lost executor does not
    replay the lineage. Without a checkpoint folder in the session, the folder of
    ``checkpoint_root`` is used.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the shared scratch folder and read from there.

    Smaller than ``materialize`` (columns are encoded and compressed), but rows come back
    without their partitioning. The tables stay until the scratch folder is emptied.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
