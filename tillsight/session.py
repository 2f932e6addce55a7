"""Session helpers: a sensible local session and shared storage folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tillsight", conf: dict[str, str] | None = None
) -> SparkSession:
    """A local session with the settings the jobs assume.

    UTC session time zone (all time stamps are UTC), adaptive execution with
    skew-join splitting and partition coalescing, Arrow for pandas exchange
    and no web UI.  On a cluster, build the session the usual way and set the
    same options; nothing here is required beyond ``spark.sql.session.timeZone``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``); when neither is set, the SQL
    warehouse directory, which a cluster keeps on shared storage too.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        # SparkContext appends a random sub-folder; use its parent.
        return sc_dir.rstrip("/").rsplit("/", 1)[0]
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return warehouse.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder; keep one if already set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(shared_dir(spark), "tillsight-checkpoints")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir()


# Layout version of stored tables and stream checkpoints; a change of stored
# schemas or stream state moves to a new folder instead of reusing old state.
STORE_LAYOUT = "v3"


def store_dir(spark: SparkSession, name: str) -> str:
    """Folder for one named store (table set) under the shared folder."""
    return f"{shared_dir(spark)}/tillsight-store/{STORE_LAYOUT}/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a single run's output under the shared folder."""
    return f"{shared_dir(spark)}/tillsight-runs/{name}-{uuid.uuid4().hex[:12]}"


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run, on whatever file system it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a job reads the same intermediate several times (counts,
    samples, totals, then the rows): later reads and re-run tasks read the
    written copy instead of recomputing it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
