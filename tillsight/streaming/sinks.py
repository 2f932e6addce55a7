"""Idempotent micro-batch sinks for streaming aggregates.

``foreachBatch`` writes each micro-batch to a folder named by its batch id
with overwrite, so a batch replayed after a restart replaces its own
output instead of adding to it.  Readers keep, per key, the row of the
latest batch: with update output mode that is the final value of each
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillsight.sources.tables import if_stored


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_by_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema) -> DataFrame:
    """The row of the latest micro-batch for every key."""
    df = if_stored(lambda: spark.read.parquet(path))
    if df is None:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")
