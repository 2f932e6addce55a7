"""Idempotent appends of new transaction batches to a stored table.

The stored table is a folder of batch sub-folders plus a commit log with
one small file per committed batch.  Readers see committed batches only.
A batch is written to its own fresh folder first and committed afterwards,
so a run stopped at any point leaves either no trace (nothing committed) or
the whole batch.  New rows are anti-joined against the committed ids before
writing, so re-running the same landed files appends nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.cleaning import clean_transactions
from tillsight.schemas import TRANSACTIONS
from tillsight.sources.tables import if_stored


def _log_dir(path: str) -> str:
    return f"{path}/_commits"


def committed_batches(spark: SparkSession, path: str) -> list[str]:
    """Folders of the committed batches of the stored table at ``path``."""
    log = if_stored(lambda: spark.read.text(_log_dir(path)))
    return sorted({r[0].strip() for r in log.collect() if r[0].strip()}) if log is not None else []


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All committed rows of the stored table (empty with the transaction schema when none)."""
    folders = committed_batches(spark, path)
    if not folders:
        return spark.createDataFrame([], TRANSACTIONS)
    return spark.read.schema(TRANSACTIONS).parquet(*[f"{path}/{f}" for f in folders])


def commit_batch(spark: SparkSession, path: str, rows: DataFrame) -> str:
    """Write ``rows`` as a new batch folder, then record it in the commit log."""
    name = f"batch={uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{path}/{name}")
    spark.createDataFrame([(name,)], "value string").coalesce(1).write.mode("append").text(_log_dir(path))
    return name


def append_new_transactions(spark: SparkSession, path: str, landed: DataFrame, as_of: dt.date) -> DataFrame:
    """Clean ``landed`` purchase lines, keep ids not stored yet, append them and return them.

    The returned frame reads the committed batch back, so it equals what
    was stored; it is empty when nothing new was found.
    """
    stored_ids = read_appended(spark, path).select(F.col("transaction_id").alias("stored_id"))
    # Rows without an id are one key like any other, so a rerun doesn't store them again.
    new_rows = clean_transactions(landed, as_of).join(stored_ids, F.col("transaction_id").eqNullSafe(F.col("stored_id")), "left_anti")
    name = f"staging-{uuid.uuid4().hex}"
    staging = f"{path}/_staging/{name}"
    new_rows.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(TRANSACTIONS).parquet(staging)
    if staged.limit(1).count() == 0:
        return spark.createDataFrame([], TRANSACTIONS)
    batch = commit_batch(spark, path, staged)
    return spark.read.schema(TRANSACTIONS).parquet(f"{path}/{batch}").select(*[f.name for f in TRANSACTIONS])


def month_of_batch_file(col: str = "batch_file"):
    """The yyyy_MM month named in a landed file name such as transactions_2024_06_001.csv."""
    return F.regexp_extract(F.col(col), r"(\d{4}_\d{2})", 1)
