"""Read the landed tables of a folder.

Each table is one Parquet file or folder named ``<table>.parquet``.  Reading
is lazy: filters and column selections of later operators reach the Parquet
scan (pushed filters, pruned read schema).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillsight.errors import MissingColumnsError


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def if_stored(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist; any other failure is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of ``folder`` as a stream of its files, be it one file or a folder of part files."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isDirectory():
        return reader.parquet(path)
    # A stream reads folders only, so a single file is picked from its folder by name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Fail before any row is read when ``df`` lacks one of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df
