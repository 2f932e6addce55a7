"""SQL over stored tables and table copies between databases over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], query: str, args: list | dict | None = None) -> DataFrame:
    """Run a caller-supplied SELECT over ``tables`` (registered as temporary views) with bound parameters.

    Positional ``?`` markers take a list, named ``:name`` markers a dict;
    values are bound, never spliced into the text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args) if args else spark.sql(query)


def copy_tables(spark: SparkSession, tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Copy every non-empty table to the JDBC database at ``url``, replacing each target.

    Empty sources are skipped and their targets left alone.  Each copy is
    verified by counting the target rows.  One output row per source table.
    """
    props = dict(properties or {})
    rows = []
    for name, df in tables.items():
        n = df.count()
        if n == 0:
            rows.append((name, 0, False))
            continue
        df.write.mode("overwrite").jdbc(url, name, properties=props)
        copied = spark.read.jdbc(url, name, properties=props).count()
        if copied != n:
            raise RuntimeError(f"copy of {name} holds {copied} rows, expected {n}")
        rows.append((name, n, True))
    return spark.createDataFrame(rows, "table_name string, rows_copied bigint, copied boolean")
