"""Attach per-group values to rows when a few groups hold much of the table.

A plain join sends every row of a group to one task.  Here the values of the
largest groups travel to the rows instead: at most ``LARGEST`` of them are
broadcast, so their size is bounded, and any group beyond them holds fewer
than one row in ``LARGEST`` of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1000


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str, values: list[str], spread: Column) -> DataFrame:
    """``rows`` with the columns ``values`` of their group, null where the group is unknown.

    ``groups`` has one row per ``key`` and its number of rows in ``size``; it
    is read twice, so callers store it first.  ``spread`` is an expression of
    the key's type that differs between rows; it deals out the rows that the
    broadcast has already served.
    """
    payload = F.struct(*values)
    largest = groups.orderBy(F.col(size).desc(), F.col(key)).limit(LARGEST).select(F.col(key).alias("_large_key"), payload.alias("_large"))
    others = groups.select(F.col(key).alias("_other_key"), payload.alias("_other"))
    served = rows.join(F.broadcast(largest), F.col(key) == F.col("_large_key"), "left")
    served = served.withColumn("_seek", F.when(F.col("_large").isNotNull(), spread).otherwise(F.col(key)))
    joined = served.join(others, F.col("_seek") == F.col("_other_key"), "left")
    found = F.coalesce("_large", "_other")
    return joined.select(*[F.col(c) for c in rows.columns], *[found[v].alias(v) for v in values])
