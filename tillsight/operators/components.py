"""Connected components of a graph given as a list of edges.

Two steps alternate until the edges no longer change: every node passes the
smallest node around it to its larger neighbours, then to its smaller ones.
Paths shrink by half or more each time, so rounds grow with the logarithm of
the longest path.  What remains is a star around the smallest node of each
component.  The many edges of such a node stay spread over the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.skew import attach
from tillsight.session import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and the smallest node of its ``component``, for every node of an edge between two nodes."""
    stars = edges.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).where("low < high").distinct()
    stars, before = materialize(stars), None
    while (now := _state(stars)) != before:
        before = now
        around = stars.select(F.col("low").alias("node"), F.col("high").alias("next")).unionByName(
            stars.select(F.col("high").alias("node"), F.col("low").alias("next"))
        )
        smallest = around.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"), F.count(F.lit(1)).alias("degree"))
        told = attach(around, smallest, "node", "degree", ["least"], F.col("next"))
        larger = told.where(F.col("next") > F.col("node")).select(F.col("least").alias("low"), F.col("next").alias("high")).distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        joined = larger.join(smallest, "high")
        ends = F.explode(F.array("low", "high"))
        stars = materialize(joined.select(F.col("least").alias("low"), ends.alias("high")).where("low < high").distinct())
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _state(stars: DataFrame) -> tuple:
    """Number of edges and a sum over their hashes, which changes with any edge."""
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())
