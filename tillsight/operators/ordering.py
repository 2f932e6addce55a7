"""Global running totals and row numbers without a single-partition window.

A window ordered over the whole table runs on one core.  Here the rows are
dealt to range partitions of the full sort key (ties broken by a unique id)
and stored, each range is numbered or summed by a window of its own, and the
totals of the earlier ranges are added.  The number of ranges grows with the
rows, so no task does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.errors import InvalidInputError
from tillsight.session import materialize


@dataclass(frozen=True)
class SortKey:
    """One sort column and its direction."""

    column: str
    descending: bool = False

    def order(self) -> Column:
        c = F.col(self.column)
        return c.desc_nulls_last() if self.descending else c.asc_nulls_last()


def _in_ranges(df: DataFrame, keys: list[SortKey], rows_per_range: int) -> tuple[DataFrame, int]:
    """``df`` stored in ranges of the sort key, which ``_range`` numbers in order."""
    ranges = max(1, -(-df.count() // max(1, rows_per_range)))
    if ranges == 1:
        return df.withColumn("_range", F.lit(0)), 1
    return materialize(df.repartitionByRange(ranges, *[k.order() for k in keys]).withColumn("_range", F.spark_partition_id())), ranges


def running_total(
    df: DataFrame, keys: list[SortKey], value: str, out: str, rows_per_range: int = 250_000, materialized: bool = False
) -> DataFrame:
    """Add ``out`` = cumulative sum of ``value`` in ``keys`` order (keys must be a total order).

    The input is read several times (count, boundary sample, rows), so it is
    first materialised once unless ``materialized``.
    """
    ranged, ranges = _in_ranges(df if materialized else materialize(df), keys, rows_per_range)
    window = Window.partitionBy("_range").orderBy(*[k.order() for k in keys]).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn(out, F.sum(value).over(window))
    if ranges == 1:
        return local.drop("_range")
    # One row per range: few enough to add up in order in one task.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.sum(value).alias("_total")).select("_range", F.sum("_total").over(earlier).alias("_before"))
    total = F.col(out) + F.coalesce("_before", F.lit(0))
    return local.join(offsets, "_range").withColumn(out, total.cast(local.schema[out].dataType)).drop("_range", "_before")


def global_row_number(df: DataFrame, keys: list[SortKey], out: str = "rank", rows_per_range: int = 250_000, materialized: bool = False) -> DataFrame:
    """Add ``out`` = 1, 2, ... in ``keys`` order over the whole frame (keys must be a total order)."""
    with_one = df.withColumn("_one", F.lit(1).cast("long"))
    return running_total(with_one, keys, "_one", out, rows_per_range, materialized=materialized).drop("_one")


#: A budget that holds at most so many rows is spent on the first rows of one sort.
TOP_ROWS = 10_000


def _first_within(df: DataFrame, keys: list[SortKey], cost: str, budget, running: str, least_cost) -> DataFrame:
    """``budget_prefix`` among the first rows, as many as the budget can hold at ``least_cost`` each."""
    wrong = F.raise_error(F.lit(f"{cost} must be at least {least_cost} for this budgeted selection")).cast(df.schema[cost].dataType)
    checked = df.withColumn(cost, F.when(F.col(cost) >= F.lit(least_cost), F.col(cost)).otherwise(wrong))
    in_order = [k.order() for k in keys]
    top = checked.orderBy(*in_order).limit(int(budget // least_cost) + 1)
    spent = top.withColumn(running, F.sum(cost).over(Window.orderBy(*in_order).rowsBetween(Window.unboundedPreceding, 0)))
    return spent.where(F.col(running) <= F.lit(budget))


def budget_prefix(
    df: DataFrame,
    keys: list[SortKey],
    cost: str,
    budget,
    running: str = "running_total",
    rows_per_range: int = 250_000,
    least_cost: float | None = None,
) -> DataFrame:
    """Rows in ``keys`` order up to, not including, the first whose running cost exceeds ``budget``.

    Nothing after the first overflow is kept, even if it would fit.  With
    non-negative costs the running total only grows, so that prefix is
    exactly the rows whose running total is within budget.  Negative or
    null costs are rejected.

    Where no row costs less than ``least_cost``, few rows can fit, and one pass
    over ``df`` finds them; a cheaper row is an error.  Otherwise costs are
    first summed per value of the first key.  They tell at which value the
    budget ends, and no row after that value is stored or ordered.
    """
    if least_cost and budget // least_cost < TOP_ROWS:
        return _first_within(df, keys, cost, budget, running, least_cost)
    first = keys[0]
    bad = F.count_if(F.col(cost).isNull() | (F.col(cost) < 0))
    levels = materialize(df.groupBy(first.column).agg(F.sum(cost).alias("_cost"), bad.alias("_bad")))
    if levels.where("_bad > 0").limit(1).count():
        raise InvalidInputError(f"{cost} must be non-negative and present for a budgeted selection")
    spent = running_total(levels, [first], "_cost", "_spent", rows_per_range, materialized=True)
    end = spent.where(F.col("_spent") > F.lit(budget)).orderBy(first.order()).select(first.column).first()
    if end is not None and end[0] is not None:
        df = df.where(F.col(first.column) >= F.lit(end[0]) if first.descending else F.col(first.column) <= F.lit(end[0]))
    return running_total(df, keys, cost, running, rows_per_range).where(F.col(running) <= F.lit(budget))
