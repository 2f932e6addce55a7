"""Did the variants of a campaign test differ by more than chance?

Campaigns and purchases of a customer meet by day, not row by row: both are
first added up per customer and day, so an account with a tenth of all
purchases and many campaigns adds no more rows than there are days.
"""

from __future__ import annotations

from math import erfc, sqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.executor import ship_by_value
from tillsight.functions.numbers import safe_divide
from tillsight.operators.ordering import SortKey, global_row_number

ship_by_value(__name__)

VARIANTS = ("control", "variant_a", "variant_b")
#: Days after a campaign's start, itself included, in which a purchase counts.
WINDOW_DAYS = 14
#: Campaigns that both variants of a comparison need to be trusted.
ENOUGH = 100


def assign_variants(campaigns: DataFrame) -> DataFrame:
    """``campaigns`` with their ``ab_variant``: in turn within each segment, by campaign id."""
    numbered = global_row_number(campaigns, [SortKey("segment_name"), SortKey("campaign_id")], "_n")
    firsts = numbered.groupBy("segment_name").agg(F.min("_n").alias("_first")).withColumnRenamed("segment_name", "_segment")
    # One row per segment.
    joined = numbered.join(F.broadcast(firsts), F.col("segment_name").eqNullSafe(F.col("_segment")))
    turn = ((F.col("_n") - F.col("_first")) % len(VARIANTS)).cast("int")
    return joined.withColumn("ab_variant", F.get(F.array(*map(F.lit, VARIANTS)), turn)).drop("_n", "_first", "_segment")


def two_sided_p(z: Column) -> Column:
    """Chance of a normal value at least as far from 0."""

    @F.pandas_udf("double")
    def chance(values: pd.Series) -> pd.Series:
        return values.map(lambda x: erfc(abs(x) / sqrt(2)))

    return chance(z)


def _against_control(rate: Column, n: Column, converted: Column) -> list[Column]:
    """Lift, p value and whether there is enough data, given the control's numbers in ``_rate``, ``_n`` and ``_converted``."""
    pooled = safe_divide(converted + F.col("_converted"), n + F.col("_n"))
    error = F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / F.col("_n")))
    lift = F.when(F.col("_rate") > 0, rate / F.col("_rate") - 1).otherwise(0.0)
    enough = (n >= ENOUGH) & (F.col("_n") >= ENOUGH)
    return [lift.alias("lift"), two_sided_p(safe_divide(rate - F.col("_rate"), error)).alias("p_value"), enough.alias("enough_data")]


def evaluate_test(campaigns: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per segment and variant: conversion, revenue per customer, and the comparison with the control.

    ``campaigns`` has ``campaign_id`` (unique), ``customer_id``,
    ``created_date``, ``segment_name`` and ``ab_variant``; ``tx`` are clean
    transactions.  A purchase that several campaigns of a variant cover counts
    once.  A two-proportion z-test with pooled variance gives the p value.
    """
    group = ["segment_name", "ab_variant"]
    days = tx.groupBy("customer_id", F.col("transaction_date").alias("day")).agg(F.sum("amount").alias("amount"))
    starts = campaigns.groupBy(*group, "customer_id", "created_date").agg(F.count(F.lit(1)).alias("campaigns"))
    covered = starts.withColumn("day", F.explode(F.sequence("created_date", F.date_add("created_date", WINDOW_DAYS - 1))))
    bought = covered.join(days, ["customer_id", "day"])
    by_start = bought.groupBy(*group, "customer_id", "created_date").agg(F.first("campaigns").alias("converted"))
    converted = by_start.groupBy(*group).agg(F.sum("converted").alias("converted"))
    # Two campaigns may cover the same day.
    revenue = bought.groupBy(*group, "customer_id", "day").agg(F.first("amount").alias("amount")).groupBy(*group).agg(F.sum("amount").alias("revenue"))
    totals = starts.groupBy(*group, "customer_id").agg(F.sum("campaigns").alias("campaigns"))
    totals = totals.groupBy(*group).agg(F.sum("campaigns").alias("campaigns"), F.count("customer_id").alias("customers"))
    for part in (converted, revenue):
        named = part.withColumnsRenamed({g: f"_{g}" for g in group})
        same = F.col("segment_name").eqNullSafe(F.col("_segment_name")) & (F.col("ab_variant") == F.col("_ab_variant"))
        totals = totals.join(named, same, "left").drop("_segment_name", "_ab_variant")
    rated = totals.fillna(0, ["converted"]).withColumn("conversion_rate", safe_divide("converted", "campaigns"))
    control = rated.where(F.col("ab_variant") == VARIANTS[0]).select(
        F.col("segment_name").alias("_segment"), F.col("conversion_rate").alias("_rate"), F.col("campaigns").alias("_n"), F.col("converted").alias("_converted")
    )
    return rated.join(F.broadcast(control), F.col("segment_name").eqNullSafe(F.col("_segment"))).select(
        *group, "campaigns", "converted", "conversion_rate", safe_divide("revenue", "customers").alias("revenue_per_customer"),
        *_against_control(F.col("conversion_rate"), F.col("campaigns"), F.col("converted")),
    )
