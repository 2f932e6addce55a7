"""Multi-channel planning: channel variants, A/B groups, budgeted selection and delivery.

The channel table has a handful of rows and is broadcast; every other step
is a projection, a distributed running total or a small aggregate.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.ordering import SortKey, budget_prefix, global_row_number

COST = "decimal(18,4)"


@dataclass(frozen=True)
class Channel:
    name: str
    priority: int
    cost: float
    speed: str
    capability: str
    max_per_day: int
    send_time: str
    window_minutes: int
    retry_minutes: tuple[int, ...]


# Known delivery channels: priority, cost per message, speed, personalisation capability,
# maximum sends per day, send time, delivery window and retry delays (minutes).
CHANNELS = (
    Channel("email", 1, 0.01, "fast", "advanced", 2, "09:00", 240, (120, 360, 1440)),
    Channel("sms", 2, 0.05, "instant", "basic", 1, "12:00", 120, (60, 240, 1440)),
    Channel("push", 3, 0.001, "instant", "dynamic", 3, "18:00", 60, (30, 120, 360)),
    Channel("social", 4, 0.02, "standard", "advanced", 1, "10:00", 240, (120, 360, 1440)),
)
# Delivery time estimate by channel speed.
SPEED_ESTIMATES = {"instant": "0-5 minutes", "fast": "5-30 minutes", "standard": "1-4 hours"}
# Personalisation level weights and cost multipliers.
LEVEL_WEIGHTS = {"basic": 0.5, "advanced": 0.8, "dynamic": 1.0}
LEVEL_COST_FACTORS = {"basic": 1.0, "advanced": 1.2, "dynamic": 1.5}
# Customer tier weights and revenue multipliers by the leading word of a segment name.
TIER_WEIGHTS = {"High": 1.0, "Medium": 0.7, "Low": 0.4}
TIER_OTHER_WEIGHT = 0.5
TIER_REVENUE_MULTIPLIERS = {"High": 2.0, "Medium": 1.5}


def channel_table(spark: SparkSession, names: list[str]) -> DataFrame:
    """The known channels among ``names`` (unknown names are skipped)."""
    rows = [
        (c.name, c.priority, c.cost, c.speed, c.capability, c.max_per_day, c.send_time, c.window_minutes, list(c.retry_minutes))
        for c in CHANNELS
        if c.name in names
    ]
    schema = (
        "channel string, channel_priority int, channel_cost double, speed string, capability string, "
        "max_frequency int, send_time string, window_minutes int, retry_minutes array<int>"
    )
    return spark.createDataFrame(rows, schema)


def channel_variants(campaigns: DataFrame, channels: list[str], level: str) -> DataFrame:
    """One variant per (campaign, known requested channel) with adapted discount and personalisation."""
    table = channel_table(campaigns.sparkSession, channels)
    j = campaigns.crossJoin(F.broadcast(table))
    x = F.col("discount_pct").cast("double")
    pct = (
        F.when(F.col("channel") == "sms", F.least(x * 1.2, F.lit(30.0)))
        .when(F.col("channel") == "push", F.greatest(x * 0.8, F.lit(5.0)))
        .otherwise(x)
    )
    if level == "dynamic":
        fields = F.when(
            F.col("capability") == "dynamic", F.array(*[F.lit(v) for v in ("name", "location", "preferences", "behavior")])
        ).otherwise(F.array(F.lit("name")))
    elif level == "advanced":
        fields = F.array(F.lit("name"), F.lit("preferences"))
    else:
        fields = F.array(F.lit("name"))
    speed = F.lit(None).cast("string")
    for k, v in SPEED_ESTIMATES.items():
        speed = F.when(F.col("speed") == k, F.lit(v)).otherwise(speed)
    return j.select(
        F.concat_ws("_", "campaign_id", "channel").alias("campaign_id"),
        F.col("campaign_id").alias("base_campaign_id"),
        "channel",
        "channel_priority",
        "channel_cost",
        "max_frequency",
        pct.alias("discount_pct"),
        fields.alias("personalization_fields"),
        speed.alias("delivery_time"),
        "target_segment",
        "customer_id",
        "priority_score",
        "min_purchase",
        "send_time",
        "window_minutes",
        "retry_minutes",
    )


def ab_assignment(variants: DataFrame, as_of: dt.date, rows_per_range: int = 250_000) -> DataFrame:
    """control / variant_a / variant_b in turn within each segment, by campaign_id order.

    Rows are numbered over (segment, campaign_id) with the distributed row
    number and the segment's first number is subtracted, so one large
    segment does not end up in a single window task.
    """
    numbered = global_row_number(variants, [SortKey("target_segment"), SortKey("campaign_id")], "_n", rows_per_range)
    firsts = numbered.groupBy("target_segment").agg(F.min("_n").alias("_first"))
    i = F.col("_n") - F.col("_first")
    k = F.pmod(i, F.lit(3))
    stamp = as_of.strftime("%Y%m%d")
    return (
        numbered.join(F.broadcast(firsts), "target_segment")
        .withColumns(
            {
                "ab_variant": F.element_at(F.array(F.lit("control"), F.lit("variant_a"), F.lit("variant_b")), (k + 1).cast("int")),
                "traffic_split": F.element_at(F.array(F.lit(0.33), F.lit(0.33), F.lit(0.34)), (k + 1).cast("int")),
                "ab_test_name": F.concat(F.lit("segment_"), F.col("target_segment"), F.lit(f"_test_{stamp}")),
            }
        )
        .drop("_n", "_first")
    )


def tier_of(segment: Column) -> Column:
    """Leading tier word (High, Medium, Low) of a segment name when followed by a space or hyphen."""
    return F.regexp_extract(segment, r"^(High|Medium|Low)[ -]", 1)


def channel_portfolio(variants: DataFrame, level: str, budget: float, rows_per_range: int = 250_000) -> DataFrame:
    """Score variants and keep the budgeted prefix in raw-score order (ties by id).

    The capped score is reported; the order uses the uncapped score, since
    the cost term alone usually reaches the cap.
    """
    tier = tier_of(F.col("target_segment"))
    tier_w = F.lit(TIER_OTHER_WEIGHT)
    for k, v in TIER_WEIGHTS.items():
        tier_w = F.when(tier == k, F.lit(v)).otherwise(tier_w)
    raw = 0.3 * F.col("priority_score") + 0.2 / F.col("channel_cost") + 0.2 * LEVEL_WEIGHTS.get(level, 0.5) + 0.3 * tier_w
    scored = variants.withColumns(
        {
            "raw_score": raw,
            "cost": (F.col("channel_cost").cast(COST) * F.lit(LEVEL_COST_FACTORS.get(level, 1.0)).cast(COST)).cast(COST),
        }
    ).withColumn("score", F.least(F.col("raw_score"), F.lit(1.0)))
    keys = [SortKey("raw_score", descending=True), SortKey("campaign_id")]
    return budget_prefix(scored, keys, "cost", budget, "cumulative_cost", rows_per_range).withColumn(
        "cumulative_cost", F.col("cumulative_cost").cast(COST)
    )


def delivery_plan(portfolio: DataFrame) -> DataFrame:
    """Send time, delivery window and retry delays of every chosen variant (nothing is sent)."""
    return portfolio.select("campaign_id", "channel", "send_time", "window_minutes", "retry_minutes")


def channel_allocation(portfolio: DataFrame) -> DataFrame:
    """Chosen variants and their cost per channel, with the channel's share of variants."""
    g = portfolio.groupBy("channel").agg(F.count(F.lit(1)).alias("variants"), F.sum("cost").cast(COST).alias("total_cost"))
    total = g.agg(F.sum("variants").alias("_all"))
    return g.crossJoin(F.broadcast(total)).select("channel", "variants", "total_cost", (F.col("variants") / F.col("_all")).alias("share"))


def portfolio_roi(portfolio: DataFrame) -> DataFrame:
    """(revenue - cost) / cost of the chosen variants, 0 without cost."""
    tier = tier_of(F.col("target_segment"))
    mult = F.lit(1.0)
    for k, v in TIER_REVENUE_MULTIPLIERS.items():
        mult = F.when(tier == k, F.lit(v)).otherwise(mult)
    m = portfolio.agg(
        F.sum(F.col("min_purchase") * 0.1 * mult).alias("revenue"),
        F.sum("cost").cast("double").alias("cost"),
    )
    revenue = F.coalesce(F.col("revenue"), F.lit(0.0))
    cost = F.coalesce(F.col("cost"), F.lit(0.0))
    return m.select(revenue.alias("revenue"), cost.alias("cost"), F.when(cost > 0, (revenue - cost) / cost).otherwise(0.0).alias("roi"))
