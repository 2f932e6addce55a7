"""Campaign rules: eligibility, priority, creation, budgets and summaries.

Rules are plain parameters turned into Spark expressions: evaluating every
rule for every customer is one projection and an ``inline`` of an array of
structs, with no per-customer Python.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numbers import safe_divide, safe_mean
from tillsight.operators.ordering import SortKey, budget_prefix
from tillsight.schemas import MONEY

COST = "decimal(18,4)"


@dataclass(frozen=True)
class CampaignRule:
    """One campaign type: offer terms, base priority and effectiveness, offer text."""

    campaign_type: str
    discount_pct: int
    min_purchase: int
    validity_days: int
    base_priority: float
    base_effectiveness: float
    offer_template: str


# The standard campaign catalogue: type, discount %, minimum purchase, validity days,
# base priority, base effectiveness and offer text ({name} is the first name).
STANDARD_RULES = (
    CampaignRule("loyalty_reward", 15, 100, 30, 0.9, 0.7, "Exclusive VIP discount for {name} customer!"),
    CampaignRule("win_back", 25, 50, 60, 0.7, 0.6, "Welcome back {name} customer! Special comeback offer."),
    CampaignRule("cross_sell", 20, 75, 45, 0.6, 0.5, "Discover new categories with {name} customer discount!"),
    CampaignRule("seasonal_promotion", 10, 60, 30, 0.5, 0.4, "Seasonal savings for {name} customer!"),
)
RULES_BY_TYPE = {r.campaign_type: r for r in STANDARD_RULES}
#: No campaign of the standard rules costs less.
LEAST_COST = min(r.min_purchase * r.discount_pct / 100 for r in STANDARD_RULES)
OTHER_BASE_EFFECTIVENESS = 0.5


def rule_condition(campaign_type: str) -> Column:
    """Eligibility of a customer-feature row for a rule; a null feature fails its condition."""
    c = F.col
    if campaign_type == "loyalty_reward":
        cond = (c("total_spent") >= 1000) & (c("transaction_count") >= 10) & (c("recency_days") <= 30)
    elif campaign_type == "win_back":
        cond = (c("total_spent") >= 500) & (c("recency_days") >= 90)
    elif campaign_type == "cross_sell":
        cond = (c("unique_merchants") >= 2) & (c("avg_transaction_amount") >= 50)
    else:
        cond = F.lit(True)
    return F.coalesce(cond, F.lit(False))


def discount_amount(min_purchase: Column, pct: Column) -> Column:
    return (min_purchase.cast(MONEY) * pct / 100).cast(MONEY)


def priority_score(base: Column) -> Column:
    """Base priority x spend factor x recency factor, capped at 1.0."""
    spend = F.when(F.col("total_spent") > 2000, 1.2).when(F.col("total_spent") > 1000, 1.1).otherwise(1.0)
    recency = F.when(F.col("recency_days") < 30, 1.1).otherwise(1.0)
    raw = base * spend * recency
    return F.when(raw.isNull(), raw).otherwise(F.least(raw, F.lit(1.0)))


def _rule_struct(rule: CampaignRule) -> Column:
    return F.struct(
        F.lit(rule.campaign_type).alias("campaign_type"),
        rule_condition(rule.campaign_type).alias("eligible"),
        F.lit(rule.discount_pct).alias("discount_pct"),
        F.lit(rule.min_purchase).alias("min_purchase"),
        F.lit(rule.validity_days).alias("validity_days"),
        F.lit(rule.base_priority).alias("base_priority"),
        F.lit(rule.offer_template).alias("offer_template"),
    )


def evaluate_rules(customers: DataFrame, rules=STANDARD_RULES) -> DataFrame:
    """One row per (customer, rule) with eligibility, terms and the customer's columns."""
    keep = [c for c in customers.columns]
    return customers.select(*keep, F.inline(F.array(*[_rule_struct(r) for r in rules]))).withColumn(
        "discount_amount", discount_amount(F.col("min_purchase"), F.col("discount_pct"))
    )


def campaign_eligibility(customers: DataFrame) -> DataFrame:
    """Eligibility and discount amount for every customer and each standard rule."""
    return evaluate_rules(customers).select("customer_id", "campaign_type", "eligible", "discount_amount")


def campaign_priority(customers: DataFrame) -> DataFrame:
    """Priority score of each eligible customer-rule pair."""
    e = evaluate_rules(customers).where("eligible")
    return e.select("customer_id", "campaign_type", priority_score(F.col("base_priority")).alias("priority_score"))


def _offer_text(template: Column, name: Column) -> Column:
    parts = F.split(template, r"\{name\}", 2)
    return F.concat(F.element_at(parts, 1), name, F.element_at(parts, 2))


def bulk_campaigns(customers: DataFrame, as_of: dt.date, campaign_type: str | None = None) -> DataFrame:
    """A campaign for every eligible customer and rule (or one rule), with id, offer text, terms and priority.

    ``customers`` holds customer features and first_name.
    """
    rules = STANDARD_RULES if campaign_type is None else [RULES_BY_TYPE[campaign_type]]
    e = evaluate_rules(customers, rules).where("eligible")
    stamp = as_of.strftime("%Y%m%d")
    name = F.coalesce(F.col("first_name"), F.lit("Valued"))
    return e.select(
        F.concat_ws("_", "campaign_type", "customer_id", F.lit(stamp)).alias("campaign_id"),
        "customer_id",
        "campaign_type",
        _offer_text(F.col("offer_template"), name).alias("offer_description"),
        F.col("discount_pct").cast("int").alias("discount_pct"),
        F.col("min_purchase").cast("int").alias("min_purchase"),
        F.col("validity_days").cast("int").alias("validity_days"),
        "discount_amount",
        priority_score(F.col("base_priority")).alias("priority_score"),
        F.lit("active").alias("status"),
        F.lit(as_of).alias("created_date"),
        "total_spent",
        "recency_days",
    )


def segment_campaigns(campaigns: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Campaigns of customers with a stored segment, labelled with target segment and campaign name."""
    seg = snapshot.select("customer_id", F.col("segment_name").alias("target_segment"))
    return campaigns.join(seg, "customer_id").withColumn(
        "campaign_name", F.concat_ws("_", "target_segment", "campaign_type")
    )


def optimize_portfolio(
    campaigns: DataFrame, budget: float = 10000, rows_per_range: int = 250_000, least_cost: float | None = LEAST_COST
) -> DataFrame:
    """Campaigns by descending expected return (pct x priority), then id, up to the first budget overflow.

    Set ``least_cost`` to None for campaigns that may cost less than those of the standard rules.
    """
    c = campaigns.withColumns(
        {
            "expected_roi": F.col("discount_pct") * F.col("priority_score"),
            "campaign_cost": (F.col("min_purchase").cast(COST) * F.col("discount_pct") / 100).cast(COST),
        }
    )
    keys = [SortKey("expected_roi", descending=True), SortKey("campaign_id")]
    return budget_prefix(c, keys, "campaign_cost", budget, "cumulative_cost", rows_per_range, least_cost).withColumn(
        "cumulative_cost", F.col("cumulative_cost").cast(COST)
    )


def schedule(campaigns: DataFrame, start: dt.date, days: int = 30, channel: str = "email") -> DataFrame:
    """Start, end (+ ``days``) and delivery channel of each campaign."""
    return campaigns.withColumns(
        {
            "scheduled_start": F.lit(start),
            "scheduled_date": F.lit(start),
            "scheduled_end": F.lit(start + dt.timedelta(days=days)),
            "delivery_channel": F.lit(channel),
        }
    )


def long_counts(df: DataFrame, section: str, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("item")).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit(section).alias("section"), "item", "value"
    )


def campaign_report(campaigns: DataFrame, top: int = 10) -> DataFrame:
    """Long-form (section, item, value) summary of created campaigns."""
    status = F.coalesce(F.col("status"), F.lit("active")) if "status" in campaigns.columns else F.lit("active")
    c = campaigns.withColumn("_status", status)
    summary = c.agg(
        F.count(F.lit(1)).alias("total_campaigns"),
        F.count_if(F.col("_status") == "active").alias("_active"),
        safe_mean("discount_pct").alias("mean_discount_pct"),
        safe_mean("priority_score").alias("mean_priority"),
        F.sum("min_purchase").alias("potential_revenue"),
        F.sum("discount_amount").alias("total_cost"),
    )
    items = ["total_campaigns", "active_share", "mean_discount_pct", "mean_priority", "potential_revenue", "total_cost"]
    summary = summary.withColumn("active_share", safe_divide("_active", "total_campaigns"))
    summary_rows = summary.select(
        F.inline(F.array(*[F.struct(F.lit("summary").alias("section"), F.lit(i).alias("item"), F.col(i).cast("double").alias("value")) for i in items]))
    )
    top_rows = (
        c.orderBy(F.desc("priority_score"), F.asc("campaign_id"))
        .limit(top)
        .select(F.lit("top").alias("section"), F.col("campaign_id").alias("item"), F.col("priority_score").cast("double").alias("value"))
    )
    return (
        long_counts(c, "by_type", "campaign_type")
        .unionByName(long_counts(c, "by_segment", "target_segment"))
        .unionByName(long_counts(c, "by_status", "_status"))
        .unionByName(summary_rows)
        .unionByName(top_rows)
    )


def campaign_performance(campaigns: DataFrame) -> DataFrame:
    """Mean discount, mean priority and count per campaign type."""
    return campaigns.groupBy("campaign_type").agg(
        safe_mean("discount_pct").alias("mean_discount_pct"),
        safe_mean("priority_score").alias("mean_priority"),
        F.count(F.lit(1)).alias("campaigns"),
    )


def active_campaigns(log: DataFrame) -> DataFrame:
    """Stored active campaigns: one total row (type null) and one row per type, in one rollup pass."""
    a = log.where(F.col("status") == "active")
    r = a.rollup("campaign_type").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("discount_amount").alias("total_discount"),
        F.avg("discount_amount").alias("mean_discount"),
        F.count_distinct("campaign_type").alias("types"),
    )
    return r.select("campaign_type", "campaigns", "total_discount", "mean_discount", "types")


def campaign_timeline(log: DataFrame) -> DataFrame:
    """Stored campaigns per creation day, per status and per type (null values form their own group)."""
    base = log.select(
        F.date_format("created_date", "yyyy-MM-dd").alias("day"),
        F.col("status"),
        F.col("campaign_type"),
    )
    g = base.groupingSets([["day"], ["status"], ["campaign_type"]], "day", "status", "campaign_type").agg(
        F.count(F.lit(1)).alias("campaigns"), F.grouping_id().alias("_gid")
    )
    grouping = F.when(F.col("_gid") == 3, "day").when(F.col("_gid") == 5, "status").otherwise("campaign_type")
    bucket = F.when(F.col("_gid") == 3, F.col("day")).when(F.col("_gid") == 5, F.col("status")).otherwise(F.col("campaign_type"))
    return g.select(grouping.alias("grouping"), bucket.alias("bucket"), "campaigns")


def validate_campaigns(log: DataFrame) -> DataFrame:
    """is_valid: id, customer and type present and a non-negative discount."""
    valid = (
        F.col("campaign_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("campaign_type").isNotNull()
        & F.col("discount_amount").isNotNull()
        & (F.col("discount_amount") >= 0)
    )
    return log.select("campaign_id", "discount_amount", F.coalesce(valid, F.lit(False)).alias("is_valid"))


# Seasonal-promotion factors by month: December 1.3; October, November 1.2;
# January, June, July, August 1.1; other months 1.0.
SEASONAL_MONTH_FACTORS = {12: 1.3, 10: 1.2, 11: 1.2, 1: 1.1, 6: 1.1, 7: 1.1, 8: 1.1}


def seasonal_rules(campaigns: DataFrame, month: int) -> DataFrame:
    """Raise seasonal-promotion discounts and priorities by the month factor."""
    factor = SEASONAL_MONTH_FACTORS.get(month, 1.0)
    seasonal = F.col("campaign_type") == "seasonal_promotion"
    return campaigns.withColumns(
        {
            "discount_pct": F.when(seasonal, F.rint(F.col("discount_pct") * factor).cast("int")).otherwise(F.col("discount_pct")),
            "priority_score": F.when(seasonal, F.least(F.col("priority_score") * factor, F.lit(1.0))).otherwise(F.col("priority_score")),
        }
    )


# Discount percent by season, and seasons whose priority rises by 10 %.
SEASON_DISCOUNTS = {"winter": 15, "summer": 12}
SEASON_DEFAULT_DISCOUNT = 10
PRIORITY_SEASONS = ("winter", "summer", "fall")


def season_adjustment(campaigns: DataFrame, season: str) -> DataFrame:
    """Set discount and priority for ``season`` and add the adjusted discount amount."""
    pct = SEASON_DISCOUNTS.get(season, SEASON_DEFAULT_DISCOUNT)
    boost = 1.1 if season in PRIORITY_SEASONS else 1.0
    return campaigns.withColumns(
        {
            "discount_pct": F.lit(pct).cast("int"),
            "priority_score": F.least(F.col("priority_score") * boost, F.lit(1.0)),
            "adjusted_discount": discount_amount(F.col("min_purchase"), F.lit(pct)),
        }
    )


def effectiveness(campaigns: DataFrame) -> DataFrame:
    """Heuristic effectiveness, response, revenue and ROI of each campaign (needs total_spent, recency_days)."""
    base = F.lit(OTHER_BASE_EFFECTIVENESS)
    for r in STANDARD_RULES:
        base = F.when(F.col("campaign_type") == r.campaign_type, F.lit(r.base_effectiveness)).otherwise(base)
    lift = 1 + F.when(F.col("total_spent") > 1000, 0.1).otherwise(0.0) + F.when(F.col("recency_days") < 30, 0.05).otherwise(0.0)
    score = F.least(base * lift, F.lit(0.95))
    return campaigns.select(
        "campaign_id",
        score.alias("effectiveness_score"),
        (0.8 * score).alias("response_probability"),
        (100 * score).alias("expected_revenue"),
        (0.15 * score).alias("roi_prediction"),
    )


def cap_campaigns(campaigns: DataFrame, max_campaigns: int = 1000) -> DataFrame:
    """The ``max_campaigns`` highest-priority campaigns (ties by id), ranked.

    A top-k: each partition keeps its best ``max_campaigns`` rows and only
    those reach the final merge.
    """
    top = campaigns.orderBy(F.desc("priority_score"), F.asc("campaign_id")).limit(max_campaigns)
    rank = F.row_number().over(Window.orderBy(F.desc("priority_score"), F.asc("campaign_id"))).cast("int")
    return top.select(rank.alias("rank"), "campaign_id", "customer_id", "campaign_type", "priority_score")


def spend_within_budget(
    campaigns: DataFrame, budget: float = 5000, rows_per_range: int = 250_000, least_cost: float | None = LEAST_COST
) -> DataFrame:
    """Campaigns by priority (then id) while the running discount total stays within budget; ``least_cost`` as above."""
    keys = [SortKey("priority_score", descending=True), SortKey("campaign_id")]
    out = budget_prefix(campaigns, keys, "discount_amount", budget, "running_total", rows_per_range, least_cost)
    return out.withColumn("running_total", F.col("running_total").cast(MONEY))


@dataclass(frozen=True)
class CatalogueOffer:
    """One personalised catalogue offer."""

    campaign_type: str
    id_prefix: str
    discount_pct: int
    min_purchase: int
    validity_days: int
    priority: float
    target_segment: str


# The personalised catalogue (seasonal terms depend on the month, below).
CATALOGUE = (
    CatalogueOffer("high_value_reward", "high_value", 20, 150, 45, 0.95, "High-Value"),
    CatalogueOffer("category_specific", "category", 15, 80, 30, 0.7, "Category-Specific"),
    CatalogueOffer("frequency_reward", "frequency", 12, 70, 40, 0.75, "Frequent"),
    CatalogueOffer("win_back", "winback", 30, 40, 90, 0.8, "Win-Back"),
)
# Seasonal offer (discount %, minimum purchase) by month: Dec Holiday, Jan New Year,
# Feb Valentine, Jun Summer, Oct Halloween, Nov Thanksgiving; all valid 30 days.
SEASONAL_OFFERS = {12: (25, 100), 1: (15, 80), 2: (20, 60), 6: (15, 70), 10: (18, 65), 11: (22, 90)}


def personalized_campaigns(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Up to five catalogue offers per customer (features and profile), with reason and target segment."""
    c = F.col
    triggers = {
        "high_value_reward": c("total_spent") > 2000,
        "category_specific": c("primary_category").isNotNull(),
        "frequency_reward": c("transaction_frequency") > 0.1,
        "win_back": c("recency_days") > 60,
    }
    offers = [
        F.struct(
            F.lit(o.campaign_type).alias("campaign_type"),
            F.lit(o.id_prefix).alias("prefix"),
            F.lit(o.discount_pct).alias("discount_pct"),
            F.lit(o.min_purchase).alias("min_purchase"),
            F.lit(o.validity_days).alias("validity_days"),
            F.lit(o.priority).alias("priority_score"),
            F.lit(o.target_segment).alias("target_segment"),
            (c("primary_category") if o.campaign_type == "category_specific" else F.lit(None).cast("string")).alias("category"),
            F.coalesce(triggers[o.campaign_type], F.lit(False)).alias("_on"),
        )
        for o in CATALOGUE
    ]
    if as_of.month in SEASONAL_OFFERS:
        pct, minimum = SEASONAL_OFFERS[as_of.month]
        offers.append(
            F.struct(
                F.lit("seasonal_promotion").alias("campaign_type"),
                F.lit("seasonal").alias("prefix"),
                F.lit(pct).alias("discount_pct"),
                F.lit(minimum).alias("min_purchase"),
                F.lit(30).alias("validity_days"),
                F.lit(0.6).alias("priority_score"),
                F.lit("Seasonal").alias("target_segment"),
                F.lit(None).cast("string").alias("category"),
                F.lit(True).alias("_on"),
            )
        )
    reason = (
        F.when(c("total_spent") > 2000, "High-value customer")
        .when(c("recency_days") > 60, "Win-back opportunity")
        .otherwise("Standard personalization")
    )
    stamp = as_of.strftime("%Y%m%d")
    base = customers.select("customer_id", reason.alias("personalization_reason"), F.inline(F.array(*offers)))
    return base.where("_on").select(
        F.concat_ws("_", "prefix", "customer_id", F.lit(stamp)).alias("campaign_id"),
        "customer_id",
        "campaign_type",
        F.col("discount_pct").cast("int").alias("discount_pct"),
        F.col("min_purchase").cast("int").alias("min_purchase"),
        F.col("validity_days").cast("int").alias("validity_days"),
        "priority_score",
        "target_segment",
        "category",
        "personalization_reason",
    )


# Campaign playbook per rule segment: its two campaign types and discount range.
PLAYBOOK = (
    ("High-Value-Frequent-Active", "loyalty_reward", "exclusive_offer", 15, 25),
    ("Medium-Value-Regular-Active", "loyalty_reward", "cross_sell", 10, 20),
    ("Medium-Value-Occasional-Active", "cross_sell", "seasonal_promotion", 15, 25),
    ("Low-Value-Occasional-Active", "win_back", "seasonal_promotion", 20, 30),
    ("Low-Value-Rare-Inactive", "win_back", "reactivation", 25, 35),
)


def segment_playbook(snapshot: DataFrame, max_per_customer: int = 3) -> DataFrame:
    """One to three repeatable campaigns per stored-segment customer from its segment's playbook.

    Choices come from a 64-bit hash of (customer_id, sequence), so every
    rerun on any cluster layout agrees.  The five-row playbook is broadcast.
    """
    spark = snapshot.sparkSession
    book = spark.createDataFrame(list(PLAYBOOK), "segment_name string, type_a string, type_b string, low int, high int")
    j = snapshot.select("customer_id", "segment_name").join(F.broadcast(book), "segment_name")
    n = F.pmod(F.xxhash64("customer_id", F.lit("count")), F.lit(max_per_customer)) + 1
    rows = j.withColumn("seq", F.explode(F.sequence(F.lit(1), n.cast("int"))))
    pick = F.pmod(F.xxhash64("customer_id", "seq", F.lit("type")), F.lit(2))
    span = F.col("high") - F.col("low") + 1
    amount = (F.col("low") + F.pmod(F.xxhash64("customer_id", "seq", F.lit("discount")), span)).cast("int")
    ctype = F.when(pick == 0, F.col("type_a")).otherwise(F.col("type_b"))
    out = rows.select(
        F.concat_ws("_", "customer_id", F.col("seq").cast("string")).alias("campaign_id"),
        "customer_id",
        "segment_name",
        ctype.alias("campaign_type"),
        amount.alias("discount_amount"),
    )
    return out.withColumn(
        "offer_description",
        F.concat(F.initcap(F.regexp_replace("campaign_type", "_", " ")), F.lit(" for "), F.col("discount_amount").cast("string"), F.lit("% off")),
    )
