"""Campaign planning jobs over clean customers, features and stored segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import campaigns as K
from tillsight.operators import channels as CH
from tillsight.operators.features import customer_features
from tillsight.plans.common import AS_OF, all_ctes, campaign_log, clean_cust, clean_tx, snapshot
from tillsight.schemas import MONEY
from tillsight.session import run_dir, store_dir
from tillsight.sources.store import replace_table
from tillsight.sources.tables import if_stored, require_columns

SCHEDULE_START = dt.date(2025, 1, 6)
PORTFOLIO_BUDGET = 10000
PREFIX_BUDGET = 5000
PLAN_CHANNELS = ["email", "sms", "push"]
PLAN_LEVEL = "advanced"


def customers_with_features(spark: SparkSession, data_dir: str, feats: DataFrame | None = None) -> DataFrame:
    """Clean customers inner-joined to their features, computed unless given (one row per customer on both sides)."""
    feats = customer_features(clean_tx(spark, data_dir), AS_OF) if feats is None else feats
    cust = clean_cust(spark, data_dir).select("customer_id", "first_name")
    require_columns(feats, ["customer_id"], "customer features")
    require_columns(cust, ["customer_id"], "customers")
    return cust.join(feats, "customer_id")


def campaign_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility and discount for every customer with features and each rule."""
    return K.campaign_eligibility(customers_with_features(spark, data_dir))


def campaign_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priority of each eligible customer-rule pair."""
    return K.campaign_priority(customers_with_features(spark, data_dir))


BULK_COLUMNS = [
    "campaign_id", "customer_id", "campaign_type", "offer_description", "discount_pct", "min_purchase",
    "validity_days", "discount_amount", "priority_score", "status", "created_date",
]


def _bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.bulk_campaigns(customers_with_features(spark, data_dir), AS_OF)


def bulk_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """A campaign for every eligible customer and rule."""
    return _bulk(spark, data_dir).select(*BULK_COLUMNS)


SEGMENT_CAMPAIGN_COLUMNS = [
    "campaign_id", "customer_id", "campaign_type", "discount_pct", "min_purchase", "discount_amount",
    "priority_score", "target_segment", "campaign_name",
]


def _segment_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.segment_campaigns(_bulk(spark, data_dir), snapshot(spark, data_dir))


def segment_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk campaigns of every stored-segment customer with target segment and campaign name."""
    return _segment_campaigns(spark, data_dir).select(*SEGMENT_CAMPAIGN_COLUMNS)


def _portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.optimize_portfolio(_segment_campaigns(spark, data_dir), PORTFOLIO_BUDGET)


def optimize_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment campaigns by descending expected return within a budget of 10,000."""
    return _portfolio(spark, data_dir).select("campaign_id", "customer_id", "campaign_type", "expected_roi", "campaign_cost", "cumulative_cost")


def campaign_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end and channel of the chosen portfolio."""
    return K.schedule(_portfolio(spark, data_dir), SCHEDULE_START).select(
        "campaign_id", "scheduled_start", "scheduled_date", "scheduled_end", "delivery_channel"
    )


def segment_campaign_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan, budget, schedule and store campaigns for every stored segment.

    The chosen campaigns are appended to the campaign store only for ids
    not stored yet, so a rerun stores nothing twice; budget used and the
    summed expected return are written beside them.
    """
    plan = K.schedule(_portfolio(spark, data_dir), SCHEDULE_START).select(
        "campaign_id", "customer_id", "campaign_type", "target_segment", "expected_roi", "campaign_cost",
        "cumulative_cost", "scheduled_start", "scheduled_end", "delivery_channel",
    )
    staged_path = run_dir(spark, "campaign-plan")
    plan.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    store = store_dir(spark, "campaigns")
    planned = if_stored(lambda: spark.read.parquet(f"{store}/planned"))
    new = staged if planned is None else staged.join(planned.select("campaign_id"), "campaign_id", "left_anti")
    new.write.mode("append").parquet(f"{store}/planned")
    staged.agg(
        F.max("cumulative_cost").alias("budget_used"), F.sum("expected_roi").alias("expected_return"), F.count(F.lit(1)).alias("campaigns")
    ).write.mode("overwrite").json(f"{store}/last_run_summary")
    return staged.drop("cumulative_cost")


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the created segment campaigns in long form."""
    return K.campaign_report(_segment_campaigns(spark, data_dir))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean discount, priority and count per type of the created segment campaigns."""
    return K.campaign_performance(_segment_campaigns(spark, data_dir))


def active_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored active campaigns overall and per type."""
    return K.active_campaigns(campaign_log(spark, data_dir))


ACTIVE_CAMPAIGNS_SQL = """
SELECT NULL::VARCHAR AS campaign_type, count(*) AS campaigns, sum(discount_amount) AS total_discount,
       avg(discount_amount) AS mean_discount, count(DISTINCT campaign_type) AS types FROM campaign_log WHERE status = 'active'
UNION ALL
SELECT campaign_type, count(*), sum(discount_amount), avg(discount_amount), count(DISTINCT campaign_type)
FROM campaign_log WHERE status = 'active' GROUP BY campaign_type
"""


def campaign_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored campaigns per creation day, status and type."""
    return K.campaign_timeline(campaign_log(spark, data_dir))


CAMPAIGN_TIMELINE_SQL = """
SELECT 'day' AS grouping, strftime(created_date, '%Y-%m-%d') AS bucket, count(*) AS campaigns FROM campaign_log GROUP BY 2
UNION ALL SELECT 'status', status, count(*) FROM campaign_log GROUP BY 2
UNION ALL SELECT 'campaign_type', campaign_type, count(*) FROM campaign_log GROUP BY 2
"""


def validate_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required fields and a non-negative discount of every stored campaign row."""
    return K.validate_campaigns(campaign_log(spark, data_dir))


VALIDATE_CAMPAIGNS_SQL = """
SELECT campaign_id, discount_amount, coalesce(campaign_id IS NOT NULL AND customer_id IS NOT NULL AND campaign_type IS NOT NULL
       AND discount_amount IS NOT NULL AND discount_amount >= 0, false) AS is_valid FROM campaign_log
"""


def segment_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable playbook campaigns for stored-segment customers."""
    return K.segment_playbook(snapshot(spark, data_dir))


def seasonal_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """December factors applied to the seasonal promotions among the bulk campaigns."""
    return K.seasonal_rules(_bulk(spark, data_dir), 12).select("campaign_id", "campaign_type", "discount_pct", "priority_score")


def season_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winter discounts and priorities of the bulk campaigns."""
    return K.season_adjustment(_bulk(spark, data_dir), "winter").select(
        "campaign_id", "campaign_type", "discount_pct", "priority_score", "adjusted_discount"
    )


def personalized_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue offers per customer with transactions."""
    return K.personalized_campaigns(customers_with_features(spark, data_dir), AS_OF)


def campaign_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristic effectiveness of each bulk campaign."""
    return K.effectiveness(_bulk(spark, data_dir))


def cap_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thousand highest-priority bulk campaigns."""
    return K.cap_campaigns(_bulk(spark, data_dir), 1000)


def budget_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk campaigns by priority while the running discount stays within 5,000."""
    return K.spend_within_budget(_bulk(spark, data_dir), PREFIX_BUDGET).select(
        "campaign_id", "customer_id", "campaign_type", "priority_score", "discount_amount", "running_total"
    )


def analytics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard snapshot in long form: table counts, revenue, segments and campaigns."""
    from tillsight.plans.dashboard import table_counts

    tx = clean_tx(spark, data_dir)
    log = campaign_log(spark, data_dir)
    tables = table_counts(spark, data_dir).select(F.lit("tables").alias("section"), F.col("table_name").alias("item"), F.col("rows").cast("double").alias("value"))
    rev = tx.agg(
        F.sum("amount").cast("double").alias("total_revenue"),
        (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("avg_transaction"),
        F.count(F.lit(1)).cast("double").alias("transactions"),
        F.count_distinct("category").cast("double").alias("categories"),
    )
    revenue = rev.select(
        F.inline(F.array(*[F.struct(F.lit("revenue").alias("section"), F.lit(k).alias("item"), F.col(k).alias("value")) for k in ("total_revenue", "avg_transaction", "transactions", "categories")]))
    )
    segs = K.long_counts(snapshot(spark, data_dir), "segments", "segment_name")
    camp_tot = log.agg(F.count(F.lit(1)).cast("double").alias("total"), F.count_if(F.col("status") == "active").cast("double").alias("active"))
    camp = camp_tot.select(F.inline(F.array(*[F.struct(F.lit("campaigns").alias("section"), F.lit(k).alias("item"), F.col(k).alias("value")) for k in ("total", "active")])))
    by_type = K.long_counts(log, "campaigns", "campaign_type")
    return tables.unionByName(revenue).unionByName(segs).unionByName(camp).unionByName(by_type)


# ---------------------------------------------------------------------------
# Multi-channel plans


def _variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.channel_variants(_segment_campaigns(spark, data_dir), PLAN_CHANNELS, PLAN_LEVEL)


VARIANT_COLUMNS = [
    "campaign_id", "base_campaign_id", "channel", "channel_priority", "channel_cost", "max_frequency",
    "discount_pct", "personalization_fields", "delivery_time", "target_segment",
]


def channel_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email, SMS and push variants of every segment campaign."""
    return _variants(spark, data_dir).select(*VARIANT_COLUMNS)


def ab_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A/B groups of the channel variants within each segment."""
    return CH.ab_assignment(_variants(spark, data_dir), AS_OF).select("campaign_id", "target_segment", "ab_variant", "traffic_split", "ab_test_name")


def _channel_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.channel_portfolio(_variants(spark, data_dir), PLAN_LEVEL, PORTFOLIO_BUDGET)


def channel_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored channel variants within a budget of 10,000."""
    return _channel_portfolio(spark, data_dir).select("campaign_id", "channel", "raw_score", "score", "cost", "cumulative_cost")


def delivery_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send time, window and retries of every chosen variant."""
    return CH.delivery_plan(_channel_portfolio(spark, data_dir))


def channel_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen variants and cost per channel."""
    return CH.channel_allocation(_channel_portfolio(spark, data_dir))


def portfolio_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated return of the chosen multi-channel portfolio."""
    return CH.portfolio_roi(_channel_portfolio(spark, data_dir))


def multi_channel_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment campaigns, channel variants, A/B groups, budgeted selection and delivery, stored with a summary.

    The chosen variants are staged once; the plan and its per-channel
    summary and return estimate are written from that copy.
    """
    variants = CH.ab_assignment(_variants(spark, data_dir), AS_OF)
    chosen = CH.channel_portfolio(variants, PLAN_LEVEL, PORTFOLIO_BUDGET)
    plan = chosen.select(
        "campaign_id", "customer_id", "target_segment", "channel", "discount_pct", "ab_variant", "score", "cost",
        "send_time", "retry_minutes", "min_purchase",
    )
    out = run_dir(spark, "multi-channel-plan")
    plan.write.parquet(f"{out}/plan")
    staged = spark.read.parquet(f"{out}/plan")
    CH.channel_allocation(staged).write.parquet(f"{out}/allocation")
    CH.portfolio_roi(staged).write.parquet(f"{out}/roi")
    replace_table(staged, store_dir(spark, "multi_channel") + "/plan")
    return staged.drop("min_purchase")


# ---------------------------------------------------------------------------
# SQL statements of the rule-based campaign results (DuckDB).

RULES_CTE = all_ctes() + """,
cf AS (SELECT f.*, c.first_name FROM feats f JOIN clean_cust c ON f.customer_id = c.customer_id),
rules AS (
  SELECT * FROM (VALUES
    ('loyalty_reward', 15, 100, 30, 0.9, 'Exclusive VIP discount for ', ' customer!'),
    ('win_back', 25, 50, 60, 0.7, 'Welcome back ', ' customer! Special comeback offer.'),
    ('cross_sell', 20, 75, 45, 0.6, 'Discover new categories with ', ' customer discount!'),
    ('seasonal_promotion', 10, 60, 30, 0.5, 'Seasonal savings for ', ' customer!')
  ) AS r(campaign_type, discount_pct, min_purchase, validity_days, base, pre, post)
),
elig AS (
  SELECT cf.*, r.*, coalesce(CASE r.campaign_type
      WHEN 'loyalty_reward' THEN total_spent >= 1000 AND transaction_count >= 10 AND recency_days <= 30
      WHEN 'win_back' THEN total_spent >= 500 AND recency_days >= 90
      WHEN 'cross_sell' THEN unique_merchants >= 2 AND avg_transaction_amount >= 50
      ELSE true END, false) AS eligible,
    CAST(r.min_purchase * r.discount_pct / 100.0 AS DECIMAL(18,2)) AS discount_amount,
    least(r.base * CASE WHEN total_spent > 2000 THEN 1.2 WHEN total_spent > 1000 THEN 1.1 ELSE 1.0 END
                  * CASE WHEN recency_days < 30 THEN 1.1 ELSE 1.0 END, 1.0) AS priority_score
  FROM cf CROSS JOIN rules r
),
bulk AS (
  SELECT campaign_type || '_' || customer_id || '_20250101' AS campaign_id, customer_id, campaign_type,
         pre || coalesce(first_name, 'Valued') || post AS offer_description, discount_pct, min_purchase, validity_days,
         discount_amount, priority_score, 'active' AS status, DATE '2025-01-01' AS created_date, total_spent, recency_days
  FROM elig WHERE eligible
),
segc AS (
  SELECT b.*, s.segment_name AS target_segment, s.segment_name || '_' || b.campaign_type AS campaign_name
  FROM bulk b JOIN segment_snapshot s ON b.customer_id = s.customer_id
)"""

CAMPAIGN_ELIGIBILITY_SQL = RULES_CTE + "\nSELECT customer_id, campaign_type, eligible, discount_amount FROM elig"
CAMPAIGN_PRIORITY_SQL = RULES_CTE + "\nSELECT customer_id, campaign_type, priority_score FROM elig WHERE eligible"
BULK_CAMPAIGNS_SQL = RULES_CTE + """
SELECT campaign_id, customer_id, campaign_type, offer_description, discount_pct, min_purchase, validity_days,
       discount_amount, priority_score, status, created_date FROM bulk"""
SEGMENT_CAMPAIGNS_SQL = RULES_CTE + """
SELECT campaign_id, customer_id, campaign_type, discount_pct, min_purchase, discount_amount, priority_score, target_segment, campaign_name FROM segc"""
OPTIMIZE_PORTFOLIO_SQL = RULES_CTE + """
, scored AS (
  SELECT campaign_id, customer_id, campaign_type, discount_pct * priority_score AS expected_roi,
         CAST(min_purchase * discount_pct / 100.0 AS DECIMAL(18,4)) AS campaign_cost FROM segc
)
SELECT * FROM (
  SELECT *, CAST(sum(campaign_cost) OVER (ORDER BY expected_roi DESC, campaign_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,4)) AS cumulative_cost
  FROM scored
) WHERE cumulative_cost <= 10000"""
CAMPAIGN_DATES_SQL = RULES_CTE + """
, scored AS (SELECT campaign_id, discount_pct * priority_score AS expected_roi, min_purchase * discount_pct / 100.0 AS cost FROM segc)
SELECT campaign_id, DATE '2025-01-06' AS scheduled_start, DATE '2025-01-06' AS scheduled_date, DATE '2025-02-05' AS scheduled_end,
       'email' AS delivery_channel
FROM (SELECT *, sum(cost) OVER (ORDER BY expected_roi DESC, campaign_id ROWS UNBOUNDED PRECEDING) AS cum FROM scored) WHERE cum <= 10000"""
BUDGET_PREFIX_SQL = RULES_CTE + """
SELECT * FROM (
  SELECT campaign_id, customer_id, campaign_type, priority_score, discount_amount,
         CAST(sum(discount_amount) OVER (ORDER BY priority_score DESC, campaign_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS running_total
  FROM bulk
) WHERE running_total <= 5000"""
CAP_CAMPAIGNS_SQL = RULES_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY priority_score DESC, campaign_id) AS INTEGER) AS rank, campaign_id, customer_id, campaign_type, priority_score
  FROM bulk
) WHERE rank <= 1000"""
SEASONAL_RULES_SQL = RULES_CTE + """
SELECT campaign_id, campaign_type,
       CASE WHEN campaign_type = 'seasonal_promotion' THEN CAST(round_even(discount_pct * 1.3, 0) AS INTEGER) ELSE discount_pct END AS discount_pct,
       CASE WHEN campaign_type = 'seasonal_promotion' THEN least(priority_score * 1.3, 1.0) ELSE priority_score END AS priority_score
FROM bulk"""
SEASON_ADJUSTMENT_SQL = RULES_CTE + """
SELECT campaign_id, campaign_type, 15 AS discount_pct, least(priority_score * 1.1, 1.0) AS priority_score,
       CAST(min_purchase * 15 / 100.0 AS DECIMAL(18,2)) AS adjusted_discount FROM bulk"""
CAMPAIGN_EFFECTIVENESS_SQL = RULES_CTE + """
, e AS (
  SELECT campaign_id, least(CASE campaign_type WHEN 'loyalty_reward' THEN 0.7 WHEN 'win_back' THEN 0.6 WHEN 'cross_sell' THEN 0.5
         WHEN 'seasonal_promotion' THEN 0.4 ELSE 0.5 END
         * (1 + CASE WHEN total_spent > 1000 THEN 0.1 ELSE 0 END + CASE WHEN recency_days < 30 THEN 0.05 ELSE 0 END), 0.95) AS s
  FROM bulk
)
SELECT campaign_id, s AS effectiveness_score, 0.8 * s AS response_probability, 100 * s AS expected_revenue, 0.15 * s AS roi_prediction FROM e"""
CAMPAIGN_PERFORMANCE_SQL = RULES_CTE + """
SELECT campaign_type, avg(discount_pct) AS mean_discount_pct, avg(priority_score) AS mean_priority, count(*) AS campaigns
FROM segc GROUP BY campaign_type"""
PERSONALIZED_CAMPAIGNS_SQL = RULES_CTE + """
, offers AS (
  SELECT * FROM (VALUES
    ('high_value_reward', 'high_value', 20, 150, 45, 0.95, 'High-Value'),
    ('category_specific', 'category', 15, 80, 30, 0.7, 'Category-Specific'),
    ('frequency_reward', 'frequency', 12, 70, 40, 0.75, 'Frequent'),
    ('win_back', 'winback', 30, 40, 90, 0.8, 'Win-Back'),
    ('seasonal_promotion', 'seasonal', 15, 80, 30, 0.6, 'Seasonal')
  ) AS o(campaign_type, prefix, discount_pct, min_purchase, validity_days, priority_score, target_segment)
)
SELECT o.prefix || '_' || cf.customer_id || '_20250101' AS campaign_id, cf.customer_id, o.campaign_type, o.discount_pct,
       o.min_purchase, o.validity_days, o.priority_score, o.target_segment,
       CASE WHEN o.campaign_type = 'category_specific' THEN cf.primary_category END AS category,
       CASE WHEN total_spent > 2000 THEN 'High-value customer' WHEN recency_days > 60 THEN 'Win-back opportunity'
            ELSE 'Standard personalization' END AS personalization_reason
FROM cf CROSS JOIN offers o
WHERE coalesce(CASE o.campaign_type WHEN 'high_value_reward' THEN total_spent > 2000
                 WHEN 'category_specific' THEN primary_category IS NOT NULL
                 WHEN 'frequency_reward' THEN transaction_frequency > 0.1
                 WHEN 'win_back' THEN recency_days > 60 ELSE true END, false)"""

CAMPAIGN_REPORT_SQL = RULES_CTE + """
SELECT 'by_type' AS section, campaign_type AS item, count(*)::DOUBLE AS value FROM segc GROUP BY campaign_type
UNION ALL SELECT 'by_segment', target_segment, count(*)::DOUBLE FROM segc GROUP BY target_segment
UNION ALL SELECT 'by_status', 'active', count(*)::DOUBLE FROM segc HAVING count(*) > 0
UNION ALL SELECT 'summary', 'total_campaigns', count(*)::DOUBLE FROM segc
UNION ALL SELECT 'summary', 'active_share', 1.0 FROM segc HAVING count(*) > 0
UNION ALL SELECT 'summary', 'mean_discount_pct', avg(discount_pct) FROM segc
UNION ALL SELECT 'summary', 'mean_priority', avg(priority_score) FROM segc
UNION ALL SELECT 'summary', 'potential_revenue', sum(min_purchase)::DOUBLE FROM segc
UNION ALL SELECT 'summary', 'total_cost', sum(discount_amount)::DOUBLE FROM segc
UNION ALL SELECT * FROM (SELECT 'top', campaign_id, priority_score FROM segc ORDER BY priority_score DESC, campaign_id LIMIT 10)"""

ANALYTICS_SNAPSHOT_SQL = RULES_CTE + """
SELECT 'tables' AS section, 'customers' AS item, (SELECT count(*) FROM clean_cust)::DOUBLE AS value
UNION ALL SELECT 'tables', 'transactions', (SELECT count(*) FROM clean_tx)::DOUBLE
UNION ALL SELECT 'tables', 'customer_segments', (SELECT count(*) FROM segment_snapshot)::DOUBLE
UNION ALL SELECT 'tables', 'campaigns', (SELECT count(*) FROM campaign_log)::DOUBLE
UNION ALL SELECT 'revenue', 'total_revenue', sum(amount)::DOUBLE FROM clean_tx
UNION ALL SELECT 'revenue', 'avg_transaction', sum(amount)::DOUBLE / count(*) FROM clean_tx
UNION ALL SELECT 'revenue', 'transactions', count(*)::DOUBLE FROM clean_tx
UNION ALL SELECT 'revenue', 'categories', count(DISTINCT category)::DOUBLE FROM clean_tx
UNION ALL SELECT 'segments', segment_name, count(*)::DOUBLE FROM segment_snapshot GROUP BY segment_name
UNION ALL SELECT 'campaigns', 'total', count(*)::DOUBLE FROM campaign_log
UNION ALL SELECT 'campaigns', 'active', count(*) FILTER (WHERE status = 'active')::DOUBLE FROM campaign_log
UNION ALL SELECT 'campaigns', campaign_type, count(*)::DOUBLE FROM campaign_log GROUP BY campaign_type"""

CHANNELS_CTE = RULES_CTE + """,
ch AS (
  SELECT channel, channel_priority, channel_cost::DOUBLE AS channel_cost, speed, capability, max_frequency, send_time, window_minutes, retry_minutes
  FROM (VALUES ('email', 1, 0.01, 'fast', 'advanced', 2, '09:00', 240, [120, 360, 1440]),
               ('sms', 2, 0.05, 'instant', 'basic', 1, '12:00', 120, [60, 240, 1440]),
               ('push', 3, 0.001, 'instant', 'dynamic', 3, '18:00', 60, [30, 120, 360]))
       AS c(channel, channel_priority, channel_cost, speed, capability, max_frequency, send_time, window_minutes, retry_minutes)
),
var AS (
  SELECT s.campaign_id || '_' || c.channel AS campaign_id, s.campaign_id AS base_campaign_id, c.channel, c.channel_priority,
         c.channel_cost, c.max_frequency,
         CASE c.channel WHEN 'sms' THEN least(s.discount_pct * 1.2, 30.0) WHEN 'push' THEN greatest(s.discount_pct * 0.8, 5.0)
              ELSE s.discount_pct::DOUBLE END AS discount_pct,
         ['name', 'preferences'] AS personalization_fields,
         CASE c.speed WHEN 'instant' THEN '0-5 minutes' WHEN 'fast' THEN '5-30 minutes' ELSE '1-4 hours' END AS delivery_time,
         s.target_segment, s.customer_id, s.priority_score, s.min_purchase, c.send_time, c.window_minutes, c.retry_minutes
  FROM segc s CROSS JOIN ch c
),
ab AS (
  SELECT campaign_id, target_segment,
         ['control', 'variant_a', 'variant_b'][(row_number() OVER (PARTITION BY target_segment ORDER BY campaign_id) - 1) % 3 + 1] AS ab_variant,
         [0.33, 0.33, 0.34][(row_number() OVER (PARTITION BY target_segment ORDER BY campaign_id) - 1) % 3 + 1]::DOUBLE AS traffic_split,
         'segment_' || target_segment || '_test_20250101' AS ab_test_name
  FROM var
),
scored AS (
  SELECT v.*, 0.3 * priority_score + 0.2 / channel_cost + 0.2 * 0.8 + 0.3 *
           CASE regexp_extract(target_segment, '^(High|Medium|Low)[ -]', 1) WHEN 'High' THEN 1.0 WHEN 'Medium' THEN 0.7 WHEN 'Low' THEN 0.4 ELSE 0.5 END
           AS raw_score,
         CAST(CAST(channel_cost AS DECIMAL(18,4)) * CAST(1.2 AS DECIMAL(18,4)) AS DECIMAL(18,4)) AS cost
  FROM var v
),
port AS (
  SELECT * FROM (
    SELECT *, least(raw_score, 1.0) AS score,
           CAST(sum(cost) OVER (ORDER BY raw_score DESC, campaign_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,4)) AS cumulative_cost
    FROM scored
  ) WHERE cumulative_cost <= 10000
)"""

CHANNEL_VARIANTS_SQL = CHANNELS_CTE + """
SELECT campaign_id, base_campaign_id, channel, channel_priority, channel_cost, max_frequency, discount_pct, personalization_fields,
       delivery_time, target_segment FROM var"""
AB_ASSIGNMENT_SQL = CHANNELS_CTE + "\nSELECT * FROM ab"
CHANNEL_PORTFOLIO_SQL = CHANNELS_CTE + "\nSELECT campaign_id, channel, raw_score, score, cost, cumulative_cost FROM port"
DELIVERY_PLAN_SQL = CHANNELS_CTE + "\nSELECT campaign_id, channel, send_time, window_minutes, retry_minutes FROM port"
CHANNEL_ALLOCATION_SQL = CHANNELS_CTE + """
SELECT channel, count(*) AS variants, CAST(sum(cost) AS DECIMAL(18,4)) AS total_cost, count(*) / sum(count(*)) OVER () AS share
FROM port GROUP BY channel"""
PORTFOLIO_ROI_SQL = CHANNELS_CTE + """
SELECT coalesce(sum(min_purchase * 0.1 * CASE regexp_extract(target_segment, '^(High|Medium|Low)[ -]', 1) WHEN 'High' THEN 2.0
                    WHEN 'Medium' THEN 1.5 ELSE 1.0 END), 0)::DOUBLE AS revenue,
       coalesce(sum(cost), 0)::DOUBLE AS cost,
       CASE WHEN coalesce(sum(cost), 0) > 0 THEN (sum(min_purchase * 0.1 * CASE regexp_extract(target_segment, '^(High|Medium|Low)[ -]', 1)
                WHEN 'High' THEN 2.0 WHEN 'Medium' THEN 1.5 ELSE 1.0 END)::DOUBLE - sum(cost)::DOUBLE) / sum(cost)::DOUBLE ELSE 0 END AS roi
FROM port"""
MULTI_CHANNEL_PLAN_SQL = CHANNELS_CTE + """
SELECT p.campaign_id, p.customer_id, p.target_segment, p.channel, p.discount_pct, a.ab_variant, p.score, p.cost, p.send_time, p.retry_minutes
FROM port p JOIN ab a ON p.campaign_id = a.campaign_id"""

SEGMENT_CAMPAIGN_RUN_SQL = RULES_CTE + """
, scored AS (
  SELECT campaign_id, customer_id, campaign_type, target_segment, discount_pct * priority_score AS expected_roi,
         CAST(min_purchase * discount_pct / 100.0 AS DECIMAL(18,4)) AS campaign_cost FROM segc
)
SELECT campaign_id, customer_id, campaign_type, target_segment, expected_roi, campaign_cost, DATE '2025-01-06' AS scheduled_start,
       DATE '2025-02-05' AS scheduled_end, 'email' AS delivery_channel
FROM (SELECT *, sum(campaign_cost) OVER (ORDER BY expected_roi DESC, campaign_id ROWS UNBOUNDED PRECEDING) AS cum FROM scored)
WHERE cum <= 10000"""
