"""Jobs that follow customers over time: profile history, time line, campaign attribution, test results, purchase funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import experiments as X
from tillsight.operators import journeys as J
from tillsight.plans.common import campaign_log, clean_cust, clean_cust_cte, clean_tx, clean_tx_cte, raw_customers, snapshot
from tillsight.plans.streams import EVENTS_CTE
from tillsight.sources.tables import read_table
from tillsight.streaming.events import parse_events


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's profile with the files that started and ended it."""
    return J.customer_versions(raw_customers(spark, data_dir))


CUSTOMER_HISTORY_SQL = "WITH " + clean_cust_cte("lines", where="", more=", batch_file, line_no") + """
, changes AS (
  SELECT *, row(first_name, last_name, email, registration_date, age, gender, location) AS profile,
         lag(row(first_name, last_name, email, registration_date, age, gender, location)) OVER (PARTITION BY customer_id ORDER BY batch_file, line_no) AS before
  FROM lines
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name, email, registration_date, age, gender, location,
       batch_file AS valid_from, lead(batch_file) OVER w AS valid_to, lead(batch_file) OVER w IS NULL AS is_current
FROM changes WHERE profile IS DISTINCT FROM before
WINDOW w AS (PARTITION BY customer_id ORDER BY batch_file, line_no)
"""


def _distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the event feed, each text once with its first offset."""
    return read_table(spark, data_dir, "event_lines").groupBy("line").agg(F.min("offset").alias("offset"))


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's registration, campaigns, purchases and online events in one numbered time line."""
    campaigns = campaign_log(spark, data_dir).dropDuplicates(["campaign_id"])
    return J.customer_timeline(clean_cust(spark, data_dir), campaigns, clean_tx(spark, data_dir), parse_events(_distinct_lines(spark, data_dir)))


DISTINCT_EVENTS_CTE = EVENTS_CTE.replace("FROM event_lines", 'FROM (SELECT line, min("offset") AS "offset" FROM event_lines GROUP BY line)')

CUSTOMER_TIMELINE_SQL = DISTINCT_EVENTS_CTE + ",\n" + clean_tx_cte() + ",\n" + clean_cust_cte() + """
, t AS (
  SELECT customer_id, registration_date::TIMESTAMP AS happened_at, 0 AS k, 'registration' AS kind, customer_id AS source_id, NULL AS detail, NULL AS amount
  FROM clean_cust WHERE registration_date IS NOT NULL
  UNION ALL SELECT DISTINCT customer_id, created_date::TIMESTAMP, 1, 'campaign', campaign_id, campaign_type, NULL FROM campaign_log
  UNION ALL SELECT customer_id, transaction_date::TIMESTAMP, 2, 'purchase', transaction_id, merchant, amount FROM clean_tx
  UNION ALL SELECT customer_id, event_time, 3, 'event', "offset"::VARCHAR, event_type, NULL FROM ev
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY happened_at, k, source_id) AS seq, happened_at, kind, source_id, detail,
       CAST(amount AS DECIMAL(18,2)) AS amount
FROM t
"""


def _sent_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_log(spark, data_dir).where("status is null or lower(status) != 'draft'").dropDuplicates(["campaign_id"])


def ab_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion and revenue per segment and test variant, with the lift over the control and its p value.

    The log holds no test groups, so campaigns take turns in each segment.
    """
    segments = snapshot(spark, data_dir).select("customer_id", "segment_name")
    return X.evaluate_test(X.assign_variants(_sent_campaigns(spark, data_dir).join(segments, "customer_id", "left")), clean_tx(spark, data_dir))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """What campaigns brought in: each purchase is credited to the customer's latest campaign of the 30 days before."""
    sent = _sent_campaigns(spark, data_dir)
    return J.attribute_purchases(sent.withColumn("campaign_type", F.lower("campaign_type")), clean_tx(spark, data_dir))


CAMPAIGN_ATTRIBUTION_SQL = "WITH " + clean_tx_cte() + """
, sent AS (SELECT DISTINCT campaign_id, customer_id, lower(campaign_type) AS campaign_type, created_date FROM campaign_log WHERE coalesce(lower(status), '') != 'draft')
, credit AS (
  SELECT t.transaction_id, t.amount, s.campaign_id, s.campaign_type
  FROM clean_tx t LEFT JOIN sent s ON s.customer_id = t.customer_id AND t.transaction_date BETWEEN s.created_date AND s.created_date + 30
  QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY s.created_date DESC NULLS LAST, s.campaign_id DESC) = 1
)
, types AS (SELECT campaign_type, count(*) AS campaigns FROM sent GROUP BY 1 UNION ALL SELECT NULL, 0)
, credited AS (SELECT campaign_type, count(DISTINCT campaign_id) AS converted, count(*) AS transactions, sum(amount) AS revenue FROM credit GROUP BY 1)
SELECT t.campaign_type, campaigns, coalesce(converted, 0) AS converted, coalesce(transactions, 0) AS transactions,
       CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue, CASE WHEN campaigns > 0 THEN coalesce(converted, 0) / campaigns ELSE 0 END::DOUBLE AS conversion_rate
FROM types t LEFT JOIN credited c ON t.campaign_type IS NOT DISTINCT FROM c.campaign_type
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per stored segment on their way from a product view to a purchase; repeated lines count once."""
    return J.purchase_funnel(parse_events(_distinct_lines(spark, data_dir)), snapshot(spark, data_dir))


PURCHASE_FUNNEL_SQL = DISTINCT_EVENTS_CTE + """
, steps AS (
  SELECT e.customer_id, bool_or(e.event_type = 'product_view') AS viewed,
         bool_or(e.event_type = 'add_to_cart' AND e.event_time > v.t) AS carted
  FROM ev e LEFT JOIN (SELECT customer_id, min(event_time) AS t FROM ev WHERE event_type = 'product_view' GROUP BY 1) v USING (customer_id) GROUP BY 1
)
, buyers AS (
  SELECT DISTINCT p.customer_id FROM ev p JOIN (
    SELECT c.customer_id, min(c.event_time) AS t FROM ev c JOIN ev v ON v.customer_id = c.customer_id AND v.event_type = 'product_view' AND v.event_time < c.event_time
    WHERE c.event_type = 'add_to_cart' GROUP BY 1) c ON c.customer_id = p.customer_id AND p.event_time > c.t
  WHERE p.event_type = 'purchase'
)
, people AS (SELECT s.segment_name, count(*) AS customers, count(*) FILTER (WHERE viewed) AS viewed, count(*) FILTER (WHERE carted) AS carted, count(b.customer_id) AS bought
  FROM steps LEFT JOIN buyers b USING (customer_id) LEFT JOIN segment_snapshot s USING (customer_id) GROUP BY 1)
, spend AS (SELECT s.segment_name, avg(amount) AS mean FROM ev LEFT JOIN segment_snapshot s USING (customer_id) WHERE event_type = 'purchase' AND isfinite(amount) GROUP BY 1)
SELECT p.*, CASE WHEN viewed > 0 THEN carted / viewed ELSE 0 END::DOUBLE AS cart_rate, CASE WHEN carted > 0 THEN bought / carted ELSE 0 END::DOUBLE AS buy_rate,
       coalesce(mean, 0) AS avg_purchase
FROM people p LEFT JOIN spend s ON p.segment_name IS NOT DISTINCT FROM s.segment_name
"""
