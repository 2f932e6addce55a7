"""Dashboard reports over clean transactions, clean customers and stored segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import period_bounds
from tillsight.functions.numbers import amount_band, format_currency
from tillsight.functions.dates import age_years
from tillsight.operators import analytics as A
from tillsight.operators.features import customer_features
from tillsight.operators.skew import attach
from tillsight.plans.common import AS_OF, all_ctes, campaign_log, clean_cust, clean_cust_cte, clean_tx, clean_tx_cte, raw_customers, raw_purchases, snapshot
from tillsight.schemas import MONEY
from tillsight.session import materialize

CTE = "WITH " + clean_tx_cte() + ",\n" + clean_cust_cte()


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, tickets, customers, merchants, categories and share per stored segment."""
    return A.segment_revenue_report(clean_tx(spark, data_dir), snapshot(spark, data_dir))


SEGMENT_METRICS_SQL = CTE + """
SELECT s.segment_name, CAST(sum(t.amount) AS DECIMAL(18,2)) AS revenue, avg(t.amount::DOUBLE) AS avg_amount,
       count(*) AS transactions, count(DISTINCT t.customer_id) AS customers, count(DISTINCT t.merchant) AS merchants,
       count(DISTINCT t.category) AS categories,
       sum(t.amount)::DOUBLE / count(DISTINCT t.customer_id) AS revenue_per_customer,
       count(*) / count(DISTINCT t.customer_id) AS transactions_per_customer,
       100 * sum(t.amount)::DOUBLE / sum(sum(t.amount)) OVER ()::DOUBLE AS revenue_pct
FROM clean_tx t JOIN segment_snapshot s ON t.customer_id = s.customer_id
GROUP BY s.segment_name
"""


def revenue_trend(spark: SparkSession, data_dir: str, grain: str = "week") -> DataFrame:
    """Revenue, mean ticket, transactions, customers and merchants per calendar week (Monday start)."""
    return A.revenue_trend(clean_tx(spark, data_dir), grain)


REVENUE_TREND_SQL = CTE + """
SELECT date_trunc('week', transaction_date)::DATE AS period_start, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
       avg(amount::DOUBLE) AS avg_amount, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       count(DISTINCT merchant) AS merchants
FROM clean_tx GROUP BY 1
"""


def merchant_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, customers and month-over-month growth per merchant and month."""
    return A.merchant_trend(clean_tx(spark, data_dir))


MERCHANT_TREND_SQL = CTE + """, monthly AS (
  SELECT merchant, date_trunc('month', transaction_date)::DATE AS month_start, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
         count(DISTINCT customer_id) AS customers
  FROM clean_tx WHERE merchant IS NOT NULL GROUP BY ALL
)
SELECT m.*, coalesce(100 * (m.revenue::DOUBLE - p.revenue::DOUBLE) / p.revenue::DOUBLE, 0) AS growth_pct
FROM monthly m LEFT JOIN monthly p ON p.merchant = m.merchant AND p.month_start = m.month_start - INTERVAL 1 MONTH
"""


def location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and activity per customer location, ranked by revenue."""
    return A.location_metrics(clean_tx(spark, data_dir), clean_cust(spark, data_dir))


LOCATION_METRICS_SQL = CTE + """
SELECT location, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, avg(amount::DOUBLE) AS avg_amount, count(*) AS transactions,
       count(DISTINCT t.customer_id) AS customers, count(DISTINCT merchant) AS merchants,
       CAST(row_number() OVER (ORDER BY sum(amount) DESC, location) AS INTEGER) AS revenue_rank
FROM clean_tx t JOIN clean_cust c ON t.customer_id = c.customer_id
WHERE location IS NOT NULL GROUP BY location
"""


def seasonal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, transactions and customers by month, weekday and season."""
    return A.seasonal_patterns(clean_tx(spark, data_dir))


SEASONAL_PATTERNS_SQL = CTE + """
SELECT 'month' AS grouping, CAST(month(transaction_date) AS VARCHAR) AS bucket, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
       count(*) AS transactions, count(DISTINCT customer_id) AS customers FROM clean_tx GROUP BY 2
UNION ALL
SELECT 'weekday', CAST(isodow(transaction_date) - 1 AS VARCHAR), CAST(sum(amount) AS DECIMAL(18,2)), count(*), count(DISTINCT customer_id)
FROM clean_tx GROUP BY 2
UNION ALL
SELECT 'season', CASE WHEN month(transaction_date) IN (12, 1, 2) THEN 'Winter' WHEN month(transaction_date) IN (3, 4, 5) THEN 'Spring'
       WHEN month(transaction_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END, CAST(sum(amount) AS DECIMAL(18,2)), count(*),
       count(DISTINCT customer_id)
FROM clean_tx GROUP BY 2
"""


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and percent per stored segment."""
    return A.segment_distribution(snapshot(spark, data_dir))


SEGMENT_DISTRIBUTION_SQL = """
SELECT segment_name, count(*) AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM segment_snapshot GROUP BY segment_name
"""


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend distribution, ticket, frequency and recency per stored segment."""
    return A.segment_comparison(customer_features(clean_tx(spark, data_dir), AS_OF), snapshot(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer total spend in 20 equal-width bins."""
    return A.value_histogram(customer_features(clean_tx(spark, data_dir), AS_OF))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the stored customer, transaction, segment and campaign tables, in one job."""
    counts = [
        ("customers", clean_cust(spark, data_dir)),
        ("transactions", clean_tx(spark, data_dir)),
        ("customer_segments", snapshot(spark, data_dir)),
        ("campaigns", campaign_log(spark, data_dir)),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_COUNTS_SQL = CTE + """
SELECT 'customers' AS table_name, count(*) AS rows FROM clean_cust
UNION ALL SELECT 'transactions', count(*) FROM clean_tx
UNION ALL SELECT 'customer_segments', count(*) FROM segment_snapshot
UNION ALL SELECT 'campaigns', count(*) FROM campaign_log
"""


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, stored segment and spend totals for every clean customer."""
    return A.customer_summary(clean_cust(spark, data_dir), snapshot(spark, data_dir), clean_tx(spark, data_dir))


CUSTOMER_SUMMARY_SQL = CTE + """
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.location, s.segment_name,
       CAST(coalesce(t.total, 0) AS DECIMAL(18,2)) AS total_spent, coalesce(t.n, 0) AS transaction_count, t.avg_amount
FROM clean_cust c
LEFT JOIN segment_snapshot s ON c.customer_id = s.customer_id
LEFT JOIN (SELECT customer_id, sum(amount) AS total, count(*) AS n, avg(amount::DOUBLE) AS avg_amount FROM clean_tx GROUP BY 1) t
  ON c.customer_id = t.customer_id
"""


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, transactions, customers and the top five categories of all clean transactions."""
    return A.revenue_report(clean_tx(spark, data_dir))


REVENUE_REPORT_SQL = CTE + """
SELECT NULL::VARCHAR AS category, NULL::INTEGER AS category_rank, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
       count(*) AS transactions, count(DISTINCT customer_id) AS customers FROM clean_tx
UNION ALL
SELECT * FROM (
  SELECT category, CAST(row_number() OVER (ORDER BY sum(amount) DESC, category) AS INTEGER) AS category_rank,
         CAST(sum(amount) AS DECIMAL(18,2)), count(*), count(DISTINCT customer_id)
  FROM clean_tx GROUP BY category
) WHERE category_rank <= 5
"""


def customers_with_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers with their stored segment name (null when none)."""
    seg = snapshot(spark, data_dir).select("customer_id", "segment_name")
    return clean_cust(spark, data_dir).join(seg, "customer_id", "left")


CUSTOMERS_WITH_SEGMENT_SQL = CTE + """
SELECT c.*, s.segment_name FROM clean_cust c LEFT JOIN segment_snapshot s ON c.customer_id = s.customer_id
"""


def _with_customer(tx: DataFrame, customers: DataFrame, landed: DataFrame, values: list[str], all_rows: bool = False) -> DataFrame:
    """Transactions of the ``customers`` (one row each) with their ``values``; ``all_rows`` keeps those of others too.

    Landed lines per customer tell which ones are too large for one task.
    """
    lines = landed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_lines"))
    known = materialize(customers.join(lines, "customer_id").withColumn("_known", F.lit(True)))
    spread = F.concat(F.lit("row "), F.coalesce("transaction_id", F.lit("")))
    joined = attach(tx, known, "customer_id", "_lines", [*values, "_known"], spread)
    return (joined if all_rows else joined.where("_known")).drop("_known")


def enriched_transactions(spark: SparkSession, data_dir: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Clean transactions of known customers with names and stored segment, optionally in [start, end]."""
    tx = clean_tx(spark, data_dir)
    if start is not None and end is not None:
        tx = tx.where(F.col("transaction_date").between(F.lit(start), F.lit(end)))
    names = clean_cust(spark, data_dir).select("customer_id", "first_name", "last_name")
    seg = snapshot(spark, data_dir).select("customer_id", "segment_name")
    return _with_customer(tx, names.join(seg, "customer_id", "left"), raw_purchases(spark, data_dir), ["first_name", "last_name", "segment_name"]).select(
        "transaction_id", "customer_id", "transaction_date", "amount", "category", "subcategory", "merchant",
        "payment_method", "first_name", "last_name", "segment_name",
    )


def transactions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions of the second half of 2024 with customer names and stored segment."""
    return enriched_transactions(spark, data_dir, dt.date(2024, 7, 1), dt.date(2024, 12, 31))


TRANSACTIONS_ENRICHED_SQL = CTE + """
SELECT t.*, c.first_name, c.last_name, s.segment_name
FROM clean_tx t JOIN clean_cust c ON t.customer_id = c.customer_id
LEFT JOIN segment_snapshot s ON t.customer_id = s.customer_id
WHERE t.transaction_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
"""


def campaigns_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored campaigns of known customers with name and e-mail, newest first."""
    names = clean_cust(spark, data_dir).select("customer_id", "first_name", "last_name", "email")
    return campaign_log(spark, data_dir).join(names, "customer_id").select(
        "campaign_id", "customer_id", "campaign_type", "offer_description", "discount_amount", "created_date",
        "status", "first_name", "last_name", "email",
    )


CAMPAIGNS_WITH_CUSTOMER_SQL = CTE + """
SELECT g.*, c.first_name, c.last_name, c.email FROM campaign_log g JOIN clean_cust c ON g.customer_id = c.customer_id
"""


DEFAULT_MEMBER_SEGMENTS = ("High-Value-Frequent-Active", "Medium-Value-Regular-Active")


def segment_members(spark: SparkSession, data_dir: str, segments=DEFAULT_MEMBER_SEGMENTS) -> DataFrame:
    """Customer features of the customers in the chosen stored segments."""
    seg = snapshot(spark, data_dir).where(F.col("segment_name").isin(list(segments))).select("customer_id", "segment_name")
    feats = customer_features(clean_tx(spark, data_dir), AS_OF)
    return feats.join(seg, "customer_id").select("customer_id", "segment_name", "total_spent", "transaction_count", "recency_days")


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline dashboard numbers."""
    return A.overview_metrics(clean_tx(spark, data_dir), clean_cust(spark, data_dir), snapshot(spark, data_dir))


OVERVIEW_METRICS_SQL = CTE + """
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total_revenue, count(*) AS transactions,
       coalesce(avg(amount::DOUBLE), 0) AS avg_transaction, count(DISTINCT customer_id) AS customers,
       count(DISTINCT merchant) AS merchants, count(DISTINCT category) AS categories,
       CASE WHEN count(*) > 0 THEN (SELECT count(DISTINCT segment_name) FROM segment_snapshot WHERE customer_id IN (SELECT customer_id FROM clean_cust)) ELSE 0 END AS segments,
       CASE WHEN count(*) > 0 THEN (SELECT count(*) FROM clean_cust) ELSE 0 END AS customer_count,
       CAST(coalesce(max(transaction_date) - min(transaction_date) + 1, 0) AS INTEGER) AS date_span_days
FROM clean_tx
"""


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 30 days against the 30 days before, per metric."""
    return A.period_comparison(clean_tx(spark, data_dir), AS_OF, 30)


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of the fourth quarter of 2024 against the 92 days before."""
    return A.kpis(clean_tx(spark, data_dir), dt.date(2024, 10, 1), dt.date(2024, 12, 31))


KPIS_SQL = CTE + """
SELECT CAST(coalesce(sum(amount) FILTER (WHERE transaction_date >= DATE '2024-10-01'), 0) AS DECIMAL(18,2)) AS revenue,
       count(*) FILTER (WHERE transaction_date >= DATE '2024-10-01') AS transactions,
       count(DISTINCT customer_id) FILTER (WHERE transaction_date >= DATE '2024-10-01') AS customers,
       coalesce(avg(amount::DOUBLE) FILTER (WHERE transaction_date >= DATE '2024-10-01'), 0) AS avg_amount,
       CASE WHEN coalesce(sum(amount) FILTER (WHERE transaction_date < DATE '2024-10-01'), 0) > 0 THEN
         100 * (coalesce(sum(amount) FILTER (WHERE transaction_date >= DATE '2024-10-01'), 0)
              - sum(amount) FILTER (WHERE transaction_date < DATE '2024-10-01'))::DOUBLE
         / (sum(amount) FILTER (WHERE transaction_date < DATE '2024-10-01'))::DOUBLE ELSE 0 END AS revenue_change_pct,
       CASE WHEN count(*) FILTER (WHERE transaction_date < DATE '2024-10-01') > 0 THEN
         100.0 * (count(*) FILTER (WHERE transaction_date >= DATE '2024-10-01') - count(*) FILTER (WHERE transaction_date < DATE '2024-10-01'))
         / count(*) FILTER (WHERE transaction_date < DATE '2024-10-01') ELSE 0 END AS transactions_change_pct
FROM clean_tx WHERE transaction_date BETWEEN DATE '2024-10-01' - INTERVAL 92 DAY AND DATE '2024-12-31'
"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest clean revenue."""
    return A.top_customers(clean_tx(spark, data_dir), clean_cust(spark, data_dir), 10)


TOP_CUSTOMERS_SQL = CTE + """
SELECT CAST(t.rank AS INTEGER) AS rank, t.customer_id, t.revenue, t.transactions, c.first_name, c.last_name, c.email
FROM (SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*) AS transactions,
             row_number() OVER (ORDER BY sum(amount) DESC, customer_id) AS rank FROM clean_tx GROUP BY 1) t
LEFT JOIN clean_cust c ON t.customer_id = c.customer_id WHERE t.rank <= 10
"""


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants with the highest clean revenue."""
    return A.top_by_revenue(clean_tx(spark, data_dir), "merchant", 10)


TOP_MERCHANTS_SQL = CTE + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY sum(amount) DESC, merchant) AS INTEGER) AS rank, merchant,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*) AS transactions, count(DISTINCT customer_id) AS customers
FROM clean_tx WHERE merchant IS NOT NULL GROUP BY merchant) WHERE rank <= 10
"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """All categories ranked by clean revenue."""
    return A.top_by_revenue(clean_tx(spark, data_dir), "category", None)


TOP_CATEGORIES_SQL = CTE + """
SELECT CAST(row_number() OVER (ORDER BY sum(amount) DESC, category) AS INTEGER) AS rank, category,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*) AS transactions, count(DISTINCT customer_id) AS customers
FROM clean_tx GROUP BY category
"""


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 50 latest clean transactions."""
    return A.recent_transactions(clean_tx(spark, data_dir), 50)


RECENT_TRANSACTIONS_SQL = CTE + """
SELECT * FROM (
  SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC, transaction_id DESC) AS INTEGER) AS recency_rank,
         transaction_id, transaction_date, amount, category, merchant FROM clean_tx
) WHERE recency_rank <= 50
"""


def customer_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred clean customers by id."""
    return (
        clean_cust(spark, data_dir)
        .select("customer_id", "first_name", "last_name", "email", "location")
        .orderBy("customer_id")
        .limit(100)
    )


CUSTOMER_LISTING_SQL = CTE + """
SELECT customer_id, first_name, last_name, email, location FROM clean_cust ORDER BY customer_id LIMIT 100
"""


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values offered in the dashboard filters."""
    return A.facet_values(clean_tx(spark, data_dir), snapshot(spark, data_dir))


FACET_VALUES_SQL = CTE + """
SELECT DISTINCT 'category' AS facet, category AS value FROM clean_tx WHERE category IS NOT NULL
UNION SELECT DISTINCT 'merchant', merchant FROM clean_tx WHERE merchant IS NOT NULL
UNION SELECT DISTINCT 'payment_method', payment_method FROM clean_tx WHERE payment_method IS NOT NULL
UNION SELECT DISTINCT 'segment', segment_name FROM segment_snapshot WHERE segment_name IS NOT NULL
"""


def filtered_transactions(spark: SparkSession, data_dir: str, start=None, end=None, categories=(), segments=()) -> DataFrame:
    """Clean transactions by inclusive date range, category list and stored segment list (empty = no filter)."""
    tx = clean_tx(spark, data_dir)
    if start is not None:
        tx = tx.where(F.col("transaction_date") >= F.lit(start))
    if end is not None:
        tx = tx.where(F.col("transaction_date") <= F.lit(end))
    if categories:
        tx = tx.where(F.col("category").isin(list(categories)))
    seg = snapshot(spark, data_dir).select("customer_id", "segment_name")
    chosen = seg.where(F.col("segment_name").isin(list(segments))) if segments else seg
    return _with_customer(tx, chosen, raw_purchases(spark, data_dir), ["segment_name"], all_rows=not segments)


def filter_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groceries and Travel purchases of two stored segments in the first quarter of 2024."""
    out = filtered_transactions(
        spark, data_dir, dt.date(2024, 1, 1), dt.date(2024, 3, 31), ["Groceries", "Travel"],
        ["Medium-Value-Regular-Active", "Low-Value-Rare-Inactive"],
    )
    return out.select("transaction_id", "customer_id", "transaction_date", "amount", "category", "subcategory", "merchant", "payment_method", "segment_name")


FILTER_TRANSACTIONS_SQL = CTE + """
SELECT t.*, s.segment_name FROM clean_tx t JOIN segment_snapshot s ON t.customer_id = s.customer_id
WHERE t.transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' AND t.category IN ('Groceries', 'Travel')
  AND s.segment_name IN ('Medium-Value-Regular-Active', 'Low-Value-Rare-Inactive')
"""


def filter_advanced(spark: SparkSession, data_dir: str, low=20, high=200, payment_methods=("Credit Card", "Mobile Wallet"), merchants=(), customers=()) -> DataFrame:
    """Clean transactions by inclusive amount bounds and merchant, customer and payment lists."""
    tx = clean_tx(spark, data_dir)
    if low is not None:
        tx = tx.where(F.col("amount") >= F.lit(low))
    if high is not None:
        tx = tx.where(F.col("amount") <= F.lit(high))
    for col, values in (("payment_method", payment_methods), ("merchant", merchants), ("customer_id", customers)):
        if values:
            tx = tx.where(F.col(col).isin(list(values)))
    return tx


FILTER_ADVANCED_SQL = CTE + """
SELECT * FROM clean_tx WHERE amount BETWEEN 20 AND 200 AND payment_method IN ('Credit Card', 'Mobile Wallet')
"""


def search_customers(spark: SparkSession, data_dir: str, pattern: str = "^ka|zö") -> DataFrame:
    """Clean customers whose id, first or last name matches a case-insensitive pattern."""
    rx = "(?iu)" + pattern
    cust = clean_cust(spark, data_dir)
    hit = F.lit(False)
    for c in ("customer_id", "first_name", "last_name"):
        hit = hit | F.coalesce(F.col(c).rlike(rx), F.lit(False))
    return cust.where(hit)


SEARCH_CUSTOMERS_SQL = CTE + """
SELECT * FROM clean_cust WHERE regexp_matches(customer_id, '(?i)^ka|zö') OR regexp_matches(first_name, '(?i)^ka|zö')
   OR regexp_matches(last_name, '(?i)^ka|zö')
"""


def amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size band of every clean transaction amount."""
    return clean_tx(spark, data_dir).select("transaction_id", "amount", amount_band("amount").alias("band"))


AMOUNT_BANDS_SQL = CTE + """
SELECT transaction_id, amount, CASE WHEN amount < 10 THEN 'Small' WHEN amount < 50 THEN 'Medium' WHEN amount < 200 THEN 'Large'
       ELSE 'Very Large' END AS band FROM clean_tx
"""

# Seasonal uplift factors of January..December.
MONTH_FACTORS = (0.8, 0.9, 1.0, 1.1, 1.0, 1.2, 1.3, 1.2, 1.0, 1.1, 1.2, 1.3)


def seasonal_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean amount scaled by its month factor, rounded to cents."""
    tx = clean_tx(spark, data_dir)
    factor = F.element_at(F.array(*[F.lit(f) for f in MONTH_FACTORS]), F.month("transaction_date"))
    return tx.select("transaction_id", "transaction_date", "amount", (F.rint(F.col("amount").cast("double") * factor * 100) / 100).alias("adjusted_amount"))


SEASONAL_UPLIFT_SQL = CTE + """
SELECT transaction_id, transaction_date, amount,
       round_even(amount::DOUBLE * [0.8, 0.9, 1.0, 1.1, 1.0, 1.2, 1.3, 1.2, 1.0, 1.1, 1.2, 1.3][month(transaction_date)] * 100, 0) / 100 AS adjusted_amount
FROM clean_tx
"""


def period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue inside each named look-back period."""
    return A.period_rows(clean_tx(spark, data_dir), AS_OF)


def spend_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer total spend printed as dollars with thousands separators."""
    f = customer_features(clean_tx(spark, data_dir), AS_OF)
    return f.select("customer_id", "total_spent", format_currency("total_spent").alias("spend_text"))


def registration_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed years since registration of each clean customer."""
    c = clean_cust(spark, data_dir).where(F.col("registration_date").isNotNull())
    return c.select("customer_id", "registration_date", age_years("registration_date", AS_OF).alias("tenure_years"))


REGISTRATION_TENURE_SQL = CTE + """
SELECT customer_id, registration_date,
       CAST(2025 - year(registration_date) - CASE WHEN (1, 1) < (month(registration_date), day(registration_date)) THEN 1 ELSE 0 END AS INTEGER) AS tenure_years
FROM clean_cust WHERE registration_date IS NOT NULL
"""


FEATURE_CTES = all_ctes()

PERIOD_COMPARISON_SQL = CTE + """
, m AS (
  SELECT coalesce(sum(amount) FILTER (WHERE transaction_date BETWEEN DATE '2024-12-02' AND DATE '2025-01-01'), 0)::DOUBLE AS rc,
         coalesce(sum(amount) FILTER (WHERE transaction_date >= DATE '2024-11-02' AND transaction_date < DATE '2024-12-02'), 0)::DOUBLE AS rp,
         count(*) FILTER (WHERE transaction_date BETWEEN DATE '2024-12-02' AND DATE '2025-01-01')::DOUBLE AS nc,
         count(*) FILTER (WHERE transaction_date >= DATE '2024-11-02' AND transaction_date < DATE '2024-12-02')::DOUBLE AS np,
         count(DISTINCT customer_id) FILTER (WHERE transaction_date BETWEEN DATE '2024-12-02' AND DATE '2025-01-01')::DOUBLE AS cc,
         count(DISTINCT customer_id) FILTER (WHERE transaction_date >= DATE '2024-11-02' AND transaction_date < DATE '2024-12-02')::DOUBLE AS cp
  FROM clean_tx
), v AS (
  SELECT 'revenue' AS metric, rc AS current_value, rp AS previous_value FROM m
  UNION ALL SELECT 'transactions', nc, np FROM m
  UNION ALL SELECT 'customers', cc, cp FROM m
  UNION ALL SELECT 'avg_amount', CASE WHEN nc > 0 THEN rc / nc ELSE 0 END, CASE WHEN np > 0 THEN rp / np ELSE 0 END FROM m
)
SELECT metric, current_value, previous_value,
       CASE WHEN previous_value > 0 THEN 100 * (current_value - previous_value) / previous_value ELSE 0 END AS pct_change FROM v
"""

PERIOD_ROWS_SQL = CTE + """
, p AS (SELECT * FROM (VALUES ('7d', 7), ('30d', 30), ('90d', 90), ('1y', 365), ('other', 30)) AS p(period, days))
SELECT p.period, DATE '2025-01-01' - p.days::INTEGER AS start_date, DATE '2025-01-01' AS end_date, count(t.transaction_id) AS transactions,
       CAST(coalesce(sum(t.amount), 0) AS DECIMAL(18,2)) AS revenue
FROM p LEFT JOIN clean_tx t ON t.transaction_date BETWEEN DATE '2025-01-01' - p.days::INTEGER AND DATE '2025-01-01'
GROUP BY p.period, p.days
"""

SEGMENT_COMPARISON_SQL = FEATURE_CTES + """
SELECT s.segment_name, avg(total_spent) AS mean_spend, quantile_cont(total_spent, 0.5) AS median_spend,
       quantile_cont(total_spent, 0.25) AS spend_p25, quantile_cont(total_spent, 0.75) AS spend_p75,
       round_even(avg(avg_transaction_amount) * 100, 0) / 100 AS mean_ticket, round_even(avg(transaction_count) * 100, 0) / 100 AS mean_count,
       round_even(avg(recency_days) * 100, 0) / 100 AS mean_recency, sum(total_spent) AS total_spend,
       sum(transaction_count) AS total_transactions, count(*) AS customers
FROM feats f JOIN segment_snapshot s ON f.customer_id = s.customer_id GROUP BY s.segment_name
"""

VALUE_HISTOGRAM_SQL = FEATURE_CTES + """
, b AS (SELECT min(total_spent) AS lo, max(total_spent) AS hi FROM feats)
, binned AS (
  SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((total_spent - lo) / ((hi - lo) / 20)) + 1, 20) END AS INTEGER) AS bin
  FROM feats, b
)
SELECT r.bin, lo + (r.bin - 1) * (hi - lo) / 20 AS bin_start, lo + (r.bin - 1) * (hi - lo) / 20 + (hi - lo) / 20 AS bin_end,
       count(binned.bin) AS customers
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)) r CROSS JOIN b LEFT JOIN binned ON binned.bin = r.bin
GROUP BY r.bin, lo, hi
"""

SEGMENT_MEMBERS_SQL = FEATURE_CTES + """
SELECT f.customer_id, s.segment_name, f.total_spent, f.transaction_count, f.recency_days
FROM feats f JOIN segment_snapshot s ON f.customer_id = s.customer_id
WHERE s.segment_name IN ('High-Value-Frequent-Active', 'Medium-Value-Regular-Active')
"""


SPEND_DISPLAY_SQL = FEATURE_CTES + """
SELECT customer_id, total_spent, '$' || format('{:,.2f}', total_spent) AS spend_text FROM feats
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts by first purchase: active customers, revenue and retention by months since."""
    return A.cohort_retention(clean_tx(spark, data_dir))


COHORT_RETENTION_SQL = CTE + """
, act AS (SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month, sum(amount) AS rev FROM clean_tx GROUP BY 1, 2)
, fst AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY 1)
, g AS (
  SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, a.month) AS INTEGER) AS months_since, count(*) AS customers,
         CAST(sum(a.rev) AS DECIMAL(18,2)) AS revenue
  FROM act a JOIN fst f ON a.customer_id = f.customer_id GROUP BY 1, 2
)
SELECT g.cohort_month, g.months_since, g.customers, g.revenue, g.customers / s.customers AS retention
FROM g JOIN (SELECT cohort_month, customers FROM g WHERE months_since = 0) s ON g.cohort_month = s.cohort_month
"""
