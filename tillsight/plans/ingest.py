"""Loading jobs: clean tables, ingest reports, quality checks and cleaned views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.text import normalize_label, valid_email
from tillsight.operators import cleaning as C
from tillsight.operators import features as FE
from tillsight.operators import quality as Q
from tillsight.plans.common import AS_OF, clean_cust, clean_cust_cte, clean_tx, clean_tx_cte, raw_customers, raw_purchases, sql_norm
from tillsight.schemas import REQUIRED_CUSTOMER_COLUMNS, REQUIRED_TRANSACTION_COLUMNS
from tillsight.session import run_dir, store_dir
from tillsight.sources.store import replace_table
from tillsight.sources.tables import require_columns

CTE = "WITH " + clean_tx_cte() + ",\n" + clean_cust_cte()


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, valid, normalised transactions as of 2025-01-01."""
    return clean_tx(spark, data_dir)


CLEAN_TRANSACTIONS_SQL = CTE + "\nSELECT * FROM clean_tx"


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, tidied customers; invalid e-mails and ages nulled."""
    return clean_cust(spark, data_dir)


CLEAN_CUSTOMERS_SQL = CTE + "\nSELECT * FROM clean_cust"


def transaction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed purchase files into the clean table with a quarantine and a per-file report.

    Lines are classified once and staged; the clean table (partitioned by
    month), the quarantine of rejected lines with their reason and the
    report are all read from that staged copy.
    """
    raw = require_columns(raw_purchases(spark, data_dir), REQUIRED_TRANSACTION_COLUMNS, "purchase lines")
    staged_path = run_dir(spark, "transaction-ingest")
    C.classify_purchase_lines(raw, AS_OF).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    store = store_dir(spark, "transactions")
    kept = staged.where(F.col("reject_reason").isNull()).select(*C.TRANSACTION_COLUMNS)
    replace_table(kept.withColumn("month", F.date_format("transaction_date", "yyyy-MM")), f"{store}/clean", ["month"])
    rejected = staged.where(F.col("reject_reason").isNotNull()).select(
        "transaction_id", "customer_id", "raw_transaction_date", "raw_amount", "batch_file", "line_no", "reject_reason"
    )
    replace_table(rejected, f"{store}/quarantine")
    return C.load_report(staged)


TRANSACTION_INGEST_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_file, line_no) AS rn,
         CASE WHEN regexp_full_match(transaction_date, '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?')
              THEN try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE END AS d
  FROM purchase_txns
), why AS (
  SELECT batch_file, CASE WHEN rn > 1 THEN 'duplicate'
    WHEN amount IS NULL OR isnan(amount) OR amount <= 0 THEN 'bad_amount'
    WHEN d IS NULL OR d > DATE '2025-01-01' THEN 'bad_date'
    WHEN customer_id IS NULL OR category IS NULL OR trim(category) IS NULL THEN 'missing_field' END AS reason
  FROM ranked
)
SELECT batch_file, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded,
       count(*) FILTER (WHERE reason = 'duplicate') AS duplicate, count(*) FILTER (WHERE reason = 'bad_amount') AS bad_amount,
       count(*) FILTER (WHERE reason = 'bad_date') AS bad_date, count(*) FILTER (WHERE reason = 'missing_field') AS missing_field
FROM why GROUP BY batch_file
"""


def customer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the clean customer table and report per file what was deduplicated or nulled."""
    raw = require_columns(raw_customers(spark, data_dir), REQUIRED_CUSTOMER_COLUMNS, "customer records")
    replace_table(C.clean_customers(raw), store_dir(spark, "customers") + "/clean")
    return C.customer_load_report(raw).select("batch_file", "rows_read", "duplicate", "rows_loaded", "emails_nulled", "ages_nulled")


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the named data rules over all landed purchase lines."""
    return Q.count_violations(raw_purchases(spark, data_dir), Q.purchase_line_rules(AS_OF))


RULE_VIOLATIONS_SQL = """
WITH p AS (SELECT *, CASE WHEN regexp_full_match(transaction_date, '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?')
              THEN try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE END AS d FROM purchase_txns)
SELECT 'transaction_id_format' AS rule, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(transaction_id, '[A-Z0-9_]+'), false)) AS violations, count(*) AS rows FROM p
UNION ALL SELECT 'customer_id_format', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(customer_id, '[A-Z0-9_]+'), false)), count(*) FROM p
UNION ALL SELECT 'amount_positive', count(*) FILTER (WHERE NOT coalesce(amount > 0 AND NOT isnan(amount), false)), count(*) FROM p
UNION ALL SELECT 'date_in_range', count(*) FILTER (WHERE NOT coalesce(d BETWEEN DATE '2023-01-01' AND DATE '2025-01-01', false)), count(*) FROM p
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality profile of the landed purchase lines."""
    return Q.quality_report(raw_purchases(spark, data_dir), AS_OF)


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean amounts outside the interquartile fences."""
    return Q.iqr_flags(clean_tx(spark, data_dir)).select("transaction_id", "amount", "is_outlier")


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean amounts more than three population deviations from the mean."""
    return Q.zscore_flags(clean_tx(spark, data_dir)).select("transaction_id", "amount", "is_outlier")


OUTLIERS_ZSCORE_SQL = CTE + """
SELECT transaction_id, amount, coalesce(CASE WHEN s > 0 THEN abs(amount::DOUBLE - m) / s > 3 ELSE false END, false) AS is_outlier
FROM clean_tx, (SELECT avg(amount::DOUBLE) AS m, stddev_pop(amount::DOUBLE) AS s FROM clean_tx)
"""

OUTLIERS_IQR_SQL = CTE + """
, ranked AS (SELECT amount, row_number() OVER (ORDER BY amount) - 1 AS r, count(*) OVER () AS n FROM clean_tx)
, q AS (SELECT max(amount) FILTER (WHERE r = floor(0.25 * (n - 1)))::DOUBLE AS q1,
               max(amount) FILTER (WHERE r = floor(0.75 * (n - 1)))::DOUBLE AS q3 FROM ranked)
, z AS (SELECT avg(amount::DOUBLE) AS m, stddev_pop(amount::DOUBLE) AS s FROM clean_tx)
SELECT transaction_id, amount,
       CASE WHEN q3 - q1 = 0 THEN coalesce(CASE WHEN s > 0 THEN abs(amount::DOUBLE - m) / s > 3 ELSE false END, false)
            ELSE amount::DOUBLE < q1 - 1.5 * (q3 - q1) OR amount::DOUBLE > q3 + 1.5 * (q3 - q1) END AS is_outlier
FROM clean_tx, q, z
"""


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed customer rows with registration_date as a timestamp and age as a number."""
    return C.coerce_customer_types(raw_customers(spark, data_dir))


def merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw merchant spelling with its normalised form."""
    raw = raw_purchases(spark, data_dir).select(F.col("merchant").alias("raw_merchant")).where(F.col("raw_merchant").isNotNull()).distinct()
    return raw.select("raw_merchant", normalize_label("raw_merchant").alias("merchant"))


MERCHANT_NAMES_SQL = f"""
SELECT raw_merchant, {sql_norm('raw_merchant')} AS merchant
FROM (SELECT DISTINCT merchant AS raw_merchant FROM purchase_txns WHERE merchant IS NOT NULL)
"""


def email_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw e-mail text (null included) marked valid or invalid."""
    e = raw_customers(spark, data_dir).select("email").distinct()
    return e.select("email", valid_email("email").alias("is_valid"))


EMAIL_CHECK_SQL = r"""
SELECT email, coalesce(regexp_matches(email, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$'), false) AS is_valid
FROM (SELECT DISTINCT email FROM customer_records)
"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per customer of clean transactions."""
    return FE.customer_features(clean_tx(spark, data_dir), AS_OF)


CUSTOMER_FEATURES_SQL = CTE + """
SELECT customer_id, sum(amount)::DOUBLE AS total_spent, round_even(sum(amount)::DOUBLE / count(*) * 100, 0) / 100 AS avg_transaction_amount,
       count(*) AS transaction_count, round_even(stddev_samp(amount::DOUBLE) * 100, 0) / 100 AS spending_std,
       min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction,
       arg_min(category, (-cnt, category)) AS primary_category, count(DISTINCT merchant) AS unique_merchants,
       CAST(max(transaction_date) - min(transaction_date) AS INTEGER) AS customer_lifetime_days,
       sum(amount)::DOUBLE / greatest(1.0, (max(transaction_date) - min(transaction_date)) / 30.0) AS avg_monthly_spend,
       count(*) / greatest(1, max(transaction_date) - min(transaction_date)) AS transaction_frequency,
       CAST(DATE '2025-01-01' - max(transaction_date) AS INTEGER) AS recency_days
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, category) AS cnt FROM clean_tx)
GROUP BY customer_id
"""


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded per-customer spend features for clustering."""
    return FE.basic_features(clean_tx(spark, data_dir), AS_OF)


BASIC_FEATURES_SQL = CTE + """
SELECT customer_id, sum(amount)::DOUBLE AS total_spent, sum(amount)::DOUBLE / count(*) AS avg_transaction_amount,
       count(*) AS transaction_count, min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction,
       CAST(max(transaction_date) - min(transaction_date) AS INTEGER) AS customer_lifetime_days,
       sum(amount)::DOUBLE / (greatest(1, max(transaction_date) - min(transaction_date)) / 30.0) AS avg_monthly_spend,
       count(*) / greatest(1, max(transaction_date) - min(transaction_date)) AS transaction_frequency,
       CAST(DATE '2025-01-01' - max(transaction_date) AS INTEGER) AS recency_days, count(DISTINCT merchant) AS unique_merchants
FROM clean_tx GROUP BY customer_id
"""


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical lifetime value per customer."""
    return FE.lifetime_value(clean_tx(spark, data_dir), AS_OF)


LIFETIME_VALUE_SQL = CTE + """
SELECT customer_id, sum(amount)::DOUBLE AS total_spent, sum(amount)::DOUBLE / count(*) AS avg_transaction_amount,
       count(*) AS transaction_count, min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction,
       CAST(max(transaction_date) - min(transaction_date) AS INTEGER) AS customer_lifetime_days,
       sum(amount)::DOUBLE / greatest(1.0, (max(transaction_date) - min(transaction_date)) / 30.0) AS avg_monthly_spend,
       count(*) / greatest(1, max(transaction_date) - min(transaction_date)) AS transaction_frequency,
       CAST(DATE '2025-01-01' - max(transaction_date) AS INTEGER) AS recency_days
FROM clean_tx GROUP BY customer_id
"""


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's share of spend per category."""
    return FE.interaction_matrix(clean_tx(spark, data_dir))


INTERACTION_MATRIX_SQL = CTE + """
SELECT customer_id, category, sum(amount)::DOUBLE / sum(sum(amount)) OVER (PARTITION BY customer_id)::DOUBLE AS share
FROM clean_tx GROUP BY customer_id, category
"""


def behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category breadth, seasonal mix, weekend share and monthly trend per customer."""
    return FE.behavior_features(clean_tx(spark, data_dir))


QUALITY_REPORT_SQL = r"""
WITH p AS (SELECT *, CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN try_strptime(substr(transaction_date, 1, 10), '%Y-%m-%d')::DATE END AS d FROM purchase_txns)
SELECT 'total_records' AS metric, NULL::VARCHAR AS column_name, count(*) AS value FROM p
UNION ALL SELECT 'null_count', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM p
UNION ALL SELECT 'null_count', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM p
UNION ALL SELECT 'null_count', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM p
UNION ALL SELECT 'null_count', 'amount', count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) FROM p
UNION ALL SELECT 'null_count', 'category', count(*) FILTER (WHERE category IS NULL) FROM p
UNION ALL SELECT 'null_count', 'subcategory', count(*) FILTER (WHERE subcategory IS NULL) FROM p
UNION ALL SELECT 'null_count', 'merchant', count(*) FILTER (WHERE merchant IS NULL) FROM p
UNION ALL SELECT 'null_count', 'payment_method', count(*) FILTER (WHERE payment_method IS NULL) FROM p
UNION ALL SELECT 'null_count', 'batch_file', count(*) FILTER (WHERE batch_file IS NULL) FROM p
UNION ALL SELECT 'null_count', 'line_no', count(*) FILTER (WHERE line_no IS NULL) FROM p
UNION ALL SELECT 'duplicate_records', NULL, (SELECT count(*) FROM purchase_txns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_txns))
UNION ALL SELECT 'negative_amounts', 'amount', count(*) FILTER (WHERE amount < 0 AND NOT isnan(amount)) FROM p
UNION ALL SELECT 'zero_amounts', 'amount', count(*) FILTER (WHERE amount = 0) FROM p
UNION ALL SELECT 'future_dates', 'transaction_date', count(*) FILTER (WHERE d > DATE '2025-01-01') FROM p
"""


COERCE_TYPES_SQL = r"""
SELECT customer_id, first_name, last_name, email,
       CASE WHEN regexp_full_match(registration_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(registration_date, '%Y-%m-%d')
            WHEN regexp_full_match(registration_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(registration_date, '%Y-%m-%d %H:%M:%S')
       END AS registration_date,
       TRY_CAST(regexp_replace(age, '^[\t\n\v\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\v\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) AS age,
       gender, location, batch_file, line_no
FROM customer_records
"""


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide per-customer spend shares, one category_pct_<name> column per category."""
    return FE.category_shares(clean_tx(spark, data_dir))

CUSTOMER_INGEST_SQL = r"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_file, line_no) AS rn,
         regexp_replace(email, '^[\t\n\v\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\v\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS e,
         TRY_CAST(regexp_replace(age, '^[\t\n\v\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\v\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) AS a
  FROM customer_records
)
SELECT batch_file, count(*) AS rows_read, count(*) FILTER (WHERE rn > 1) AS duplicate, count(*) FILTER (WHERE rn = 1) AS rows_loaded,
       count(*) FILTER (WHERE rn = 1 AND email IS NOT NULL AND NOT coalesce(regexp_matches(e, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$'), false)) AS emails_nulled,
       count(*) FILTER (WHERE rn = 1 AND age IS NOT NULL AND NOT coalesce(a = floor(a) AND a BETWEEN 18 AND 100, false)) AS ages_nulled
FROM r GROUP BY batch_file
"""

BEHAVIOR_FEATURES_SQL = CTE + """
, b AS (
  SELECT customer_id, count(DISTINCT category) AS categories, sum(amount)::DOUBLE AS total,
         coalesce(sum(amount) FILTER (WHERE month(transaction_date) IN (12, 1, 2)), 0)::DOUBLE AS w,
         coalesce(sum(amount) FILTER (WHERE month(transaction_date) IN (3, 4, 5)), 0)::DOUBLE AS sp,
         coalesce(sum(amount) FILTER (WHERE month(transaction_date) IN (6, 7, 8)), 0)::DOUBLE AS su,
         coalesce(sum(amount) FILTER (WHERE month(transaction_date) IN (9, 10, 11)), 0)::DOUBLE AS fa,
         coalesce(sum(amount) FILTER (WHERE isodow(transaction_date) <= 5), 0)::DOUBLE AS weekday_spend,
         coalesce(sum(amount) FILTER (WHERE isodow(transaction_date) >= 6), 0)::DOUBLE AS weekend_spend,
         min(year(transaction_date) * 12 + month(transaction_date)) AS m0, max(year(transaction_date) * 12 + month(transaction_date)) AS m1
  FROM clean_tx GROUP BY customer_id
)
, mon AS (SELECT customer_id, year(transaction_date) * 12 + month(transaction_date) AS m, sum(amount)::DOUBLE AS y FROM clean_tx GROUP BY 1, 2)
, span AS (SELECT customer_id, unnest(range(m0, m1 + 1)) AS m FROM b)
, fullm AS (SELECT s.customer_id, s.m, coalesce(mon.y, 0) AS y FROM span s LEFT JOIN mon ON mon.customer_id = s.customer_id AND mon.m = s.m)
, sl AS (SELECT customer_id, CASE WHEN count(*) > 1 THEN regr_slope(y, m) END AS monthly_slope FROM fullm GROUP BY customer_id)
SELECT b.customer_id, categories, w / total AS share_winter, sp / total AS share_spring, su / total AS share_summer, fa / total AS share_fall,
       weekday_spend, weekend_spend, sl.monthly_slope
FROM b JOIN sl ON b.customer_id = sl.customer_id
"""
