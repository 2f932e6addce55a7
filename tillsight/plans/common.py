"""Shared inputs of the jobs and their SQL counterparts.

Each ``*_SQL`` constant is a DuckDB statement over the landed tables,
registered as views under their names, that states what a job returns.
The tests compare the Spark jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.cleaning import clean_customers, clean_transactions
from tillsight.sources.tables import read_table

# Reporting date of the standard reports: everything is "as of" this day.
AS_OF = dt.date(2025, 1, 1)


def raw_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_txns")


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_records")


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_snapshot")


def campaign_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_log")


def clean_tx(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return clean_transactions(raw_purchases(spark, data_dir), as_of)


def clean_cust(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(raw_customers(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB forms of the cleaning rules, used as common table expressions.

_WS = r"[\t\n\v\f\r\x1c-\x1f\x85\p{Z}]"


def sql_strip(expr: str) -> str:
    """DuckDB: strip leading and trailing Unicode white space."""
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def sql_title(expr: str) -> str:
    """DuckDB: upper-case letters at the start or after a non-letter, lower-case the rest."""
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({expr}) + 1), "
        f"lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr({expr}, i - 1, 1), '\\p{{L}}') "
        f"THEN upper(substr({expr}, i, 1)) ELSE lower(substr({expr}, i, 1)) END), '') END"
    )


def sql_norm(expr: str) -> str:
    return sql_title(sql_strip(expr))


def sql_date(expr: str, allow_time: bool = True) -> str:
    pattern = r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?" if allow_time else r"\d{4}-\d{2}-\d{2}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime(substr({expr}, 1, 10), '%Y-%m-%d')::DATE END"


def clean_tx_cte(as_of: str = "2025-01-01") -> str:
    """``clean_tx AS (...)``: the clean transactions rule in DuckDB."""
    return f"""clean_tx AS (
  SELECT transaction_id, customer_id, transaction_date, CAST(amount AS DECIMAL(18,2)) AS amount,
         category, subcategory, merchant, payment_method
  FROM (
    SELECT transaction_id, customer_id, amount,
           {sql_date('transaction_date')} AS transaction_date,
           {sql_norm('category')} AS category,
           coalesce({sql_norm('subcategory')}, 'Other') AS subcategory,
           {sql_norm('merchant')} AS merchant,
           coalesce(payment_method, 'Unknown') AS payment_method
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_file, line_no) AS rn FROM purchase_txns)
    WHERE rn = 1
  )
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount > 0
    AND transaction_date <= DATE '{as_of}' AND customer_id IS NOT NULL AND category IS NOT NULL
)"""


EMAIL_RE = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def clean_cust_cte(name: str = "clean_cust", where: str = "WHERE rn = 1", more: str = "") -> str:
    """``clean_cust AS (...)``: the clean customers rule in DuckDB; without ``where`` it keeps all lines."""
    age = f"TRY_CAST({sql_strip('age')} AS DOUBLE)"
    return f"""{name} AS (
  SELECT customer_id,
         {sql_strip('first_name')} AS first_name,
         {sql_strip('last_name')} AS last_name,
         CASE WHEN regexp_matches({sql_strip('email')}, '{EMAIL_RE}') THEN {sql_strip('email')} END AS email,
         {sql_date('registration_date', allow_time=False)} AS registration_date,
         CASE WHEN {age} = floor({age}) AND {age} BETWEEN 18 AND 100 THEN CAST({age} AS INTEGER) END AS age,
         gender,
         {sql_strip('location')} AS location{more}
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_file, line_no) AS rn FROM customer_records)
  {where}
)"""


def features_cte(as_of: str = "2025-01-01") -> str:
    """``feats AS (...)``: customer features over ``clean_tx`` in DuckDB."""
    return f"""feats AS (
  SELECT customer_id, sum(amount)::DOUBLE AS total_spent, round_even(sum(amount)::DOUBLE / count(*) * 100, 0) / 100 AS avg_transaction_amount,
         count(*) AS transaction_count, round_even(stddev_samp(amount::DOUBLE) * 100, 0) / 100 AS spending_std,
         min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction,
         arg_min(category, (-cnt, category)) AS primary_category, count(DISTINCT merchant) AS unique_merchants,
         CAST(max(transaction_date) - min(transaction_date) AS INTEGER) AS customer_lifetime_days,
         sum(amount)::DOUBLE / greatest(1.0, (max(transaction_date) - min(transaction_date)) / 30.0) AS avg_monthly_spend,
         count(*) / greatest(1, max(transaction_date) - min(transaction_date)) AS transaction_frequency,
         CAST(DATE '{as_of}' - max(transaction_date) AS INTEGER) AS recency_days
  FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, category) AS cnt FROM clean_tx)
  GROUP BY customer_id
)"""


def all_ctes() -> str:
    return "WITH " + clean_tx_cte() + ",\n" + clean_cust_cte() + ",\n" + features_cte()
