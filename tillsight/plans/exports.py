"""Export and ad-hoc SQL jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans.common import campaign_log, clean_cust, clean_tx, snapshot
from tillsight.schemas import CAMPAIGN_LOG, CUSTOMERS, TRANSACTIONS
from tillsight.session import run_dir
from tillsight.sources.database import run_sql
from tillsight.sources.files import read_csv, write_csv


def data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export clean transactions, clean customers and stored campaigns as headed CSV folders.

    Each folder is read back with its schema and counted, so the reported
    rows are the rows a reader gets.
    """
    out = run_dir(spark, "export")
    datasets = {
        "transactions": (clean_tx(spark, data_dir), TRANSACTIONS),
        "customers": (clean_cust(spark, data_dir), CUSTOMERS),
        "campaigns": (campaign_log(spark, data_dir), CAMPAIGN_LOG),
    }
    rows = []
    for name, (df, schema) in datasets.items():
        write_csv(df, f"{out}/{name}")
        rows.append((name, read_csv(spark, f"{out}/{name}", schema).count()))
    return spark.createDataFrame(rows, "dataset string, rows_written bigint")


# A parameterised report over the stored tables: spend of each segment's
# customers with at least a minimum number of purchases.
SEGMENT_SPEND_QUERY = """
SELECT s.segment_name, count(DISTINCT t.customer_id) AS customers, CAST(sum(t.amount) AS DECIMAL(18,2)) AS revenue
FROM transactions t
JOIN customers c ON t.customer_id = c.customer_id
JOIN customer_segments s ON t.customer_id = s.customer_id
WHERE t.customer_id IN (SELECT customer_id FROM transactions GROUP BY customer_id HAVING count(*) >= ?)
  AND t.transaction_date >= ?
GROUP BY s.segment_name
"""


def sql_query(spark: SparkSession, data_dir: str, query: str = SEGMENT_SPEND_QUERY, args=None) -> DataFrame:
    """Run a parameterised SELECT over the stored customers, transactions, segments and campaigns."""
    import datetime as dt

    tables = {
        "customers": clean_cust(spark, data_dir),
        "transactions": clean_tx(spark, data_dir),
        "customer_segments": snapshot(spark, data_dir),
        "campaigns": campaign_log(spark, data_dir),
    }
    return run_sql(spark, tables, query, args if args is not None else [5, dt.date(2024, 1, 1)])


def _export_sql() -> str:
    from tillsight.plans.common import clean_cust_cte, clean_tx_cte

    return "WITH " + clean_tx_cte() + ",\n" + clean_cust_cte() + """
SELECT 'transactions' AS dataset, (SELECT count(*) FROM clean_tx) AS rows_written
UNION ALL SELECT 'customers', (SELECT count(*) FROM clean_cust)
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaign_log)"""


def _segment_spend_sql() -> str:
    from tillsight.plans.common import clean_cust_cte, clean_tx_cte

    body = SEGMENT_SPEND_QUERY.replace("FROM transactions t", "FROM clean_tx t").replace("JOIN customers c", "JOIN clean_cust c")
    body = body.replace("JOIN customer_segments s", "JOIN segment_snapshot s").replace("FROM transactions GROUP BY", "FROM clean_tx GROUP BY")
    body = body.replace("count(*) >= ?", "count(*) >= 5").replace("t.transaction_date >= ?", "t.transaction_date >= DATE '2024-01-01'")
    return "WITH " + clean_tx_cte() + ",\n" + clean_cust_cte() + "\n" + body


DATA_EXPORT_SQL = _export_sql()
SQL_QUERY_SQL = _segment_spend_sql()
