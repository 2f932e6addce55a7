"""Ready-made jobs over a folder of landed tables.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame.  It
reads the landed Parquet tables of ``data_dir`` (purchase_txns,
customer_records, segment_snapshot, campaign_log, event_lines,
health_checks, alert_feed, alert_rules), applies the operators of
:mod:`tillsight.operators` with the report's parameters and returns the
result.  Jobs that store tables write them under the session's shared
folder (see :mod:`tillsight.session`).
"""
