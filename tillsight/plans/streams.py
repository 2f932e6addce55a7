"""Event and alert jobs over the landed feed, alert and health-check tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import store_dir
from tillsight.sources.tables import read_table, stream_table
from tillsight.streaming import alerts as AL
from tillsight.streaming import events as EV
from tillsight.streaming.carts import cart_reminders as cart_reminder_stream
from tillsight.streaming.sinks import run_available


def _store(spark: SparkSession, name: str, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return store_dir(spark, f"streams/{tag}/{name}")


def event_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON-lines feed into the events table (checkpointed; reruns add nothing)."""
    base = _store(spark, "events", data_dir)
    return EV.ingest_events(spark, data_dir, f"{base}/table", f"{base}/_checkpoint")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.parse_events(read_table(spark, data_dir, "event_lines"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, weekday, hour and season of every parsed event."""
    return EV.calendar_parts(event_stream_ingest(spark, data_dir))


def realtime_event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute event metrics per type, computed as a stream with a one-hour watermark."""
    base = _store(spark, "window_metrics", data_dir)
    return EV.stream_window_metrics(spark, data_dir, f"{base}/out", f"{base}/_checkpoint", 5)


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the active rules on windowed event metrics, computed as a stream joined to the rules."""
    base = _store(spark, "threshold_alerts", data_dir)
    rules = read_table(spark, data_dir, "alert_rules")
    return EV.stream_threshold_alerts(spark, data_dir, rules, f"{base}/out", f"{base}/_checkpoint")


def alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts sent after throttling repeats within 300 seconds per component and title (batch form)."""
    return AL.throttle_alerts(read_table(spark, data_dir, "alert_feed"))


def alert_throttle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The throttle as a stream over the alert feed, with per-key state and a checkpoint; late alerts correct it."""
    base = _store(spark, "alert_throttle", data_dir)
    return AL.stream_throttle(stream_table(spark, data_dir, "alert_feed"), f"{base}/out", f"{base}/_checkpoint")


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unhealthy, down and recovered alerts from the health checks (batch form)."""
    return AL.failure_streaks(read_table(spark, data_dir, "health_checks"))


def failure_streaks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure streaks as a stream with one counter per component; late checks correct them."""
    base = _store(spark, "failure_streaks", data_dir)
    return AL.stream_failure_streaks(stream_table(spark, data_dir, "health_checks"), f"{base}/out", f"{base}/_checkpoint")


def cart_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reminders of carts left for a day, from the event feed as a stream; each goes out once."""
    base = _store(spark, "cart_reminders", data_dir)
    due = cart_reminder_stream(EV.parse_events(stream_table(spark, data_dir, "event_lines")))
    run_available(due.writeStream.format("parquet").option("path", f"{base}/out").outputMode("append"), f"{base}/_checkpoint")
    return spark.read.schema(due.schema).parquet(f"{base}/out")


# ---------------------------------------------------------------------------
# SQL statements of the event results (DuckDB JSON functions).

EVENTS_CTE = r"""WITH ev AS (
  SELECT "offset",
         json_extract_string(line, '$.customer_id') AS customer_id,
         json_extract_string(line, '$.event_type') AS event_type,
         CAST(regexp_replace(json_extract_string(line, '$.timestamp'), 'Z$', '') AS TIMESTAMP) AS event_time,
         CAST(json_extract(line, '$.properties') AS MAP(VARCHAR, VARCHAR)) AS properties,
         json_extract_string(line, '$.session_id') AS session_id,
         coalesce(json_extract_string(line, '$.source'), 'api') AS source,
         TRY_CAST(json_extract_string(line, '$.properties.amount') AS DOUBLE) AS amount
  FROM event_lines
  WHERE CASE WHEN json_valid(line) THEN
          json_type(line) = 'OBJECT'
          AND json_extract_string(line, '$.customer_id') IS NOT NULL
          AND json_extract_string(line, '$.event_type') IS NOT NULL
          AND coalesce(json_type(line, '$.properties') = 'OBJECT', false)
          AND coalesce(regexp_full_match(json_extract_string(line, '$.timestamp'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?'), false)
        ELSE false END
)"""

EVENT_STREAM_INGEST_SQL = EVENTS_CTE + """
SELECT "offset", customer_id, event_type, event_time, properties, session_id, source FROM ev"""

CALENDAR_PARTS_SQL = EVENTS_CTE + """
SELECT "offset", month(event_time) AS month, isodow(event_time) - 1 AS weekday, hour(event_time) AS hour,
       CASE WHEN month(event_time) IN (12, 1, 2) THEN 'Winter' WHEN month(event_time) IN (3, 4, 5) THEN 'Spring'
            WHEN month(event_time) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
FROM ev"""

REALTIME_EVENT_METRICS_SQL = EVENTS_CTE + """
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       event_type, count(*) AS events, sum(amount) AS amount_sum, avg(amount) AS amount_mean
FROM ev GROUP BY 1, 2, 3"""

THRESHOLD_ALERTS_SQL = EVENTS_CTE + """
, w AS (
  SELECT r.rule_id, r.metric, r.comparator, r.threshold, r.severity, r.window_minutes,
         date_trunc('day', e.event_time) + to_minutes(CAST(floor(epoch(e.event_time - date_trunc('day', e.event_time)) / 60 / r.window_minutes) * r.window_minutes AS BIGINT)) AS window_start,
         e.amount
  FROM ev e JOIN alert_rules r ON r.active AND (r.event_type IS NULL OR r.event_type = e.event_type)
), v AS (
  SELECT rule_id, window_start, any_value(metric) AS metric, any_value(comparator) AS comparator, any_value(threshold) AS threshold,
         any_value(severity) AS severity, any_value(window_minutes) AS window_minutes,
         CASE any_value(metric) WHEN 'event_count' THEN count(*)::DOUBLE WHEN 'amount_sum' THEN sum(amount) WHEN 'amount_mean' THEN avg(amount) END AS metric_value
  FROM w GROUP BY rule_id, window_start
)
SELECT rule_id, window_start, window_start + to_minutes(window_minutes) AS window_end, metric, metric_value, severity FROM v
WHERE coalesce(CASE comparator WHEN '>' THEN metric_value > threshold WHEN '>=' THEN metric_value >= threshold
                               WHEN '<' THEN metric_value < threshold WHEN '<=' THEN metric_value <= threshold END, false)"""

FAILURE_STREAKS_SQL = """
WITH c AS (
  SELECT check_id, component, checked_at, NOT coalesce(ok, false) AS failed,
         sum(CASE WHEN coalesce(ok, false) THEN 1 ELSE 0 END) OVER (PARTITION BY component ORDER BY checked_at, check_id ROWS UNBOUNDED PRECEDING) AS island
  FROM health_checks
), k AS (
  SELECT *, CASE WHEN failed THEN sum(CASE WHEN failed THEN 1 ELSE 0 END) OVER (PARTITION BY component, island ORDER BY checked_at, check_id
                                      ROWS UNBOUNDED PRECEDING) ELSE 0 END AS counter
  FROM c
), l AS (
  SELECT *, lag(counter) OVER (PARTITION BY component ORDER BY checked_at, check_id) AS prev FROM k
)
SELECT check_id, component, checked_at,
       CASE WHEN failed AND counter = 1 THEN 'HIGH' WHEN failed AND counter >= 3 THEN 'CRITICAL' ELSE 'LOW' END AS severity,
       CASE WHEN failed AND counter = 1 THEN component || ' unhealthy' WHEN failed THEN component || ' down' ELSE component || ' recovered' END AS title,
       CAST(CASE WHEN failed THEN counter ELSE prev END AS INTEGER) AS failures
FROM l WHERE (failed AND (counter = 1 OR counter >= 3)) OR (NOT failed AND coalesce(prev, 0) > 0)
"""

ALERT_THROTTLE_SQL = """
WITH RECURSIVE a AS (
  SELECT *, row_number() OVER (PARTITION BY component, title ORDER BY raised_at, alert_id) AS i FROM alert_feed
), t AS (
  SELECT component, title, i, alert_id, raised_at, severity, message, raised_at AS last_emit, 0 AS sup, true AS emitted, 1 AS occ
  FROM a WHERE i = 1
  UNION ALL
  SELECT a.component, a.title, a.i, a.alert_id, a.raised_at, a.severity, a.message,
         CASE WHEN a.raised_at - t.last_emit >= INTERVAL 300 SECOND THEN a.raised_at ELSE t.last_emit END,
         CASE WHEN a.raised_at - t.last_emit >= INTERVAL 300 SECOND THEN 0 ELSE t.sup + 1 END,
         a.raised_at - t.last_emit >= INTERVAL 300 SECOND,
         t.sup + 1
  FROM t JOIN a ON a.component IS NOT DISTINCT FROM t.component AND a.title IS NOT DISTINCT FROM t.title AND a.i = t.i + 1
)
SELECT alert_id, component, title, raised_at, severity,
       CASE WHEN occ > 1 THEN message || ' (Occurred ' || occ || ' times)' ELSE message END AS message, CAST(occ AS BIGINT) AS occurrences
FROM t WHERE emitted
"""
