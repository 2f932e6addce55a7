"""Customer event feed: parsing, stream ingest, windowed metrics and threshold alerts.

Every job here has a batch form over a DataFrame of lines and a streaming
form over ``readStream``; both use the same parsing and aggregation
expressions, so a stream that sees the same lines gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import calendar_season
from tillsight.sources.tables import stream_table
from tillsight.streaming.sinks import latest_per_key, run_available, upsert_by_batch

EVENT_FIELDS = "customer_id: variant, event_type: variant, timestamp: string, properties: map<string,string>, session_id: string, source: string"
ISO_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?\z"
EVENT_COLUMNS = ["offset", "customer_id", "event_type", "event_time", "properties", "session_id", "source"]
LATENESS = "1 hour"


def parse_events(lines: DataFrame) -> DataFrame:
    """Valid events of a frame of (offset, line): malformed lines are dropped.

    A line is valid when it is a JSON object with string customer_id,
    event_type and an ISO-8601 timestamp (optional fraction, optional Z,
    read as UTC) and an object of properties.  source defaults to "api".
    """
    # The parser reads one JSON value and ignores what follows it, so the line is read as the only item of a list.
    items = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), f"array<struct<{EVENT_FIELDS}>>", {"mode": "PERMISSIVE"})
    p = lines.select("offset", items.alias("items")).where(F.size("items") == 1).select("offset", F.get("items", F.lit(0)).alias("e"))
    ts = F.col("e.timestamp")
    # The text is UTC with or without a trailing Z; parse it with an explicit offset so the
    # result does not depend on the session time zone.
    event_time = F.concat(F.regexp_replace(ts, "Z$", ""), F.lit("+00:00")).try_cast("timestamp")
    is_text = lambda field: F.coalesce(F.schema_of_variant(f"e.{field}") == "STRING", F.lit(False))
    text = lambda field: F.try_variant_get(f"e.{field}", "$", "string").alias(field)
    valid = (
        F.col("e").isNotNull()
        & is_text("customer_id")
        & is_text("event_type")
        & F.col("e.properties").isNotNull()
        & F.coalesce(ts.rlike(ISO_TS), F.lit(False))
    )
    return p.where(valid).select(
        "offset",
        text("customer_id"),
        text("event_type"),
        event_time.alias("event_time"),
        F.col("e.properties").alias("properties"),
        F.col("e.session_id").alias("session_id"),
        F.coalesce(F.col("e.source"), F.lit("api")).alias("source"),
    ).where(F.col("event_time").isNotNull())


def ingest_events(spark: SparkSession, folder: str, table_path: str, checkpoint: str, name: str = "event_lines") -> DataFrame:
    """Stream the feed into a Parquet events table with a checkpoint; return the table.

    The file sink commits each micro-batch with its checkpoint, so a restart
    neither loses nor repeats lines.
    """
    events = parse_events(stream_table(spark, folder, name))
    run_available(events.writeStream.format("parquet").option("path", table_path).outputMode("append"), checkpoint)
    return spark.read.parquet(table_path).select(*EVENT_COLUMNS)


def purchase_amount(c: Column | None = None) -> Column:
    return F.col("properties")["amount"].try_cast("double")


def window_metrics(events: DataFrame, minutes: int = 5) -> DataFrame:
    """Events, purchase amount sum and mean per tumbling window and event type (batch or stream)."""
    amount = purchase_amount()
    g = events.groupBy(F.window("event_time", f"{minutes} minutes"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.sum(amount).alias("amount_sum"), F.avg(amount).alias("amount_mean")
    )
    return g.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "event_type", "events", "amount_sum", "amount_mean")


def stream_window_metrics(spark: SparkSession, folder: str, out: str, checkpoint: str, minutes: int = 5) -> DataFrame:
    """Windowed metrics of the feed as a stream with a one-hour watermark; final value per window."""
    events = parse_events(stream_table(spark, folder, "event_lines")).withWatermark("event_time", LATENESS)
    agg = window_metrics(events, minutes)
    run_available(agg.writeStream.outputMode("update").foreachBatch(upsert_by_batch(out)), checkpoint)
    return latest_per_key(spark, out, ["window_start", "event_type"], agg.schema)


def _window_start(ts: Column, minutes: Column) -> Column:
    """Start of the ``minutes``-long window holding ``ts``, windows aligned to midnight."""
    day = F.date_trunc("day", ts)
    secs = F.unix_seconds(ts) - F.unix_seconds(day)
    width = minutes * 60
    return F.timestamp_seconds(F.unix_seconds(day) + F.floor(secs / width) * width)


def _compare(value: Column, comparator: Column, threshold: Column) -> Column:
    return (
        F.when(comparator == ">", value > threshold)
        .when(comparator == ">=", value >= threshold)
        .when(comparator == "<", value < threshold)
        .when(comparator == "<=", value <= threshold)
        .otherwise(F.lit(False))
    )


def rule_events(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Events paired with every active rule that watches their type (the rule table is small and broadcast)."""
    active = rules.where(F.col("active")).select(
        "rule_id", "metric", F.col("event_type").alias("rule_event_type"), "window_minutes", "comparator", "threshold", "severity"
    )
    j = events.join(F.broadcast(active), F.col("rule_event_type").isNull() | (F.col("rule_event_type") == F.col("event_type")))
    return j.withColumn("window_start", _window_start(F.col("event_time"), F.col("window_minutes")))


def rule_window_values(paired: DataFrame) -> DataFrame:
    amount = purchase_amount()
    return paired.groupBy("rule_id", "window_start").agg(
        F.first("metric").alias("metric"),
        F.first("window_minutes").alias("window_minutes"),
        F.first("comparator").alias("comparator"),
        F.first("threshold").alias("threshold"),
        F.first("severity").alias("severity"),
        F.count(F.lit(1)).alias("_count"),
        F.sum(amount).alias("_sum"),
        F.avg(amount).alias("_mean"),
    )


def alerts_from_values(values: DataFrame) -> DataFrame:
    metric_value = (
        F.when(F.col("metric") == "event_count", F.col("_count").cast("double"))
        .when(F.col("metric") == "amount_sum", F.col("_sum"))
        .when(F.col("metric") == "amount_mean", F.col("_mean"))
    )
    v = values.withColumn("metric_value", metric_value)
    return v.where(F.coalesce(_compare(F.col("metric_value"), F.col("comparator"), F.col("threshold")), F.lit(False))).select(
        "rule_id",
        "window_start",
        (F.col("window_start") + F.make_dt_interval(mins=F.col("window_minutes"))).alias("window_end"),
        "metric",
        "metric_value",
        "severity",
    )


def threshold_alerts(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Batch form: an alert per active rule and window whose metric meets the rule's condition."""
    return alerts_from_values(rule_window_values(rule_events(events, rules)))


def stream_threshold_alerts(spark: SparkSession, folder: str, rules: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Stream form: events joined to the static rule table, windowed with a watermark, final values tested.

    The watermark sits on the window start with one hour plus the longest
    rule window of delay, so no event late by an hour or less is dropped.
    """
    longest = rules.agg(F.max("window_minutes")).first()[0] or 0
    events = parse_events(stream_table(spark, folder, "event_lines"))
    paired = rule_events(events, rules).withWatermark("window_start", f"{60 + int(longest)} minutes")
    values = rule_window_values(paired)
    run_available(values.writeStream.outputMode("update").foreachBatch(upsert_by_batch(out)), checkpoint)
    return alerts_from_values(latest_per_key(spark, out, ["rule_id", "window_start"], values.schema))


def calendar_parts(events: DataFrame) -> DataFrame:
    """Month, weekday (Monday 0), hour and season of each event time (UTC)."""
    t = F.col("event_time")
    return events.select(
        "offset",
        F.month(t).alias("month"),
        F.weekday(t).alias("weekday"),
        F.hour(t).alias("hour"),
        calendar_season(t).alias("season"),
    )
