"""Alert throttling and health-check failure streaks, in batch and streaming form.

Whether an alert is sent depends on the last one sent for its component and
title, so the throttle is sequential per key.  The batch form still spreads a
key over many tasks: each period of a key tells where it would end for every
alert it could start with, a short chain over the periods finds where each
one really starts, and the periods are then throttled side by side.

Streaks are window functions (islands of consecutive failures).  The streaming
forms replay events that may still change, see ``replay``.
"""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.executor import ship_by_value
from tillsight.streaming.replay import current, run_replayed

ship_by_value(__name__)

THROTTLE_SECONDS = 300
#: Seconds of a key's alerts that one task orders.
PERIOD_SECONDS = 86_400
THROTTLE_SCHEMA = "alert_id long, component string, title string, raised_at timestamp, severity string, message string, occurrences long"
STREAK_SCHEMA = "check_id long, component string, checked_at timestamp, severity string, title string, failures int"


def sent_places(times: list[int], last: int | None, interval: int) -> list[int]:
    """Places in ``times`` (ascending) of the alerts sent after one sent at ``last``."""
    places, place = [], 0 if last is None else bisect_left(times, last + interval)
    while place < len(times):
        places.append(place)
        place = bisect_left(times, times[place] + interval, place + 1)
    return places


def last_sent(times: list[int], starts: list[int], interval: int) -> list[int]:
    """The place of the last alert sent, for each place that may be sent first."""
    ends: dict[int, int] = {}
    for start in starts:
        path, place = [], start
        while place < len(times) and place not in ends:
            path.append(place)
            place = bisect_left(times, times[place] + interval, place + 1)
        end = ends[place] if place < len(times) else path[-1]
        ends.update(dict.fromkeys(path, end))
    return [ends[start] for start in starts]


def _outcomes(interval: int):
    """One row per period: for each alert that may be sent first, when the last one is sent and how many follow it."""

    def run(key: tuple, alerts: pd.DataFrame) -> pd.DataFrame:
        times = sorted(alerts["at"].tolist())
        # The alert sent before lies in an earlier period, so the first one here is due within an interval.
        due = bisect_left(times, key[2] * PERIOD_SECONDS * 1_000_000 + interval)
        starts = [i for i in range(min(due + 1, len(times))) if i == 0 or times[i] > times[i - 1]]
        ends = last_sent(times, starts, interval)
        row = (*key, len(times), [times[i] for i in starts], [times[i] for i in ends], [len(times) - 1 - i for i in ends])
        return pd.DataFrame([row], columns=["component", "title", "period", "n", "starts", "ends", "left"])

    return run


def _chain(interval: int):
    """When the last alert before each period was sent, and how many have been held back since."""

    def run(periods: pd.DataFrame) -> pd.DataFrame:
        last, held, out = None, 0, []
        for p in periods.sort_values("period").itertuples(index=False):
            out.append((p.component, p.title, p.period, last, held))
            start = 0 if last is None else bisect_left(p.starts, last + interval)
            if start < len(p.starts):
                last, held = int(p.ends[start]), int(p.left[start])
            else:
                held += p.n
        return pd.DataFrame(out, columns=["component", "title", "period", "last", "held"]).astype({"last": "Int64"})

    return run


def throttle(alerts: pd.DataFrame, last: int | None, held: int, interval: int) -> tuple[pd.DataFrame, int | None, int]:
    """The alerts sent of one key's ordered ``alerts``, with ``occurrences``, and the state after them."""
    times = alerts["at"].tolist()
    places = sent_places(times, last, interval)
    counts = [b - a for a, b in zip([-1 - held, *places], places)]
    if places:
        last, held = times[places[-1]], len(times) - 1 - places[-1]
    else:
        held += len(times)
    return alerts.iloc[places].assign(occurrences=counts), last, held


def _throttle_period(interval: int):
    def run(alerts: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        last, held = state["last"].iloc[0], int(state["held"].iloc[0])
        ordered = alerts.sort_values(["at", "alert_id"], kind="stable")
        sent, _, _ = throttle(ordered, None if pd.isna(last) else int(last), held, interval)
        return sent[["alert_id", "component", "title", "at", "severity", "message", "occurrences"]]

    return run


def _told(sent: DataFrame) -> DataFrame:
    """Sent alerts as reported: the message says how often the alert occurred if more than once."""
    n = F.col("occurrences")
    message = F.when(n > 1, F.concat("message", F.lit(" (Occurred "), n.cast("string"), F.lit(" times)"))).otherwise(F.col("message"))
    return sent.select("alert_id", "component", "title", F.timestamp_micros("at").alias("raised_at"), "severity", message.alias("message"), "occurrences")


def throttle_alerts(alerts: DataFrame, interval: int = THROTTLE_SECONDS) -> DataFrame:
    """Batch throttle: per (component, title), drop alerts under ``interval`` s after the last sent one.

    A null component or title is a key like any other.  Alerts without a time
    can't be put in order and are left out.
    """
    timed = alerts.select("alert_id", "component", "title", F.unix_micros(F.col("raised_at").cast("timestamp")).alias("at"), "severity", "message")
    timed = timed.where(F.col("at").isNotNull()).withColumn("period", F.floor(F.col("at") / (PERIOD_SECONDS * 1_000_000)))
    key, micros = ["component", "title", "period"], interval * 1_000_000
    outcomes = timed.select(*key, "at").groupBy(*key).applyInPandas(
        _outcomes(micros), "component string, title string, period long, n long, starts array<long>, ends array<long>, left array<long>"
    )
    states = outcomes.groupBy("component", "title").applyInPandas(_chain(micros), "component string, title string, period long, last long, held long")
    sent = timed.groupBy(*key).cogroup(states.groupBy(*key)).applyInPandas(
        _throttle_period(micros), "alert_id long, component string, title string, at long, severity string, message string, occurrences long"
    )
    return _told(sent)


def _throttle_rule(interval: int):
    def run(alerts: pd.DataFrame, state: list) -> tuple[pd.DataFrame, list]:
        sent, last, held = throttle(alerts, *(state or [None, 0]), interval)
        return sent, [] if last is None else [last, held]

    return run


def stream_throttle(alerts: DataFrame, out: str, checkpoint: str, interval: int = THROTTLE_SECONDS) -> DataFrame:
    """Stream throttle: process the alerts available now and return all alerts sent so far."""
    columns = "alert_id long, at long, severity string, message string"
    run_replayed(
        alerts, ["component", "title"], "raised_at", "alert_id", columns, _throttle_rule(interval * 1_000_000), f"{columns}, occurrences long", out, checkpoint
    )
    sent = current(alerts.sparkSession, out, ["component", "title"])
    return _told(sent) if sent else alerts.sparkSession.createDataFrame([], THROTTLE_SCHEMA)


def _reported(severity: Column, failures: Column) -> list[Column]:
    said = F.when(severity == "HIGH", " unhealthy").when(severity == "CRITICAL", " down").otherwise(" recovered")
    return [severity.alias("severity"), F.concat("component", said).alias("title"), failures.cast("int").alias("failures")]


def failure_streaks(checks: DataFrame) -> DataFrame:
    """Batch form: HIGH at the first failure in a row, CRITICAL from the third, LOW on recovery.

    ``ok`` null counts as a failure.  Passes split each component's history
    into islands; the position of a failure in its island is its counter.
    """
    failed = F.coalesce(~F.col("ok"), F.lit(True))
    w = Window.partitionBy("component").orderBy("checked_at", "check_id")
    c = checks.select("check_id", "component", F.col("checked_at").cast("timestamp").alias("checked_at"), failed.alias("_failed"))
    c = c.where(F.col("checked_at").isNotNull())
    c = c.withColumn("_island", F.sum(F.when(F.col("_failed"), 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    wi = Window.partitionBy("component", "_island").orderBy("checked_at", "check_id")
    c = c.withColumn("_counter", F.when(F.col("_failed"), F.sum(F.when(F.col("_failed"), 1).otherwise(0)).over(wi.rowsBetween(Window.unboundedPreceding, 0))).otherwise(0))
    c = c.withColumn("_prev", F.lag("_counter").over(w))
    severity = (
        F.when(F.col("_failed") & (F.col("_counter") == 1), "HIGH")
        .when(F.col("_failed") & (F.col("_counter") >= 3), "CRITICAL")
        .when(~F.col("_failed") & (F.coalesce(F.col("_prev"), F.lit(0)) > 0), "LOW")
    )
    failures = F.when(F.col("_failed"), F.col("_counter")).otherwise(F.col("_prev"))
    c = c.withColumn("_severity", severity).where(F.col("_severity").isNotNull())
    return c.select("check_id", "component", "checked_at", *_reported(F.col("_severity"), failures))


def streak_rule(checks: pd.DataFrame, state: list) -> tuple[pd.DataFrame, list]:
    """The reports of one component's ordered ``checks`` after ``state`` failures in a row."""
    counter, out = state[0] if state else 0, []
    for check_id, at, ok in zip(checks["check_id"], checks["at"], checks["ok"]):
        if not pd.isna(ok) and ok:
            if counter:
                out.append((check_id, at, "LOW", counter))
            counter = 0
        else:
            counter += 1
            if counter != 2:
                out.append((check_id, at, "HIGH" if counter == 1 else "CRITICAL", counter))
    return pd.DataFrame(out, columns=["check_id", "at", "severity", "failures"]), [counter]


def stream_failure_streaks(checks: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Stream form: process the checks available now and return all reports so far."""
    run_replayed(
        checks, ["component"], "checked_at", "check_id", "check_id long, at long, ok boolean", streak_rule,
        "check_id long, at long, severity string, failures long", out, checkpoint,
    )
    found = current(checks.sparkSession, out, ["component"])
    if not found:
        return checks.sparkSession.createDataFrame([], STREAK_SCHEMA)
    return found.select("check_id", "component", F.timestamp_micros("at").alias("checked_at"), *_reported(F.col("severity"), F.col("failures")))
