import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tillsight.streaming import alerts as AL
from tillsight.streaming import events as EV


def test_parse_events_skips_bad_lines(spark):
    # Made-up feed lines for the test, including broken ones.
    lines = [
        (0, '{"customer_id": "C1", "event_type": "purchase", "timestamp": "2024-12-01T10:00:00.5Z", "properties": {"amount": "12.5"}}'),
        (1, '{"customer_id": "C2", "event_type": "search", "timestamp": "2024-12-01T10:00:01", "properties": {}, "source": "web", "session_id": "s1"}'),
        (2, '{"customer_id": "C3", "event_type": "search", "timestamp": "2024-12-01T10:0'),
        (3, "null"),
        (4, ""),
        (5, "<html>oops</html>"),
        (6, '{"customer_id": null, "event_type": "search", "timestamp": "2024-12-01T10:00:01", "properties": {}}'),
        (7, '{"customer_id": "C4", "event_type": "search", "timestamp": "01/12/2024", "properties": {}}'),
        (8, '{"customer_id": "C5", "event_type": "search", "timestamp": "2024-12-01T10:00:01"}'),
    ]
    whole = lines[1][1]
    lines += [(10, whole + "\r"), (11, " \t" + whole + " \t"), (12, whole + whole), (13, f"{whole} {whole}"), (14, f"{whole},{whole}"), (15, whole + "x"), (16, f"[{whole}]"), (17, None)]
    df = spark.createDataFrame(lines, "offset long, line string")
    got = {r["offset"]: r for r in EV.parse_events(df).collect()}
    assert set(got) == {0, 1, 10, 11}
    assert got[0]["event_time"] == dt.datetime(2024, 12, 1, 10, 0, 0, 500000)
    assert got[0]["source"] == "api" and got[1]["source"] == "web" and got[1]["session_id"] == "s1"
    m = {r["event_type"]: r for r in EV.window_metrics(EV.parse_events(df)).collect()}
    assert m["purchase"]["amount_sum"] == 12.5 and m["search"]["amount_sum"] is None


ALERTS = "alert_id long, raised_at timestamp, component string, title string, severity string, message string, metadata string"
CHECKS = "check_id long, component string, checked_at timestamp, ok boolean, latency_ms double, message string"
START = dt.datetime(2024, 12, 1, 22)


def made_up_alerts(n=400):
    """Alerts of a few keys, null ones among them: dense, sparse and at the same moment, over several days."""
    rnd, rows, at = random.Random(4), [], START
    for i in range(n):
        component = rnd.choice(["a", "b", None])
        title = rnd.choice(["a down", "b slow", "b slow ", None])
        at += dt.timedelta(seconds=rnd.choice([0, 0, 7, 30, 60, 100, 299, 300, 301] + [40_000] * (i % 40 == 0)))
        rows.append((i, at, component, title, "low", f"m{i}", None))
    return rows


def brute_throttle(rows):
    out, keys = {}, {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        k = (r[2], r[3])
        last, sup = keys.get(k, (None, 0))
        if last is None or (r[1] - last).total_seconds() >= 300:
            n = sup + 1
            out[r[0]] = (n, r[5] if n == 1 else f"{r[5]} (Occurred {n} times)", r[1])
            keys[k] = (r[1], 0)
        else:
            keys[k] = (last, sup + 1)
    return out


def throttled(df):
    return {r["alert_id"]: (r["occurrences"], r["message"], r["raised_at"]) for r in df.collect()}


@pytest.mark.parametrize("period", [86_400, 900])
def test_throttle_equals_sequential_rule(spark, period, monkeypatch):
    monkeypatch.setattr(AL, "PERIOD_SECONDS", period)
    rows = made_up_alerts()
    # One key raises an alert every 50 seconds for days, across all borders of periods.
    rows += [(1000 + i, START + dt.timedelta(seconds=50 * i), "busy", "busy", "high", "x", None) for i in range(4000)]
    df = spark.createDataFrame(rows, ALERTS)
    assert throttled(AL.throttle_alerts(df)) == brute_throttle(rows)
    assert AL.throttle_alerts(df.limit(0)).count() == 0


def brute_streaks(rows):
    out, counters = {}, {}
    for cid, comp, t, ok in sorted(rows, key=lambda r: (r[2], r[0])):
        c = counters.get(comp, 0)
        if ok is not True:
            c += 1
            if c == 1:
                out[cid] = ("HIGH", c, t)
            elif c >= 3:
                out[cid] = ("CRITICAL", c, t)
        else:
            if c > 0:
                out[cid] = ("LOW", c, t)
            c = 0
        counters[comp] = c
    return out


def streaks(df):
    return {r["check_id"]: (r["severity"], r["failures"], r["checked_at"]) for r in df.collect()}


def made_up_checks(n=300):
    rnd = random.Random(7)
    return [(i, rnd.choice(["x", "y"]), START + dt.timedelta(minutes=3 * i), rnd.choice([True, True, False, None])) for i in range(n)]


def test_failure_streaks_equal_sequential_rule(spark):
    rows = made_up_checks()
    df = spark.createDataFrame([(*r, 1.0, "m") for r in rows], CHECKS)
    assert streaks(AL.failure_streaks(df)) == brute_streaks(rows)


def arrivals(rows, at, parts):
    """``rows`` in batches of arrival: each comes up to an hour after its time."""
    rnd = random.Random(9)
    late = sorted(rows, key=lambda r: r[at] + dt.timedelta(seconds=rnd.choice([0, 5, 900, 3599])))
    size = -(-len(late) // parts)
    return [late[i : i + size] for i in range(0, len(late), size)]


@pytest.mark.parametrize("kind", ["alerts", "checks"])
def test_late_events_are_put_in_order(spark, tmp_path, kind):
    folder, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    if kind == "alerts":
        rows, at, schema, want, read, run = made_up_alerts(), 1, ALERTS, brute_throttle, throttled, AL.stream_throttle
    else:
        rows, at, schema, want, read, run = [(*r, 1.0, "m") for r in made_up_checks()], 2, CHECKS, lambda r: brute_streaks([x[:4] for x in r]), streaks, AL.stream_failure_streaks
    arrived, batches = [], arrivals(rows, at, 12)
    # Two runs, each with several micro-batches; the second goes on from the first one's checkpoint.
    for part in (batches[:7], batches[7:]):
        for batch in part:
            spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(folder)
            arrived += batch
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        assert read(run(stream, out, checkpoint)) == want(arrived)


def test_spend_forecast_ranks_customers_and_does_not_know_its_answer(spark):
    from tillsight.operators.forecast import forecast_spend

    rnd, cutoff = random.Random(8), dt.date(2024, 9, 30)
    rows = []
    for c in range(300):
        rate = rnd.choice([1, 2, 4, 8])
        rows += [(f"C{c}", cutoff + dt.timedelta(rnd.randint(-360, 90)), rnd.randint(5, 50)) for _ in range(5 * rate)]
    rows += [("new", cutoff + dt.timedelta(1), 10), ("C7", cutoff, 5)]
    table = lambda more: spark.createDataFrame(rows + more, "customer_id string, transaction_date date, amount int").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = forecast_spend(table([]), cutoff)[0].toPandas().set_index("customer_id").astype(float)
    assert len(got) == 300 and (got["predicted_spend"] >= 0).all()
    assert got["predicted_spend"].rank().corr(got["actual_spend"].rank()) > 0.5
    assert got["predicted_spend"].mean() == pytest.approx(got["actual_spend"].mean(), rel=0.3)
    changed = forecast_spend(table([("C7", cutoff + dt.timedelta(5), 90_000)]), cutoff)[0].where("customer_id = 'C7'").first()
    assert changed.actual_spend >= 90_000 and changed.predicted_spend == pytest.approx(got.loc["C7", "predicted_spend"], rel=1e-6)
    assert forecast_spend(table([]).limit(0), cutoff)[0].count() == 0


def test_category_shares_wide(spark):
    import datetime as dt
    from decimal import Decimal

    from tillsight.operators.features import category_shares

    tx = spark.createDataFrame(
        [("C1", "Home & Garden", Decimal("30.00")), ("C1", "Auto.Fuel", Decimal("10.00")), ("C2", "Auto.Fuel", Decimal("5.00"))],
        "customer_id string, category string, amount decimal(18,2)",
    )
    got = {r["customer_id"]: r for r in category_shares(tx).collect()}
    assert got["C1"]["category_pct_home_&_garden"] == 0.75 and got["C1"]["category_pct_auto.fuel"] == 0.25
    assert got["C2"]["category_pct_home_&_garden"] == 0.0
