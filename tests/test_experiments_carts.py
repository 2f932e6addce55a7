"""Test results and cart reminders against plain versions."""

import datetime as dt
import random
from bisect import bisect_right
from collections import defaultdict
from math import erfc, sqrt

import pytest

from tillsight.operators import experiments as X
from tillsight.streaming.carts import cart_reminders
from tillsight.streaming.sinks import run_available

DAY = dt.timedelta(days=1)


def test_variants_are_compared_with_the_control(spark, monkeypatch):
    monkeypatch.setattr(X, "ENOUGH", 60)
    rnd = random.Random(2)
    start = dt.date(2024, 3, 1)
    campaigns = [(f"K{i:04d}", rnd.choice(["house", "house", *(f"C{c}" for c in range(80))]), start + rnd.randint(0, 60) * DAY, rnd.choice(["High", "Low", "Low", None])) for i in range(600)]
    campaigns += [(f"L{i}", f"none{i}", start, "Idle") for i in range(4)]
    tx = [(f"T{i}", rnd.choice(["house", *(f"C{c}" for c in range(80))]), start + rnd.randint(-5, 90) * DAY, float(rnd.randint(1, 90))) for i in range(500)]
    log = spark.createDataFrame(campaigns, "campaign_id string, customer_id string, created_date date, segment_name string").repartition(5)
    sales = spark.createDataFrame(tx, "transaction_id string, customer_id string, transaction_date date, amount double").selectExpr("*", "cast(amount as decimal(18,2)) cents").drop("amount").withColumnRenamed("cents", "amount")
    got = {(r.segment_name, r.ab_variant): tuple(r)[2:] for r in X.evaluate_test(X.assign_variants(log), sales).collect()}
    tests = defaultdict(list)
    for c in sorted(campaigns):
        tests[c[3]].append(c)
    want = {}
    for segment, all_of in tests.items():
        for v, variant in enumerate(X.VARIANTS):
            some = all_of[v::3]
            hits = [{t for t in tx if t[1] == c[1] and c[2] <= t[2] <= c[2] + 13 * DAY} for c in some]
            n, converted = len(some), sum(map(bool, hits))
            revenue = sum(t[3] for t in set().union(*hits)) / len({c[1] for c in some})
            if v == 0:
                n0, converted0 = n, converted
            pooled, rate, rate0 = (converted + converted0) / (n + n0), converted / n, converted0 / n0
            error = sqrt(pooled * (1 - pooled) * (1 / n + 1 / n0))
            p = erfc(abs(rate - rate0) / error / sqrt(2)) if error else 1.0
            want[segment, variant] = (n, converted, rate, revenue, rate / rate0 - 1 if rate0 else 0.0, p, min(n, n0) >= 60)
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, abs=1e-9)
    assert X.evaluate_test(X.assign_variants(log.limit(0)), sales).count() == 0


def test_left_carts_are_reminded_of_once(spark, tmp_path):
    rnd = random.Random(3)
    start, events = dt.datetime(2024, 12, 1), []
    for customer in [f"C{i}" for i in range(12)] + ["busy"] * 20:
        at = start
        while at < start + 12 * DAY:
            at += dt.timedelta(minutes=rnd.choice([0, 1, 50, 600, 1439, 1440, 1441, 3000]))
            events.append((customer, rnd.choice(["add_to_cart", "add_to_cart", "purchase", "search"]), at))
    events += events[::7]
    arrived = sorted(events, key=lambda e: e[2] + dt.timedelta(minutes=rnd.choice([0, 0, 10, 59])))
    folder, out, schema = str(tmp_path / "in"), str(tmp_path / "out"), "customer_id string, event_type string, event_time timestamp"
    # Two runs with several micro-batches each, over one checkpoint.
    size = -(-len(arrived) // 6)
    batches = [arrived[i : i + size] for i in range(0, len(arrived), size)]
    for part in (batches[:3], batches[3:]):
        for batch in part:
            spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        run_available(cart_reminders(stream).writeStream.format("parquet").option("path", out), str(tmp_path / "checkpoint"))
    times = defaultdict(set)
    for customer, kind, at in events:
        if kind != "search":
            times[customer].add(at)
    left = set()
    for customer, kind, at in events:
        later = sorted(times[customer])
        after = bisect_right(later, at)
        if kind == "add_to_cart" and (after == len(later) or later[after] > at + DAY):
            left.add((customer, at, at + DAY))
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    end = max(at for c, kind, at in events if kind != "search")
    assert len(got) == len(set(got)) and set(got) <= left
    assert {r for r in left if r[2] <= end - dt.timedelta(hours=2)} <= set(got) and len(got) > 20


def test_a_cart_is_followed_up_to_exactly_a_day_later(spark, tmp_path):
    cart, moment = dt.datetime(2024, 12, 1), dt.timedelta(microseconds=1)
    rows = [("at a day", "add_to_cart", cart), ("at a day", "purchase", cart + DAY)]
    rows += [("too late", "add_to_cart", cart), ("too late", "purchase", cart + DAY + moment)]
    rows += [("same time", "purchase", cart), ("same time", "add_to_cart", cart), ("clock", "purchase", cart + 5 * DAY)]
    schema = "customer_id string, event_type string, event_time timestamp"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "in"))
    due = cart_reminders(spark.readStream.schema(schema).parquet(str(tmp_path / "in")))
    # State per customer is kept and merged by Spark itself, not by a Python call for each customer.
    assert "InPandas" not in due._jdf.queryExecution().analyzed().toString()
    run_available(due.writeStream.format("parquet").option("path", str(tmp_path / "out")), str(tmp_path / "checkpoint"))
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {(c, cart, cart + DAY) for c in ("too late", "same time")}
