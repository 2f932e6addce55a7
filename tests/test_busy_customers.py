"""Jobs over tables in which one customer holds a third of all rows."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillsight.operators.features import customer_medians, training_features
from tillsight.operators.skew import attach

DAY = dt.date(2024, 5, 1)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    amounts = [0.01, 5.0, 5.01, 99.99, 100.0, 2500.5, 1e6]
    out = [(f"T{i}", "busy" if i % 3 == 0 else f"C{rnd.randint(0, 60)}", rnd.choice("abc"), DAY + dt.timedelta(i % 40), round(rnd.lognormvariate(3, 2), 2) + 0.01) for i in range(3000)]
    out += [(f"U{i}", f"tied{i % 5}", "a", DAY, rnd.choice(amounts)) for i in range(60)] + [("one", "single", "b", DAY, 7.25)]
    return out


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "transaction_id string, customer_id string, category string, transaction_date date, amount double")


def test_medians_are_exact(table, rows):
    amounts = defaultdict(list)
    for _, customer, _, _, amount in rows:
        amounts[customer].append(amount)
    got = {r.customer_id: r["median"] for r in customer_medians(table).collect()}
    assert got == {c: statistics.median(a) for c, a in amounts.items()}
    assert customer_medians(table.limit(0)).count() == 0


def test_training_rows_know_their_customer(table, rows):
    amounts, held = defaultdict(list), Counter((r[1], r[2]) for r in rows)
    for _, customer, _, _, amount in rows:
        amounts[customer].append(amount)
    latest = max(r[3] for r in rows)
    want = {r[0]: (held[r[1], r[2]], (latest - r[3]).days, int(r[4] > statistics.median(amounts[r[1]]))) for r in rows}
    assert {r.transaction_id: (r.cat_count, r.recency_days, r.label) for r in training_features(table).collect()} == want


def test_rows_of_a_busy_customer_spread_over_tasks(spark, table):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        customers = table.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).withColumn("name", F.upper("customer_id"))
        joined = attach(table, customers, "customer_id", "n", ["name"], F.concat(F.lit("row "), "transaction_id"))
        assert joined.where("name = upper(customer_id)").count() == table.count()
        busy = Counter(r.task for r in joined.select("name", F.spark_partition_id().alias("task")).collect() if r.name == "BUSY")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(busy) == 8 and max(busy.values()) < 1.5 * sum(busy.values()) / 8
