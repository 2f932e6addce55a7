import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tillsight.errors import InvalidInputError
from tillsight.operators.campaigns import optimize_portfolio
from tillsight.operators.ordering import SortKey, budget_prefix, global_row_number, running_total


def test_portfolio_of_equal_campaigns_stops_at_budget(spark):
    rows = [(f"seasonal_{i:04d}", 10, 60, 0.5) for i in range(1000)]
    df = spark.createDataFrame(rows, "campaign_id string, discount_pct int, min_purchase int, priority_score double")
    out = optimize_portfolio(df, 5000, rows_per_range=100).collect()
    assert len(out) == 833
    assert max(r["cumulative_cost"] for r in out) == Decimal("4998.0000")


def test_running_total_matches_brute_force_across_ranges(spark):
    rnd = random.Random(3)
    rows = [(f"id{i:05d}", rnd.choice([0.5, 0.7, 1.0]), Decimal(rnd.randint(0, 500)) / 100) for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, score double, cost decimal(18,2)")
    keys = [SortKey("score", descending=True), SortKey("id")]
    got = {r["id"]: r["run"] for r in running_total(df, keys, "cost", "run", rows_per_range=200).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    acc = Decimal(0)
    for i, s, c in ordered:
        acc += c
        assert got[i] == acc
    ranks = {r["id"]: r["rank"] for r in global_row_number(df, keys, "rank", rows_per_range=150).collect()}
    assert [ranks[r[0]] for r in ordered] == list(range(1, len(rows) + 1))


def test_prefix_stops_at_first_overflow(spark):
    df = spark.createDataFrame([("a", 3.0, 4), ("b", 2.0, 7), ("c", 1.0, 1)], "id string, p double, cost int")
    out = budget_prefix(df, [SortKey("p", True), SortKey("id")], "cost", 10, "run").collect()
    assert [r["id"] for r in out] == ["a"]


def test_both_ways_to_spend_a_budget_agree(spark):
    rnd = random.Random(6)
    rows = [(f"id{i:05d}", rnd.choice([0.5, 0.7, None, 1.0]), Decimal(rnd.randint(200, 900)) / 100) for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, p double, cost decimal(18,2)").repartition(6)
    keys = [SortKey("p", True), SortKey("id")]
    for budget in (1, 2, 333, 5000, 40_000):
        one_pass = budget_prefix(df, keys, "cost", budget, "run", least_cost=2.0)
        assert Counter(map(tuple, one_pass.collect())) == Counter(map(tuple, budget_prefix(df, keys, "cost", budget, "run").collect()))
    with pytest.raises(SparkRuntimeException):
        budget_prefix(df, keys, "cost", 333, "run", least_cost=2.5).collect()


def test_negative_cost_is_rejected(spark):
    df = spark.createDataFrame([("a", 1.0, -1)], "id string, p double, cost int")
    with pytest.raises(InvalidInputError):
        budget_prefix(df, [SortKey("p", True), SortKey("id")], "cost", 10).collect()
