import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillsight.operators import campaigns as K
from tillsight.operators.quality import iqr_flags, zscore_flags


def test_iqr_lower_rank_quartiles(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([10, 20, 30, 40, 50, 1000, 2000])], "id int, amount double")
    flags = {r["amount"]: r["is_outlier"] for r in iqr_flags(df).collect()}
    assert [v for v, f in sorted(flags.items()) if f] == [1000.0, 2000.0]
    assert not any(r["is_outlier"] for r in zscore_flags(df).collect())


def test_iqr_zero_falls_back_to_zscore(spark):
    vals = [5.0] * 30 + [500.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, amount double")
    got = {r["id"]: r["is_outlier"] for r in iqr_flags(df).collect()}
    assert got[30] is True and sum(got.values()) == 1


def features(spark, rows):
    schema = "customer_id string, first_name string, total_spent double, transaction_count long, recency_days int, unique_merchants long, avg_transaction_amount double"
    return spark.createDataFrame(rows, schema)


def test_rule_cases(spark):
    cust = features(spark, [("C1", "Ana", 5000.0, 50, 30, 1, 20.0), ("C2", None, 5000.0, 50, 200, 1, 20.0), ("C3", "Bo", None, 5, 10, 3, 60.0)])
    elig = {(r["customer_id"], r["campaign_type"]): r for r in K.campaign_eligibility(cust).collect()}
    assert elig[("C1", "loyalty_reward")]["eligible"] and elig[("C1", "loyalty_reward")]["discount_amount"] == Decimal("15.00")
    assert not elig[("C1", "win_back")]["eligible"]
    assert elig[("C2", "win_back")]["eligible"] and elig[("C2", "win_back")]["discount_amount"] == Decimal("12.50")
    assert not elig[("C3", "loyalty_reward")]["eligible"]  # null spend fails
    assert elig[("C3", "cross_sell")]["eligible"] and elig[("C3", "seasonal_promotion")]["eligible"]
    prio = {(r["customer_id"], r["campaign_type"]): r["priority_score"] for r in K.campaign_priority(cust).collect()}
    assert prio[("C1", "loyalty_reward")] == 1.0
    assert abs(prio[("C2", "win_back")] - 0.84) < 1e-9
    bulk = K.bulk_campaigns(cust, dt.date(2025, 1, 1))
    rows = {r["campaign_id"]: r for r in bulk.collect()}
    assert rows["loyalty_reward_C1_20250101"]["offer_description"] == "Exclusive VIP discount for Ana customer!"
    assert rows["win_back_C2_20250101"]["offer_description"] == "Welcome back Valued customer! Special comeback offer."
    eff = {r["campaign_id"]: r["effectiveness_score"] for r in K.effectiveness(bulk).collect()}
    assert abs(eff["loyalty_reward_C1_20250101"] - 0.77) < 1e-9
    winter = {r["campaign_id"]: r for r in K.season_adjustment(bulk, "winter").collect()}
    summer = {r["campaign_id"]: r for r in K.season_adjustment(bulk, "summer").collect()}
    assert winter["seasonal_promotion_C1_20250101"]["adjusted_discount"] == Decimal("9.00")
    assert summer["seasonal_promotion_C1_20250101"]["adjusted_discount"] == Decimal("7.20")
    dec = {r["campaign_id"]: r for r in K.seasonal_rules(bulk, 12).collect()}
    assert dec["seasonal_promotion_C1_20250101"]["discount_pct"] == 13


def test_validate_campaigns(spark):
    log = spark.createDataFrame(
        [("A", "C", "win_back", 50.0), ("B", "C", "win_back", -10.0), ("D", "C", "win_back", None), ("E", None, "x", 1.0)],
        "campaign_id string, customer_id string, campaign_type string, discount_amount double",
    )
    got = {r["campaign_id"]: r["is_valid"] for r in K.validate_campaigns(log).collect()}
    assert got == {"A": True, "B": False, "D": False, "E": False}


def test_playbook_is_repeatable_and_in_range(spark):
    snap = spark.createDataFrame([(f"C{i}", name) for i in range(200) for name in [K.PLAYBOOK[i % 5][0]]], "customer_id string, segment_name string")
    a = {r["campaign_id"]: r for r in K.segment_playbook(snap).collect()}
    b = {r["campaign_id"]: r for r in K.segment_playbook(snap.repartition(7)).collect()}
    assert a.keys() == b.keys()
    book = {p[0]: p for p in K.PLAYBOOK}
    counts = {}
    for cid, r in a.items():
        _, ta, tb, lo, hi = book[r["segment_name"]]
        assert r["campaign_type"] in (ta, tb) and lo <= r["discount_amount"] <= hi
        assert r["offer_description"].endswith(f" for {r['discount_amount']}% off")
        counts[r["customer_id"]] = counts.get(r["customer_id"], 0) + 1
        assert b[cid]["discount_amount"] == r["discount_amount"]
    assert set(counts.values()) <= {1, 2, 3} and len(counts) == 200
