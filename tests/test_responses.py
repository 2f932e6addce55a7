"""Predicted campaign responses: labels, quality on the landed tables, and no look into the future."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.operators import responses as R
from tillsight.plans.common import AS_OF, campaign_log, clean_tx

DATES = (dt.date(2024, 8, 31), dt.date(2024, 10, 1), AS_OF)


def test_scores_do_not_depend_on_later_purchases(spark, sf0001):
    campaigns = campaign_log(spark, sf0001).dropDuplicates(["campaign_id"]).where(F.col("created_date") != F.lit(DATES[1]))
    # One more campaign starts on the first day that is scored, and everything bought since then changes.
    new = campaigns.limit(1).withColumn("campaign_id", F.lit("new")).withColumn("created_date", F.lit(DATES[1]))
    tx = clean_tx(spark, sf0001).select("customer_id", "transaction_date")
    changed = tx.where(F.col("transaction_date") < F.lit(DATES[1])).unionByName(new.select("customer_id", F.col("created_date").alias("transaction_date")))
    score = lambda t: R.response_scores(campaigns.unionByName(new), t, *DATES)[0].where("campaign_id = 'new'").first()
    before, after = score(tx), score(changed)
    assert after.response_probability == pytest.approx(before.response_probability, rel=1e-6) and after.responded
