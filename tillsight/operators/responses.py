"""Will the customer of a new campaign buy?  Learned from how earlier campaigns turned out.

A campaign is described by what was known on the day before it started: its
terms, and the customer's purchases and campaigns up to then.  Purchases are
added up per customer and day first, so a busy account adds no more rows than
there are days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.models import fit, logistic_pipeline, score
from tillsight.session import materialize

#: Days after a campaign's start within which a purchase answers it.
ANSWER_DAYS = 30
FEATURES = ["bought_30", "bought_90", "pace", "recency", "earlier_campaigns", "discount"]


def campaign_rows(campaigns: DataFrame, tx: DataFrame) -> DataFrame:
    """``campaigns`` (unique ``campaign_id``) with their features and whether they were ``answered``.

    Missing discounts count as 0, and customers without purchases as long inactive.
    """
    days = tx.groupBy("customer_id", F.col("transaction_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    starts = campaigns.groupBy("customer_id", "created_date").agg(F.count(F.lit(1)).alias("started"))
    age = F.datediff("created_date", "day")
    within = lambda most: F.log1p(F.coalesce(F.sum(F.when((age > 0) & (age <= most), F.col("n"))), F.lit(0)).cast("double"))
    before = age > 0
    known = starts.join(days, "customer_id", "left").groupBy("customer_id", "created_date", "started").agg(
        within(30).alias("bought_30"), within(90).alias("bought_90"),
        # Purchases a month since the first one, at least a month ago.
        F.log1p(F.coalesce(30.0 * F.sum(F.when(before, F.col("n"))) / F.greatest(F.lit(30), F.max(F.when(before, age))), F.lit(0.0))).alias("pace"),
        F.log1p(F.coalesce(F.min(F.when(before, age)), F.lit(1000)).cast("double")).alias("recency"),
        F.coalesce(F.bool_or((age <= 0) & (age >= -ANSWER_DAYS)), F.lit(False)).alias("answered"),
    )
    earlier = F.sum("started").over(Window.partitionBy("customer_id").orderBy("created_date").rowsBetween(Window.unboundedPreceding, -1))
    known = known.withColumn("earlier_campaigns", F.log1p(F.coalesce(earlier, F.lit(0)).cast("double"))).drop("started")
    discount = F.coalesce(F.col("discount_amount").cast("double"), F.lit(0.0)).alias("discount")
    return campaigns.select("campaign_id", "customer_id", "created_date", discount).join(known, ["customer_id", "created_date"])


def response_scores(campaigns: DataFrame, tx: DataFrame, learn_until: dt.date, score_from: dt.date, as_of: dt.date) -> tuple[DataFrame, PipelineModel]:
    """``response_probability`` of every campaign created from ``score_from`` on, and the model.

    The model learns from the campaigns created up to ``learn_until``.
    ``responded`` is null while the customer may still answer on ``as_of``.
    """
    rows = materialize(campaign_rows(campaigns, tx))
    model = fit(logistic_pipeline(FEATURES), rows.where(F.col("created_date") <= F.lit(learn_until)).withColumn("label", F.col("answered").cast("int")))
    scored = score(model, rows.where(F.col("created_date") >= F.lit(score_from)))
    over = F.date_add("created_date", ANSWER_DAYS) <= F.lit(as_of)
    return scored.select("campaign_id", "customer_id", F.col("score").alias("response_probability"), F.when(over, F.col("answered")).alias("responded")), model
