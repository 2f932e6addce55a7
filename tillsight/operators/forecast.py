"""Forecast of each customer's spend in the days after a cutoff from its purchases before it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.schemas import MONEY
from tillsight.session import materialize

FEATURES = ["spend", "purchases", "recency"]


def spend_rows(tx: DataFrame, cutoff: dt.date, days: int) -> DataFrame:
    """Per customer with purchases up to ``cutoff``: their features and ``actual_spend`` of the ``days`` after it."""
    age = F.datediff(F.lit(cutoff), "transaction_date")
    before = age >= 0
    return tx.groupBy("customer_id").agg(
        F.log1p(F.sum(F.when(before, F.col("amount"))).cast("double")).alias("spend"),
        F.log1p(F.count_if(before).cast("double")).alias("purchases"),
        F.log1p(F.min(F.when(before, age)).cast("double")).alias("recency"),
        F.coalesce(F.sum(F.when((age < 0) & (age >= -days), F.col("amount"))), F.lit(0)).cast(MONEY).alias("actual_spend"),
    ).where(F.col("recency").isNotNull())


def spend_model() -> Pipeline:
    """Poisson regression: never negative, and its forecasts add up to the spend it learned from."""
    regression = GeneralizedLinearRegression(family="poisson", link="log", labelCol="label", predictionCol="predicted_spend")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression])


def forecast_spend(tx: DataFrame, cutoff: dt.date, days: int = 90, folds: int = 3) -> tuple[DataFrame, PipelineModel | None]:
    """``predicted_spend`` next to ``actual_spend`` per customer, and a model of all customers.

    Customers are dealt to ``folds`` by a hash of their id; each fold is
    forecast by a model of the others, so no forecast knows its answer.
    """
    rows = spend_rows(tx, cutoff, days).withColumn("label", F.col("actual_spend").cast("double"))
    rows = materialize(rows.withColumn("fold", F.pmod(F.xxhash64("customer_id"), F.lit(folds))))
    if not rows.take(1):
        return rows.select("customer_id", F.lit(0.0).alias("predicted_spend"), "actual_spend"), None
    parts = [spend_model().fit(rows.where(F.col("fold") != fold)).transform(rows.where(F.col("fold") == fold)) for fold in range(folds)]
    return reduce(DataFrame.unionByName, parts).select("customer_id", "predicted_spend", "actual_spend"), spend_model().fit(rows)
