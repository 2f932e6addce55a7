"""Per-customer and per-transaction features.

Every customer measure is one ``groupBy('customer_id').agg(...)``: Spark
aggregates map-side first, so a customer holding a third of all rows still
sends only one partial row per input partition through the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import calendar_season
from tillsight.operators.skew import attach
from tillsight.session import materialize


def round_cents(x: Column) -> Column:
    """Round a double to cents, halves to even on its binary value: rint(x * 100) / 100."""
    return F.rint(x * 100) / 100


def _money_mean_2dp(total: Column, n: Column) -> Column:
    """Mean of money amounts as a double, rounded to cents (halves to even)."""
    return round_cents(total.cast("double") / n)


def _spend_aggregates(tx: DataFrame, with_merchants: bool = True) -> list[Column]:
    aggs = [
        F.sum("amount").alias("_total"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.min("transaction_date").alias("first_transaction"),
        F.max("transaction_date").alias("last_transaction"),
    ]
    if with_merchants:
        aggs.append(F.count_distinct("merchant").alias("unique_merchants"))
    return aggs


def _tenure_columns(as_of: dt.date, monthly_rule: str) -> dict[str, Column]:
    life = F.datediff("last_transaction", "first_transaction")
    total = F.col("total_spent")
    if monthly_rule == "months_floor_one":
        monthly = total / F.greatest(F.lit(1.0), life / F.lit(30.0))
    else:  # days_floor_one: total / (max(1, days) / 30)
        monthly = total / (F.greatest(F.lit(1), life) / F.lit(30.0))
    return {
        "customer_lifetime_days": life.cast("int"),
        "avg_monthly_spend": monthly.cast("double"),
        "transaction_frequency": (F.col("transaction_count") / F.greatest(F.lit(1), life)).cast("double"),
        "recency_days": F.datediff(F.lit(as_of), F.col("last_transaction")).cast("int"),
    }


def customer_features(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """One feature row per customer of clean transactions.

    Money measures are rounded half to even at 2 decimals; favourite
    category ties go to the smallest name; tenure, monthly spend
    (total / max(1, days / 30)), frequency and recency are unrounded.
    """
    agg = tx.groupBy("customer_id").agg(
        *_spend_aggregates(tx),
        F.stddev_samp(F.col("amount").cast("double")).alias("_std"),
        F.mode("category", True).alias("primary_category"),
    )
    out = agg.withColumns(
        {
            "total_spent": F.col("_total").cast("double"),
            "avg_transaction_amount": _money_mean_2dp(F.col("_total"), F.col("transaction_count")),
            "spending_std": round_cents(F.col("_std")),
        }
    ).withColumns(_tenure_columns(as_of, "months_floor_one"))
    return out.select(
        "customer_id",
        "total_spent",
        "avg_transaction_amount",
        "transaction_count",
        "spending_std",
        "first_transaction",
        "last_transaction",
        "primary_category",
        "unique_merchants",
        "customer_lifetime_days",
        "avg_monthly_spend",
        "transaction_frequency",
        "recency_days",
    )


def basic_features(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Unrounded spend features for clustering; merchant may be absent (then 1 merchant each).

    Monthly spend here is total / (max(1, days) / 30), which differs from
    :func:`customer_features` for tenures under 30 days.
    """
    has_merchant = "merchant" in tx.columns
    agg = tx.groupBy("customer_id").agg(*_spend_aggregates(tx, with_merchants=has_merchant))
    if not has_merchant:
        agg = agg.withColumn("unique_merchants", F.lit(1).cast("long"))
    out = agg.withColumns(
        {
            "total_spent": F.col("_total").cast("double"),
            "avg_transaction_amount": (F.col("_total").cast("double") / F.col("transaction_count")),
        }
    ).withColumns(_tenure_columns(as_of, "days_floor_one"))
    return out.select(
        "customer_id",
        "total_spent",
        "avg_transaction_amount",
        "transaction_count",
        "first_transaction",
        "last_transaction",
        "customer_lifetime_days",
        "avg_monthly_spend",
        "transaction_frequency",
        "recency_days",
        "unique_merchants",
    )


def lifetime_value(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Historical lifetime value per customer, unrounded (a history, not a forecast)."""
    agg = tx.groupBy("customer_id").agg(*_spend_aggregates(tx, with_merchants=False))
    out = agg.withColumns(
        {
            "total_spent": F.col("_total").cast("double"),
            "avg_transaction_amount": F.col("_total").cast("double") / F.col("transaction_count"),
        }
    ).withColumns(_tenure_columns(as_of, "months_floor_one"))
    return out.select(
        "customer_id",
        "total_spent",
        "avg_transaction_amount",
        "transaction_count",
        "first_transaction",
        "last_transaction",
        "customer_lifetime_days",
        "avg_monthly_spend",
        "transaction_frequency",
        "recency_days",
    )


def interaction_matrix(tx: DataFrame) -> DataFrame:
    """Long-form customer x category spend shares (absent pairs mean share 0).

    Aggregated to one row per (customer, category) before the per-customer
    total is taken, so the window only sees a handful of rows per customer.
    """
    pair = tx.groupBy("customer_id", "category").agg(F.sum("amount").alias("_spend"))
    total = F.sum("_spend").over(Window.partitionBy("customer_id"))
    return pair.select(
        "customer_id",
        "category",
        (F.col("_spend").cast("double") / total.cast("double")).alias("share"),
    )


def behavior_features(tx: DataFrame) -> DataFrame:
    """Category breadth, seasonal spend shares, weekday and weekend spend and monthly trend.

    The monthly slope is the least-squares slope of monthly spend against the
    month index over every month from the first to the last purchase month,
    empty months counting 0.  With x = 0..M-1 the sums over empty months
    vanish, so the slope follows from per-customer sums of y and x*y over the
    months present plus closed forms for the x sums.
    """
    amount = F.col("amount").cast("double")
    season = calendar_season("transaction_date")
    weekend = F.weekday("transaction_date") >= 5
    month_no = F.year("transaction_date") * 12 + F.month("transaction_date")
    per_customer = tx.groupBy("customer_id").agg(
        F.count_distinct("category").alias("categories"),
        F.sum(amount).alias("_total"),
        *[F.sum(F.when(season == s, amount).otherwise(0.0)).alias(f"_s_{s.lower()}") for s in ("Winter", "Spring", "Summer", "Fall")],
        F.sum(F.when(~weekend, amount).otherwise(0.0)).alias("weekday_spend"),
        F.sum(F.when(weekend, amount).otherwise(0.0)).alias("weekend_spend"),
        F.min(month_no).alias("_m0"),
        F.max(month_no).alias("_m1"),
    )
    monthly = (
        tx.groupBy("customer_id", month_no.alias("_m"))
        .agg(F.sum(amount).alias("_y"))
    )
    span = per_customer.select("customer_id", "_m0")
    trend = (
        monthly.join(span, "customer_id")
        .groupBy("customer_id")
        .agg(F.sum(F.col("_y") * (F.col("_m") - F.col("_m0"))).alias("_sxy"), F.sum("_y").alias("_sy"))
    )
    m = (F.col("_m1") - F.col("_m0") + 1).cast("double")
    xbar = (m - 1) / 2
    sxx = (m - 1) * m * (2 * m - 1) / 6 - m * xbar * xbar
    slope = F.when(m > 1, (F.col("_sxy") - xbar * F.col("_sy")) / sxx)
    out = per_customer.join(trend, "customer_id")
    shares = {
        f"share_{s}": F.when(F.col("_total") != 0, F.col(f"_s_{s}") / F.col("_total"))
        for s in ("winter", "spring", "summer", "fall")
    }
    return out.select(
        "customer_id",
        "categories",
        *[v.alias(k) for k, v in shares.items()],
        "weekday_spend",
        "weekend_spend",
        slope.alias("monthly_slope"),
    )


def customer_medians(tx: DataFrame) -> DataFrame:
    """``median`` amount per customer (the mean of the two middle ones for an even count), exact.

    Amounts are counted per customer and value, and those counts added up over
    ranges about 1.6% wide.  The ranges tell where the middle lies, so only the
    values of that range are put in order: no task orders all amounts of a
    customer, however many it has.
    """
    amount = F.col("amount").cast("double")
    counts = materialize(tx.groupBy("customer_id", amount.alias("amount")).agg(F.count(F.lit(1)).alias("n")))
    sized = counts.withColumn("range", F.when(F.col("amount") > 0, F.floor(F.log("amount") * 64)).otherwise(F.lit(-(1 << 40)) + F.floor("amount")))
    ranges = sized.groupBy("customer_id", "range").agg(F.sum("n").alias("held"))
    in_order = Window.partitionBy("customer_id").orderBy("range")
    total = F.sum("held").over(Window.partitionBy("customer_id"))
    # Ranks of the two middle amounts, from 0, and of the first amount in the range.
    ranked = ranges.select(
        "customer_id", "range", "held", (F.sum("held").over(in_order) - F.col("held")).alias("first"),
        F.floor((total - 1) / 2).alias("low"), F.floor(total / 2).alias("high"),
    )
    middle = ranked.where("first <= high and first + held > low").drop("held")
    inside = Window.partitionBy("customer_id", "range").orderBy("amount")
    placed = sized.join(middle, ["customer_id", "range"]).withColumn("end", F.col("first") + F.sum("n").over(inside))
    at = lambda rank: F.max(F.when((F.col("end") - F.col("n") <= F.col(rank)) & (F.col("end") > F.col(rank)), F.col("amount")))
    return placed.groupBy("customer_id").agg(((at("low") + at("high")) / 2).alias("median"))


def training_features(enriched: DataFrame) -> DataFrame:
    """Per-transaction model rows: label = amount above the customer's median amount,
    rows of the same (customer, category), days to the latest date of the input, amount.

    What a row needs to know of its customer, the median and the rows per
    category, is one record per customer; customers with very many rows get
    theirs by broadcast.
    """
    columns = ["transaction_id", "customer_id", "category", "transaction_date", F.col("amount").cast("double").alias("amount")]
    rows = materialize(enriched.select(*columns))
    per_category = rows.groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("n"))
    counts = per_category.groupBy("customer_id").agg(F.sum("n").alias("rows"), F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("per_category"))
    customers = materialize(counts.join(customer_medians(rows), "customer_id"))
    latest = rows.agg(F.max("transaction_date").alias("_latest"))
    served = attach(rows, customers, "customer_id", "rows", ["median", "per_category"], F.concat(F.lit("row "), "transaction_id"))
    return served.crossJoin(F.broadcast(latest)).select(
        "transaction_id",
        "customer_id",
        "amount",
        F.element_at("per_category", F.col("category")).alias("cat_count"),
        F.datediff("_latest", "transaction_date").cast("int").alias("recency_days"),
        F.when(F.col("amount") > F.col("median"), 1).otherwise(0).alias("label"),
    )


def share_column_name(category: str) -> str:
    """Wide share column of a category: category_pct_<name>, lower case, spaces as underscores."""
    return "category_pct_" + category.lower().replace(" ", "_")


def category_shares(tx: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Wide per-customer spend shares, one ``category_pct_<name>`` column per category (absent = 0).

    The category list is the pivot's value list; when not given it is read
    from the data (a bounded catalogue).  The pivot runs on the
    (customer, category) aggregate.
    """
    shares = interaction_matrix(tx)
    if categories is None:
        categories = sorted(r[0] for r in shares.select("category").distinct().collect() if r[0] is not None)
    wide = shares.groupBy("customer_id").pivot("category", categories).agg(F.first("share"))
    return wide.select("customer_id", *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(share_column_name(c)) for c in categories])
