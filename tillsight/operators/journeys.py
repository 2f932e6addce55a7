"""What happens to a customer over time: profile versions, credited purchases, steps to a purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numbers import safe_divide
from tillsight.operators.cleaning import CUSTOMER_COLUMNS, clean_customer_values
from tillsight.operators.ordering import SortKey, global_row_number
from tillsight.operators.skew import attach
from tillsight.schemas import MONEY, REQUIRED_CUSTOMER_COLUMNS
from tillsight.session import materialize
from tillsight.sources.tables import require_columns
from tillsight.streaming.events import purchase_amount


def customer_versions(raw: DataFrame) -> DataFrame:
    """One row per version of a customer's cleaned profile, in load order.

    A version starts at the customer's first line and wherever a cleaned field
    differs from the line before; two nulls are equal.  ``valid_from`` and
    ``valid_to`` name the files that started and ended it.
    """
    require_columns(raw, REQUIRED_CUSTOMER_COLUMNS, "customer records")
    in_order = Window.partitionBy("customer_id").orderBy("batch_file", "line_no")
    profile = F.struct(*CUSTOMER_COLUMNS[1:])
    lines = clean_customer_values(raw).withColumn("_before", F.lag(profile).over(in_order))
    starts = lines.where(~profile.eqNullSafe(F.col("_before")))
    return starts.select(
        "customer_id",
        F.row_number().over(in_order).alias("version"),
        *CUSTOMER_COLUMNS[1:],
        F.col("batch_file").alias("valid_from"),
        F.lead("batch_file").over(in_order).alias("valid_to"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
    )


def attribute_purchases(campaigns: DataFrame, tx: DataFrame, days: int = 30) -> DataFrame:
    """Conversion and revenue per campaign type; purchases that no campaign brought have a null type.

    A purchase is credited to the customer's latest campaign created at most
    ``days`` before it, then to the greatest ``campaign_id``.  Both sides are
    first reduced to one row per customer and day, so a customer with many
    campaigns and purchases costs no more than its days.
    """
    started = campaigns.groupBy("customer_id", F.unix_date("created_date").alias("day")).agg(
        F.max(F.struct("campaign_id", "campaign_type")).alias("campaign")
    )
    bought = tx.groupBy("customer_id", F.unix_date("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("revenue")
    )
    running = Window.partitionBy("customer_id").orderBy("day").rangeBetween(-days, 0)
    both = started.unionByName(bought, allowMissingColumns=True).withColumn("credited", F.last("campaign", ignorenulls=True).over(running))
    credits = both.where("transactions is not null").groupBy("credited").agg(F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue"))
    # An empty first row, so that purchases without a campaign always have theirs.
    rows = campaigns.sparkSession.createDataFrame([(None, 0, 0, 0)], "campaign_type string, campaigns long, converted long, transactions long")
    for part in (
        campaigns.select("campaign_type", F.lit(1).cast("long").alias("campaigns")),
        credits.select("credited.campaign_type", F.col("credited").isNotNull().cast("long").alias("converted"), "transactions", "revenue"),
    ):
        rows = rows.unionByName(part, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return rows.groupBy("campaign_type").agg(
        total("campaigns").alias("campaigns"),
        total("converted").alias("converted"),
        total("transactions").alias("transactions"),
        total("revenue").cast(MONEY).alias("revenue"),
        safe_divide(F.sum("converted"), F.sum("campaigns")).alias("conversion_rate"),
    )


#: Kinds of interactions, in the order of those at the same moment.
INTERACTIONS = ("registration", "campaign", "purchase", "event")


def customer_timeline(customers: DataFrame, campaigns: DataFrame, tx: DataFrame, events: DataFrame) -> DataFrame:
    """Every interaction of each customer, numbered in order of time, then kind, then source id.

    ``campaigns`` has one row per id, ``events`` one per line.  Rows are
    numbered over the whole table and each customer's first number is taken
    off, so no task orders all interactions of a busy customer.
    """
    none = F.lit(None)

    def rows(table: DataFrame, kind: str, at: str, source: str, detail: Column = none, amount: Column = none) -> DataFrame:
        return table.where(F.col(at).isNotNull()).select(
            "customer_id", F.col(at).cast("timestamp").alias("happened_at"), F.lit(INTERACTIONS.index(kind)).alias("_kind"),
            F.col(source).cast("string").alias("source_id"), detail.cast("string").alias("detail"), amount.cast(MONEY).alias("amount"),
        )

    together = (
        rows(customers, "registration", "registration_date", "customer_id")
        .unionByName(rows(campaigns, "campaign", "created_date", "campaign_id", F.col("campaign_type")))
        .unionByName(rows(tx, "purchase", "transaction_date", "transaction_id", F.col("merchant"), F.col("amount")))
        .unionByName(rows(events, "event", "event_time", "offset", F.col("event_type")))
    )
    keys = [SortKey(c) for c in ("customer_id", "happened_at", "_kind", "source_id")]
    numbered = materialize(global_row_number(together, keys, "_n"))
    firsts = materialize(numbered.groupBy("customer_id").agg(F.min("_n").alias("first"), F.count(F.lit(1)).alias("held")))
    placed = attach(numbered, firsts, "customer_id", "held", ["first"], F.concat(F.lit("row "), F.col("_n").cast("string")))
    return placed.select(
        "customer_id", (F.col("_n") - F.col("first") + 1).cast("long").alias("seq"), "happened_at",
        F.get(F.array(*map(F.lit, INTERACTIONS)), F.col("_kind")).alias("kind"), "source_id", "detail", "amount",
    )


def purchase_funnel(events: DataFrame, segments: DataFrame) -> DataFrame:
    """Customers per segment that viewed a product, then filled the cart, then bought.

    A customer bought if some cart event lies between its first view and its
    last purchase.  Only cart events are joined with those two times.
    """
    at = lambda kind: F.when(F.col("event_type") == kind, F.col("event_time"))
    amount = F.when((F.col("event_type") == "purchase") & ~F.isnan(purchase_amount()) & (F.abs(purchase_amount()) < float("inf")), purchase_amount())
    customers = events.groupBy("customer_id").agg(
        F.min(at("product_view")).alias("viewed_at"), F.max(at("add_to_cart")).alias("carted_at"), F.max(at("purchase")).alias("bought_at"),
        F.sum(amount).alias("amount"), F.count(amount).alias("amounts"),
    )
    carts = events.where("event_type = 'add_to_cart'").select("customer_id", F.col("event_time").alias("cart_time"))
    buyers = customers.join(carts, "customer_id").where("viewed_at < cart_time and cart_time < bought_at").select("customer_id").distinct()
    known = customers.join(buyers.withColumn("bought", F.lit(True)), "customer_id", "left").join(segments.select("customer_id", "segment_name"), "customer_id", "left")
    counted = known.groupBy("segment_name").agg(
        F.count(F.lit(1)).alias("customers"), F.count("viewed_at").alias("viewed"), F.count_if(F.col("carted_at") > F.col("viewed_at")).alias("carted"),
        F.count("bought").alias("bought"), F.sum("amount").alias("amount"), F.sum("amounts").alias("amounts"),
    )
    return counted.select(
        "segment_name", "customers", "viewed", "carted", "bought",
        safe_divide("carted", "viewed").alias("cart_rate"), safe_divide("bought", "carted").alias("buy_rate"), safe_divide("amount", "amounts").alias("avg_purchase"),
    )
