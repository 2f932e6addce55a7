"""Dashboard aggregates over clean transactions, customers and segments.

Reports that group transactions by a per-customer label (segment,
location) aggregate per customer first and join the label afterwards: the
join then moves one row per customer instead of every transaction, so a
customer that holds a third of all rows does not become a hot join task.
Distinct merchant and category counts use distinct (customer, value)
pairs, which are bounded by the catalogue size per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import calendar_season, period_bounds
from tillsight.functions.numbers import pct_change, safe_divide
from tillsight.operators.quantiles import exact_quantiles
from tillsight.schemas import MONEY


def _money_sum(c: str = "amount") -> Column:
    return F.sum(c).cast(MONEY)


def _mean_of(total: Column, n: Column) -> Column:
    """Mean as a double from an exact decimal sum and a count (null for no rows)."""
    return F.when(n > 0, total.cast("double") / n)


def customer_mix(tx: DataFrame) -> DataFrame:
    """Spend, count and date span per (customer, category, merchant).

    One map-side-combined aggregate: a customer contributes at most one row
    per catalogue pair however many purchases it has, so everything built
    on it (tiers, label rollups, distinct counts) is free of customer skew
    and needs only this one scan of the transactions.
    """
    return tx.groupBy("customer_id", "category", "merchant").agg(
        F.sum("amount").alias("_rev"),
        F.count(F.lit(1)).alias("_n"),
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
    )


def label_rollup(tx: DataFrame, labels: DataFrame, label: str, mix: DataFrame | None = None) -> DataFrame:
    """Revenue, tickets, customers, merchants and categories per ``label``.

    ``labels`` has one row per customer_id with column ``label``; customers
    without a label (or with a null one) are left out.  The label is joined
    to the per-(customer, category, merchant) mix, not to transactions.
    """
    mix = mix if mix is not None else customer_mix(tx)
    labels = labels.select("customer_id", label).where(F.col(label).isNotNull())
    g = mix.join(labels, "customer_id").groupBy(label).agg(
        F.sum("_rev").alias("_rev"),
        F.sum("_n").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("merchant").alias("merchants"),
        F.count_distinct("category").alias("categories"),
    )
    return g.select(
        label,
        F.col("_rev").cast(MONEY).alias("revenue"),
        _mean_of(F.col("_rev"), F.col("transactions")).alias("avg_amount"),
        "transactions",
        "customers",
        "merchants",
        "categories",
    )


def with_share(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name`` = 100 * value / total of value over the (small, aggregated) frame."""
    total = df.agg(F.sum(value).alias("_total"))
    return df.crossJoin(F.broadcast(total)).withColumn(
        name, F.when(F.col("_total") != 0, F.lit(100.0) * F.col(value).cast("double") / F.col("_total").cast("double"))
    ).drop("_total")


def segment_revenue_report(tx: DataFrame, labels: DataFrame, mix: DataFrame | None = None) -> DataFrame:
    """Revenue, tickets, customers, merchants, categories and revenue share per segment."""
    r = label_rollup(tx, labels, "segment_name", mix)
    r = r.withColumns(
        {
            "revenue_per_customer": F.col("revenue").cast("double") / F.col("customers"),
            "transactions_per_customer": F.col("transactions") / F.col("customers"),
        }
    )
    return with_share(r, "revenue", "revenue_pct")


def location_metrics(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and activity per customer location with a revenue rank (ties by location)."""
    r = label_rollup(tx, customers, "location").drop("categories")
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("location")))
    return r.withColumn("revenue_rank", rank.cast("int"))


PERIOD_GRAINS = ("date", "week", "month", "quarter")


def period_start(d: Column, grain: str) -> Column:
    """First day of the period of ``d``: week (Monday), month, quarter, else the date itself."""
    if grain == "week":
        return F.date_trunc("week", d).cast("date")
    if grain == "month":
        return F.trunc(d, "month")
    if grain == "quarter":
        return F.date_trunc("quarter", d).cast("date")
    return d


def merchant_trend(tx: DataFrame) -> DataFrame:
    """Revenue, customers and growth over the calendar month before, per merchant and month.

    Growth is 0 where the merchant had no revenue in the month before.
    """
    month = F.trunc("transaction_date", "month").alias("month_start")
    monthly = tx.where(F.col("merchant").isNotNull()).groupBy("merchant", month).agg(
        F.sum("amount").cast(MONEY).alias("revenue"), F.count_distinct("customer_id").alias("customers")
    )
    # One row per month, so a merchant's window stays small however much it sells.
    by_month = Window.partitionBy("merchant").orderBy("month_start")
    follows = F.lag("month_start").over(by_month) == F.add_months("month_start", -1)
    before, now = F.lag("revenue").over(by_month).cast("double"), F.col("revenue").cast("double")
    return monthly.withColumn("growth_pct", F.when(follows, 100 * (now - before) / before).otherwise(0.0))


def revenue_trend(tx: DataFrame, grain: str = "week") -> DataFrame:
    """Revenue, mean ticket, transactions, customers and merchants per period."""
    g = tx.groupBy(period_start(F.col("transaction_date"), grain).alias("period_start")).agg(
        F.sum("amount").alias("_rev"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("merchant").alias("merchants"),
    )
    return g.select(
        "period_start",
        F.col("_rev").cast(MONEY).alias("revenue"),
        _mean_of(F.col("_rev"), F.col("transactions")).alias("avg_amount"),
        "transactions",
        "customers",
        "merchants",
    )


def seasonal_patterns(tx: DataFrame) -> DataFrame:
    """Revenue, transactions and customers by month, weekday (Monday 0) and season, in one pass."""
    d = F.col("transaction_date")
    base = tx.select(
        F.month(d).cast("string").alias("month"),
        F.weekday(d).cast("string").alias("weekday"),
        calendar_season(d).alias("season"),
        "amount",
        "customer_id",
    )
    g = base.groupingSets(
        [["month"], ["weekday"], ["season"]],
        "month",
        "weekday",
        "season",
    ).agg(
        F.sum("amount").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits: month (4), weekday (2), season (1); a set keeps its own bit 0.
    grouping = F.when(F.col("_gid") == 3, "month").when(F.col("_gid") == 5, "weekday").otherwise("season")
    bucket = F.coalesce("month", "weekday", "season")
    return g.select(grouping.alias("grouping"), bucket.alias("bucket"), "revenue", "transactions", "customers")


def segment_distribution(snapshot: DataFrame) -> DataFrame:
    """Customers and percent per stored segment."""
    g = snapshot.groupBy("segment_name").agg(F.count(F.lit(1)).alias("customers"))
    return with_share(g, "customers", "percent")


def segment_comparison(features: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Spend distribution, ticket, frequency and recency of each stored segment's customers."""
    j = features.join(snapshot.select("customer_id", "segment_name"), "customer_id")
    # Spend quantiles per segment by bounded exact selection: one masked column per segment (a short
    # list of names), so all segments share the same four selection jobs.
    names = [r[0] for r in j.select("segment_name").distinct().collect() if r[0] is not None]
    masked = j.select(*[F.when(F.col("segment_name") == n, F.col("total_spent")).alias(f"_s{i}") for i, n in enumerate(names)])
    q = exact_quantiles(masked, {f"_s{i}": [0.5, 0.25, 0.75] for i in range(len(names))}) if names else {}
    quantile_rows = [(n, q[f"_s{i}"][0.5], q[f"_s{i}"][0.25], q[f"_s{i}"][0.75]) for i, n in enumerate(names)]
    quants = j.sparkSession.createDataFrame(quantile_rows, "segment_name string, median_spend double, spend_p25 double, spend_p75 double")
    base = j.groupBy("segment_name").agg(
        F.avg("total_spent").alias("mean_spend"),
        (F.rint(F.avg("avg_transaction_amount") * 100) / 100).alias("mean_ticket"),
        (F.rint(F.avg("transaction_count") * 100) / 100).alias("mean_count"),
        (F.rint(F.avg("recency_days") * 100) / 100).alias("mean_recency"),
        F.sum("total_spent").alias("total_spend"),
        F.sum("transaction_count").alias("total_transactions"),
        F.count(F.lit(1)).alias("customers"),
    )
    return base.join(quants, "segment_name").select(
        "segment_name", "mean_spend", "median_spend", "spend_p25", "spend_p75", "mean_ticket", "mean_count", "mean_recency",
        "total_spend", "total_transactions", "customers",
    )


def value_histogram(features: DataFrame, bins: int = 20, column: str = "total_spent") -> DataFrame:
    """Customers in ``bins`` equal-width bins of ``column`` between its minimum and maximum.

    Every bin appears, empty ones with 0; the maximum falls in the last bin;
    when all values are equal everyone is in bin 1.
    """
    spark = features.sparkSession
    x = F.col(column).cast("double")
    bounds = features.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = (
        features.select(x.alias("_x"))
        .where(F.col("_x").isNotNull())
        .crossJoin(F.broadcast(bounds))
        .select(
            F.when(F.col("_hi") == F.col("_lo"), 1)
            .otherwise(F.least(F.floor((F.col("_x") - F.col("_lo")) / width) + 1, F.lit(bins)))
            .cast("int")
            .alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    start = F.col("_lo") + (F.col("bin") - 1) * width
    return all_bins.join(binned, "bin", "left").select(
        "bin",
        start.alias("bin_start"),
        (start + width).alias("bin_end"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
    )


def customer_spend_totals(tx: DataFrame) -> DataFrame:
    """Revenue, transactions and mean ticket per customer."""
    g = tx.groupBy("customer_id").agg(F.sum("amount").alias("_rev"), F.count(F.lit(1)).alias("transaction_count"))
    return g.select(
        "customer_id",
        F.col("_rev").cast(MONEY).alias("total_spent"),
        "transaction_count",
        _mean_of(F.col("_rev"), F.col("transaction_count")).alias("avg_amount"),
    )


def customer_summary(customers: DataFrame, snapshot: DataFrame, tx: DataFrame) -> DataFrame:
    """Profile, stored segment and spend totals of every clean customer (zeros without purchases)."""
    totals = customer_spend_totals(tx)
    j = customers.join(snapshot.select("customer_id", "segment_name"), "customer_id", "left").join(totals, "customer_id", "left")
    return j.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "location",
        "segment_name",
        F.coalesce("total_spent", F.lit(0).cast(MONEY)).alias("total_spent"),
        F.coalesce("transaction_count", F.lit(0).cast("long")).alias("transaction_count"),
        "avg_amount",
    )


def revenue_report(tx: DataFrame, top: int = 5) -> DataFrame:
    """Total revenue, transactions and customers plus the ``top`` categories by revenue.

    One rollup pass gives the total row (category null) and the category
    rows; the category rows are then ranked (ties by name).
    """
    g = tx.rollup("category").agg(
        F.sum("amount").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.grouping_id().alias("_gid"),
    )
    total = g.where(F.col("_gid") == 1).select(F.lit(None).cast("string").alias("category"), F.lit(None).cast("int").alias("category_rank"), "revenue", "transactions", "customers")
    cats = g.where(F.col("_gid") == 0).withColumn(
        "category_rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("category"))).cast("int")
    ).where(F.col("category_rank") <= top)
    return total.unionByName(cats.select("category", "category_rank", "revenue", "transactions", "customers"))


def overview_metrics(tx: DataFrame, customers: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Headline numbers; every measure is 0 when there are no transactions."""
    t = tx.agg(
        F.sum("amount").alias("_rev"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("merchant").alias("merchants"),
        F.count_distinct("category").alias("categories"),
        F.datediff(F.max("transaction_date"), F.min("transaction_date")).alias("_span"),
    )
    c = customers.agg(F.count(F.lit(1)).alias("customer_count"))
    s = snapshot.join(customers.select("customer_id"), "customer_id", "left_semi").agg(
        F.count_distinct("segment_name").alias("segments")
    )
    j = t.crossJoin(c).crossJoin(s)
    return j.select(
        F.coalesce(F.col("_rev"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        "transactions",
        safe_divide("_rev", "transactions").alias("avg_transaction"),
        "customers",
        "merchants",
        "categories",
        F.when(F.col("transactions") > 0, F.col("segments")).otherwise(0).alias("segments"),
        F.when(F.col("transactions") > 0, F.col("customer_count")).otherwise(0).alias("customer_count"),
        F.coalesce(F.col("_span") + 1, F.lit(0)).cast("int").alias("date_span_days"),
    )


def _window_measures(tx: DataFrame, in_current: Column, in_previous: Column) -> DataFrame:
    """Revenue, count, customers and mean of two date windows in one scan."""
    return tx.agg(
        F.sum(F.when(in_current, F.col("amount"))).alias("_rev_c"),
        F.sum(F.when(in_previous, F.col("amount"))).alias("_rev_p"),
        F.count_if(in_current).alias("_n_c"),
        F.count_if(in_previous).alias("_n_p"),
        F.count_distinct(F.when(in_current, F.col("customer_id"))).alias("_cust_c"),
        F.count_distinct(F.when(in_previous, F.col("customer_id"))).alias("_cust_p"),
    )


def period_comparison(tx: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Last ``days`` days (inclusive of both ends) against the ``days`` before, per metric."""
    d = F.col("transaction_date")
    start = as_of - dt.timedelta(days=days)
    prev_start = as_of - dt.timedelta(days=2 * days)
    cur = (d >= F.lit(start)) & (d <= F.lit(as_of))
    prev = (d >= F.lit(prev_start)) & (d < F.lit(start))
    m = _window_measures(tx.where((d >= F.lit(prev_start)) & (d <= F.lit(as_of))), cur, prev)
    rev_c = F.coalesce(F.col("_rev_c").cast("double"), F.lit(0.0))
    rev_p = F.coalesce(F.col("_rev_p").cast("double"), F.lit(0.0))
    avg_c, avg_p = safe_divide(rev_c, "_n_c"), safe_divide(rev_p, "_n_p")
    rows = [
        ("revenue", rev_c, rev_p),
        ("transactions", F.col("_n_c").cast("double"), F.col("_n_p").cast("double")),
        ("customers", F.col("_cust_c").cast("double"), F.col("_cust_p").cast("double")),
        ("avg_amount", avg_c, avg_p),
    ]
    structs = [
        F.struct(F.lit(name).alias("metric"), c.alias("current_value"), p.alias("previous_value"), pct_change(c, p).alias("pct_change"))
        for name, c, p in rows
    ]
    return m.select(F.inline(F.array(*structs)))


def kpis(tx: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """KPIs of [start, end] against the equally long range just before it."""
    days = (end - start).days + 1
    prev_start = start - dt.timedelta(days=days)
    d = F.col("transaction_date")
    cur = (d >= F.lit(start)) & (d <= F.lit(end))
    prev = (d >= F.lit(prev_start)) & (d < F.lit(start))
    m = _window_measures(tx.where((d >= F.lit(prev_start)) & (d <= F.lit(end))), cur, prev)
    rev_c = F.coalesce(F.col("_rev_c"), F.lit(0))
    rev_p = F.coalesce(F.col("_rev_p"), F.lit(0))
    return m.select(
        rev_c.cast(MONEY).alias("revenue"),
        F.col("_n_c").alias("transactions"),
        F.col("_cust_c").alias("customers"),
        safe_divide(rev_c, "_n_c").alias("avg_amount"),
        pct_change(rev_c, rev_p).alias("revenue_change_pct"),
        pct_change(F.col("_n_c"), F.col("_n_p")).alias("transactions_change_pct"),
    )


def period_rows(tx: DataFrame, as_of: dt.date, periods=("7d", "30d", "90d", "1y", "other")) -> DataFrame:
    """Transactions and revenue inside each named look-back period ending at ``as_of``, in one scan."""
    bounds = {p: period_bounds(p, as_of) for p in periods}
    d = F.col("transaction_date")
    earliest = min(s for s, _ in bounds.values())
    aggs = []
    for i, (p, (s, e)) in enumerate(bounds.items()):
        inside = (d >= F.lit(s)) & (d <= F.lit(e))
        aggs += [F.count_if(inside).alias(f"_n{i}"), F.sum(F.when(inside, F.col("amount"))).alias(f"_r{i}")]
    m = tx.where((d >= F.lit(earliest)) & (d <= F.lit(as_of))).agg(*aggs)
    structs = [
        F.struct(
            F.lit(p).alias("period"),
            F.lit(s).alias("start_date"),
            F.lit(e).alias("end_date"),
            F.col(f"_n{i}").alias("transactions"),
            F.coalesce(F.col(f"_r{i}"), F.lit(0)).cast(MONEY).alias("revenue"),
        )
        for i, (p, (s, e)) in enumerate(bounds.items())
    ]
    return m.select(F.inline(F.array(*structs)))


def top_by_revenue(tx: DataFrame, key: str, n: int | None, with_customers: bool = True) -> DataFrame:
    """Revenue and transactions per ``key`` ranked by revenue (ties by key); top ``n`` or all.

    The ranking runs on the aggregated rows only; with a limit Spark plans
    a top-k (TakeOrderedAndProject) instead of a full sort.
    """
    aggs = [F.sum("amount").alias("_rev"), F.count(F.lit(1)).alias("transactions")]
    if with_customers:
        aggs.append(F.count_distinct("customer_id").alias("customers"))
    g = tx.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    ordered = g.orderBy(F.desc("_rev"), F.asc(key))
    if n is not None:
        ordered = ordered.limit(n)
    ranked = ordered.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("_rev"), F.asc(key))).cast("int"))
    cols = ["rank", key, F.col("_rev").cast(MONEY).alias("revenue"), "transactions"]
    if with_customers:
        cols.append("customers")
    return ranked.select(*cols)


def top_customers(tx: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue, then their name and e-mail (null when unknown)."""
    top = top_by_revenue(tx, "customer_id", n, with_customers=False)
    names = customers.select("customer_id", "first_name", "last_name", "email")
    return top.join(names, "customer_id", "left").select(
        "rank", "customer_id", "revenue", "transactions", "first_name", "last_name", "email"
    )


def recent_transactions(tx: DataFrame, n: int = 50) -> DataFrame:
    """Each customer's ``n`` latest transactions (date, then id, descending).

    ``row_number() <= n`` is planned as a window group limit, so each
    partition keeps at most ``n`` rows per customer before the shuffle.
    """
    w = Window.partitionBy("customer_id").orderBy(F.desc("transaction_date"), F.desc("transaction_id"))
    return (
        tx.withColumn("recency_rank", F.row_number().over(w).cast("int"))
        .where(F.col("recency_rank") <= n)
        .select("customer_id", "recency_rank", "transaction_id", "transaction_date", "amount", "category", "merchant")
    )


def facet_values(tx: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Distinct non-null filter values: category, merchant, payment_method and segment."""
    facets = tx.select(
        F.inline(
            F.array(
                F.struct(F.lit("category").alias("facet"), F.col("category").alias("value")),
                F.struct(F.lit("merchant").alias("facet"), F.col("merchant").alias("value")),
                F.struct(F.lit("payment_method").alias("facet"), F.col("payment_method").alias("value")),
            )
        )
    ).unionByName(snapshot.select(F.lit("segment").alias("facet"), F.col("segment_name").alias("value")))
    return facets.where(F.col("value").isNotNull()).distinct()


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Customers active per first-purchase month (cohort) and months since it.

    One row per (cohort_month, months_since) with active customers,
    revenue and the share of the cohort still active.  Built on distinct
    (customer, month) pairs, so a customer contributes one row per month
    however many purchases it makes.
    """
    month = F.trunc("transaction_date", "month")
    active = tx.groupBy("customer_id", month.alias("month")).agg(F.sum("amount").alias("_rev"))
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    j = active.join(first, "customer_id").withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
    g = j.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_rev").cast(MONEY).alias("revenue")
    )
    sizes = g.where(F.col("months_since") == 0).select("cohort_month", F.col("customers").alias("_size"))
    return g.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "revenue", (F.col("customers") / F.col("_size")).alias("retention")
    )
