"""Data-quality checks: rule violations, quality profile and outlier flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import parse_date_strict
from tillsight.functions.text import full_match
from tillsight.operators.quantiles import lower_rank_quantiles

ID_PATTERN = r"^[A-Z0-9_]+$"


def count_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per named rule: rows that break it (a null predicate breaks it) and all rows.

    ``rules`` maps a rule name to a boolean Column that is true for a good
    row.  All rules are counted in one aggregate pass.
    """
    aggs = [F.count_if(~F.coalesce(pred, F.lit(False))).alias(f"_v{i}") for i, pred in enumerate(rules.values())]
    m = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    structs = [
        F.struct(F.lit(name).alias("rule"), F.col(f"_v{i}").alias("violations"), F.col("_rows").alias("rows"))
        for i, name in enumerate(rules)
    ]
    return m.select(F.inline(F.array(*structs)))


def purchase_line_rules(as_of: dt.date, earliest: dt.date = dt.date(2023, 1, 1)) -> dict[str, Column]:
    """The standard rules of landed purchase lines."""
    amount = F.col("amount")
    d = parse_date_strict("transaction_date", allow_time=True)
    return {
        "transaction_id_format": F.col("transaction_id").rlike(full_match(ID_PATTERN)),
        "customer_id_format": F.col("customer_id").rlike(full_match(ID_PATTERN)),
        "amount_positive": amount.isNotNull() & ~F.isnan(amount) & (amount > 0),
        "date_in_range": d.between(F.lit(earliest), F.lit(as_of)),
    }


def quality_report(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Long-form quality profile: rows, nulls per column, whole-row repeats,
    negative, zero and future amounts and dates."""
    cols = raw.columns
    amount = F.col("amount")

    def is_null(c: str) -> Column:
        if c == "amount" and dict(raw.dtypes)[c] in ("double", "float"):
            return F.col(c).isNull() | F.isnan(F.col(c))
        return F.col(c).isNull()

    d = parse_date_strict("transaction_date", allow_time=True)
    m = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_null(c)).alias(f"_null_{i}") for i, c in enumerate(cols)],
        F.count_if(~F.isnan(amount) & (amount < 0)).alias("_neg"),
        F.count_if(amount == 0).alias("_zero"),
        F.count_if(d > F.lit(as_of)).alias("_future"),
    )
    distinct_rows = raw.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    m = m.crossJoin(distinct_rows)
    def row(metric: str, column: str | None, value: Column) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"), F.lit(column).cast("string").alias("column_name"), value.cast("long").alias("value")
        )

    structs = [row("total_records", None, F.col("_rows"))]
    structs += [row("null_count", c, F.col(f"_null_{i}")) for i, c in enumerate(cols)]
    structs += [
        row("duplicate_records", None, F.col("_rows") - F.col("_distinct")),
        row("negative_amounts", "amount", F.col("_neg")),
        row("zero_amounts", "amount", F.col("_zero")),
        row("future_dates", "transaction_date", F.col("_future")),
    ]
    return m.select(F.inline(F.array(*structs)))


def zscore_flags(df: DataFrame, column: str = "amount", limit: float = 3.0) -> DataFrame:
    """Flag values more than ``limit`` population deviations from the mean (never with deviation 0)."""
    x = F.col(column).cast("double")
    stats = df.agg(F.avg(x).alias("_mean"), F.stddev_pop(x).alias("_std"))
    j = df.crossJoin(F.broadcast(stats))
    flag = F.when(F.col("_std") > 0, F.abs(x - F.col("_mean")) / F.col("_std") > limit).otherwise(F.lit(False))
    return j.withColumn("is_outlier", F.coalesce(flag, F.lit(False))).drop("_mean", "_std")


def iqr_flags(df: DataFrame, column: str = "amount") -> DataFrame:
    """Flag values outside [q1 - 1.5 IQR, q3 + 1.5 IQR], quartiles by the lower-rank rule.

    A quartile is the value at 0-based rank floor(p * (n - 1)) of the sorted
    values, found by bounded exact selection.  With IQR = 0 the z-score
    rule decides.
    """
    x = F.col(column).cast("double")
    qs = lower_rank_quantiles(df, column, [0.25, 0.75])
    if qs[0.25] is None:
        return df.withColumn("is_outlier", F.lit(False))
    q = df.sparkSession.createDataFrame([(float(qs[0.25]), float(qs[0.75]))], "_q1 double, _q3 double")
    z = zscore_flags(df, column).withColumnRenamed("is_outlier", "_z")
    iqr = F.col("_q3") - F.col("_q1")
    outside = (x < F.col("_q1") - 1.5 * iqr) | (x > F.col("_q3") + 1.5 * iqr)
    flag = F.when(iqr == 0, F.col("_z")).otherwise(F.coalesce(outside, F.lit(False)))
    return z.crossJoin(F.broadcast(q)).withColumn("is_outlier", flag).drop("_q1", "_q3", "_z")
