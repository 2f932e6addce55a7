"""Cleaning of landed purchase and customer rows.

Landed files repeat ids (a later file resends a transaction or customer) and
whole lines (a file loaded twice).  The first copy of an id by
``(batch_file, line_no)`` wins, even when it is rejected later; the rest of
the rules are row-wise, so after the one shuffle on the id the job is a
single pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import parse_date_strict, parse_timestamp_strict
from tillsight.functions.text import normalize_label, strip_unicode, valid_email
from tillsight.schemas import MONEY, REQUIRED_CUSTOMER_COLUMNS, REQUIRED_TRANSACTION_COLUMNS
from tillsight.sources.tables import require_columns

TRANSACTION_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "amount",
    "category",
    "subcategory",
    "merchant",
    "payment_method",
]
CUSTOMER_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "registration_date",
    "age",
    "gender",
    "location",
]

# Rejection reasons of purchase lines, in the order they are tested.
REJECT_REASONS = ("duplicate", "bad_amount", "bad_date", "missing_field")


def first_copy_rank(key: str, order: tuple[str, ...] = ("batch_file", "line_no")) -> Column:
    """1 for the first row of each ``key`` by ``order`` (load position), 2, 3... for later copies."""
    return F.row_number().over(Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order]))


def dedup_first(df: DataFrame, key: str, order: tuple[str, ...] = ("batch_file", "line_no")) -> DataFrame:
    """Keep the first row per ``key`` in load order.

    Planned as a window with a group limit of one, so Spark keeps only the
    first row of each key within each partition before and after the
    shuffle on the key.
    """
    return df.withColumn("_rank", first_copy_rank(key, order)).where(F.col("_rank") == 1).drop("_rank")


def _valid_amount(amount: Column) -> Column:
    # NaN compares greater than every number in Spark, so test it explicitly.
    return amount.isNotNull() & ~F.isnan(amount) & (amount > 0)


def _clean_transaction_values(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "transaction_date": parse_date_strict("transaction_date", allow_time=True),
            "category": normalize_label("category"),
            "subcategory": F.coalesce(normalize_label("subcategory"), F.lit("Other")),
            "merchant": normalize_label("merchant"),
            "payment_method": F.coalesce(F.col("payment_method"), F.lit("Unknown")),
        }
    )


def clean_transactions(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Deduplicated, valid and normalised transactions as of ``as_of``.

    First copy per transaction_id by (batch_file, line_no); dates parsed
    strictly; positive amounts dated no later than ``as_of``; category,
    sub-category and merchant stripped and title-cased; missing
    sub-category "Other" and payment method "Unknown"; rows lacking a
    customer or category dropped.  Amount becomes an exact decimal(18,2).
    """
    require_columns(raw, REQUIRED_TRANSACTION_COLUMNS, "purchase lines")
    first = dedup_first(raw, "transaction_id")
    cleaned = _clean_transaction_values(first)
    return cleaned.where(
        _valid_amount(F.col("amount"))
        & (F.col("transaction_date") <= F.lit(as_of))
        & F.col("customer_id").isNotNull()
        & F.col("category").isNotNull()
    ).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        F.col("amount").try_cast(MONEY).alias("amount"),
        "category",
        "subcategory",
        "merchant",
        "payment_method",
    )


def classify_purchase_lines(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Every landed line with its clean values and the first reason it is rejected.

    ``reject_reason`` is null for kept rows, else duplicate, bad_amount,
    bad_date or missing_field, tested in that order.  The kept rows equal
    :func:`clean_transactions`.
    """
    require_columns(raw, REQUIRED_TRANSACTION_COLUMNS, "purchase lines")
    ranked = raw.withColumn("_rank", first_copy_rank("transaction_id"))
    cleaned = _clean_transaction_values(ranked.withColumn("raw_transaction_date", F.col("transaction_date")))
    reason = (
        F.when(F.col("_rank") > 1, "duplicate")
        .when(~_valid_amount(F.col("amount")), "bad_amount")
        .when(F.coalesce(F.col("transaction_date") > F.lit(as_of), F.col("transaction_date").isNull()), "bad_date")
        .when(F.col("customer_id").isNull() | F.col("category").isNull(), "missing_field")
    )
    return cleaned.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        F.when(_valid_amount(F.col("amount")), F.col("amount").try_cast(MONEY)).alias("amount"),
        "category",
        "subcategory",
        "merchant",
        "payment_method",
        "batch_file",
        "line_no",
        "raw_transaction_date",
        F.col("amount").alias("raw_amount"),
        reason.alias("reject_reason"),
    )


def load_report(classified: DataFrame) -> DataFrame:
    """Rows read, loaded and rejected per reason, per batch_file."""
    counts = [F.count_if(F.col("reject_reason") == r).alias(r) for r in REJECT_REASONS]
    return (
        classified.groupBy("batch_file")
        .agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("reject_reason").isNull()).alias("rows_loaded"), *counts)
        .select("batch_file", "rows_read", "rows_loaded", *REJECT_REASONS)
    )


def _age_value(age_text: Column) -> Column:
    return strip_unicode(age_text).try_cast("double")


def clean_customer_values(df: DataFrame) -> DataFrame:
    """Row-wise customer cleaning (no deduplication)."""
    email = strip_unicode("email")
    age = _age_value(F.col("age"))
    whole_age = (age == F.floor(age)) & (age >= 18) & (age <= 100)
    return df.withColumns(
        {
            "first_name": strip_unicode("first_name"),
            "last_name": strip_unicode("last_name"),
            "email": F.when(valid_email(email), email),
            "registration_date": parse_date_strict("registration_date"),
            "age": F.when(whole_age, age.cast("int")),
            "location": strip_unicode("location"),
        }
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """One tidy row per customer_id: first copy by load position, white space stripped,
    invalid e-mails and ages outside 18..100 nulled, strict registration dates.
    No row is dropped for bad values."""
    require_columns(raw, REQUIRED_CUSTOMER_COLUMNS, "customer records")
    return clean_customer_values(dedup_first(raw, "customer_id")).select(*CUSTOMER_COLUMNS)


def customer_load_report(raw: DataFrame) -> DataFrame:
    """Per batch_file: rows read, duplicates, rows loaded, e-mails and ages nulled by cleaning."""
    require_columns(raw, REQUIRED_CUSTOMER_COLUMNS, "customer records")
    ranked = raw.withColumn("_rank", first_copy_rank("customer_id"))
    cleaned = clean_customer_values(ranked.withColumns({"raw_email": F.col("email"), "raw_age": F.col("age")}))
    loaded = F.col("_rank") == 1
    return (
        cleaned.groupBy("batch_file")
        .agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(~loaded).alias("duplicate"),
            F.count_if(loaded).alias("rows_loaded"),
            F.count_if(loaded & F.col("raw_email").isNotNull() & F.col("email").isNull()).alias("emails_nulled"),
            F.count_if(loaded & F.col("raw_age").isNotNull() & F.col("age").isNull()).alias("ages_nulled"),
        )
    )


def coerce_customer_types(raw: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Cast text columns to their types; unreadable values become null.

    ``types`` maps column to ``timestamp``, ``double`` or ``string``; absent
    columns are skipped.  The default reads registration_date as a
    timestamp and age as a number.
    """
    types = types or {"registration_date": "timestamp", "age": "double"}
    casts = {}
    for name, kind in types.items():
        if name not in raw.columns:
            continue
        if kind == "timestamp":
            casts[name] = parse_timestamp_strict(name)
        elif kind == "double":
            casts[name] = _age_value(F.col(name)) if name == "age" else strip_unicode(name).try_cast("double")
        else:
            casts[name] = F.col(name).cast("string")
    return raw.withColumns(casts)
