"""Schemas of the landed and the clean tables."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

PURCHASE_LINES = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("transaction_date", StringType()),
        StructField("amount", DoubleType()),
        StructField("category", StringType()),
        StructField("subcategory", StringType()),
        StructField("merchant", StringType()),
        StructField("payment_method", StringType()),
        StructField("batch_file", StringType()),
        StructField("line_no", LongType()),
    ]
)

CUSTOMER_RECORDS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("email", StringType()),
        StructField("registration_date", StringType()),
        StructField("age", StringType()),
        StructField("gender", StringType()),
        StructField("location", StringType()),
        StructField("batch_file", StringType()),
        StructField("line_no", LongType()),
    ]
)

TRANSACTIONS = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("transaction_date", DateType()),
        StructField("amount", MONEY),
        StructField("category", StringType()),
        StructField("subcategory", StringType()),
        StructField("merchant", StringType()),
        StructField("payment_method", StringType()),
    ]
)

CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("email", StringType()),
        StructField("registration_date", DateType()),
        StructField("age", IntegerType()),
        StructField("gender", StringType()),
        StructField("location", StringType()),
    ]
)

SEGMENTS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("segment_id", IntegerType()),
        StructField("segment_name", StringType()),
        StructField("last_updated", DateType()),
    ]
)

CAMPAIGN_LOG = StructType(
    [
        StructField("campaign_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("campaign_type", StringType()),
        StructField("offer_description", StringType()),
        StructField("discount_amount", DoubleType()),
        StructField("created_date", DateType()),
        StructField("status", StringType()),
    ]
)

EVENT_LINES = StructType(
    [
        StructField("offset", LongType()),
        StructField("arrived_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

HEALTH_CHECKS = StructType(
    [
        StructField("check_id", LongType()),
        StructField("component", StringType()),
        StructField("checked_at", TimestampType()),
        StructField("ok", BooleanType()),
        StructField("latency_ms", DoubleType()),
        StructField("message", StringType()),
    ]
)

ALERT_FEED = StructType(
    [
        StructField("alert_id", LongType()),
        StructField("raised_at", TimestampType()),
        StructField("component", StringType()),
        StructField("title", StringType()),
        StructField("severity", StringType()),
        StructField("message", StringType()),
        StructField("metadata", StringType()),
    ]
)

ALERT_RULES = StructType(
    [
        StructField("rule_id", IntegerType()),
        StructField("metric", StringType()),
        StructField("event_type", StringType()),
        StructField("window_minutes", IntegerType()),
        StructField("comparator", StringType()),
        StructField("threshold", DoubleType()),
        StructField("severity", StringType()),
        StructField("active", BooleanType()),
    ]
)

REQUIRED_TRANSACTION_COLUMNS = ("transaction_id", "customer_id", "transaction_date", "amount", "category", "merchant")
REQUIRED_CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email")
