import datetime as dt
import math
from decimal import Decimal

from tillsight.operators.cleaning import classify_purchase_lines, clean_customers, clean_transactions, customer_load_report, load_report
from tillsight.schemas import CUSTOMER_RECORDS, PURCHASE_LINES

AS_OF = dt.date(2025, 1, 1)

# Made-up purchase lines for the test, with repeats and broken values.
LINES = [
    ("TXN_001", "CUST_001", "2024-01-01", 100.0, "shopping", "Electronics", "amazon", "Credit Card", "f1.csv", 2),
    ("TXN_002", "CUST_002", "2024-01-02", -50.0, "FOOD", None, "McDonald's", "Debit Card", "f1.csv", 3),
    ("TXN_001", "CUST_001", "2024-01-01", 100.0, "Shopping", "Electronics", "Amazon", None, "f2.csv", 2),
    ("TXN_003", "CUST_003", "2025-01-02", 10.0, "entertainment", "Streaming", "Netflix", "PayPal", "f1.csv", 4),
    ("TXN_004", "CUST_004", "2024-05-06 10:00:00", 20.0, " home & garden\t", None, None, None, "f1.csv", 5),
    ("TXN_005", None, "2024-05-06", 20.0, "Travel", "Air", "Sky", "Cash", "f1.csv", 6),
    ("TXN_006", "CUST_006", "2024-02-30", 20.0, "Travel", "Air", "Sky", "Cash", "f1.csv", 7),
    ("TXN_007", "CUST_007", "2024-02-03", float("nan"), "Travel", "Air", "Sky", "Cash", "f1.csv", 8),
    ("TXN_008", "CUST_008", "2024-02-03", 1.015, "Travel", None, "Sky", "Cash", "f1.csv", 9),
    ("TXN_009", "CUST_009", "2024-02-03", 5.0, None, None, "Sky", "Cash", "f1.csv", 10),
    ("TXN_010", "CUST_010", "2025-01-01", 0.0, "Travel", None, "Sky", "Cash", "f2.csv", 3),
    ("TXN_002", "CUST_002", "2024-01-02", 50.0, "Food", None, "McDonald's", "Debit Card", "f2.csv", 4),
]


def test_clean_transactions_rules(spark):
    raw = spark.createDataFrame(LINES, PURCHASE_LINES)
    rows = {r["transaction_id"]: r for r in clean_transactions(raw, AS_OF).collect()}
    # The first copy of TXN_002 is rejected (negative), so the later valid copy never loads.
    assert set(rows) == {"TXN_001", "TXN_004", "TXN_008"}
    t1 = rows["TXN_001"]
    assert (t1["category"], t1["merchant"], t1["payment_method"]) == ("Shopping", "Amazon", "Credit Card")
    t4 = rows["TXN_004"]
    assert t4["transaction_date"] == dt.date(2024, 5, 6)
    assert (t4["category"], t4["subcategory"], t4["payment_method"], t4["merchant"]) == ("Home & Garden", "Other", "Unknown", None)
    assert rows["TXN_008"]["amount"] == Decimal("1.02")


def test_classification_report_adds_up(spark):
    raw = spark.createDataFrame(LINES, PURCHASE_LINES)
    classified = classify_purchase_lines(raw, AS_OF)
    reasons = {(r["transaction_id"], r["batch_file"]): r["reject_reason"] for r in classified.collect()}
    assert reasons[("TXN_001", "f2.csv")] == "duplicate"
    assert reasons[("TXN_002", "f1.csv")] == "bad_amount"
    assert reasons[("TXN_003", "f1.csv")] == "bad_date"
    assert reasons[("TXN_005", "f1.csv")] == "missing_field"
    assert reasons[("TXN_006", "f1.csv")] == "bad_date"
    assert reasons[("TXN_007", "f1.csv")] == "bad_amount"
    assert reasons[("TXN_009", "f1.csv")] == "missing_field"
    for r in load_report(classified).collect():
        assert r["rows_read"] == r["rows_loaded"] + r["duplicate"] + r["bad_amount"] + r["bad_date"] + r["missing_field"]
    kept = {r["transaction_id"] for r in classified.where("reject_reason IS NULL").collect()}
    assert kept == {r["transaction_id"] for r in clean_transactions(raw, AS_OF).collect()}


# Made-up customer rows for the test.
CUSTOMERS = [
    ("CUST_1", " Ana\t", "LEE ", "ana@mail.example", "2020-01-05", " 42 ", "F", " Lisbon, PT ", "c1.csv", 2),
    ("CUST_1", "Ana", "Lee", "new@mail.example", "2020-01-05", "42", "F", "Porto, PT", "c2.csv", 2),
    ("CUST_2", None, "Zöe", "bad@@mail", "2023-02-30", "42.0", "Male", None, "c1.csv", 3),
    ("CUST_3", "Kai", "Ko", " KAI@MAIL.EXAMPLE ", "31/12/2022", "3O", None, "Oslo, NO", "c1.csv", 4),
    ("CUST_4", "Bo", "Ek", None, "", "130", "M", "Oslo, NO", "c1.csv", 5),
    ("CUST_5", "Cy", "Ek", "cy@mail.example", None, "", "M", "Oslo, NO", "c1.csv", 6),
]


def test_clean_customers_keeps_rows(spark):
    raw = spark.createDataFrame(CUSTOMERS, CUSTOMER_RECORDS)
    rows = {r["customer_id"]: r for r in clean_customers(raw).collect()}
    assert len(rows) == 5
    a = rows["CUST_1"]
    assert (a["first_name"], a["last_name"], a["email"], a["age"], a["location"]) == ("Ana", "LEE", "ana@mail.example", 42, "Lisbon, PT")
    assert a["registration_date"] == dt.date(2020, 1, 5)
    b = rows["CUST_2"]
    assert (b["email"], b["registration_date"], b["age"], b["gender"]) == (None, None, 42, "Male")
    c = rows["CUST_3"]
    assert (c["email"], c["age"], c["registration_date"]) == ("KAI@MAIL.EXAMPLE", None, None)
    assert rows["CUST_4"]["age"] is None and rows["CUST_5"]["age"] is None
    report = {r["batch_file"]: r for r in customer_load_report(raw).collect()}
    assert report["c2.csv"]["duplicate"] == 1 and report["c1.csv"]["rows_loaded"] == 5
    assert report["c1.csv"]["emails_nulled"] == 1
    assert report["c1.csv"]["ages_nulled"] == 3
