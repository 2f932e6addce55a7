"""Stored tables: versioned replacement and crash-safe appends."""

import datetime as dt
from decimal import Decimal

from tillsight.operators.append import append_new_transactions, commit_batch, read_appended
from tillsight.schemas import PURCHASE_LINES, TRANSACTIONS

# Made-up purchase lines for the test.
LINES = [
    ("TXN_1", "C1", "2024-01-01", 10.0, "Travel", None, "Sky", "Cash", "transactions_2024_01_000.csv", 2),
    ("TXN_2", "C2", "2024-02-01", 20.0, "Travel", None, "Sky", "Cash", "transactions_2024_02_000.csv", 2),
    ("TXN_1", "C1", "2024-01-01", 10.0, "Travel", None, "Sky", "Cash", "transactions_2024_03_000.csv", 2),
    ("TXN_3", "C3", "2024-03-01", 30.0, "Travel", None, "Sky", "Cash", "transactions_2024_03_000.csv", 3),
]


def test_append_survives_a_stop_before_commit(spark, tmp_path):
    path = str(tmp_path / "store")
    raw = spark.createDataFrame(LINES, PURCHASE_LINES)
    early = raw.where("batch_file < 'transactions_2024_03'")
    late = raw.where("batch_file >= 'transactions_2024_03'")
    stored = append_new_transactions(spark, path, early, dt.date(2025, 1, 1))
    assert sorted(r.transaction_id for r in stored.collect()) == ["TXN_1", "TXN_2"]
    # A run that wrote its batch files but stopped before committing leaves nothing visible.
    orphan = spark.createDataFrame([("TXN_9", "C9", dt.date(2024, 3, 3), Decimal("1.00"), "Travel", "Other", "Sky", "Cash")], TRANSACTIONS)
    orphan.write.parquet(f"{path}/batch=orphan")
    assert read_appended(spark, path).count() == 2
    added = append_new_transactions(spark, path, late, dt.date(2025, 1, 1))
    assert [r.transaction_id for r in added.collect()] == ["TXN_3"]
    again = append_new_transactions(spark, path, late, dt.date(2025, 1, 1))
    assert again.count() == 0
    ids = [r.transaction_id for r in read_appended(spark, path).collect()]
    assert sorted(ids) == ["TXN_1", "TXN_2", "TXN_3"]


def test_commit_batch_records_folder(spark, tmp_path):
    path = str(tmp_path / "c")
    rows = spark.createDataFrame([("TXN_5", "C5", dt.date(2024, 1, 1), Decimal("5.00"), "Travel", "Other", "Sky", "Cash")], TRANSACTIONS)
    commit_batch(spark, path, rows)
    assert read_appended(spark, path).count() == 1


def test_rows_without_an_id_are_appended_once(spark, tmp_path):
    raw = spark.createDataFrame([(None, *LINES[0][1:]), LINES[1]], PURCHASE_LINES)
    added = [append_new_transactions(spark, str(tmp_path / "store"), raw, dt.date(2025, 1, 1)).count() for _ in range(2)]
    assert added == [2, 0]
