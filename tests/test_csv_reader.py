import json

import pytest
from pyspark.sql.types import StructType
from tillsight.sources.folders import load_folder

SCHEMA = StructType().add("id", "string").add("amount", "double").add("note", "string")


def test_json_over_several_lines_loads(spark, tmp_path):
    # Made up rows and files.
    row = lambda i: {"customer_id": f"C{i}", "first_name": "A", "last_name": "B\nC", "email": None}
    (tmp_path / "customers array.json").write_text(json.dumps([row(1), row(2)], indent=2))
    (tmp_path / "customer object.json").write_text(json.dumps(row(3), indent=2))
    (tmp_path / "customers lines.json").write_text(f"{json.dumps(row(4))}\n{json.dumps([row(5), row(6)])}\n")
    # A whole object before a broken line is not all of a file.
    (tmp_path / "customers cut.json").write_text(json.dumps(row(7)) + '\n{"customer_id": ')
    tables, skipped = load_folder(spark, str(tmp_path))
    assert sorted((r.customer_id, r.last_name) for r in tables["customers"].collect()) == [(f"C{i}", "B\nC") for i in range(1, 7)]
    assert [(r.file.rsplit("/", 1)[-1], r.reason) for r in skipped.collect()] == [("customers cut.json", "unreadable")]


def test_folder_routes_files_by_name_and_skips_the_rest(spark, tmp_path):
    # Made up rows and files.
    (tmp_path / "Transactions_1.csv").write_text('merchant,amount,category,transaction_date,customer_id,transaction_id\n"A ""x""\ny",2.5,c,2024-01-01,C1,T1\n')
    (tmp_path / "customer_transaction.json").write_text('[{"transaction_id": "T2", "customer_id": "", "transaction_date": "d", "amount": 1, "category": "c", "merchant": " m "}]\n')
    (tmp_path / "customers.csv").write_text("customer_id,email\nC1,e\n")
    (tmp_path / "customers.json").write_text('{"customer_id": "C1"\n')
    (tmp_path / "customers_empty.csv").write_text("")
    (tmp_path / "other.csv").write_text("customer_id\nC1\n")
    tables, skipped = load_folder(spark, str(tmp_path))
    assert {(r.transaction_id, r.customer_id, r.amount, r.merchant) for r in tables["transactions"].collect()} == {("T1", "C1", 2.5, 'A "x"\ny'), ("T2", None, 1.0, " m ")}
    assert tables["customers"].count() == 0
    assert {r.file.rsplit("/", 1)[-1]: r.reason for r in skipped.collect()} == {"customers.csv": "lacks first_name, last_name", "customers.json": "unreadable", "customers_empty.csv": "no rows"}
