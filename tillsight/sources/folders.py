"""Load a mixed folder of transaction and customer files in several formats.

A file name with "transaction" in it, in any case, goes to the transactions,
else one with "customer" to the customers.  CSV files, JSON files (objects or
arrays of objects, one per line, or a single one over several lines) and
workbooks are read; other files are ignored.  A file that can't be read or lacks a required column loads no row
and is reported, and the others load all the same.
"""

from __future__ import annotations

import json
import zipfile
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.executor import ship_by_value
from tillsight.schemas import CUSTOMER_RECORDS, PURCHASE_LINES
from tillsight.sources.files import csv_layouts, read_csv_layouts
from tillsight.sources.workbooks import parse_workbook

ship_by_value(__name__)

KINDS: dict[str, tuple[str, StructType, tuple[str, ...]]] = {
    "transactions": ("transaction", PURCHASE_LINES, ("transaction_id", "customer_id", "transaction_date", "amount", "category", "merchant")),
    "customers": ("customer", CUSTOMER_RECORDS, ("customer_id", "first_name", "last_name", "email")),
}
UNREADABLE, EMPTY = "unreadable", "no rows"
#: A JSON value over several lines is read in one piece, which Spark limits to this size.
MOST_BYTES = (1 << 31) - 1


def _name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _routed(spark: SparkSession, folder: str) -> dict[str, dict[str, list[str]]]:
    """The files of ``folder`` by kind and extension."""
    routed: dict[str, dict[str, list[str]]] = {kind: {"csv": [], "json": [], "xlsx": []} for kind in KINDS}
    location = spark._jvm.org.apache.hadoop.fs.Path(folder)
    for status in location.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(location):
        path = status.getPath().toString()
        name = _name(path).lower()
        kind = next((kind for kind, (word, _, _) in KINDS.items() if word in name), None)
        extension = name.rsplit(".", 1)[-1]
        if kind and extension in routed[kind]:
            routed[kind][extension].append(path)
    return routed


def _workbook_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row of a workbook as a JSON object; one line that is no JSON for a broken workbook."""
    for files in batches:
        for path, content in zip(files["file"], files["content"]):
            try:
                header, *rows = parse_workbook(bytes(content)) or [[]]
                lines = [json.dumps({name: row[i] if i < len(row) else None for i, name in enumerate(header) if name}) for row in rows]
            except (zipfile.BadZipFile, ElementTree.ParseError, KeyError):
                lines = [UNREADABLE]
            yield pd.DataFrame({"file": path, "value": lines}, columns=["file", "value"], dtype=object)


def _document_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each object of a file that is one JSON value, on a line; one line that is no JSON for a broken file."""
    for files in batches:
        for path, content in zip(files["file"], files["content"]):
            try:
                # Numbers stay as they are written.
                found = json.loads(bytes(content), parse_float=str, parse_int=str, parse_constant=str)
                lines = [json.dumps(record) if isinstance(record, dict) else UNREADABLE for record in (found if isinstance(found, list) else [found])]
            except (ValueError, RecursionError):
                lines = [UNREADABLE]
            yield pd.DataFrame({"file": path, "value": lines}, columns=["file", "value"], dtype=object)


def _records(spark: SparkSession, json_files: list[str], workbooks: list[str]) -> DataFrame | None:
    """Rows (file, record) of JSON files and workbooks; the record of an unreadable line is null."""
    text = lambda files: spark.read.text(files).select(F.col("_metadata.file_path").alias("file"), "value", F.col("_metadata.file_size").alias("size")).where("trim(value) != ''")
    contents = lambda files: spark.read.format("binaryFile").load(files).select(F.col("_metadata.file_path").alias("file"), "content")
    lines = []
    if json_files:
        broken = _parsed(text(json_files).where(F.col("size") <= MOST_BYTES)).where("record is null").select("file").distinct()
        names = {_name(unquote(r["file"])) for r in broken.collect()}
        if whole := [path for path in json_files if _name(path) in names]:
            lines.append(contents(whole).mapInPandas(_document_lines, "file string, value string"))
        if by_line := [path for path in json_files if _name(path) not in names]:
            lines.append(text(by_line).drop("size"))
    if workbooks:
        lines.append(contents(workbooks).mapInPandas(_workbook_lines, "file string, value string"))
    return _parsed(reduce(DataFrame.unionByName, lines)) if lines else None


def _parsed(lines: DataFrame) -> DataFrame:
    several = F.from_json("value", "array<map<string,string>>")
    one = F.array(F.from_json("value", "map<string,string>"))
    records = F.when(F.ltrim("value").startswith("["), several).otherwise(one)
    return lines.select("file", F.explode_outer(records).alias("record"))


def load_folder(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows of each kind, and the skipped files with their reason.

    Empty text reads as null, and so does a value that does not fit its type.
    """
    tables, skipped = {}, []
    for kind, files in _routed(spark, folder).items():
        _, schema, required = KINDS[kind]
        reason = lambda names: "lacks " + ", ".join(missing) if (missing := [c for c in required if c not in names]) else None
        parts = [spark.createDataFrame([], schema)]

        layouts = csv_layouts(spark, files["csv"]) if files["csv"] else {}
        whole = {names: paths for names, paths in layouts.items() if not reason(names)}
        skipped += [(path, reason(names)) for names, paths in layouts.items() if names not in whole for path in paths]
        seen = {_name(path) for paths in layouts.values() for path in paths}
        if whole:
            parts.append(read_csv_layouts(spark, whole, schema))

        records = _records(spark, files["json"], files["xlsx"])
        if records is not None:
            broken = F.count_if(F.col("record").isNull()) > 0
            names = F.array_distinct(F.flatten(F.collect_set(F.map_keys("record"))))
            # One row per file, as in the listing.
            states = records.groupBy("file").agg(broken.alias("broken"), names.alias("names")).collect()
            bad = {r["file"]: UNREADABLE if r["broken"] else reason(r["names"]) for r in states}
            skipped += [(unquote(path), why) for path, why in bad.items() if why]
            seen |= {_name(unquote(path)) for path in bad}
            good = spark.createDataFrame([(path,) for path, why in bad.items() if not why], "file string")
            value = lambda f: F.nullif(F.col("record")[f.name], F.lit("")).try_cast(f.dataType).alias(f.name)
            parts.append(records.join(good, "file", "left_semi").select(*[value(f) for f in schema.fields]))
        skipped += [(path, EMPTY) for paths in files.values() for path in paths if _name(path) not in seen]
        tables[kind] = reduce(DataFrame.unionByName, parts)
    return tables, spark.createDataFrame(skipped, "file string, reason string")


def loaded_per_file(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, customers and total amount per kind and ``batch_file``; customers have no amount."""
    reports = []
    for kind, rows in tables.items():
        total = F.lit(None).cast("double")
        if "amount" in rows.columns:
            total = F.coalesce(F.sum(F.when(~F.isnan("amount"), F.col("amount"))), F.lit(0.0))
        counted = rows.groupBy("batch_file").agg(F.count(F.lit(1)).alias("rows_loaded"), F.count_distinct("customer_id").alias("customers"), total.alias("amount_total"))
        reports.append(counted.select(F.lit(kind).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
