"""Exact deduplication of texts through counting quotient filters.

1. Every partition folds the 64-bit fingerprints of its texts into a counting
   filter: the high bits (quotient) pick a block, the block holds the sorted
   low bits (remainders) and how often each occurred.
2. Blocks of the same quotients merge losslessly by their sorted remainders.
3. Only texts whose fingerprint was counted more than once are shuffled, and
   they are grouped by all their bytes, so equal fingerprints of different
   texts do no harm.

A null text counts as empty.  Of equal texts the row with the largest
``doc_id`` stays (null is smallest); rows that also share the ``doc_id`` leave
one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.executor import ship_by_value
from tillsight.llm.marks import mark, with_mark
from tillsight.operators.skew import attach
from tillsight.session import materialize

ship_by_value(__name__)


def build_filter(bits: int):
    """Per partition: one row per block with its sorted remainders and their counts."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            keys, counts = fold(np.concatenate([keys, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
        quotients = (keys >> np.uint64(64 - bits)).astype(np.int64)
        remainders = keys & np.uint64((1 << (64 - bits)) - 1)
        blocks, first = np.unique(quotients, return_index=True)
        ends = [*first[1:], len(keys)]
        yield pa.RecordBatch.from_pydict({
            "block": pa.array(blocks, pa.int64()),
            "remainders": pa.array([remainders[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
        })

    return build


def fold(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts, first)


def merge_blocks(bits: int):
    """Merge all partitions' blocks of the same quotient; emit the fingerprints counted more than once."""

    def merge(blocks: pd.DataFrame) -> pd.DataFrame:
        remainders = np.concatenate([np.frombuffer(b, np.uint64) for b in blocks["remainders"]])
        keys, counts = fold(remainders, np.concatenate([np.frombuffer(b, np.int64) for b in blocks["counts"]]))
        quotient = np.uint64(int(blocks["block"].iloc[0]) << (64 - bits))
        return pd.DataFrame({"fingerprint": (keys[counts > 1] | quotient).view(np.int64)})

    return merge


def repeated_fingerprints(hashed: DataFrame) -> DataFrame:
    """The values of the only column of ``hashed`` (64-bit fingerprints) that occur more than once."""
    partitions = int(hashed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (2 * partitions - 1).bit_length())
    filters = hashed.mapInArrow(build_filter(bits), "block long, remainders binary, counts binary")
    return filters.groupBy("block").applyInPandas(merge_blocks(bits), "fingerprint long")


def _suspects(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` as ``row`` with their ``body`` and whether another row may have the same."""
    body = F.coalesce("text", F.lit(""))
    bitmap = mark(repeated_fingerprints(docs.select(F.xxhash64(body).alias("fingerprint"))), "fingerprint")
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), body.alias("body"), F.xxhash64(body).alias("fingerprint"))
    return with_mark(held, "fingerprint", bitmap, "suspect")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the ``doc_id`` that stays for its text, the size of its group, and whether it stays."""
    suspects = _suspects(docs.select("doc_id", "text")).where("suspect")
    verified = suspects.groupBy("body").agg(F.max("row.doc_id").alias("top_id"), F.count(F.lit(1)).alias("size")).where("size > 1")
    groups = materialize(verified.select(F.sha2("body", 256).alias("text_sha256"), "top_id", "size"))
    # Rows alike in both columns are one row with a number of copies until the end.
    rows = docs.groupBy("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")).agg(F.count(F.lit(1)).alias("copies"))
    spread = F.concat(F.lit("doc "), F.coalesce(F.col("doc_id").cast("string"), F.col("text_sha256")))
    known = attach(rows, groups, "text_sha256", "size", ["top_id", "size"], spread)
    keep_id = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("top_id"))
    in_thousands = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("copies") - 1) / 1000)))
    single = F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.lit(1000).cast("long"), F.col("copies") - F.col("_thousand") * 1000)))
    return (
        known.withColumn("_thousand", in_thousands).withColumn("_copy", single)
        .select(
            "doc_id", keep_id.alias("keep_id"), F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
            (F.col("doc_id").eqNullSafe(keep_id) & (F.col("_thousand") == 0) & (F.col("_copy") == 1)).alias("kept"), "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text and all columns as they are."""
    marked = _suspects(docs)
    unique = marked.where(~F.col("suspect")).select("row.*")
    newest = F.max_by("row", F.struct("row.doc_id")).alias("row")
    return unique.unionByName(marked.where("suspect").groupBy("body").agg(newest).select("row.*"))
