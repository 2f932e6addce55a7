"""Drop lines that many documents repeat, such as menus, footers and notices.

Lines are compared without white space at both ends and without regard to the
case of A-Z.  A first pass counts the documents that hold each long line; a
second one finds the places of the common ones, and every text is put together
again from the lines between them.

Only hashes of lines are shuffled.  Lines are named by 128 bits, so that two
different ones don't meet.  The few lines that stand in most documents are
broadcast, the rest is joined.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.marks import mark, with_mark
from tillsight.operators.skew import attach
from tillsight.session import materialize

BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A line as it is compared."""
    bare = F.btrim(line, F.lit(BLANKS))
    # Lower case is quick, but changes letters beyond A-Z; only lines with both kinds are translated.
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    folded = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(ascii_only, F.lower(bare)).when(bare.rlike("[A-Z]"), folded).otherwise(bare)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text``, one row per row of ``docs``.

    A line of at least ``min_chars`` characters that ``min_docs`` documents
    hold stays only in the one with the largest ``doc_id``, there with all its
    repetitions.  Rows of the same id count as one document, rows without an
    id too.  A null or empty text is one empty line.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = texts.withColumn("text_hash", F.xxhash64("text"))
    placed = named.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keyed = placed.withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= min_chars)
    name = F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))
    lines = keyed.select("doc_id", "text_hash", "place", name.alias("name"))

    held = lines.groupBy("name").agg(F.count_distinct(F.struct("doc_id")).alias("n_docs"), F.max("doc_id").alias("keeper"))
    common = materialize(held.where(F.col("n_docs") >= min_docs))
    hashed = lines.withColumn("hash", F.col("name.a"))
    maybe = with_mark(hashed, "hash", mark(common.select(F.col("name.a").alias("hash")), "hash"), "common").where("common")
    other = F.struct(F.xxhash64("doc_id", "place").alias("a"), F.lit(0).cast("long").alias("b"))
    found = attach(maybe.drop("hash", "common"), common, "name", "n_docs", ["n_docs", "keeper"], other)
    lost = found.where(F.col("n_docs").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keeper")))
    places = lost.groupBy(F.col("doc_id").alias("lost_id"), F.col("text_hash").alias("lost_hash")).agg(F.array_sort(F.collect_set("place")).alias("dropped"))

    joined = named.join(places, F.col("doc_id").eqNullSafe(F.col("lost_id")) & (F.col("text_hash") == F.col("lost_hash")), "left")
    split = joined.select("doc_id", "text", "dropped", F.split("text", "\n").alias("lines"))
    # The lines between one dropped line and the next.
    before = lambda i: F.coalesce(F.get("dropped", i - 1), F.lit(-1))
    stops = F.concat("dropped", F.array(F.size("lines")))
    between = F.transform(stops, lambda stop, i: F.slice("lines", before(i) + 2, stop - before(i) - 1))
    return split.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(between), "\n")).alias("text"),
    )
