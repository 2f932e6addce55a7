"""Turn raw documents into packed training windows, stage by stage.

Toxic documents go, then exact copies, then near copies; the rest is mixed to
the sources' target weights and packed.  Every stage reads what the one before
it wrote.  Documents with null or empty texts pass the filters (as one document,
since they are equal) and fill no window; empty tables give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import exact_duplicates, mixing, near_duplicates, packing, token_counts, toxicity
from tillsight.session import remove_dir, run_dir
from tillsight.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labels of ``folder``, finds harmless."""
    weights = toxicity.train(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), weights) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn to the target weights of their sources, some of them several times."""
    return mixing.draw_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training window, of 4,096 tokens, of every document's parts; copies of a document never share one."""
    size = token_counts.token_count(F.col("text"), token_counts.load_ranks(token_counts.default_model()))
    sized = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("cluster"))
    return packing.pack_documents(sized)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; only the last stage's output is kept."""
    docs, written = read_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        path = run_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        if written:
            remove_dir(spark, written)
        docs, written = spark.read.parquet(path), path
    return docs
