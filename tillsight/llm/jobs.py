"""Jobs over the stored text tables of a folder, one per operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    credentials, exact_duplicates, fill_middle, licenses, mixing, near_duplicates, packing, repeated_lines, token_counts, toxicity, vector_search, whitening,
)
from tillsight.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(_documents(spark, folder), token_counts.default_model())


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names, with the places of the base phrases."""
    return licenses.scan_licenses(_documents(spark, folder))


def scan_document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and digest of the base spans, and all spans with the live-looking values."""
    found = credentials.scan_credentials(_documents(spark, folder))
    names = [kind for kind, _, _ in credentials.KINDS] + ["live"]
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    placed = lambda spans, kind: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), kind(s).alias("kind"), s["end"].alias("end")))
    base = placed(F.col("spans"), lambda s: s["kind"])
    live = placed(F.col("live"), lambda s: F.lit(len(names) - 1))

    def written(spans: Column) -> Column:
        name = lambda s: F.element_at(F.array(*map(F.lit, names)), s["kind"] + 1)
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(names[:-1])],
        F.sha2(written(base), 256).alias("base_sha256"), written(F.array_sort(F.concat(base, live))).alias("spans"),
        F.size("live").cast("long").alias("n_live"), "n_copied",
    )


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_duplicates.exact_duplicates(_documents(spark, folder))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by target weights."""
    return mixing.mix_sources(_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "source")


def pack_document_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The training window, of 4,096 tokens, of every document's parts.

    Texts that share at least 80% of their five-word shingles never share a window.
    """
    docs = _documents(spark, folder)
    size = token_counts.token_count(F.col("text"), token_counts.load_ranks(token_counts.default_model()))
    sized = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("text_hash"))
    return packing.pack_documents(near_duplicates.with_clusters(sized, docs))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one in five documents is held out of the training."""
    docs, labels = _documents(spark, folder), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    weights = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_duplicates.near_duplicates(_documents(spark, folder), width=2)


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def rearrange_document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for filling in its middle, with digests of the output and of the text restored from it."""
    cut = fill_middle.fill_in_middle(_documents(spark, folder))
    restored = fill_middle.restore(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def drop_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them went because many documents repeat them, and a digest of the rest."""
    left = repeated_lines.drop_repeated_lines(_documents(spark, folder))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every vector, with the share of the variance that each explains."""
    vectors = read_table(spark, folder, "embeddings")
    fitted = whitening.fit(vectors)
    if not fitted:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    white = whitening.whiten(vectors, fitted)
    error = whitening.identity_error(white, len(fitted.explained))
    explained = F.array(*map(F.lit, fitted.explained))
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
    )
