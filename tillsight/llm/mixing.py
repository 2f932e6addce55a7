"""Mix sources of documents to target weights by weighted sampling without replacement.

Every document gets an exponential key, divided by its quality weight; within
a source the smallest keys are taken first until their sizes fill the budget
(Efraimidis and Spirakis).  A budget above the source's size first takes all
its documents once or more and samples only the rest.

Whether a document is taken depends only on its key and its source's last key
taken, so no document has to be sorted or shuffled to be chosen: sizes are
summed in narrow ranges of keys, and only the range in which the budget ends
is put in order.  Of the last document a source gives only the words that its
budget still lacks, so every source meets its target to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import materialize

#: A source gives at most so many times its own size.
MOST_EPOCHS = 3
#: Documents in a range of keys, about.
RANGE_DOCS = 2000
#: Sources whose plan is broadcast; more are joined.
BROADCAST_SOURCES = 10_000

WORD = r"[^\x20\x09-\x0D]+"


def size_of(text: Column) -> Column:
    """Words of a text, separated by white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_of(text: Column, size: Column) -> Column:
    """1 for prose with words of usual length, or in a script that writes no spaces; a half for anything else."""
    usual = F.try_divide(F.length(text), size).between(3, 12) | (F.octet_length(text) >= 2 * F.length(text))
    return F.when(usual, 1.0).otherwise(0.5)


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """Size and key of every document; a document has the same key in every run."""
    size = size_of(F.col("text"))
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return docs.withColumn("_size", size).withColumn("_key", -F.log(chance) / quality_of(F.col("text"), F.col("_size")))


def source_targets(sources: DataFrame, total: int) -> DataFrame:
    """Share ``total`` out by the weights 1, 2, 3, 1, ... of the sources in order, none above its limit.

    ``sources`` has one row per source.  A source is at its limit if its
    limit per weight is below the level at which the others share the rest.
    """
    weighed = sources.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    limit = F.col("source_size") * MOST_EPOCHS
    before = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(total) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = left / (F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    free = weighed.withColumn("_level", F.when(limit / F.col("weight") > level, level))
    shared = F.max("_level").over(Window.partitionBy())
    target = F.when(F.col("_level").isNull(), limit).otherwise(F.col("weight") * shared)
    return free.withColumn("target", target.cast("double")).drop("_level", "weight")


def mixture_plan(docs: DataFrame, seed: int = 7) -> DataFrame:
    """One row per source: size, target, complete epochs, the last key taken after them and the words taken at that key."""
    sized = materialize(_sized(docs, seed).select("source", "_size", "_key"))
    ranges = max(1, sized.count() // RANGE_DOCS)
    # Keys of weight 1 are exponential, so equal steps of this value hold about equally many.
    cell = F.least(F.floor((1 - F.exp(-F.col("_key"))) * ranges), F.lit(ranges - 1))
    cells = materialize(sized.groupBy("source", cell.alias("cell")).agg(F.sum("_size").alias("size")))
    sources = cells.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = cells.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    targets = source_targets(sources, total)
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    budgets = materialize(targets.withColumn("epochs", epochs).withColumn("rest", words - F.col("epochs") * F.col("source_size")))
    in_order = Window.partitionBy("source").orderBy("cell")
    sums = cells.withColumn("before", F.sum("size").over(in_order) - F.col("size")).withColumnRenamed("source", "_source")
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    reaches = lambda before, size: (before < F.col("rest")) & (before + size >= F.col("rest"))
    ends = sums.join(budgets, same_source).where(reaches(F.col("before"), F.col("size")))
    ends = materialize(ends.select("_source", F.col("cell").alias("_cell"), "before", "rest"))
    few = ends.count() <= BROADCAST_SOURCES
    last_range = sized.join(F.broadcast(ends) if few else ends, same_source & (cell == F.col("_cell")))
    keys = last_range.groupBy("source", "_key", "before", "rest").agg(F.sum("_size").alias("size"))
    before = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("_key")) - F.col("size")
    last = keys.withColumn("before", before).where(reaches(F.col("before"), F.col("size")))
    last = last.select(F.col("source").alias("_source"), F.col("_key").alias("_last"), (F.col("rest") - F.col("before")).alias("_lacking"))
    plan = budgets.join(last, same_source, "left")
    return materialize(plan.select(
        "source", "source_size", "target", "epochs", F.coalesce("_last", F.lit(-1.0)).alias("last_key"), F.coalesce("_lacking", F.lit(0)).alias("lacking")
    ))


def _planned(docs: DataFrame, seed: int) -> DataFrame:
    """Rows of ``docs`` (as ``row``) with their size, their source's plan and the words taken of them after its epochs."""
    plan = mixture_plan(docs.select("doc_id", "source", "text"), seed)
    few = plan.count() <= BROADCAST_SOURCES
    plan = plan.select(F.struct("*").alias("plan"))
    held = docs.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = _sized(held, seed).join(F.broadcast(plan) if few else plan, F.col("source").eqNullSafe(F.col("plan.source")))
    rows = joined.select("row", "_key", F.col("_size").alias("size"), "plan")
    at_end = F.col("_key") == F.col("plan.last_key")
    whole = rows.where(~at_end).withColumn("extra", F.when(F.col("_key") < F.col("plan.last_key"), F.col("size")).otherwise(0))
    # Rows alike in id and text have one key; they give their words one after the other.
    place = F.row_number().over(Window.partitionBy("plan.source", "_key").orderBy("size")) - 1
    left = F.col("plan.lacking") - place * F.col("size")
    return whole.unionByName(rows.where(at_end).withColumn("extra", F.greatest(F.lit(0), F.least("size", left)))).drop("_key")


def mix_sources(docs: DataFrame, seed: int = 7) -> DataFrame:
    """How many words the mix takes of each row of ``docs``, with the size and target of its source.

    ``taken`` counts the words of every repetition.  A null text has size 0,
    and a null source is a source of its own.
    """
    taken = F.col("plan.epochs") * F.col("size") + F.col("extra")
    return _planned(docs, seed).select("row.doc_id", "row.source", "size", "plan.source_size", "plan.target", taken.alias("taken"))


def draw_mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as it is taken, with all columns as they are.

    Only the last text of a source may be cut, to the words that the mix takes
    of it.  A text without words is kept once.
    """
    whole = F.when(F.col("size") == 0, 1).otherwise(F.col("plan.epochs") + (F.col("extra") == F.col("size")).cast("int")).cast("int")
    words = F.slice(F.regexp_extract_all("row.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), 0), 1, F.col("extra").cast("int"))
    cut = F.when((F.col("extra") > 0) & (F.col("extra") < F.col("size")), F.array(F.col("row").withField("text", F.array_join(words, ""))))
    copies = F.array_repeat("row", whole)
    return _planned(docs, seed).select(F.explode(F.when(cut.isNull(), copies).otherwise(F.concat(copies, cut))).alias("row")).select("row.*")
