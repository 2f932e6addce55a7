"""Find credentials in texts and tell live-looking ones from copied examples.

Three patterns give the base spans.  Then the values found are counted over
the whole corpus by the repositories and owners that hold them: an example
key is copied widely, a live one belongs to one owner.  Only hashes of the
values are grouped or shuffled.  A null or empty text has no spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.skew import attach
from tillsight.session import materialize

#: Kind, pattern and the group that holds the value, in the order of equal starts.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    ("access", r"AKIA[A-Z0-9]{12,}", 0),
    ("hex", r"[0-9a-f]{32,}", 0),
)
SHORTEST_VALUE = 8
#: Words that stand for a value in examples.
PLACEHOLDER = r"(?i)example|changeme|placeholder|your|dummy|sample|test|xxxx|\.\.\."

_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(steps: Column) -> Column:
    """The sum of all ``steps`` up to each one, after a 0.

    Every step copies the sums so far, so they are made for blocks of the
    array first: its length to the power of 1.5 is copied, not its square.
    """
    start = F.array(F.lit(0))
    plain = lambda some: F.aggregate(some, start, lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))
    width = F.ceil(F.sqrt(F.size(steps))).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), F.size(steps), width), lambda i: plain(F.slice(steps, i, width)))

    def joined(blocks: Column) -> Column:
        before = plain(F.transform(blocks, lambda b: F.element_at(b, -1)))
        inner = lambda before: F.flatten(F.transform(blocks, lambda b, k: F.transform(F.slice(b, 2, F.size(b) - 1), lambda x: x + F.get(before, k))))
        return _let(before, lambda before: F.concat(start, inner(before)))

    return F.when(F.size(steps) <= 64, plain(steps)).otherwise(_let(blocks, joined))


def _spans(kind: int, pattern: str, group: int) -> Column:
    """All matches in turn, placed by the lengths of the text before and between them (code points)."""
    text = F.col("_text")
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    matches = F.arrays_zip(gaps.alias("gap"), F.transform(found, F.length).alias("length"), values.alias("value"))

    def placed(matches: Column) -> Column:
        # The last gap has no match after it.
        steps = F.transform(F.slice(matches, 1, F.size(matches) - 1), lambda m: m["gap"] + m["length"])

        def span(match: Column, end: Column) -> Column:
            return F.struct((end - match["length"]).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), match["value"].alias("value"))

        return _let(running_sums(steps), lambda ends: F.zip_with(F.slice(matches, 1, F.size(matches) - 1), F.slice(ends, 2, F.size(matches) - 1), span))

    return F.when(text.rlike(pattern), _let(matches, placed)).otherwise(F.array().cast(_SPANS))


def find_credentials(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` but with ``spans``, ordered by start and kind; each has the value's SHA-256."""
    read = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    found = F.concat(*[_spans(k, pattern, group) for k, (_, pattern, group) in enumerate(KINDS)])
    kept = F.filter(found, lambda s: F.length(s["value"]) >= SHORTEST_VALUE)
    hidden = F.transform(
        F.array_sort(kept),
        lambda s: F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.length(s["value"]).alias("length"),
            F.sha2(s["value"], 256).alias("digest"),
            (s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]") & ~s["value"].rlike(PLACEHOLDER)).alias("random"),
        ),
    )
    return read.select(*[c for c in docs.columns if c != "text"], hidden.alias("spans"))


def ownership(found: DataFrame, repository: str, owner: str) -> DataFrame:
    """For each value's digest: rows that hold it, distinct repositories and distinct owners."""
    each = found.groupBy("digest", repository, owner).agg(F.count(F.lit(1)).alias("rows"))
    by_repository = each.groupBy("digest", repository).agg(F.sum("rows").alias("rows"), F.min(owner).alias("_low"), F.max(owner).alias("_high"))
    return by_repository.groupBy("digest").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("repositories"),
        # One owner only if the smallest and the largest agree.
        F.min("_low").eqNullSafe(F.max("_high")).alias("one_owner"),
    )


def scan_credentials(docs: DataFrame, repository: str = "source", owner: str = "source", widely: int = 3) -> DataFrame:
    """Each row of ``docs`` with its base ``spans`` and the ``live`` ones among their values.

    A value is live-looking if it mixes letters and digits, names no
    placeholder and belongs to one owner; it is a copied example if at least
    ``widely`` repositories hold it.
    """
    located = docs.select("doc_id", F.col(repository).alias("_repository"), F.col(owner).alias("_owner"), "text")
    scanned = materialize(find_credentials(located).withColumn("_row", F.monotonically_increasing_id()))
    single = scanned.where(F.size("spans") > 0).select("_row", "_repository", "_owner", F.explode("spans").alias("span")).withColumn("digest", F.col("span.digest"))
    counts = materialize(ownership(single, "_repository", "_owner"))
    judged = attach(single, counts, "digest", "rows", ["repositories", "one_owner"], F.concat(F.lit("row "), F.col("_row").cast("string")))
    live = F.col("one_owner") & F.col("span.random")
    copied = F.col("repositories") >= widely
    by_row = judged.groupBy("_row").agg(
        F.collect_set(F.when(live, F.struct((F.col("span.end") - F.col("span.length")).alias("start"), F.col("span.end").alias("end")))).alias("live"),
        F.sum(copied.cast("long")).alias("n_copied"),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")
    return scanned.join(by_row, "_row", "left").select("doc_id", "spans", F.coalesce("live", none).alias("live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))
