"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two boundaries and written with its middle last.  Its
boundaries, as byte offsets, form a set kept the way Roaring bitmaps keep
integers: one container per 65,536 offsets, held as an array, a bitmap or
runs, whichever is smallest.  A cut drawn as "the n-th boundary" is found by
its container's cumulative cardinality and a selection within it.

A null or empty text, and a text that holds one of the marks, stays as it is.
Draws depend on ``doc_id`` alone, so reruns agree and repeated rows are cut
alike; a null id counts as the empty string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.executor import ship_by_value

ship_by_value(__name__)

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPAN = 1 << 16
WORD_BITS = 64


@dataclass
class Array:
    """Offsets one by one."""

    values: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.values[rank])


@dataclass
class Bitmap:
    """One bit per offset, with the number of bits set before each 64-bit word."""

    bits: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Bitmap:
        bits = np.zeros(SPAN, bool)
        bits[values] = True
        counts = bits.reshape(-1, WORD_BITS).sum(1)
        return cls(np.packbits(bits), np.cumsum(counts) - counts)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, "right")) - 1
        inside = np.unpackbits(self.bits[word * WORD_BITS // 8 : (word + 1) * WORD_BITS // 8])
        return word * WORD_BITS + int(np.flatnonzero(inside)[rank - self.before[word]])


@dataclass
class Runs:
    """The first offset of each run of neighbours, with the number of offsets before it."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run] + rank - self.before[run])


def container(values: np.ndarray) -> Array | Bitmap | Runs:
    """The smallest of the three forms: 2 bytes an offset, 4 bytes a run, or 8 KB."""
    firsts = np.flatnonzero(np.diff(values, prepend=-2) != 1)
    if 4 * len(firsts) < min(2 * len(values), SPAN // 8):
        return Runs(values[firsts], firsts)
    return Array(values.astype(np.uint16)) if 2 * len(values) <= SPAN // 8 else Bitmap.of(values)


class Boundaries:
    """A set of ascending offsets that finds the one of a given rank."""

    def __init__(self, offsets: np.ndarray):
        keys = offsets // SPAN
        firsts = np.flatnonzero(np.diff(keys, prepend=-1))
        self.keys, self.before, self.size = keys[firsts], firsts, len(offsets)
        self.containers = [container(part - key * SPAN) for part, key in zip(np.split(offsets, firsts[1:]), self.keys)]

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.keys[at]) * SPAN + self.containers[at].select(rank - int(self.before[at]))


def unit_starts(data: np.ndarray, unit: str) -> np.ndarray:
    """Which bytes of UTF-8 ``data`` start a unit: every character, or every word after white space."""
    if unit == "character":
        return data & 0xC0 != 0x80
    space = (data == 32) | ((data >= 9) & (data <= 13))
    return ~space & np.r_[True, space[:-1]]


def cut_offsets(text: Column, first: Column, second: Column, unit: str = "character") -> Column:
    """The units ``n`` of a text and the byte offsets of two cuts, the smaller first.

    Each cut is drawn by a number: its remainder modulo ``n`` + 1 is the rank of the boundary.
    """

    @F.arrow_udf("struct<n:long,first:long,second:long>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            texts = texts.cast(pa.large_string()).fill_null("")
            ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            out = np.zeros((3, len(texts)), np.int64)
            for i, (start, end, a, b) in enumerate(zip(ends[:-1], ends[1:], *(d.to_pylist() for d in draws))):
                if end > start:
                    offsets = np.flatnonzero(np.r_[unit_starts(data[start:end], unit), True])
                    offsets[0] = 0  # white space before the first word belongs to it
                    bounds = Boundaries(offsets)
                    low, high = sorted((a % bounds.size, b % bounds.size))
                    out[:, i] = bounds.size - 1, bounds.select(low), bounds.select(high)
            yield pa.StructArray.from_arrays([pa.array(column) for column in out], ["n", "first", "second"])

    return cut(text, first, second)


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20, unit: str = "character") -> DataFrame:
    """``doc_id``, units ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text, one row per row of ``docs``.

    Of 100 texts, ``rearranged`` are cut; of 100 cut ones, ``suffix_first``
    have the form ``spm`` (suffix, prefix, middle), the others ``psm``.  The
    rest is ``plain`` and has no lengths.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = rows.withColumn("cut", cut_offsets(F.col("text"), draw(0), draw(1), unit))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (draw(2) % 100 >= rearranged)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    piece = lambda start, length: F.substring(F.col("text").cast("binary"), start.cast("int") + 1, length.cast("int")).cast("string")
    first, second = F.col("cut.first"), F.col("cut.second")
    pieces = cut.select(
        "doc_id", "text", F.col("cut.n").alias("n"), form.alias("form"), piece(F.lit(0), first).alias("prefix"),
        piece(first, second - first).alias("middle"), piece(second, F.octet_length("text") - second).alias("suffix"),
    )
    before, after = F.concat(F.lit(PREFIX), "prefix"), F.concat(F.lit(SUFFIX), "suffix")
    chars = lambda part: F.when(F.col("form") != "plain", F.char_length(part).cast("long"))
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(before, after, F.lit(MIDDLE), "middle"))
    return pieces.select(
        "doc_id", "n", "form", chars("prefix").alias("prefix_chars"), chars("middle").alias("middle_chars"),
        output.otherwise(F.concat(after, before, F.lit(MIDDLE), "middle")).alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
