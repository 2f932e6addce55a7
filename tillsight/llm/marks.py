"""A bitmap of hashed keys small enough to broadcast at any table size.

It answers "may this key be in the set?" inside the scan, so that only rows
that may matter are shuffled.  A set bit may belong to another key, therefore
every caller checks the rows it lets through exactly.  More keys than bits
only let more rows through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import materialize

#: 2^26 bits: 2,048 rows of 4 KB, 8 MB in all.
BITS = 1 << 26
_PAGE = 1 << 15


def mark(keys: DataFrame, hashed: str) -> DataFrame:
    """The bitmap of the 64-bit hashes in column ``hashed``, stored once."""
    place = F.pmod(F.col(hashed), F.lit(BITS))
    pages = keys.where(F.col(hashed).isNotNull()).groupBy(F.floor(place / _PAGE).alias("_page"))
    return materialize(pages.agg(F.bitmap_construct_agg(place % _PAGE).alias("_bits")))


def with_mark(rows: DataFrame, hashed: str, bitmap: DataFrame, out: str) -> DataFrame:
    """``rows`` with the boolean ``out``: false only if their hash is not in the set."""
    place = F.pmod(F.col(hashed), F.lit(BITS))
    joined = rows.join(F.broadcast(bitmap), F.floor(place / _PAGE) == F.col("_page"), "left")
    bit = (place % _PAGE).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(_byte, _bit) & 1 = 1")
    return (
        joined.withColumn("_byte", byte).withColumn("_bit", bit % 8)
        .withColumn(out, F.coalesce(is_set, F.lit(False))).select(*rows.columns, out)
    )
