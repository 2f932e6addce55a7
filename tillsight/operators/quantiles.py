"""Exact quantiles without gathering all values in one task.

Spark's exact ``percentile`` merges a map of every distinct value in the
final task, which grows with the data.  Here an approximate sketch
(``percentile_approx``) brackets each wanted rank, and one pass counts the
values below and inside each bracket.  A bracket that still holds more than
``window`` values is narrowed again by a sketch of its own values.  So the
driver receives at most ``window`` values per rank, however large the table.
Several columns and ranks share the same jobs, which read a stored copy of
just these columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import materialize

#: Finest sketch; each one narrows a bracket by about half this factor.
MOST_ACCURACY = 10_000


@dataclass
class Bracket:
    """Values between which the one at a rank lies, with the number of values up to the lower and inside."""

    column: str
    rank: int
    below: int
    inside: int
    low: float | None = None
    high: float | None = None
    misses: int = 0
    value: float | None = None

    def value_of(self) -> Column:
        return F.col(self.column).cast("double")

    def holds(self) -> Column:
        x = self.value_of()
        held = x.isNotNull() if self.low is None else x > F.lit(self.low)
        return held if self.high is None else held & (x < F.lit(self.high))

    def fractions(self, accuracy: int) -> list[float]:
        """Fractions of the values inside between which the rank lies, given a sketch of this accuracy."""
        place, slack = self.rank - self.below, (math.ceil(self.inside / accuracy) + 1) << self.misses
        return [max(0.0, (place - slack) / self.inside), min(1.0, (place + slack + 1) / self.inside)]


def _narrow(df: DataFrame, brackets: list[Bracket], window: int) -> None:
    """Move the bounds of each bracket closer to its rank, or find its value at one of them."""
    sketches = []
    for i, b in enumerate(brackets):
        accuracy = min(MOST_ACCURACY, max(100, math.ceil(8 * b.inside / window)))
        sketches.append(F.percentile_approx(F.when(b.holds(), b.value_of()), b.fractions(accuracy), accuracy).alias(f"b{i}"))
    bounds = df.agg(*sketches).first()
    tests = [t for b, (low, high) in zip(brackets, bounds) for x in [b.value_of()] for t in (x < F.lit(low), x <= F.lit(low), x < F.lit(high), x <= F.lit(high))]
    counts = df.agg(*[F.count_if(t) for t in tests]).first()
    for i, (b, (low, high)) in enumerate(zip(brackets, bounds)):
        before_low, to_low, before_high, to_high = counts[4 * i : 4 * i + 4]
        if not before_low <= b.rank < to_high:
            b.misses += 1  # look further around next time
        elif b.rank < to_low:
            b.value = low
        elif b.rank >= before_high:
            b.value = high
        else:
            b.low, b.high, b.below, b.inside, b.misses = low, high, to_low, before_high - to_low, 0


def _values_at_ranks(df: DataFrame, requests: list[tuple[str, int]], counts: dict[str, int], window: int) -> dict[tuple[str, int], float]:
    """Exact value at each (column, 0-based rank) of the sorted non-null values."""
    brackets = [Bracket(col, rank, 0, counts[col]) for col, rank in requests]
    while wide := [b for b in brackets if b.value is None and b.inside > window]:
        _narrow(df, wide, window)
    small = {(b.column, b.low, b.high): b for b in brackets if b.value is None}
    parts = None
    for i, b in enumerate(small.values()):
        part = df.where(b.holds()).groupBy(b.value_of().alias("v")).agg(F.count(F.lit(1)).alias("c")).withColumn("q", F.lit(i))
        parts = part if parts is None else parts.unionByName(part)
    inside: dict[tuple, list[tuple[float, int]]] = {bounds: [] for bounds in small}
    in_turn = list(inside.values())
    for row in parts.collect() if parts is not None else []:
        in_turn[row["q"]].append((row["v"], row["c"]))
    for values in in_turn:
        values.sort(key=lambda v: (math.isnan(v[0]), v[0]))  # NaN is the largest value
    for b in brackets:
        seen = b.below
        for value, count in inside.get((b.column, b.low, b.high), []) if b.value is None else []:
            seen += count
            if b.rank < seen:
                b.value = value
                break
    return {(b.column, b.rank): b.value for b in brackets}


def _counts(df: DataFrame, cols: list[str]) -> dict[str, int]:
    row = df.agg(*[F.count(F.col(c)).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def exact_quantiles(df: DataFrame, wanted: dict[str, list[float]], window: int = 20000) -> dict[str, dict[float, float | None]]:
    """Quantiles by linear interpolation between order statistics at p * (n - 1), per column."""
    df = materialize(df.select(*wanted))
    counts = _counts(df, list(wanted))
    plan = {}
    requests = set()
    for col, ps in wanted.items():
        n = counts[col]
        for p in ps:
            if n == 0:
                plan[(col, p)] = None
                continue
            h = p * (n - 1)
            lo, hi = math.floor(h), math.ceil(h)
            plan[(col, p)] = (lo, hi, h - lo)
            requests |= {(col, lo), (col, hi)}
    vals = _values_at_ranks(df, sorted(requests), counts, window)
    out: dict[str, dict[float, float | None]] = {c: {} for c in wanted}
    for (col, p), spec in plan.items():
        if spec is None:
            out[col][p] = None
        else:
            lo, hi, frac = spec
            out[col][p] = vals[(col, lo)] + frac * (vals[(col, hi)] - vals[(col, lo)])
    return out


def lower_rank_quantiles(df: DataFrame, column: str, ps: list[float], window: int = 20000) -> dict[float, float | None]:
    """The value at 0-based rank floor(p * (n - 1)) for each p."""
    df = materialize(df.select(column))
    n = _counts(df, [column])[column]
    if n == 0:
        return {p: None for p in ps}
    ranks = {p: math.floor(p * (n - 1)) for p in ps}
    vals = _values_at_ranks(df, sorted({(column, r) for r in ranks.values()}), {column: n}, window)
    return {p: vals[(column, r)] for p, r in ranks.items()}
