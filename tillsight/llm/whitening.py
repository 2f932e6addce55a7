"""Whiten embeddings: uncorrelated components of variance 1, the strongest first.

Covariances come from variances alone, by polarisation: twice the covariance
of two dimensions is the variance of their sum minus both variances.  Each
component of a vector is first rounded down to a whole number, so that all
sums are exact and don't depend on the order of rows or partitions.

Two passes over the vectors return one number per dimension and one per pair
of dimensions; the eigenvectors are computed from those.  Vectors that are
null, hold null or non-finite components, or differ in length from most (the
longer of equally common ones) take no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.executor import ship_by_value
from tillsight.session import materialize

ship_by_value(__name__)

#: A component c becomes floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Larger whole numbers count as this one; embeddings stay far below it.
LIMIT = 1 << 40
#: Numbers that one step of the pair sums holds.
BLOCK = 1 << 20
EXACT = pa.decimal128(38, 0)


@dataclass
class Whitening:
    """How to whiten a vector; ``sums`` are exact, over the ``n`` vectors that were fitted."""

    n: int
    sums: list[int]
    #: One column per component, divided by the component's deviation.
    axes: np.ndarray
    #: Share of the total variance that each component explains.
    explained: list[float]

    @property
    def centres(self) -> np.ndarray:
        """The whole number next to the mean of each dimension."""
        return np.array([round(Fraction(s, self.n)) for s in self.sums], np.int64)


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """A matrix of the vectors as whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    scaled = np.floor(SCALE * flat.reshape(len(vectors), -1))
    return np.clip(scaled, -LIMIT, LIMIT).astype(np.int64) + OFFSET


def exactly(values: np.ndarray, largest: int) -> np.ndarray:
    """``values`` as 64-bit numbers where results up to ``largest`` fit, else as Python's."""
    return values if largest < 1 << 62 else values.astype(object)


def pair_squares(centred: np.ndarray) -> list[int]:
    """Sums of squares of every dimension, then of every sum of two dimensions in order."""
    n, width = centred.shape
    values = exactly(centred, 4 * n * int(np.abs(centred).max(initial=0)) ** 2)
    sums = [int(s) for s in (values * values).sum(0)]
    for i in range(width - 1):
        both = values[:, i, None] + values[:, i + 1 :]
        sums += [int(s) for s in (both * both).sum(0)]
    return sums


def _totals(measure: Callable[[np.ndarray], list[int]]) -> Callable:
    """Add ``measure`` up over the vectors of a task, for each length of vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[int, list[int]]] = {}
        for batch in batches:
            vectors = batch.column(0)
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                same = whole_numbers(vectors.filter(pa.array(lengths == length)))
                for start in range(0, len(same), step := max(1, BLOCK // int(length))):
                    block = same[start : start + step]
                    n, sums = totals.get(length, (0, None))
                    found = measure(block)
                    totals[length] = n + len(block), [a + b for a, b in zip(sums, found)] if sums else found
        for length, (n, sums) in totals.items():
            k = len(sums)
            columns = [pa.array([int(length)] * k), pa.array(range(k), pa.int64()), pa.array([n] * k), pa.array(map(Decimal, sums), EXACT)]
            yield pa.RecordBatch.from_arrays(columns, ["length", "place", "n", "total"])

    return run


def _add_up(vectors: DataFrame, measure: Callable[[np.ndarray], list[int]]) -> DataFrame:
    parts = vectors.select("vector").mapInArrow(_totals(measure), "length long, place long, n long, total decimal(38,0)")
    return materialize(parts.groupBy("length", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of all rows whose components are finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    return vectors.where(finite).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The whitening of all ``vectors`` (``vec_id``, ``embedding``); None where none can be used.

    There are fewer than ``components`` where the vectors vary in fewer directions.
    """
    rows = usable(vectors)
    sums = _add_up(rows, lambda block: [int(s) for s in exactly(block, len(block) * int(np.abs(block).max())).sum(0)])
    usual = sums.where("place = 0").orderBy(F.col("n").desc(), F.col("length").desc()).first()
    if not usual:
        return None
    # One row per dimension, then one per pair of dimensions.
    width, n = usual["length"], usual["n"]
    totals = [int(r["total"]) for r in sums.where(F.col("length") == width).orderBy("place").collect()]
    found = Whitening(n, totals, np.empty((width, 0)), [])
    centres = found.centres
    same = rows.where(F.size("vector") == width)
    squares = [int(r["total"]) for r in _add_up(same, lambda block: pair_squares(block - centres)).orderBy("place").collect()]

    # n^2 times each variance, exact: what the centres miss of the mean is taken off.
    rest = [s - n * int(c) for s, c in zip(totals, centres)]
    spread = [n * square - r * r for square, r in zip(squares, rest)]
    covariance = np.diag([float(Fraction(v, n * n)) for v in spread])
    pairs = [(i, j) for i in range(width) for j in range(i + 1, width)]
    for (i, j), square in zip(pairs, squares[width:]):
        both = n * square - (rest[i] + rest[j]) ** 2
        covariance[i, j] = covariance[j, i] = float(Fraction(both - spread[i] - spread[j], 2 * n * n))
    values, axes = np.linalg.eigh(covariance)
    strongest = [k for k in np.argsort(-values)[:components] if values[k] > 1e-12 * np.trace(covariance)]
    found.axes = axes[:, strongest] / np.sqrt(values[strongest])
    found.explained = [float(values[k] / np.trace(covariance)) for k in strongest]
    return found


def square_deviations(centred: np.ndarray, n: int, rest: list[int]) -> list[int]:
    """Exact sums of (n * c - r)^2 over the dimensions of each row."""
    largest = n * int(np.abs(centred).max(initial=0)) + max(map(abs, rest), default=0)
    apart = exactly(centred, centred.shape[1] * largest**2) * n
    apart = apart - np.array(rest, apart.dtype)
    return [int(s) for s in (apart * apart).sum(1)]


def _whiten(whitening: Whitening) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, centres = whitening.n, whitening.centres
        rest = [s - n * int(c) for s, c in zip(whitening.sums, centres)]
        missed = np.array([r / n for r in rest])
        for batch in batches:
            if len(batch):
                centred = whole_numbers(batch.column("vector")) - centres
                white = (centred - missed) @ whitening.axes
                ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * white.shape[1])
                apart = [Decimal(d) if d < 10**38 else None for d in square_deviations(centred, n, rest)]
                columns = [batch.column("vec_id"), pa.array(apart, EXACT), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """``vec_id``, the ``whitened`` components and ``deviation`` of every vector of the fitted length.

    ``deviation`` is the exact sum of (n * x - S)^2 over all dimensions, with
    whole numbers x and their sums S over the fitted vectors; null beyond 38 digits.
    """
    rows = usable(vectors).where(F.size("vector") == len(whitening.sums)).withColumn("vec_id", F.col("vec_id").cast("long"))
    return rows.mapInArrow(_whiten(whitening), "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest entry of the covariance of ``whitened`` minus the identity, measured over all rows."""
    means = whitened.select([F.avg(F.get("whitened", F.lit(i))).alias(f"m{i}") for i in range(components)]).first()
    centred = [F.get("whitened", F.lit(i)) - means[i] for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened.select([F.avg(centred[i] * centred[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max((abs(value - (i == j)) for (i, j), value in zip(pairs, found)), default=0.0)
