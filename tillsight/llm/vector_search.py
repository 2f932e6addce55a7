"""Nearest vectors by cosine through an inverted multi-index.

Vectors are cut in two halves and each half gets its own codebook, so K
centroids per half split the space into K x K cells.  A query visits cells in
the order of their summed distance until they hold enough vectors; those are
compared exactly.

Neighbouring cells lie together in blocks.  A query is sent once to each block,
with the distance up to which it visits cells, so neither a batch nor a task
grows with the number of cells or queries.

The codebooks are fitted on at most ``SAMPLE`` vectors, but every vector is in
the index.  Equal vectors are one entry with its smallest ids, as many as an
answer can hold, and equal queries search once.  Vectors that are null, zero,
hold null or non-finite components or differ in length from most take no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.executor import ship_by_value
from tillsight.operators.skew import attach
from tillsight.session import materialize

ship_by_value(__name__)

SAMPLE = 20_000
#: Vectors per cell on average, and the most centroids per half.
PER_CELL, MOST_CENTROIDS = 350, 1000
#: Share of all vectors that a query is compared with at least.  Vectors without clear
#: clusters need over half for a recall of 0.9; clustered ones do with far less.
CANDIDATES = 0.6
#: Vectors of a block, and the number of blocks below which they are smaller.
SMALLEST_BLOCK, BLOCK, BLOCKS = 1000, 10_000, 64
#: Queries that one block is searched for at a time, and those that are compared at once.
ASKED, CHUNK = 40_000, 256
#: Allowance for rounding in distances and cosines.
SLACK = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)[None, :]


def codebook(points: np.ndarray, k: int, seed: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's iteration."""
    rng = np.random.default_rng(seed)
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = distances(points, centroids).argmin(1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


class Index:
    """Two codebooks and the number of vectors in each occupied cell."""

    def __init__(self, sample: np.ndarray, k: int):
        self.half = sample.shape[1] // 2
        points = unit(sample)
        self.books = codebook(points[:, : self.half], k, 1), codebook(points[:, self.half :], k, 2)
        self.occupied = self.sizes = np.zeros(0, np.int64)

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = unit(vectors)
        return distances(points[:, : self.half], self.books[0]), distances(points[:, self.half :], self.books[1])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.halves(vectors)
        return first.argmin(1) * len(self.books[1]) + second.argmin(1)

    def to_cells(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Summed distance of every vector to each of ``cells``."""
        first, second = self.halves(vectors)
        a, b = np.divmod(cells, len(self.books[1]))
        return first[:, a] + second[:, b]

    def reach(self, vectors: np.ndarray, enough: int) -> np.ndarray:
        """Summed distance within which a vector's nearest cells hold ``enough`` vectors."""
        far = self.to_cells(vectors, self.occupied)
        order = far.argsort(axis=1)
        last = (self.sizes[order].cumsum(axis=1) < enough).sum(axis=1).clip(max=len(self.occupied) - 1)
        at = np.arange(len(vectors))
        return far[at, order[at, last]]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def _assign(index: Index) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lo in range(0, len(rows), CHUNK):
                part = rows.iloc[lo : lo + CHUNK]
                yield part.assign(cell=index.cells(_matrix(part["vector"])))

    return run


def _probe(index: Index, enough: int) -> Callable:
    """How far each query goes: one row per query, however many cells it visits."""
    step = max(1, min(CHUNK, 2_000_000 // len(index.occupied)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lo in range(0, len(rows), step):
                part = rows.iloc[lo : lo + step]
                yield part.assign(reach=index.reach(_matrix(part["vector"]), enough))

    return run


def _compare(index: Index, k: int) -> Callable:
    """The nearest vectors of a block for each query, among the cells within its reach."""

    def run(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(entries) and len(queries):
            entries = entries.sort_values("cell")
            vectors = _matrix(entries["vector"])
            points, lengths = unit(vectors), np.sqrt((vectors * vectors).sum(axis=1))
            ids = entries["ids"].tolist()
            smallest = np.array([i[0] for i in ids])
            cells, starts = np.unique(entries["cell"].to_numpy(), return_index=True)
            ends = np.append(starts[1:], len(entries))
            most = min(k + 1, len(entries))
            for lo in range(0, len(queries), CHUNK):
                part = queries.iloc[lo : lo + CHUNK]
                asked = _matrix(part["vector"])
                directions = unit(asked)
                visited = index.to_cells(asked, cells) <= part["reach"].to_numpy()[:, None] + SLACK
                near = np.full((len(part), len(entries)), -np.inf)
                for cell, (start, end) in enumerate(zip(starts, ends)):
                    at = np.flatnonzero(visited[:, cell])
                    near[at, start:end] = directions[at] @ points[start:end].T
                least = np.partition(near, -most, axis=1)[:, -most] - SLACK
                for key, query, row, bound in zip(part["key"], asked, near, least):
                    found = np.flatnonzero((row >= bound) & (row > -np.inf))
                    # Summed row by row, so that equal vectors have equal scores.
                    scores = (vectors[found] * query).sum(axis=1) / (lengths[found] * np.sqrt((query * query).sum()))
                    best = np.lexsort((smallest[found], -scores))[: k + 1]
                    out += [(key, int(i), float(scores[b])) for b in best for i in ids[found[b]]]
        return pd.DataFrame(out, columns=["key", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, candidates: float = CANDIDATES) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for every row of ``queries``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both have ``vec_id`` and ``embedding``.  Rows with the query's own id are
    left out, ties go to the smaller id, and repeated rows count once.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    # Two 64-bit hashes name a vector.
    key = F.concat_ws(" ", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))

    def usable(rows: DataFrame) -> DataFrame:
        kept = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(F.col("vec_id").isNotNull() & whole)
        return kept.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), key.alias("key"))

    schema = "query_id long, rank int, vec_id long, score double"
    rows = usable(vectors)
    first_ids = rows.distinct().withColumn("_place", F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))).where(F.col("_place") <= k + 1)
    entries = materialize(first_ids.groupBy("key").agg(F.first("vector").alias("vector"), F.array_sort(F.collect_list("vec_id")).alias("ids")))
    usual = entries.groupBy(F.size("vector").alias("length")).count().orderBy(F.col("count").desc(), "length").first()
    if not usual:
        return vectors.sparkSession.createDataFrame([], schema)
    entries = entries.where(F.size("vector") == usual["length"])
    n = entries.count()
    sample = entries.orderBy("key").limit(SAMPLE).select("vector").toPandas()
    index = Index(_matrix(sample["vector"]), min(MOST_CENTROIDS, max(1, round((n / PER_CELL) ** 0.5))))
    filed = materialize(entries.mapInPandas(_assign(index), "key string, vector array<double>, ids array<long>, cell long"))
    # At most one number per cell, and the number of cells is bounded.
    held = filed.groupBy("cell").count().orderBy("cell").toPandas()
    index.occupied, index.sizes = held["cell"].to_numpy(), held["count"].to_numpy()

    asked = materialize(usable(queries).where(F.size("vector") == usual["length"]).distinct())
    searches = materialize(asked.groupBy("key").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("queries")))
    probes = searches.select("key", "vector").mapInPandas(_probe(index, int(candidates * n) + 1), "key string, vector array<double>, reach double")
    # Cells lie one after the other and are cut into blocks of equal size; a large cell is spread over several.
    size = min(BLOCK, max(SMALLEST_BLOCK, n // BLOCKS))
    places = vectors.sparkSession.createDataFrame(held.assign(start=held["count"].cumsum() - held["count"]))
    block = F.floor((F.col("start") + F.pmod(F.xxhash64("key"), F.col("count"))) / size)
    shares = -(-searches.count() // ASKED) or 1
    every_share = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long")))
    parted = filed.join(F.broadcast(places), "cell").select("vector", "ids", "cell", block.alias("block"), every_share.alias("share"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit((n - 1) // size).cast("long")))
    asking = probes.select("key", "vector", "reach", F.pmod(F.xxhash64("key"), F.lit(shares).cast("long")).alias("share"), every_block.alias("block"))
    found = parted.groupBy("block", "share").cogroup(asking.groupBy("block", "share")).applyInPandas(_compare(index, k), "key string, vec_id long, score double")
    by_score = Window.partitionBy("key").orderBy(F.col("score").desc(), "vec_id")
    best = found.withColumn("_place", F.row_number().over(by_score)).where(F.col("_place") <= k + 1)
    answers = best.groupBy("key").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("answer"))
    answers = materialize(answers.join(searches.select("key", "queries"), "key"))
    told = attach(asked.select(F.col("vec_id").alias("query_id"), "key"), answers, "key", "queries", ["answer"], F.concat(F.lit("query "), F.col("query_id").cast("string")))
    others = F.slice(F.filter("answer", lambda a: a["vec_id"] != F.col("query_id")), 1, k)
    return told.select("query_id", F.posexplode(others).alias("place", "found")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "found.vec_id", (-F.col("found.far")).alias("score")
    )
