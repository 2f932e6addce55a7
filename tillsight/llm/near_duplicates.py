"""Near-duplicate texts by MinHash bands, odd sketches and an exact check.

1. Texts with the same shingle set are one node from the start.
2. Each node gets MinHash samples.  Rows of samples form bands; nodes that
   share a band are candidates.  At a similarity of 0.8 a pair shares none of
   the bands with a probability of 3 in a million.
3. The samples are folded into an odd sketch, a bitmap that flips one bit per
   sample.  The bits in which two sketches differ estimate the similarity;
   nodes of a band that may be similar are joined into families.
4. Within a family the full shingle sets are compared, and only pairs at or
   above the threshold are links.  Components of links are the result.

Large bands and families are compared block by block, and a block reports
just enough links to join what it found connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.executor import ship_by_value
from tillsight.llm.marks import mark, with_mark
from tillsight.llm.shingles import Shingler
from tillsight.operators.components import connected_components
from tillsight.operators.skew import attach
from tillsight.session import materialize

ship_by_value(__name__)

BANDS, BAND_ROWS = 42, 6
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 1024
#: Percent of the union that two sets share at least.
THRESHOLD = 80
#: Estimates this far below the threshold are still checked: over five standard deviations.
MARGIN = 0.15
#: Members of a band, and shingles of a family, that one block holds.
BAND_BLOCK = 20_000
FAMILY_BLOCK = 2_000_000
#: Counted as so many shingles more per text, to bound the texts in a block.
TEXT_COST = 2_000

_random = np.random.default_rng(5)
_FLIP = _random.integers(0, 1 << 32, (SAMPLES, 1), dtype=np.uint32)
_SCALE = _random.integers(0, 1 << 32, (SAMPLES, 1), dtype=np.uint32) | np.uint32(1)
_MIX = _random.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)


def samples_of(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each permutation over a set."""
    short, least = (hashes >> np.uint64(32)).astype(np.uint32), np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 4096):
        least = np.minimum(least, ((short[k : k + 4096] ^ _FLIP) * _SCALE).min(axis=1))
    return least


def bands_of(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band."""
    keys = (samples.astype(np.uint64) * _MIX).reshape(BANDS, BAND_ROWS).sum(axis=1, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.arange(BANDS, dtype=np.uint64)


def sketch_of(samples: np.ndarray) -> bytes:
    """Parity bitmap of the samples: a bit is set if an odd number of samples fall on it."""
    places = (samples.astype(np.uint64) * _MIX + _MIX) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8).tobytes()


def most_bits(similarity: float) -> int:
    """Differing sketch bits that are expected at a similarity."""
    differing = 2 * SAMPLES * (1 - similarity)
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing))


def sign_task(width: int):
    """Per text: size and key of its shingle set, its bands and its sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            sizes, keys, bands, sketches = [], [], [], []
            for hashes in shingler.sets(batch.column("text")):
                sizes.append(len(hashes))
                if not len(hashes):
                    keys.append(None), bands.append(None), sketches.append(None)
                    continue
                samples = samples_of(hashes)
                keys.append(set_key(hashes))
                bands.append(bands_of(samples).view(np.int64))
                sketches.append(sketch_of(samples))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "set_key", "bands", "sketch"],
            )

    return sign


def set_key(hashes: np.ndarray) -> int:
    return int.from_bytes(blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def set_task(width: int):
    """Per text: the key of its shingle set and the set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            found = [(set_key(h), h.tobytes()) for h in shingler.sets(batch.column("text")) if len(h)]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())], names=["set_key", "hashes"])

    return sets


def link_task(link: Callable[[np.ndarray, list[bytes]], Iterator[tuple[int, int]]]):
    """Apply ``link`` to each run of rows (group, node, content) with the same group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(0).to_numpy(zero_copy_only=False)
            if rest and rest[0].column(0)[0].as_py() != groups[0]:
                yield linked(rest)
                rest = []
            last = int(np.searchsorted(groups, groups[-1]))
            if last:
                yield linked([*rest, batch.slice(0, last)])
                rest = []
            rest.append(batch.slice(last))
        if rest:
            yield linked(rest)

    def linked(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        groups, nodes = table.column(0).to_numpy(), table.column(1).to_numpy()
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        content, edges = table.column(2), []
        for a, b in zip(starts, [*starts[1:], len(groups)]):
            if b - a > 1:
                edges += link(nodes[a:b], content.slice(a, b - a).to_pylist())
        ends = np.array(edges, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return run


def spread_out(near: Callable[[int, np.ndarray], np.ndarray], nodes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join all nodes connected through ``near(i, others)``, one per node."""
    left = np.arange(len(nodes))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            close = near(i, left)
            found, left = left[close], left[~close]
            yield from ((int(nodes[i]), int(nodes[j])) for j in found)
            reached.extend(found)


def link_sketches(threshold: int):
    """Join the members of a band whose odd sketches differ in few bits."""
    most = most_bits(threshold / 100 - MARGIN)

    def link(nodes: np.ndarray, sketches: list[bytes]) -> Iterator[tuple[int, int]]:
        # All bands start from the same member, so that most of them report the same links.
        order = np.argsort(nodes)
        bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(nodes), -1)[order]
        return spread_out(lambda i, others: np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1) <= most, nodes[order])

    return link


def link_sets(threshold: int):
    """Join the texts of a family whose full shingle sets reach the threshold."""

    def link(nodes: np.ndarray, contents: list[bytes]) -> Iterator[tuple[int, int]]:
        sets = [np.frombuffer(c, np.uint64) for c in contents]
        sizes = np.array([len(s) for s in sets])
        common = overlaps(sets, sizes)
        similar = 100 * common >= threshold * (sizes[:, None] + sizes[None, :] - common)
        return spread_out(lambda i, others: similar[i, others], nodes)

    return link


def overlaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Shared elements of every two sets, as a product of their 0/1 matrix with itself."""
    if len(sets) == 2:
        n = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[sizes[0], n], [n, sizes[1]]], np.int64)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows, shared = np.repeat(np.arange(len(sets), dtype=np.int32), sizes), counts > 1
    keep = shared[columns]
    rows, columns = rows[keep], (np.cumsum(shared) - 1)[columns[keep]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    total, step = np.zeros((len(sets), len(sets)), np.int64), 4096
    for first in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(columns, [first, first + step])
        block = np.zeros((len(sets), step), np.float32)
        block[rows[a:b], columns[a:b] - first] = 1
        total += np.rint(block @ block.T).astype(np.int64)
    return total


def _in_blocks(rows: DataFrame, sizes: DataFrame, group: str, size: str, limit: int, node: str, content: str) -> DataFrame:
    """Rows (block, node, content) in which every two rows of a group meet in a block of bounded size.

    A group above ``limit`` is dealt to parts, and each pair of parts is a block.
    """
    large = materialize(sizes.where(F.col(size) > limit).select(group, F.ceil(F.col(size) / (limit / 2)).cast("long").alias("parts"), size))
    block: Column = F.xxhash64(group)
    if large.count():
        rows = attach(rows, large, group, size, ["parts"], F.xxhash64(group, node))
        own = F.pmod(F.xxhash64(node), F.col("parts"))
        other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(None).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        rows = rows.withColumn("_own", own).withColumn("_other", other).where("parts is null or _own != _other")
        block = F.when(F.col("parts").isNull(), block).otherwise(F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
    return rows.select(block.alias("block"), node, content).repartition("block").sortWithinPartitions("block")


def near_duplicates(docs: DataFrame, width: int = 5, threshold: int = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: size of its shingle set, the smallest ``doc_id`` linked to it and whether it is that one.

    A text without words is linked with nothing.  A null ``doc_id`` counts only
    where no other is linked.
    """
    return _grouped(docs, width, threshold).drop("text_hash", "cluster")


def with_clusters(rows: DataFrame, docs: DataFrame, width: int = 5, threshold: int = THRESHOLD) -> DataFrame:
    """``rows`` with the ``cluster`` of their text, a long that texts of ``docs`` share if they are linked.

    ``rows`` has ``doc_id`` and ``text_hash``, the text's ``xxhash64``.  A text
    without words has no cluster.
    """
    grouped = _grouped(docs, width, threshold).where(F.col("cluster").isNotNull())
    clusters = materialize(grouped.groupBy("text_hash").agg(F.min("cluster").alias("cluster"), F.count(F.lit(1)).alias("copies")))
    return attach(rows, clusters, "text_hash", "copies", ["cluster"], F.xxhash64("doc_id", "text_hash"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold: int = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``, and all columns as they are.

    Rows with the same id and text stay or go together; remove exact copies first.
    """
    grouped = _grouped(docs, width, threshold)
    dropped = materialize(grouped.where(~F.col("kept")).select("doc_id", "text_hash", F.xxhash64("doc_id", "text_hash").alias("row_hash")))
    named = F.xxhash64("text")
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), named.alias("text_hash"), F.xxhash64("doc_id", named).alias("row_hash"))
    marked = with_mark(held, "row_hash", mark(dropped, "row_hash"), "suspect")
    suspects = marked.where("suspect")
    stay = suspects.join(dropped.drop("row_hash"), suspects["row.doc_id"].eqNullSafe(dropped["doc_id"]) & (suspects["text_hash"] == dropped["text_hash"]), "left_anti")
    return marked.where(~F.col("suspect")).select("row.*").unionByName(stay.select("row.*"))


def _grouped(docs: DataFrame, width: int, threshold: int) -> DataFrame:
    """The result of ``near_duplicates`` with the hash and the cluster of each text."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash"))
    signed = materialize(texts.mapInArrow(sign_task(width), "doc_id long, text_hash long, n_shingles long, set_key long, bands array<long>, sketch binary"))
    known = signed.where(F.col("set_key").isNotNull())
    nodes = materialize(known.groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.min("text_hash").alias("text_hash"), F.max("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
    ))

    # Members of bands that at least two nodes share.
    members = nodes.select("set_key", "sketch", F.explode("bands").alias("band"))
    shared = materialize(members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    members = with_mark(members, "band", mark(shared, "band"), "in_shared").where("in_shared")
    blocks = _in_blocks(members.select("band", "set_key", "sketch"), shared, "band", "size", BAND_BLOCK, "set_key", "sketch")
    families = materialize(connected_components(blocks.mapInArrow(link_task(link_sketches(threshold)), "a long, b long")))

    # Full sets of the families' texts, one text per set.
    inside = materialize(families.join(nodes.select("set_key", "text_hash", "n_shingles"), F.col("node") == F.col("set_key")).select("set_key", "component", "text_hash", "n_shingles"))
    needed = with_mark(texts.select("text", "text_hash"), "text_hash", mark(inside, "text_hash"), "needed").where("needed")
    sets = needed.select("text").mapInArrow(set_task(width), "set_key long, hashes binary").groupBy("set_key").agg(F.first("hashes").alias("hashes"))
    sizes = inside.groupBy("component").agg(F.sum(F.col("n_shingles") + TEXT_COST).alias("size"))
    blocks = _in_blocks(inside.join(sets, "set_key").select("component", "set_key", "hashes"), sizes, "component", "size", FAMILY_BLOCK, "set_key", "hashes")
    links = connected_components(blocks.mapInArrow(link_task(link_sets(threshold)), "a long, b long"))

    linked = nodes.select("set_key", "first_id", "copies").join(links, F.col("set_key") == F.col("node"), "left")
    linked = materialize(linked.select("set_key", "first_id", "copies", F.coalesce("component", "set_key").alias("component")))
    first = linked.where(F.col("component") != F.col("set_key")).select("component").distinct()
    several = linked.join(first, "component").groupBy("component").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("members"))
    labelled = attach(linked, materialize(several), "component", "members", ["component_id"], F.col("set_key"))
    groups = materialize(labelled.select("set_key", F.coalesce("component_id", "first_id").alias("component_id"), F.col("component").alias("cluster"), "copies"))
    out = attach(signed.select("doc_id", "text_hash", "n_shingles", "set_key"), groups, "set_key", "copies", ["component_id", "cluster"], F.xxhash64("doc_id", "set_key"))
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "cluster")
