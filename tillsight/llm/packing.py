"""Pack documents into training windows of fixed size by conflict-constrained best fit.

A document goes to the window with the least room that still holds it and has
no conflict with it.  Windows are kept by the room left in them; each carries
one bitmap of the duplicate clusters and one of the sources it holds.  The
search starts at the windows with exactly enough room and goes on to roomier
ones until one is compatible; if none is, a new window opens.

- Two documents of the same duplicate cluster never share a window.
- Two documents of the same source do not either, unless the source has more
  documents than there are windows to hold them.

A document longer than a window fills windows of its own; its last part is
packed with others.  Documents are dealt evenly to tasks, each with windows of
its own, so no source or cluster gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.executor import ship_by_value
from tillsight.session import materialize

ship_by_value(__name__)

#: Documents that one task packs, about.
TASK_DOCS = 20_000
BITMAP_BITS = 1024


class Windows:
    """Open windows of one task, by the room left in them."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set while a window has room r
        self.last = (None, 0, 0)

    def fill(self) -> int:
        """The id of a new window that is full at once."""
        self.next_id += 1
        return self.next_id - 1

    def place(self, size: int, clusters: int, sources: int) -> int:
        """Add a document to the tightest compatible window; return the window's id."""
        alike, room, at = self.last
        if alike != (size, clusters, sources):
            room, at = size, 0
        # A document like the last one continues its search: all windows before conflict with it by now.
        while ahead := self.rooms >> room:
            step = (ahead & -ahead).bit_length() - 1
            if step:
                room, at = room + step, 0
            level = self.by_room[room]
            while at < len(level):
                window = level[at]
                if not (window[1] & clusters or window[2] & sources):
                    del level[at]
                    if not level:
                        self.rooms ^= 1 << room
                    return self._put(window, room, at, size, clusters, sources)
                at += 1
            room, at = room + 1, 0
        return self._put([self.fill(), 0, 0], self.capacity, 0, size, clusters, sources, room)

    def _put(self, window: list[int], had: int, at: int, size: int, clusters: int, sources: int, resume: int | None = None) -> int:
        window[1] |= clusters
        window[2] |= sources
        self.by_room[had - size].append(window)
        self.rooms |= 1 << had - size
        self.last = ((size, clusters, sources), had if resume is None else resume, at)
        return window[0]


def pack_task(capacity: int, shared_sources: frozenset):
    """Pack one partition, whose rows come by size, largest first."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = Windows(capacity, TaskContext.get().partitionId() << 40)
        for docs in batches:
            rows = []
            for doc_id, size, source, cluster in zip(docs["doc_id"], docs["size"], docs["source_hash"], docs["cluster"]):
                parts, rest = divmod(size, capacity)
                rows += [(doc_id, part, capacity, windows.fill()) for part in range(parts)]
                if rest:
                    of_source = 0 if source in shared_sources else 1 << source % BITMAP_BITS
                    rows.append((doc_id, parts, rest, windows.place(rest, 1 << cluster % BITMAP_BITS, of_source)))
                elif not size:
                    rows.append((doc_id, 0, 0, None))
            yield pd.DataFrame(rows, columns=["doc_id", "part", "part_size", "window_id"]).astype({"doc_id": "Int64", "window_id": "Int64"})

    return pack


def pack_documents(docs: DataFrame, capacity: int = 4096) -> DataFrame:
    """One row per part of a document: its number, size and ``window_id``.

    ``docs`` has ``doc_id``, ``size``, ``source`` and ``cluster`` (a long; null
    means no duplicates); ``capacity`` has the unit of ``size``, such as tokens.
    A document of size 0 or null has one part and no window.  A source may
    repeat within a window only if it has more documents than the fewest
    windows that hold all; there are less than ``capacity`` such sources.
    """
    size = F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("long")
    source = F.xxhash64(F.coalesce("source", F.lit("")))
    # Without a cluster a document conflicts with none but those that share its bit by chance.
    cluster = F.coalesce("cluster", F.xxhash64("doc_id", "size", F.lit("alone")))
    narrow = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"), source.alias("source_hash"), cluster.alias("cluster")))
    rest = F.pmod("size", F.lit(capacity))
    n, total = narrow.agg(F.count(F.lit(1)), F.sum(rest)).first()
    windows = -(-(total or 0) // capacity)
    by_source = narrow.where(rest > 0).groupBy("source_hash").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > windows)
    shared = frozenset(r["source_hash"] for r in by_source.collect())
    dealt = narrow.repartition(max(1, -(-n // TASK_DOCS))).sortWithinPartitions(rest.desc(), "cluster", "source_hash", "doc_id")
    return dealt.mapInPandas(pack_task(capacity, shared), "doc_id long, part long, part_size long, window_id long")
