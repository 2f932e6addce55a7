"""Apply a rule that depends on event order to a stream whose events arrive out of order.

Each key's state holds the events younger than the watermark.  When new ones
arrive, the held events are put in order and the rule is replayed over them,
so an alert goes out at once and is corrected when an earlier event follows.
Events behind the watermark are settled: only the rule's own small state
remains of them.  An event later than that is taken in the order it arrives.

Every micro-batch is written to a folder of its own; ``current`` reads from
them what holds now.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillsight.executor import ship_by_value
from tillsight.sources.tables import if_stored
from tillsight.streaming.sinks import run_available, upsert_by_batch

ship_by_value(__name__)

LATENESS = "1 hour"
#: A rule takes ordered events and its state, and returns the results and the state after them.
Rule = Callable[[pd.DataFrame, list], tuple[pd.DataFrame, list]]


def _replay(rule: Rule, columns: list[str], order: list[str]) -> Callable:
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        carried, held = state.get if state.exists else ([], [])
        known = [pd.DataFrame([tuple(row) for row in held], columns=columns)] if held else []
        events = pd.concat([*known, *(b[columns] for b in batches)], ignore_index=True).sort_values(order, kind="stable")
        old = events[order[0]] < state.getCurrentWatermarkMs() * 1000
        final, carried = rule(events[old], list(carried))
        later = events[~old]
        state.update((carried, [tuple(row) for row in later.astype(object).where(later.notna(), None).itertuples(index=False)]))
        for results, settled in ((final, True), (rule(later, list(carried))[0], False)):
            yield results.assign(settled=settled)
        # One row without a result tells that the key's open results were replaced.
        yield pd.DataFrame({"settled": [None]}).reindex(columns=[*final.columns, "settled"]).astype(object)

    return run


def run_replayed(events: DataFrame, keys: list[str], time: str, order: str, columns: str, rule: Rule, results: str, out: str, checkpoint: str) -> None:
    """Process all events available now; ``columns`` and ``results`` describe what the rule reads and returns.

    The rule finds the event time in microseconds in its column ``at``.
    """
    timed = events.withColumn(time, F.col(time).cast("timestamp")).where(F.col(time).isNotNull())
    timed = timed.withColumn("at", F.unix_micros(time)).withWatermark(time, LATENESS)
    names = [c.split()[0] for c in columns.split(", ")]
    key_types = ", ".join(f"{k} {events.schema[k].dataType.simpleString()}" for k in keys)

    def keyed(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        for frame in _replay(rule, names, ["at", order])(key, batches, state):
            yield frame.assign(**dict(zip(keys, key)))[[*keys, *frame.columns]]

    replayed = timed.groupBy(*keys).applyInPandasWithState(
        keyed, f"{key_types}, {results}, settled boolean", f"carried array<long>, held array<struct<{columns}>>", "append", GroupStateTimeout.NoTimeout
    )
    run_available(replayed.writeStream.foreachBatch(upsert_by_batch(out)), checkpoint)


def current(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """Settled results, and the open ones of each key's latest micro-batch; None if nothing ran yet."""
    written = if_stored(lambda: spark.read.parquet(path))
    if written is None:
        return None
    latest = written.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max("batch").alias("_latest"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    holds = F.col("settled") | (~F.col("settled") & (F.col("batch") == F.col("_latest")))
    return written.join(latest, same).where(holds).select(*[c for c in written.columns if c not in ("settled", "batch")])
