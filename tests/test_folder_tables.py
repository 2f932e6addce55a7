"""Tables stored as folders of part files, strict event rules and safe storage."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tillsight.functions.dates import parse_date_strict
from tillsight.operators.ordering import SortKey, global_row_number
from tillsight.plans import streams
from tillsight.sources.tables import if_stored, read_table
from tillsight.streaming.events import parse_events

JOBS = ["event_stream_ingest", "realtime_event_metrics", "threshold_alerts", "alert_throttle_stream", "failure_streaks_stream"]


@pytest.fixture(scope="module")
def as_folders(spark, sf0001, tmp_path_factory):
    """The landed feeds, each as a folder of three part files."""
    out = str(tmp_path_factory.mktemp("parts"))
    for name in ("event_lines", "alert_rules", "alert_feed", "health_checks"):
        read_table(spark, sf0001, name).repartition(1 if name == "alert_rules" else 3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", JOBS)
def test_streams_read_folders_like_files(spark, sf0001, as_folders, job):
    rows = lambda folder: sorted(map(str, getattr(streams, job)(spark, folder).collect()))
    from_files = rows(sf0001)
    assert from_files and rows(as_folders) == from_files


def test_only_well_typed_events_count(spark):
    # Made up events; only the first three are valid.
    event = {"customer_id": "c", "event_type": "search", "timestamp": "2024-12-01T10:00:00.123456789Z", "properties": {}}
    lines = [
        json.dumps(event), json.dumps(event | {"timestamp": "2024-12-01T10:00:00"}) + "  ", json.dumps(event | {"timestamp": "2024-12-01T10:00:00.5"}),
        json.dumps(event | {"customer_id": 7}), json.dumps(event | {"event_type": {"a": 1}}), json.dumps(event) + " more",
        json.dumps(event | {"timestamp": "2024-12-01T10:00:00\n"}), "null", "", "{",
    ]
    got = parse_events(spark.createDataFrame(list(enumerate(lines)), "offset long, line string")).orderBy("offset").collect()
    assert [(r.offset, r.customer_id, r.event_type) for r in got] == [(i, "c", "search") for i in range(3)]
    assert [r.event_time.microsecond for r in got] == [123456, 0, 500000]


def test_date_ends_with_its_last_digit(spark):
    dates = spark.createDataFrame([("2024-01-01",), ("2024-01-01\n",)], "d string").select(parse_date_strict("d").isNotNull().alias("ok"))
    assert [r.ok for r in dates.collect()] == [True, False]


def test_only_a_missing_path_counts_as_not_stored(spark, tmp_path):
    assert if_stored(lambda: spark.read.parquet(str(tmp_path / "none"))) is None
    os.makedirs(tmp_path / "broken")
    (tmp_path / "broken" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        if_stored(lambda: spark.read.parquet(str(tmp_path / "broken")))


def test_row_numbers_are_long(spark):
    numbered = global_row_number(spark.range(10).select(F.col("id")), [SortKey("id")], "n")
    assert dict(numbered.dtypes)["n"] == "bigint" and sorted(r.n for r in numbered.collect()) == list(range(1, 11))
