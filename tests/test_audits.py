"""Jobs that watch the launch records: changes, freshness, reconciliation, exports and wide joins."""

from __future__ import annotations

import datetime as dt
from launchbay.operators.snapshots import snapshot_changes
from launchbay.plans import  publishing
from tests.conftest import bag


def test_snapshot_changes(spark):
    day = [dt.datetime(2024, 1, d) for d in (1, 8, 15, 22)]
    rows = [("a", day[0], "2024-03-01", None, None), ("a", day[0], "2024-03-01", None, None),
            ("a", day[1], "2024-03-01T00:00:00.000Z", None, ("w",)), ("a", day[2], "2024-03-05 10:00:00", True, ("w",)),
            ("a", day[3], "TBD", True, ("w",)), ("b", day[1], None, None, None)]
    docs = spark.createDataFrame(rows, "id string, fetched_at timestamp_ntz, date_utc string, success boolean, links struct<webcast: string>")
    got = [(r.fetched_at, r.previous_fetched_at, r.changed, r.slip_days) for r in snapshot_changes(docs).orderBy("fetched_at").collect()]
    assert got == [(day[1], day[0], ["webcast"], 0), (day[2], day[1], ["date", "outcome"], 4), (day[3], day[2], ["date"], None)]


def test_export_of_many_files(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/flight_text.parquet")
    for _ in range(2):  # the second export replaces the first
        got = publishing.export_csv_many_files(spark, small, scratch, 3)
    assert got.select("file").distinct().count() == 3
    assert bag(got.drop("file").collect()) == bag(lines.replace("", None).collect())
