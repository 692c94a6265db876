"""Streaming jobs fed in parts, with a restart after each part, against the batch results."""

import datetime as dt
import json
from pyspark.sql import functions as F
from launchbay.streaming import dashboard


def _parts(df, col, cuts):
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(col) >= lo)
        if hi is not None:
            cond = cond & (F.col(col) < hi)
        out.append(df.where(cond))
    return out


def test_live_counts_follow_corrections(spark, scratch):
    """Responses made up for the test: a launch slips, another gets its outcome, and old news arrives late."""
    schema = "response_id bigint, endpoint_id bigint, requested_at timestamp_ntz, status int, error string, body string"

    def response(i, day, *launches):
        return i, 1, dt.datetime(2024, 1, day), 200, None, json.dumps([dict(zip(("id", "date_utc", "success"), x, strict=True)) for x in launches])

    parts = [[response(1, 5, ("a", "2024-01-01", None), ("b", "2023-01-01", True), (None, "2023-01-01", True))],
             [response(2, 9, ("a", "2025-02-01T00:00:00Z", None), ("c", "TBD", None)), response(3, 2, ("b", "2020-01-01", False))],
             [response(4, 10, ("a", "2024-12-31", False), ("a", "2024-12-31", True)), response(1, 5, ("a", "2024-01-01", None))]]
    want = [{(2024, "unknown", 1), (2023, "success", 1)}, {(2025, "unknown", 1), (2023, "success", 1), (None, "unknown", 1)},
            {(2024, "success", 1), (2023, "success", 1), (None, "unknown", 1)}]
    endpoints = spark.createDataFrame([(1, True)], "endpoint_id bigint, active boolean")
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/source")
    stream = spark.readStream.schema(schema).parquet(f"{scratch}/source")
    for part, counts in zip(parts, want, strict=True):
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{scratch}/source")
        dashboard.keep_counts(stream, endpoints, scratch, f"{scratch}/checkpoint")
        assert {tuple(r) for r in dashboard.current_counts(spark, scratch).collect()} == counts
