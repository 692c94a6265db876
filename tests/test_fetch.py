"""Fetching with a stand-in for the network, and long values over JDBC."""

from __future__ import annotations

import datetime as dt
import uuid

import pyarrow as pa
from launchbay.sources import csv, http


def answer(url: str, timeout: float) -> tuple[int, bytes]:
    """Made up for the test."""
    if "down" in url:
        raise TimeoutError("no answer")
    return (200, b"[" + b"1" * (65 << 20) + b"]") if "large" in url else (404, b"gone")


def test_bodies_are_whole_and_errors_are_kept(spark):
    endpoints = spark.createDataFrame([(1, "http://large ", True), (2, "http://missing", True), (3, "http://down", True),
                                       (4, "http://off", False)], "endpoint_id bigint, url string, active boolean")
    got = http.fetch(endpoints, request=answer).selectExpr("endpoint_id", "status", "length(body) AS n", "error").collect()
    assert {r.endpoint_id: (r.status, r.n, r.error) for r in got} == {
        1: (200, (65 << 20) + 2, None), 2: (404, 4, None), 3: (None, None, "TimeoutError: no answer")}


def test_responses_are_handed_on_by_size():
    asked = []

    def answers():
        for i in range(6):
            asked.append(i)
            yield (i, 1, "", None, 200, None, "x" * 40 if i != 4 else None, 1)

    sizes = []
    for rows in http.by_size(answers(), most_chars=100):
        sizes.append(len(rows))
        assert len(asked) == sum(sizes)  # nothing is fetched ahead
    assert sizes == [3, 3]
