"""Fetching the launch API from executors.

Each endpoint row is fetched inside a Spark task (``mapInPandas``), so the
number of concurrent requests is the number of partitions of the endpoint
table.  Every fetch yields one response row (status, body, error text,
timing) in the same shape as a stored response log, so fetching and landing
are separate steps: store the responses once, then classify and land them,
and a task retry never changes what was landed.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchbay.schemas import API_RESPONSE

# Characters of body text after which a task hands its responses on.
FRAME_CHARS = 8 << 20
BODY = API_RESPONSE.fieldNames().index("body")


def get(url: str, timeout: float) -> tuple[int, bytes]:
    """GET ``url``: status and whole body, also of HTTP errors."""
    req = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read()
    except urllib.error.HTTPError as e:
        return e.code, e.read()


def _fetch_one(request: Callable[[str, float], tuple[int, bytes]], url: str, timeout: float) -> tuple:
    started = time.monotonic()
    status, body, error = None, None, None
    try:
        status, data = request(url.strip(), timeout)
        body = data.decode("utf-8", errors="replace")
    except Exception as e:
        error = f"{type(e).__name__}: {e}"
    return status, error, body, int((time.monotonic() - started) * 1000)


def by_size(rows: Iterator[tuple], most_chars: int = FRAME_CHARS) -> Iterator[list[tuple]]:
    """Cut response rows into lists that end as soon as their bodies have ``most_chars`` characters."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[BODY] or "")
        if chars >= most_chars:
            yield held
            held, chars = [], 0
    if held:
        yield held


def fetch(endpoints: DataFrame, timeout: float = 30.0, only_active: bool = True,
          request: Callable[[str, float], tuple[int, bytes]] = get) -> DataFrame:
    """GET every (active) endpoint's URL and return one response row per endpoint.

    ``response_id`` is derived from the endpoint and the request time.
    Transport failures (timeouts, resets, DNS) give a NULL status and the
    error text; HTTP errors keep their status and body.  Bodies are kept whole.
    ``request`` makes one request and returns status and body.  A task holds
    a few megabytes of bodies, or one larger body, at a time.
    """
    if only_active:
        endpoints = endpoints.where(F.col("active"))

    def responses(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for pdf in batches:
            for endpoint_id, url in zip(pdf["endpoint_id"], pdf["url"], strict=True):
                requested = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, error, body, elapsed = _fetch_one(request, url, timeout)
                rid = int(endpoint_id) * 10**12 + int(requested.timestamp() * 1000) % 10**12
                yield rid, int(endpoint_id), url, requested, status, error, body, elapsed

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in by_size(responses(batches)):
            yield pd.DataFrame(rows, columns=API_RESPONSE.fieldNames()).astype({"status": "Int32"})

    return endpoints.select("endpoint_id", "url").mapInPandas(run, API_RESPONSE)
