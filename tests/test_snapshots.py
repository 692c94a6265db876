"""Merging weekly snapshots one at a time equals taking the newest row per launch."""

import random

import pytest
from pyspark.sql import functions as F
from launchbay.operators.snapshots import current_columns, latest_per_id, merge_snapshot
from launchbay.session import read_table
from tests.conftest import bag


def test_merge_order_and_repeat(spark, data_root):
    docs = read_table(spark, f"{data_root}/odd", "launch_docs")
    want = bag(latest_per_id(current_columns(docs)).collect())
    snaps = sorted(r[0] for r in docs.select("fetched_at").distinct().collect())
    order = snaps[:]
    random.Random(5).shuffle(order)
    target = current_columns(docs.limit(0))
    for i, ts in enumerate(order):
        snapshot = docs.where(F.col("fetched_at") == F.lit(ts))
        target = merge_snapshot(target, snapshot)
        if i % 4 == 3:
            target = target.checkpoint()
    assert bag(target.collect()) == want
    again = merge_snapshot(target, docs.where(F.col("fetched_at") == F.lit(order[0])))
    assert bag(again.collect()) == want
