"""Tables split from launch documents, and lines and lookups matched with them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from launchbay.operators.matching import video_alerts
from launchbay.plans import documents, publishing
from launchbay.plans import sql as S
from launchbay.sources import csv, versions
from tests.conftest import bag, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (documents.relational_launch_tables, S.LAUNCH_RELATIONS),
    (publishing.repair_published_csv, S.REPAIRED_LINES)
    ])
def test_matches_sql(spark, data_root, folder, job, sql):
    assert bag(job(spark, f"{data_root}/{folder}").collect()) == bag(duck(f"{data_root}/{folder}", sql))


def test_tables_change_together(spark, scratch):
    def state():
        return sorted(r.x for r in spark.table("together.a").collect()), sorted(r.y for r in spark.table("together.b").collect())

    first = {"a": spark.range(2).toDF("x"), "b": spark.range(3).toDF("y")}
    versions.publish_together(first, "together", "pair", scratch)
    assert state() == ([0, 1], [0, 1, 2])
    broken = {"a": spark.range(9).toDF("x"), "b": spark.range(3).select(F.raise_error(F.lit("made up for the test")).cast("bigint").alias("y"))}
    with pytest.raises(Exception, match="made up for the test"):
        versions.publish_together(broken, "together", "pair", scratch)
    assert state() == ([0, 1], [0, 1, 2])
    versions.publish_together({"a": spark.range(1).toDF("x"), "b": spark.range(0).toDF("y")}, "together", "pair", scratch)
    assert state() == ([0], [])


def test_repair_publishes_every_line(spark, small, scratch):
    changed = publishing.repair_published_csv(spark, small, scratch)
    lines = spark.read.parquet(f"{small}/flight_text.parquet")
    published = csv.read_csv(spark, f"{scratch}/launches")
    assert published.count() == lines.count() and 0 < changed.count() < lines.count()


def test_repeated_lookups_give_one_video_alert(spark):
    # lookups and launches made up for the test
    requests = spark.sql("""SELECT chat_id, 2020 AS year, month, CAST(asked AS timestamp_ntz) AS requested_at FROM VALUES
        (1, 3, '2020-01-01'), (1, 3, '2020-01-05'), (1, NULL, '2020-01-07'), (1, NULL, '2020-01-07'), (1, 3, '2020-01-10'),
        (2, 4, '2020-01-01'), (3, NULL, '2020-01-10') AS t(chat_id, month, asked)""")
    docs = spark.sql("""SELECT 'a' AS id, CAST(seen AS timestamp_ntz) AS fetched_at, '2020-03-01' AS date_utc, named_struct('webcast', video) AS links
        FROM VALUES ('2019-12-01', NULL), ('2020-01-10', 'v') AS t(seen, video)""")
    alerts = video_alerts(requests, docs)
    assert [(r.chat_id, r.id, r.webcast, r.asked_at.day) for r in alerts.collect()] == [(1, "a", "v", 7)]
    # a chat's lookups are thinned before they meet the launches, not after
    assert "Aggregate" not in alerts._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
