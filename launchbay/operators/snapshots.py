"""Merging weekly launch snapshots into one current row per launch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchbay.functions.dates import date_text_parts

CURRENT_COLUMNS = ["id", "fetched_at", "flight_number", "name", "date_utc", "success", "upcoming", "webcast"]


def current_columns(docs: DataFrame) -> DataFrame:
    """The columns kept for the current view of a launch (``webcast`` from ``links``)."""
    return docs.select(*CURRENT_COLUMNS[:-1], F.col("links.webcast").alias("webcast"))


def latest_per_id(rows: DataFrame) -> DataFrame:
    """Keep, per ``id``, the row with the greatest ``fetched_at``.

    ``max_by`` aggregates partially on each partition, so an id with many
    snapshots never gathers them in one task.  Rows equal in (id, fetched_at)
    are identical, so ties cannot disagree.
    """
    others = [c for c in rows.columns if c != "id"]
    newest = F.max_by(F.struct(*others), F.col("fetched_at")).alias("r")
    return rows.groupBy("id").agg(newest).select("id", *[F.col(f"r.{c}").alias(c) for c in others])


def merge_snapshot(target: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge one snapshot into the current table, newer ``fetched_at`` over older.

    A launch is replaced only by a strictly newer snapshot of it; merging the
    same snapshot again returns the same table, and merging snapshots in any
    order gives the same result.
    """
    return latest_per_id(target.unionByName(current_columns(snapshot)))


def split_documents(docs: DataFrame) -> dict[str, DataFrame]:
    """Launch documents, one per id, as plain tables linked by ``id``.

    ``launches`` has every field outside the lists, with nested links as
    columns; ``payloads``, ``crew`` and ``failures`` a row per element of their
    list, NULL elements included, at its ``position`` from 0.
    """
    plain = [c for c in docs.columns if c not in ("links", "payloads", "crew", "failures")]
    links = {"webcast": "links.webcast", "youtube_id": "links.youtube_id", "article": "links.article", "wikipedia": "links.wikipedia",
             "patch_small": "links.patch.small", "patch_large": "links.patch.large"}
    members = {name: docs.select("id", F.posexplode(name).alias("position", "member")) for name in ("payloads", "crew")}
    failures = docs.select("id", F.posexplode("failures").alias("position", "failure")).select(
        "id", "position", *(F.col(f"failure.{c}").alias(c) for c in ("time", "altitude", "reason")))
    return {"launches": docs.select(*plain, *(F.col(c).alias(name) for name, c in links.items())), **members, "failures": failures}


def snapshot_changes(docs: DataFrame) -> DataFrame:
    """Snapshots of a launch whose date, outcome or webcast differs from the snapshot before.

    Copies of a snapshot count once.  NULL equals NULL and differs from any
    value; two valid dates are equal when they name the same date and time.
    ``slip_days`` counts calendar days between two valid dates.
    """
    order = Window.partitionBy("id").orderBy("fetched_at")
    seen = docs.select("id", "fetched_at", F.col("date_utc").alias("new_date"), F.col("success").alias("new_success"),
                       F.col("links.webcast").alias("new_webcast")).dropDuplicates(["id", "fetched_at"])
    date = date_text_parts(F.col("new_date"))
    seen = seen.withColumn("new_ts", F.when(date["valid"], date["ts"]))
    before = {c.replace("new_", "old_"): F.lag(c).over(order) for c in ("new_date", "new_success", "new_webcast", "new_ts")}
    pairs = seen.withColumns(before | {"previous_fetched_at": F.lag("fetched_at").over(order)}).where("previous_fetched_at IS NOT NULL")
    both = F.col("old_ts").isNotNull() & F.col("new_ts").isNotNull()
    same_date = F.when(both, F.col("old_ts") == F.col("new_ts")).otherwise(F.col("old_date").eqNullSafe(F.col("new_date")))
    differs = {"date": ~same_date, "outcome": ~F.col("old_success").eqNullSafe(F.col("new_success")),
               "webcast": ~F.col("old_webcast").eqNullSafe(F.col("new_webcast"))}
    changed = F.array_compact(F.array(*(F.when(c, F.lit(name)) for name, c in differs.items())))
    return pairs.withColumn("changed", changed).where(F.size("changed") > 0).select(
        "id", "fetched_at", "previous_fetched_at", "changed", "old_date", "new_date",
        F.date_diff("new_ts", "old_ts").alias("slip_days"), "old_success", "new_success", "old_webcast", "new_webcast")
