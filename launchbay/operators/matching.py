"""Matching launch documents with published lines, table rows and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchbay.config import MONTH_MAX, MONTH_MIN, NAME_MAX_CHARS, SENTINEL, TEXT_COLUMNS
from launchbay.functions.dates import date_text_parts, is_valid_date_text, parse_date_text
from launchbay.operators.lookup import WHOLE_YEAR, valid_requests
from launchbay.operators.snapshots import latest_per_id


def restored_ids(table_rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct rows of the launch table with the ``id`` of every launch whose documents fit, and when the first did.

    A document fits when its date, outcome, name (as far as the table stores
    it) and webcast are the row's; a missing name or webcast was published as
    the sentinel, an empty one as NULL.  Rows that nothing fits keep a NULL id.
    """
    def published(text: str) -> Column:
        return F.nullif(F.coalesce(F.col(text), F.lit(SENTINEL)), F.lit(""))

    keys = {
        "flight_date": parse_date_text(F.col("date_utc")), "ship_name": F.substring(published("name"), 1, NAME_MAX_CHARS),
        "flight_success_rate": F.col("success"), "link_to_youtube": published("links.webcast")}
    fitting = docs.where(F.col("date_utc").isNull() | is_valid_date_text(F.col("date_utc"))).groupBy(
        *(c.alias(f"_{name}") for name, c in keys.items()), "id").agg(F.min("fetched_at").alias("first_seen"))
    rows = table_rows.select(*TEXT_COLUMNS).distinct()
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys]
    return rows.join(fitting, same, "left").select(*TEXT_COLUMNS, "id", "first_seen")


def repaired_lines(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """All published lines, with missing dates and outcomes filled from the launch that has the line's webcast.

    ``repaired`` names what was filled.  A webcast that the current documents
    of several launches share identifies none of them, nor does the sentinel,
    which most lines without a webcast have.
    """
    current = latest_per_id(docs.select("id", "fetched_at", "date_utc", "success", F.col("links.webcast").alias("_link")))
    sources = current.where(F.col("_link") != SENTINEL).groupBy("_link").agg(
        F.count("*").alias("_n"), F.first("date_utc").alias("_date"), F.first("success").alias("_success")).where("_n = 1")
    known = F.coalesce(F.col("flight_success_rate").isin("true", "false"), F.lit(False))
    new_date = F.when(~is_valid_date_text(F.col("flight_date")) & is_valid_date_text(F.col("_date")), F.col("_date"))
    new_outcome = F.when(~known, F.col("_success").cast("string"))
    linked = F.when(F.col("link_to_youtube") != SENTINEL, F.col("link_to_youtube"))
    return lines.select(*TEXT_COLUMNS, linked.alias("_link")).join(sources, "_link", "left").select(
        F.coalesce(new_date, "flight_date").alias("flight_date"), "ship_name",
        F.coalesce(new_outcome, "flight_success_rate").alias("flight_success_rate"), "link_to_youtube",
        F.array_compact(F.array(F.when(new_date.isNotNull(), F.lit("date")), F.when(new_outcome.isNotNull(), F.lit("outcome")))
                        ).alias("repaired"))


def video_alerts(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Chats to tell that a launch in a period they looked up has got its video since.

    A video appears with the first snapshot that has one, unless the launch had
    it from the start.
    """
    snapshot = F.struct("fetched_at", "date_utc", F.col("links.webcast").alias("webcast"))
    firsts = docs.groupBy("id").agg(
        F.min("fetched_at").alias("first"),
        F.min_by(snapshot, F.when(F.col("links.webcast").isNotNull(), F.col("fetched_at"))).alias("video"))
    date = date_text_parts(F.col("video.date_utc"))
    videos = firsts.where("video.webcast IS NOT NULL AND video.fetched_at > first").select(
        "id", F.col("video.fetched_at").alias("video_at"), "video.webcast", date["year"].alias("year"),
        date["month"].alias("month")).where("year IS NOT NULL")
    months = F.when(F.col("month_key") == WHOLE_YEAR, F.sequence(F.lit(MONTH_MIN), F.lit(MONTH_MAX))).otherwise(F.array("month_key"))
    asked = valid_requests(requests).select("chat_id", "year", F.explode(months).alias("month"), F.col("requested_at").alias("asked_at")).distinct()
    # a lookup is the latest one until the chat's next lookup of that month, so a chat and a launch meet once
    following = F.lead("asked_at").over(Window.partitionBy("chat_id", "year", "month").orderBy("asked_at"))
    latest = asked.withColumn("_until", following).join(videos, ["year", "month"]).where(
        (F.col("asked_at") < F.col("video_at")) & (F.col("_until").isNull() | (F.col("video_at") <= F.col("_until"))))
    return latest.select("chat_id", "id", "video_at", "webcast", "asked_at")
