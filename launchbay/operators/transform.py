"""Flatten launch documents to published text, and restore types from that text.

``to_text`` is the publishing projection: four text columns, each NULL filled
with the sentinel.  ``to_typed`` undoes it for the typed table: the sentinel
and NULL become NULL dates and outcomes, outcomes are read strictly, and
names are cut the way a VARCHAR(255) column stores them.  ``load_reason``
says why a line cannot be loaded at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchbay.config import NAME_MAX_CHARS, SENTINEL
from launchbay.functions.dates import date_text_parts
from launchbay.functions.text import bool_label, fill_missing, label_to_bool


def to_text(docs: DataFrame, sentinel: str = SENTINEL, keep: list[str] | None = None) -> DataFrame:
    """Project launch documents to the four published text columns.

    Reads ``date_utc``, ``name``, ``success`` and ``links.webcast``; a NULL
    ``links`` struct gives a NULL webcast, which is filled like any other NULL.
    Texts are not trimmed; only NULL is replaced.
    """
    keep = keep or []
    return docs.select(
        *keep,
        fill_missing(F.col("date_utc"), sentinel).alias("flight_date"),
        fill_missing(F.col("name"), sentinel).alias("ship_name"),
        bool_label(F.col("success"), sentinel).alias("flight_success_rate"),
        fill_missing(F.col("links.webcast"), sentinel).alias("link_to_youtube"),
    )


def stored_name(name: Column, limit: int = NAME_MAX_CHARS) -> Column:
    """The name a VARCHAR(limit) column would hold: cut to ``limit`` when only spaces follow."""
    tail_is_spaces = F.substring(name, limit + 1, 1 << 30).rlike(r"\A +\z")
    return F.when((F.length(name) > limit) & tail_is_spaces, F.substring(name, 1, limit)).otherwise(name)


def load_reason(flight_date: Column, ship_name: Column, sentinel: str | None = SENTINEL,
                limit: int = NAME_MAX_CHARS) -> Column:
    """``bad_date`` or ``name_too_long`` for a line that cannot load, else NULL.

    A date is bad when it is neither NULL, the sentinel nor valid date text; a
    name is too long when it still exceeds ``limit`` characters after the
    VARCHAR cut of trailing spaces.  Without a sentinel every text must be a date.
    """
    valid = date_text_parts(flight_date)["valid"]
    bad_date = flight_date.isNotNull() & ~valid
    if sentinel is not None:
        bad_date &= flight_date != F.lit(sentinel)
    too_long = F.length(stored_name(ship_name, limit)) > limit
    return F.when(bad_date, F.lit("bad_date")).when(too_long, F.lit("name_too_long"))


def to_typed(text: DataFrame, sentinel: str | None = SENTINEL, with_reason: bool = False,
             keep: list[str] | None = None) -> DataFrame:
    """Restore the typed columns from published text.

    ``flight_date`` is the wall-clock instant named by the text (offset
    ignored), NULL for NULL or the sentinel; ``flight_success_rate`` is true or
    false only for exactly ``true`` or ``false``; name and link keep the
    sentinel.  With ``with_reason`` a ``reject_reason`` column is added and a
    rejected line keeps NULL date and outcome and its uncut texts.
    """
    keep = keep or []
    reason = load_reason(F.col("flight_date"), F.col("ship_name"), sentinel)
    parsed = date_text_parts(F.col("flight_date"))["ts"]
    cols = {
        "flight_date": parsed,
        "ship_name": stored_name(F.col("ship_name")),
        "flight_success_rate": label_to_bool(F.col("flight_success_rate")),
        "link_to_youtube": F.col("link_to_youtube"),
    }
    if not with_reason:
        return text.select(*keep, *[v.alias(k) for k, v in cols.items()])
    staged = text.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return staged.select(
        *keep,
        F.when(ok, cols["flight_date"]).alias("flight_date"),
        F.when(ok, cols["ship_name"]).otherwise(F.col("ship_name")).alias("ship_name"),
        F.when(ok, cols["flight_success_rate"]).alias("flight_success_rate"),
        F.col("link_to_youtube"),
        F.col("reject_reason"),
    )


def validate_docs(docs: DataFrame, limit: int = NAME_MAX_CHARS) -> DataFrame:
    """Every reason a raw launch document would fail the typed load.

    One row per (id, fetched_at, reason): ``bad_date`` when ``date_utc`` is
    present but not valid date text, ``name_too_long`` when ``name`` exceeds
    ``limit`` code points after removing trailing spaces.  Repeated copies of
    a document give one row per reason.
    """
    date_utc, name = F.col("date_utc"), F.col("name")
    bad_date = date_utc.isNotNull() & ~date_text_parts(date_utc)["valid"]
    too_long = F.length(F.regexp_replace(name, r" +$", "")) > limit
    reasons = F.filter(
        F.array(F.when(bad_date, F.lit("bad_date")), F.when(too_long, F.lit("name_too_long"))),
        lambda r: r.isNotNull(),
    )
    return (
        docs.select("id", "fetched_at", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
        .select("id", "fetched_at", F.explode("reasons").alias("reason"))
        .dropDuplicates(["id", "fetched_at", "reason"])
    )
