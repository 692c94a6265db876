"""Dashboard aggregates over the typed launch table.

All of them aggregate partially on each partition before the shuffle, so a
year or outcome that holds a large share of the rows costs one small partial
row per partition, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def outcome(c: Column) -> Column:
    """``success`` for true, ``failure`` for false, ``unknown`` for NULL."""
    return F.when(c, F.lit("success")).when(~c, F.lit("failure")).otherwise(F.lit("unknown"))


def outcome_share(flights: DataFrame, include_unknown: bool = True) -> DataFrame:
    """Launches and share per outcome; shares sum to 1.

    With ``include_unknown=False`` unknown outcomes leave both the counts and
    the denominator.
    """
    rows = flights.select(outcome(F.col("flight_success_rate")).alias("outcome"))
    if not include_unknown:
        rows = rows.where(F.col("outcome") != "unknown")
    counts = rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("launches"))
    # At most three rows remain, so the unpartitioned window is free.
    total = F.sum("launches").over(Window.partitionBy())
    return counts.select("outcome", "launches", (F.col("launches") / total).alias("share"))


def launches_per_year(flights: DataFrame) -> DataFrame:
    """Launches per calendar year of ``flight_date``; NULL dates form a NULL year."""
    return (
        flights.groupBy(F.year("flight_date").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("launches"))
    )


def launches_per_month(flights: DataFrame) -> DataFrame:
    """Launches per (year, month); rows without a date are left out."""
    return (
        flights.where(F.col("flight_date").isNotNull())
        .groupBy(
            F.year("flight_date").cast("int").alias("year"),
            F.month("flight_date").cast("int").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("launches"))
    )


def outcome_share_by_year(flights: DataFrame) -> DataFrame:
    """Outcome mix within each calendar year; shares within a year sum to 1."""
    counts = (
        flights.groupBy(
            F.year("flight_date").cast("int").alias("year"),
            outcome(F.col("flight_success_rate")).alias("outcome"),
        )
        .agg(F.count(F.lit(1)).alias("launches"))
    )
    # One row per (year, outcome) after the aggregate: the window is tiny.
    year_total = F.sum("launches").over(Window.partitionBy("year"))
    return counts.select("year", "outcome", "launches", (F.col("launches") / year_total).alias("share"))


def _instant(year: Column | int, month: Column | int = 1) -> Column:
    return F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def launches_in_year(flights: DataFrame, year: int) -> DataFrame:
    """Rows with ``flight_date`` in calendar year ``year``.

    Written as a half-open timestamp range, so the predicate reaches the
    Parquet scan (and partition pruning when the table is partitioned).
    """
    if not isinstance(year, int):
        raise TypeError("year must be an int")
    lo, hi = _instant(year), _instant(year + 1)
    return flights.where((F.col("flight_date") >= lo) & (F.col("flight_date") < hi))


def launches_in_month(flights: DataFrame, year: int, month: int) -> DataFrame:
    """Rows with ``flight_date`` in ``month`` of ``year`` (half-open range)."""
    if not 1 <= month <= 12:
        raise ValueError("month must be 1..12")
    nxt_y, nxt_m = (year + 1, 1) if month == 12 else (year, month + 1)
    lo, hi = _instant(year, month), _instant(nxt_y, nxt_m)
    return flights.where((F.col("flight_date") >= lo) & (F.col("flight_date") < hi))
