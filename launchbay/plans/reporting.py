"""Dashboard and lookup reports over the typed launch table (``flight_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchbay.operators import reports
from launchbay.operators.dedupe import count_copies
from launchbay.session import read_table


def _flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flight_log")


def dashboard_outcome_share(spark: SparkSession, base_dir: str, include_unknown: bool = True) -> DataFrame:
    """Share of successful, failed and unknown-outcome launches (the outcome chart)."""
    return reports.outcome_share(_flights(spark, base_dir), include_unknown)


def dashboard_launches_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launches per calendar year (the yearly chart)."""
    return reports.launches_per_year(_flights(spark, base_dir))


def outcome_share_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome mix within each calendar year."""
    return reports.outcome_share_by_year(_flights(spark, base_dir))


def launches_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launches per calendar month; undated rows are left out."""
    return reports.launches_per_month(_flights(spark, base_dir))


def launches_in_year(spark: SparkSession, base_dir: str, year: int = 2020) -> DataFrame:
    """All launch rows dated within ``year``."""
    return reports.launches_in_year(_flights(spark, base_dir), year)


def launches_in_month(spark: SparkSession, base_dir: str, year: int = 2022, month: int = 11) -> DataFrame:
    """All launch rows dated within ``month`` of ``year``."""
    return reports.launches_in_month(_flights(spark, base_dir), year, month)


def dedupe_flight_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct launch rows with the number of copies repeated full loads left behind."""
    return count_copies(_flights(spark, base_dir),
                        ["flight_date", "ship_name", "flight_success_rate", "link_to_youtube"])
