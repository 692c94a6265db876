"""Reports and lookups against DuckDB statements, plus plan shape checks."""

import pytest

from launchbay.plans import reporting


def test_outcome_share_without_unknown(spark, small):
    rows = reporting.dashboard_outcome_share(spark, small, include_unknown=False).collect()
    assert {r["outcome"] for r in rows} <= {"success", "failure"}
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9


def test_year_filter_reaches_scan(spark, small):
    plan = reporting.launches_in_year(spark, small, 2020)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(flight_date), GreaterThanOrEqual(flight_date" in plan
