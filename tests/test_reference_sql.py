"""Every catalog query with a DuckDB statement returns the same rows."""

import pytest

from hydrospark.plans import catalog
from hydrospark.plans.reference_sql import all_sql
from tests.compare import diff, duckdb_frame

SQL = all_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_duckdb(spark, data_root, name, folder):
    tables_dir = f"{data_root}/{folder}"
    result = getattr(catalog, name)(spark, tables_dir)
    problem = diff(result, duckdb_frame(tables_dir, SQL[name]), tol=1e-6)
    assert problem is None, problem


def test_results_are_not_empty(spark, medium):
    for name in ("incidents", "detect_bursts", "detect_background_leaks", "detect_transients",
                 "schedule_overlaps", "duplicate_files", "flow_zscore_outliers", "readings_quarantine"):
        assert getattr(catalog, name)(spark, medium).limit(1).count() == 1, name
