"""Plan shape: no Python UDFs, no cartesian products, pushed-down scans."""

import re

import pytest

from hydrospark.plans import catalog

QUERIES = [
    "incidents", "detection_scores", "overlay_events", "scenario_readings", "readings_quality_report",
    "size_band_daily", "schedule_overlaps", "duplicate_files", "feed_file_inventory", "event_detection_status",
    "union_readings", "zone_scorecard", "feed_volume_by_zone",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_or_cartesian(spark, small, name):
    text = plan(getattr(catalog, name)(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, (name, bad)


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(catalog.late_arrivals(spark, small))
    assert "ReadSchema: struct<date:date,zone_id:string,received_at:timestamp_ntz>" in text


def test_windows_are_partitioned(spark, small):
    text = plan(catalog.incidents(spark, small))
    assert "Window" in text
    assert "SinglePartition" not in text


def test_measured_days_are_not_sorted_by_zone_first(spark, small):
    assert re.search(r"Sort \[(\w+)", plan(catalog.cleaned(spark, small)))[1] not in ("zone_id", "date")
