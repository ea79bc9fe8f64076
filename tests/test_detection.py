"""Residuals, rules, classes and incidents on small hand-built readings."""

import datetime as dt

import pytest

from hydrospark import schemas
from hydrospark.operators import detection

D0 = dt.date(2025, 1, 1)


def readings(spark, values, zone="DMA_T"):
    """``values``: {day: (mnf, pressure, alert)}."""
    rows = [(D0 + dt.timedelta(days=k), zone, None, None, m, p, a) for k, (m, p, a) in values.items()]
    return spark.createDataFrame(rows, schemas.READINGS)


def by_day(df):
    return {(r["date"] - D0).days: r for r in df.collect()}


def test_median_of_previous_days(spark):
    vals = {k: (float(k), 50.0, 0) for k in range(10)}
    res = by_day(detection.with_residuals(readings(spark, vals)))
    assert all(res[k]["d_mnf"] is None for k in range(7))
    # Day 7: earlier values 0..6, median 3; day 8: 0..7, median 3.5.
    assert res[7]["d_mnf"] == pytest.approx(4.0)
    assert res[8]["d_mnf"] == pytest.approx(4.5)
    assert res[8]["d_pressure"] == 0.0


def test_lookback_and_missing_days(spark):
    vals = {k: (1.0, 50.0, 0) for k in range(0, 40) if k not in (30, 31)}
    vals[39] = (3.0, 50.0, 0)
    res = by_day(detection.with_residuals(readings(spark, vals)))
    assert 30 not in res
    assert res[39]["d_mnf"] == pytest.approx(2.0)


def test_nulls_do_not_count_towards_the_minimum(spark):
    vals = {k: (None if k % 2 else 1.0, 50.0, 0) for k in range(14)}
    vals[14] = (2.0, 50.0, 0)
    res = by_day(detection.with_residuals(readings(spark, vals)))
    assert res[13]["d_mnf"] is None
    assert res[14]["d_mnf"] == pytest.approx(1.0)


def test_leak_runs_are_retrospective_and_broken_by_gaps(spark):
    vals = {k: (1.0, 50.0, 0) for k in range(30)}
    for k in (10, 11, 12, 20, 21, 23, 24, 25):
        vals[k] = (2.0, 50.0, 0)
    del vals[22]
    leaks = by_day(detection.detect_leaks(detection.with_residuals(readings(spark, vals))))
    assert sorted(leaks) == [10, 11, 12, 23, 24, 25]
    assert leaks[10]["run_length"] == 3 and leaks[10]["run_start"] == D0 + dt.timedelta(days=10)


def test_classes_priority_and_incidents(spark):
    vals = {k: (1.0, 50.0, 0) for k in range(30)}
    for k in (10, 11, 12, 13):
        vals[k] = (2.0, 49.0, 0)
    vals[12] = (5.0, 40.0, 1)  # a burst inside a leak run
    vals[20] = (1.0, 45.0, 1)  # a transient
    cls = detection.classify(detection.with_residuals(readings(spark, vals)))
    c = {k: r["class"] for k, r in by_day(cls).items()}
    assert [c[k] for k in (10, 11, 12, 13, 20)] == ["leak", "leak", "burst", "leak", "transient"]
    inc = sorted((r["first_date"].day - 1, r["anomaly_class"], r["n_days"]) for r in detection.incidents(cls).collect())
    assert inc == [(10, "leak", 2), (12, "burst", 1), (13, "leak", 1), (20, "transient", 1)]


def test_scores_always_have_three_rows(spark):
    empty = spark.createDataFrame([], "zone_id STRING, date DATE, class STRING")
    truth = spark.createDataFrame([], "zone_id STRING, date DATE, truth STRING")
    rows = detection.scores(empty, truth).collect()
    assert [r["anomaly_class"] for r in rows] == ["burst", "leak", "transient"]
    assert all(r["tp"] == 0 and r["precision"] is None for r in rows)
