"""Signature overlays on one zone with flat readings: hand-computed cases."""

import datetime as dt

import pytest

from hydrospark import schemas
from hydrospark.operators import events

START = "2025-01-01"
DAYS = 10


def flat(spark, zone="DMA_T", days=range(10)):
    d0 = dt.date(2025, 1, 1)
    rows = [(d0 + dt.timedelta(days=k), zone, "Test zone", "Small", 5.0, 55.0, 0) for k in days]
    return spark.createDataFrame(rows, schemas.READINGS)


def schedule(spark, events_):
    rows = [(i + 1, z, t, s, n) for i, (z, t, s, n) in enumerate(events_)]
    return spark.createDataFrame(rows, schemas.SCHEDULE)


def leak(start, n, zone="DMA_T"):
    return (zone, "background_leakage", start, n)


def test_event_days_and_intervals(spark):
    iv = events.resolve_intervals(schedule(spark, [leak(8, 5), leak(3, None), leak(2, 1)]), START, DAYS)
    rows = {r["event_id"]: r for r in iv.collect()}
    assert set(rows) == {1, 3}
    assert (rows[1]["end_day"], rows[1]["n_days"]) == (10, 2)
    assert rows[1]["end_date"] == dt.date(2025, 1, 11)
    days = events.event_days(iv).where("event_id = 1").orderBy("date").collect()
    assert [d["event_day"] for d in days] == [0, 1]


def test_schedule_overlaps_counts_shared_days(spark):
    iv = events.resolve_intervals(schedule(spark, [leak(0, 5), leak(3, 5), leak(9, 1), leak(4, 1)]), START, DAYS)
    pairs = {(r["event_a"], r["event_b"]): r["overlap_days"] for r in events.schedule_overlaps(iv).collect()}
    assert pairs == {(1, 2): 2, (1, 4): 1, (2, 4): 1}
