"""Levels of night flow against all possible splits."""

import random
import time
from datetime import date, timedelta
from itertools import combinations
from statistics import median

import numpy as np
from pyspark.sql import functions as F

from hydrospark.operators import events
from hydrospark.operators.levels import SERIES, best_split, best_splits, flow_levels
from hydrospark.plans import catalog


def every_split(values, min_days, level_cost):
    """The best of all splits, by cost, number of levels and starts."""
    found = []
    for k in range(len(values) // min_days):
        for cuts in combinations(range(1, len(values)), k):
            parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, len(values)))]
            if all(len(p) >= min_days for p in parts):
                found.append((sum(abs(x - median(p)) for p in parts for x in p) + level_cost * len(parts), len(parts), (0, *cuts)))
    return min(found)[2] if found else ()


def test_split_is_the_best_of_all():
    pick = random.Random(8)
    for _ in range(400):
        values = [pick.choice((0, 0, 5)) + pick.randrange(pick.choice((1, 3))) for _ in range(pick.randrange(14))]
        cost = pick.randrange(12)
        assert best_split(values, 3, cost) == every_split(values, 3, cost), (values, cost)


def test_many_series_are_split_in_little_time():
    """2,000 made-up series of 90 days; one by one, each took 5 milliseconds or more."""
    pick = np.random.default_rng(4)
    values = 5000 + pick.integers(-90, 90, (90, 2000)) + np.where(np.arange(90)[:, None] < pick.integers(10, 80, 2000), 0, 900)
    began = time.process_time()
    found = [s for i in range(0, 2000, SERIES) for s in best_splits(values[:, i:i + SERIES])]
    assert time.process_time() - began < 4
    assert len(found) == 2000 and all(len(starts) == 2 for starts in found)
    huge = values[:, :3] * 10**14
    assert best_splits(huge, level_cost=1500 * 10**14) == found[:3]


def test_levels_of_zones(spark):
    start = date(2025, 1, 1)
    flows = {"A": [5.0] * 6 + [None] + [7.0] * 5 + [5.1] * 4, "B": [4.0, 5.0], "C": [1.0, 2.0, 3.0, 2.0], "D": [None] * 4}
    rows = [(z, start + timedelta(2 * i), x) for z, xs in flows.items() for i, x in enumerate(xs)] + [("B", start, float("inf"))]
    found = flow_levels(spark.createDataFrame(rows, "zone_id string, date date, mnf_ls double")).orderBy("zone_id", "first_date").collect()
    assert [(r.zone_id, (r.first_date - start).days, r.n_days, r.flow_ls, r.change_ls and round(r.change_ls, 6)) for r in found] == [
        ("A", 0, 6, 5.0, None), ("A", 14, 5, 7.0, 2.0), ("A", 24, 4, 5.1, -1.9), ("C", 0, 4, 2.0, None)]


def test_logged_leaks_begin_near_a_new_level(spark, medium):
    leaks = events.known_intervals(catalog.intervals(spark, medium)).where("anomaly_class = 'leak' AND n_days >= 14 AND start_date > '2025-01-10'")
    rises = catalog.flow_level_job(spark, medium).where("change_ls > 0").select("zone_id", "first_date")
    near = F.abs(F.date_diff("first_date", "start_date"))
    late = leaks.join(rises, "zone_id").groupBy("event_id").agg(F.min(near).alias("days"))
    # Leaks begin with 0.5 l/s and grow, so a new level pays only some days later.
    assert late.where("days <= 7").count() >= 0.6 * leaks.count() > 0
