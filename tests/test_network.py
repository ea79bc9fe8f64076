"""Disturbances of connected zones on small made-up networks."""

import random
import re
from datetime import date, timedelta

import pytest

from hydrospark import schemas
from hydrospark.operators import detection, events, network, tuning
from hydrospark.plans import catalog, jobs
from hydrospark.session import shared_dir
from hydrospark.sources.tables import read_table

DAY0 = date(2025, 1, 1)
RESIDUALS = "zone_id string, date date, mnf_ls double, pressure_m double, acoustic_alert int, d_mnf double, d_pressure double"


def low(spark, rows):
    """Residual days from (zone, day, pressure change, alert)."""
    return spark.createDataFrame([(z, DAY0 + timedelta(d), 5.0, 40.0, a, 1.0, p) for z, d, p, a in rows], RESIDUALS)


def links(spark, pairs):
    return spark.createDataFrame([(i, a, b, state) for i, (a, b, state) in enumerate(pairs)], schemas.ZONE_LINKS)


def test_groups_are_those_of_a_plain_search(spark):
    pick = random.Random(2)
    zones = [f"Z{i:02}" for i in range(60)]
    pairs = [(pick.choice(zones), pick.choice(zones), "open") for _ in range(45)] + [(f"Z{i:02}", f"Z{i + 1:02}", "Open ") for i in range(40, 58)]
    days = [(z, d, -5.0, 1) for z in zones for d in range(3) if pick.random() < 0.8]
    expected = {}
    for z, d, *_ in days:
        seen, todo = {z}, [z]
        while todo:
            here = todo.pop()
            near = {b for a, b, _ in pairs if a == here} | {a for a, b, _ in pairs if b == here}
            new = {n for n in near if (n, d, -5.0, 1) in days} - seen
            seen |= new
            todo += new
        expected[z, DAY0 + timedelta(d)] = min(seen)
    assert {(r.zone_id, r.date): r.group for r in network.daily_groups(low(spark, days), links(spark, pairs)).collect()} == expected


def test_burst_is_searched_where_pressure_is_lowest_with_an_alert(spark):
    days = low(spark, [("A", 0, -4.0, 1), ("B", 0, -9.0, 0), ("C", 0, -5.0, 1), ("D", 0, -8.0, 1), ("E", 0, -9.0, None), ("A", 1, -3.0, 0), ("F", 0, -2.9, 1)])
    pairs = [("A", "B", "open"), ("B", "C", " OPEN"), ("C", "D", "closed"), ("D", "F", "open"), (None, "D", "open"), ("E", "E", "open")]
    expected = [("C", 3, 2, ["A", "B", "C"]), ("D", 1, 1, ["D"])]
    for given in (pairs, pairs + [(b, a, s) for a, b, s in pairs] * 2):
        found = network.located_bursts(days, links(spark, given)).orderBy("source_zone").collect()
        assert [(r.source_zone, r.n_zones, r.n_alerts, r.zones) for r in found] == expected


def test_drops_are_traced_to_the_first_one(spark):
    chain = [(f"Z{i:02}", i * 2, -5.0, 0) for i in range(12)]
    pairs = [(f"Z{i:02}", f"Z{i + 1:02}", "open") for i in range(12)]
    # Z20 follows two neighbours of the same date: the lower pressure counts, then the smaller id.
    ties = [("A", 0, -5.0, 0), ("B", 0, -6.0, 0), ("C", 0, -6.0, 0), ("Z20", 7, -4.0, 0), ("Z20", 8, -4.0, 0), ("D", 0, -6.0, 0), ("E", 8, -9.0, 0)]
    pairs += [("Z20", z, "open") for z in "ABC"] + [("D", "E", "open")]
    found = {(r.zone_id, (r.date - DAY0).days): r for r in network.traced_drops(low(spark, chain + ties), links(spark, pairs)).collect()}
    assert len(found) == 12 + 6  # the second day of Z20 belongs to its first
    for i in range(12):
        r = found[f"Z{i:02}", 2 * i]
        assert (r.origin_zone, r.origin_date, r.n_steps) == ("Z00", DAY0, i)
    assert found["Z20", 7].from_zone == "B" and found["E", 8].from_zone is None and found["E", 8].origin_zone == "E"


@pytest.mark.parametrize("operator", [network.located_bursts, network.traced_drops])
def test_empty_tables(spark, operator):
    assert operator(low(spark, []), links(spark, [("A", "B", "open")])).count() == 0
    assert operator(low(spark, [("A", 0, -5.0, 1)]), links(spark, [])).count() == 1


def test_tuned_thresholds_serve_a_detection_run(spark, medium):
    out = shared_dir(spark, "tuning")
    scores = jobs.run_detector_tuning(spark, f"{medium}/zone_readings.parquet", f"{medium}/anomaly_schedule.parquet", out).collect()
    best = {r.anomaly_class: r for r in scores if r.chosen}
    assert len(scores) == 27 and all(best[r.anomaly_class].tune_f1 >= (r.tune_f1 or 0) for r in scores)
    rules = jobs.tuned_rules(spark, out)
    assert (rules.burst_mnf, -rules.burst_pressure) == (best["burst"].rise, best["burst"]["drop"])
    assert rules.leak_min_days == best["leak"].min_days and rules.lookback == detection.Rules().lookback


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_facts_are_those_of_a_plain_search(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    found = {(r.zone_id, r.first_date): r for r in catalog.report_facts_job(spark, tables_dir).collect()}
    incidents = catalog.incidents(spark, tables_dir).collect()
    names = {r.zone_id: (r.zone_name, r.zone_size) for r in catalog.zone_dimension(spark, tables_dir).collect()}
    near = {(r.zone_id, r.neighbour) for r in network.neighbours(read_table(spark, tables_dir, "zone_links")).collect()}
    days = {}
    for r in catalog.baseline_residuals(spark, tables_dir).collect():
        days.setdefault(r.zone_id, []).append(tuple(r)[1:])
    assert len(found) == len(incidents) > 0 and any(r.nearby for r in found.values())
    for i in incidents:
        r = found[i.zone_id, i.first_date]
        assert (r.anomaly_class, r.last_date, r.peak_d_mnf, r.min_d_pressure) == (i.anomaly_class, i.last_date, i.peak_d_mnf, i.min_d_pressure)
        assert (r.zone_name, r.zone_size) == names.get(i.zone_id, (None, None))
        assert [tuple(d) for d in r.days] == sorted(d for d in days[i.zone_id] if i.first_date - timedelta(14) <= d[0] <= i.last_date)
        own = sorted((o.first_date, o.anomaly_class, o.last_date) for o in incidents if o.zone_id == i.zone_id and o.last_date < i.first_date)
        assert [(e.first_date, e.anomaly_class, e.last_date) for e in r.earlier] == own
        others = [(o.zone_id, o.first_date) for o in incidents if (i.zone_id, o.zone_id) in near and o.first_date <= i.last_date and o.last_date >= i.first_date]
        assert [(n.zone_id, n.first_date) for n in r.nearby] == sorted(others)


def test_no_events_choose_nothing(spark):
    days = low(spark, [("A", 0, -1.0, 0)]).selectExpr("*", "'none' AS truth")
    scores = tuning.threshold_scores(days, "2025-03-01")
    assert scores.count() == 27 and tuning.chosen_rules(scores) == detection.Rules()


def test_located_bursts_find_low_pressure_once(spark):
    source = shared_dir(spark, "residuals")
    low(spark, [("A", 0, -5.0, 1), ("B", 0, -4.0, 0), ("C", 1, -5.0, 1)]).write.parquet(source)
    found = network.located_bursts(spark.read.parquet(source), links(spark, [("A", "B", "open")]))
    assert not [f for f in found.inputFiles() if source in f]
    assert {(r.source_zone, r.n_zones) for r in found.collect()} == {("A", 2), ("C", 1)}


def test_leak_runs_need_consecutive_dates(spark):
    rises = {0: 0.7, 1: 0.5, 2: 0.3, 4: 0.7, 5: 0.7, 7: None}  # days 3 and 6 are missing
    days = spark.createDataFrame([("A", d, rise) for d, rise in rises.items()], "zone_id string, _day int, d_mnf double")
    found = {r["_day"]: (r["_run_2"], r["_run_3"], r["_run_4"]) for r in tuning.with_runs(days).collect()}
    assert found == {0: (2, 1, 0), 1: (2, 1, 0), 2: (1, 1, 0), 4: (3, 0, 0), 5: (3, 0, 0), 7: (0, 0, 0)}


def test_scores_do_not_depend_on_when_truth_is_joined(spark):
    # Made-up residual days, some without measures or alert, and events of which some overlap or have no readings.
    pick, values = random.Random(3), (None, float("nan"), -4.5, -2.5, 0.25, 0.5, 1.5, 3.5)
    rows = [(z, DAY0 + timedelta(d), None, None, pick.choice((0, 1, 1, None)), pick.choice(values), pick.choice(values))
            for z in ("A", "B", "") for d in range(90) if pick.random() < 0.9]
    logged = [(i, pick.choice(("A", "B", "", "C")), pick.choice(("pipe_burst", "background_leakage", "pressure_transient", "other", None)), pick.randrange(95), 4)
              for i in range(40)]
    days, intervals = spark.createDataFrame(rows, RESIDUALS), events.resolve_intervals(spark.createDataFrame(logged, schemas.SCHEDULE))
    late = detection.with_truth(tuning.with_met(days).select("zone_id", "date", "met"), intervals)
    found, expected = ({tuple(r) for r in tuning.threshold_scores(d, "2025-03-01").collect()} for d in (late, detection.with_truth(days, intervals)))
    assert found == expected and sum(r[4] for r in found) > 0


def test_tuning_groups_days_by_zone_once(spark, small, monkeypatch):
    monkeypatch.setattr(jobs, "_write", lambda df, path: df)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with a long schedule
    try:
        scores = jobs.run_detector_tuning(spark, f"{small}/zone_readings.parquet", f"{small}/anomaly_schedule.parquet", "")
        plan = scores._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(re.findall(r"Exchange hashpartitioning\(zone_id#\d+, \d+\)", plan)) == 1
    assert len(re.findall(r"Sort \[zone_id#\d+ ASC NULLS FIRST, _day", plan)) == 1
