"""Night flow, burst episodes and logger faults on small made-up logs."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from hydrospark import schemas
from hydrospark.operators import flow
from hydrospark.plans import jobs
from hydrospark.session import shared_dir

DAY0 = datetime(2025, 1, 1)


def log(at: datetime, inflow=5.0, pressure=50.0, zone="Z", late_s=0, received_days=1):
    return zone, at + timedelta(seconds=late_s), inflow, pressure, at + timedelta(days=received_days)


def logs(spark, rows):
    return spark.createDataFrame(rows, schemas.FLOW_LOGS)


def quarters(start: datetime, values, **kwargs):
    return [log(start + timedelta(minutes=15 * i), v, **kwargs) for i, v in enumerate(values) if v is not None]


def test_night_flow_needs_whole_hours(spark):
    night = [4.0, 3.0, None, 3.0, 3.0, 3.0, 3.5, 3.5, 3.0, 3.0, 3.0]
    rows = quarters(DAY0, night) + quarters(DAY0 + timedelta(hours=5, minutes=30), [0.1] * 10)  # the last hour ends after six
    rows += quarters(DAY0 + timedelta(days=1), [1.0, 1.0, 1.0, None, 1.0])
    found = flow.night_flow(logs(spark, rows)).collect()
    # 00:45 and 01:30 both begin an hour of 3.125 and 3.25; the lowest counts.
    assert [(r.mnf_ls, r.window_start, r.pressure_m) for r in found] == [(3.125, DAY0 + timedelta(minutes=45), 50.0)]


def test_latest_delivery_and_late_clock(spark):
    at = DAY0 + timedelta(hours=1)
    rows = [log(at, 9.0), log(at, 2.0, received_days=3, late_s=840), log(at, 9.0), log(at, float("nan"), received_days=9), log(at, -1.0, received_days=9)]
    kept = flow.quarter_hours(logs(spark, rows)).collect()
    assert [(r.quarter, r.inflow_ls) for r in kept] == [(at, 2.0)]


def test_burst_episode_bridges_an_hour_and_midnight(spark):
    rows = [row for d in range(10) for row in quarters(DAY0 + timedelta(days=d), [5.0] * 96)]
    start = DAY0 + timedelta(days=10, hours=22, minutes=30)
    marked = [0, 15, 30, 90, 150, 225]  # minutes; the gaps are 60, 60 and 75 minutes
    rows += [log(start + timedelta(minutes=m), 9.0, 40.0) for m in marked]
    found = flow.burst_episodes(logs(spark, rows)).collect()
    assert [(r.started_at, r.ended_at, r.n_marked) for r in found] == [(start, start + timedelta(minutes=165), 5)]
    assert abs(found[0].lost_m3 - 5 * 4 * 0.9) < 1e-9


def test_stuck_meters_and_wrong_clocks(spark):
    moving = [float(i) for i in range(40)]
    rows = quarters(DAY0, moving, zone="fine") + quarters(DAY0, moving, zone="late", late_s=61)
    rows += quarters(DAY0, [*moving[:20], *[7.0] * 12, 1.0], zone="stuck") + quarters(DAY0, [7.0] * 11 + [None] + [7.0] * 5, zone="gap")
    found = {r.zone_id: (r.n_quarters, r.longest_same, r.clock_offset_s, r.stuck, r.clock_wrong) for r in flow.logger_faults(logs(spark, rows)).collect()}
    assert found == {"late": (40, 1, 61, False, True), "stuck": (33, 12, 0, True, False)}


def test_night_flow_run_writes_unusable_rows_apart(spark, odd):
    out = shared_dir(spark, "night")
    written = jobs.run_night_flow(spark, f"{odd}/flow_logs.parquet", f"{odd}/zone_readings.parquet", out)
    assert written.count() == spark.read.parquet(f"{out}/readings").count() > 0
    reasons = {r.reason for r in spark.read.parquet(f"{out}/unusable").select("reason").distinct().collect()}
    assert {"null_inflow", "negative_inflow"} <= reasons


def test_empty_logs_give_no_rows(spark):
    empty = logs(spark, [])
    for found in (flow.night_flow(empty), flow.burst_episodes(empty), flow.logger_faults(empty)):
        assert found.where(F.lit(True)).count() == 0
