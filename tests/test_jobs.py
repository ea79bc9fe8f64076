"""Jobs that write tables: restarts, failures and read-backs."""

import pytest
from pyspark.sql import functions as F

from hydrospark import schemas
from hydrospark.operators import detection, history, readings
from hydrospark.plans import catalog, jobs
from hydrospark.plans.zone_table import ZoneTable
from hydrospark.session import shared_dir
from hydrospark.sources import tables


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tables_hold_what_a_full_run_gave_after_any_batch(spark, small):
    out = shared_dir(spark, "test_history")
    feed_rows = tables.read_feed(spark, small)
    batches = [r.batch_id for r in feed_rows.select("batch_id").distinct().orderBy("batch_id").collect()]
    # The first run lacks some whole batches and a part of one; the second run takes up the rest.
    late = F.col("batch_id").isin(batches[5::7]) | ((F.col("batch_id") == batches[90]) & (F.crc32("zone_id") % 2 == 0))
    jobs.track_incidents(spark, feed_rows.where(~late), out)
    incidents = jobs.track_incidents(spark, feed_rows, out)
    rows = jobs.merge_readings(spark, feed_rows, out)
    for batch in (batches[0], batches[len(batches) // 2], batches[-20], None):
        so_far = feed_rows if batch is None else feed_rows.where(F.col("batch_id") <= batch)
        full = detection.incidents(detection.classify(detection.with_residuals(readings.cleaned_readings(so_far))))
        assert same_rows(history.as_of(incidents, batch), full)
        assert same_rows(history.as_of(rows, batch), readings.current_readings(so_far))


def test_refresh_computes_zones_with_new_deliveries_only(spark, monkeypatch):
    computed = []

    def compute(feed):
        computed.append({r.zone_id for r in feed.collect()})
        return feed.groupBy("zone_id").agg(F.count("*").alias("rows"))

    def stopped(feed):
        raise KeyboardInterrupt

    table = ZoneTable(spark, shared_dir(spark, "test_zone_table"))
    first, second = (spark.createDataFrame([(z,) for z in zones], "zone_id string") for zones in ("ABB", "ABBBC"))
    table.refresh(first, compute)
    with pytest.raises(KeyboardInterrupt):
        table.refresh(second, stopped)
    assert {tuple(r) for r in table.read().collect()} == {("A", 1), ("B", 2)}
    for _ in range(2):
        assert {tuple(r) for r in table.refresh(second, compute).collect()} == {("A", 1), ("B", 3), ("C", 1)}
    assert computed == [{"A", "B"}, {"B", "C"}]


def test_schedule_job_fails_on_negative_start(spark):
    bad = spark.createDataFrame([(1, "Z", "pipe_burst", -1, 2)], schemas.SCHEDULE)
    zones = spark.createDataFrame([("Z", "n", "Small", 1.0)], schemas.ZONES)
    base = shared_dir(spark, "test_schedule")
    bad.write.parquet(base + "/schedule")
    zones.write.parquet(base + "/zones")
    with pytest.raises(Exception, match="negative start_day"):
        jobs.run_schedule_load(spark, base + "/schedule", base + "/zones", base + "/out")


def test_schedule_status_order(spark):
    rows = [
        (1, "Z", "pipe_burst", 5, 1), (2, "Z", "Pipe_Burst", 5, 1), (3, "Q", "pipe_burst", 5, 1),
        (4, "Z", "pipe_burst", 5, None), (5, "Z", "pipe_burst", 90, 2), (6, "Z", "pipe_burst", 5, 0),
    ]
    base = shared_dir(spark, "test_schedule_status")
    spark.createDataFrame(rows, schemas.SCHEDULE).write.parquet(base + "/schedule")
    spark.createDataFrame([("Z", "n", "Small", 1.0)], schemas.ZONES).write.parquet(base + "/zones")
    out = {r["event_id"]: r for r in jobs.run_schedule_load(spark, base + "/schedule", base + "/zones", base + "/out").collect()}
    assert [out[i]["status"] for i in range(1, 7)] == ["ok", "unknown_type", "unknown_zone", "no_duration", "empty", "empty"]
    assert out[1]["n_days"] == 1 and out[2]["n_days"] is None
    assert spark.read.parquet(base + "/out/intervals").count() == 1


def test_report_job_and_csv_export_agree(spark, small):
    report = catalog.leak_detection_report_job(spark, small)
    exported = jobs.export_incident_csv(spark, report, shared_dir(spark, "test_export"))
    assert report.count() > 0
    assert same_rows(report, exported)


def test_ingest_job_keeps_only_usable_rows(spark, small):
    clean = catalog.readings_ingest_job(spark, small)
    zones = tables.read_zones(spark, small)
    assert clean.join(zones, "zone_id", "left_anti").count() == 0
    assert clean.where((F.col("date") < "2025-01-01") | (F.col("date") > "2025-03-31")).count() == 0
    assert clean.groupBy("zone_id", "date").count().where("count > 1").count() == 0


def test_scenario_job_rows(spark, small):
    rows = catalog.scenario_dataset_job(spark, small)
    assert rows.count() == tables.read_zones(spark, small).count() * 90
    assert same_rows(rows, catalog.scenario_readings(spark, small))


def test_incident_that_returns_has_two_versions(spark):
    import datetime as dt

    def row(day, flow, pressure, alert, batch):
        return (dt.date(2025, 1, 1) + dt.timedelta(day), "Z", "n", "Small", flow, pressure, alert, dt.datetime(2025, 2, 1) + dt.timedelta(batch), batch)

    # Made-up readings: a burst on day 10, taken back by batch 3 and delivered again by batch 7.
    rows = [row(d, 5.0, 50.0, 0, 1) for d in range(10)] + [row(10, 9.0, 40.0, 1, 2), row(10, 5.0, 50.0, 0, 3), row(10, 5.0, 50.0, 0, 4), row(10, 9.0, 40.0, 1, 7)]
    found = history.incident_versions(spark.createDataFrame(rows, schemas.FEED)).collect()
    assert sorted((r.from_batch, r.to_batch) for r in found if r.to_batch) == [(2, 3)]
    assert [(r.from_batch, r.anomaly_class) for r in found if r.to_batch is None] == [(7, "burst")]
    assert history.incident_versions(spark.createDataFrame([], schemas.FEED)).count() == 0


def test_a_day_is_judged_only_after_batches_that_can_change_it(spark):
    import datetime as dt

    # Made-up readings, one batch a day for 60 days, and a late revision of day 20 as batch 100.
    first = dt.date(2025, 1, 1)
    rows = [(first + dt.timedelta(d), "Z", "n", "Small", 5.0, 50.0, 0, dt.datetime(2025, 1, 2) + dt.timedelta(d), d) for d in range(60)]
    rows.append((first + dt.timedelta(20), "Z", "n", "Small", 6.0, 50.0, 0, dt.datetime(2025, 4, 1), 100))
    found = history.residual_versions(spark.createDataFrame(rows, schemas.FEED))
    assert found.where("from_batch < 100").count() == 60
    assert {(r["date"] - first).days for r in found.where("from_batch = 100").collect()} == set(range(20, 49))


def test_tables_after_every_batch_of_odd_readings(spark):
    import datetime as dt
    import random

    # Made-up readings: late, revised, repeated and missing ones, null keys, flows that are null, infinite or not a number.
    rng, rows = random.Random(5), []
    for n in range(900):
        day, shift = rng.randrange(40), rng.choice((0.0, 0.0, 0.5, 3.0))
        flow = rng.choice((None, float("inf"), float("nan"))) if rng.random() < 0.04 else 5.0 + shift
        rows.append((dt.date(2025, 1, 1) + dt.timedelta(day) if n % 50 else None, rng.choice(("A", "B", "", None)), None, "Small", flow,
                     50.0 - 4 * shift, rng.choice((0, 1, 1, None)), dt.datetime(2025, 2, 1) + dt.timedelta(hours=n // 60), n // 60))
    feed_rows = spark.createDataFrame(rows + rows[::7], schemas.FEED).cache()
    found, rows = history.incident_versions(feed_rows).cache(), history.reading_versions(feed_rows).cache()
    assert found.where("to_batch IS NOT NULL").count() > 0
    for batch in range(0, 15, 2):
        so_far = feed_rows.where(F.col("batch_id") <= batch)
        full = detection.incidents(detection.classify(detection.with_residuals(readings.cleaned_readings(so_far))))
        assert same_rows(history.as_of(found, batch), full), batch
        assert same_rows(history.as_of(rows, batch), readings.current_readings(so_far)), batch


def test_days_without_a_flag_are_left_out_before_rows_move(spark, small):
    plan = history.incident_versions(tables.read_feed(spark, small))._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("MapInPandas")].splitlines()
    exchanges = [i for i, line in enumerate(above) if "Exchange" in line]
    assert any("Filter" in line for line in above[exchanges[-1]:])


def test_reading_versions_move_rows_once(spark, small):
    plan = history.reading_versions(tables.read_feed(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1
