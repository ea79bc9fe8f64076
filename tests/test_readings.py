"""Current readings, cleaning, quality rules and CSV round trips on small
hand-built feeds. Names and values are made up for the test."""

import datetime as dt
import math

from hydrospark import schemas
from hydrospark.operators import quality, readings
from hydrospark.session import shared_dir
from hydrospark.sources import csvio

D = dt.date(2025, 1, 5)
T = dt.datetime(2025, 1, 6, 4, 0)


def feed(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED)


def test_latest_row_wins_with_nulls_first_and_nan_last(spark):
    rows = [
        (D, "Z1", "a", "Small", 1.0, 50.0, 0, T, 1),
        (D, "Z1", "b", "Small", 2.0, 50.0, 0, T + dt.timedelta(minutes=5), 2),
        (D, "Z1", "c", "Small", 3.0, 50.0, 0, T + dt.timedelta(minutes=5), 2),
        (D, "Z1", "d", "Small", float("nan"), 50.0, 0, T + dt.timedelta(minutes=5), 2),
        (D, "Z1", "e", "Small", None, 50.0, 0, T + dt.timedelta(minutes=5), 2),
        (D, "z1 ", "f", "Small", 1.0, 50.0, 0, T, 1),
        (None, "Z1", "g", "Small", 1.0, 50.0, 0, T, 1),
        (D, "Z2", "h", "Small", 1.0, 50.0, 0, T, None),
        (D, "Z2", "i", "Small", 1.0, 50.0, 0, T, 7),
    ]
    cur = {r["zone_id"]: r for r in readings.current_readings(feed(spark, rows)).collect()}
    assert set(cur) == {"Z1", "z1 ", "Z2"}
    assert cur["Z1"]["zone_name"] == "d" and math.isnan(cur["Z1"]["mnf_ls"])
    assert cur["Z2"]["zone_name"] == "i"


def test_cleaning(spark):
    rows = [
        (D, "Z1", None, None, -1.0, 0.0, 2, T, 1),
        (D + dt.timedelta(days=1), "Z1", None, None, float("nan"), float("nan"), 1, T, 1),
        (D + dt.timedelta(days=2), "Z1", None, None, 0.0, 0.1, 0, T, 1),
    ]
    got = sorted(readings.cleaned_readings(feed(spark, rows)).collect(), key=lambda r: r["date"])
    assert [(r["mnf_ls"], r["pressure_m"], r["acoustic_alert"]) for r in got] == [
        (None, None, None), (None, None, 1), (0.0, 0.1, 0)]


def test_quality_report_counts(spark):
    zones = spark.createDataFrame([("Z1", "n", "Small", 1.0)], schemas.ZONES)
    row = (D, "Z1", "n", "Small", 1.0, 50.0, 0, T, 1)
    rows = [
        row, row,
        (D, "Z1", "n", "Small", 1.5, 50.0, 0, T + dt.timedelta(hours=1), 2),
        (None, None, None, None, None, None, None, T, 3),
        (dt.date(2024, 12, 31), "ZX", "n", "Small", -1.0, 0.0, 2, T, 3),
    ]
    report = {r["rule"]: r["n_rows"] for r in quality.quality_report(feed(spark, rows), zones).collect()}
    assert len(report) == 12
    assert report == {
        "null_zone_id": 1, "null_date": 1, "date_out_of_calendar": 1, "unknown_zone": 1,
        "bad_mnf": 1, "bad_pressure": 1, "bad_alert": 1, "null_mnf": 1, "null_pressure": 1,
        "null_alert": 1, "exact_repeat": 1, "superseded": 1,
    }
    q = quality.quarantine(feed(spark, rows), zones).collect()
    assert sorted(tuple(r["reasons"]) for r in q) == [
        ("date_out_of_calendar", "unknown_zone", "bad_mnf", "bad_pressure", "bad_alert"),
        ("null_zone_id", "null_date"),
    ]


def test_csv_round_trip_keeps_text_nan_and_nulls(spark):
    rows = [
        (D, "Z1", ' lead, "quoted"\ttab ', "Μεσαίο ", 1.0e-4, float("nan"), None),
        (D, "Z2", "", None, None, 12345678.125, 1),
        (D, "Z3", "a\\b,", "#x", -0.0, 1e300, 0),
    ]
    df = spark.createDataFrame(rows, schemas.READINGS)
    out = shared_dir(spark, "test_csv_round_trip")
    csvio.write_readings_csv(df, out)
    back = {r["zone_id"]: r for r in csvio.read_readings_csv(spark, out).collect()}
    src = {r["zone_id"]: r for r in df.collect()}
    assert set(back) == set(src)
    for k, r in src.items():
        for c in schemas.READING_COLUMNS:
            a, b = r[c], back[k][c]
            if isinstance(a, float) and math.isnan(a):
                assert isinstance(b, float) and math.isnan(b)
            else:
                assert a == b, (k, c, a, b)


def test_measured_days_leave_names_out_of_the_scan(spark):
    day = dt.date(2025, 1, 1)
    rows = [(day, "Z", name, "Small", flow, 50.0, 0, dt.datetime(2025, 1, 2), 1) for name, flow in (("a", 5.0), ("b", -1.0), (None, 6.0))]
    path = shared_dir(spark, "test_measured_days")
    spark.createDataFrame(rows, schemas.FEED).write.parquet(path)
    found = readings.measured_days(spark.read.schema(schemas.FEED).parquet(path))
    assert [tuple(r) for r in found.select("zone_id", "date", "mnf_ls", "pressure_m", "acoustic_alert").collect()] == [("Z", day, 6.0, 50.0, 0)]
    assert "zone_name:string" not in found._jdf.queryExecution().executedPlan().toString()
