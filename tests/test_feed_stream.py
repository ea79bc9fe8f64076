"""Tables kept current while made-up readings arrive in several deliveries."""

import datetime as dt

import pytest

from hydrospark import schemas
from hydrospark.session import shared_dir
from hydrospark.streaming import feed

DAY = dt.date(2025, 1, 10)


def reading(zone, flow, received, pressure=50.0, alert=0, date=DAY):
    return (date, zone, f"Zone {zone}", "Small", flow, pressure, alert, dt.datetime(2025, 2, received), received)


def deliver(spark, base, stream, folder, rows):
    spark.createDataFrame(rows, schemas.FEED).write.parquet(f"{base}/landing/week={folder}")
    stream(spark, f"{base}/landing", f"{base}/out").awaitTermination()


def test_totals_follow_revisions_in_subfolders(spark):
    base = shared_dir(spark, "totals-stream")
    deliver(spark, base, feed.stream_network_daily_totals, 1, [reading("A", 5.0, 1), reading("B", 3.0, 1)])
    deliver(spark, base, feed.stream_network_daily_totals, 2, [reading("A", 7.0, 2, alert=1), reading("B", 3.0, 1)])
    assert [tuple(r) for r in feed.network_daily_totals_table(spark, f"{base}/out").collect()] == [(DAY, 2, 2, 10.0, 50.0, 1)]


@pytest.mark.parametrize("stream,names", [
    (feed.stream_current_readings, {"Zone A"}),
    (feed.stream_network_daily_totals, {None}),
    (feed.stream_burst_alerts, {None}),
])
def test_only_current_readings_keep_zone_names(spark, stream, names):
    base = shared_dir(spark, "names-stream")
    deliver(spark, base, stream, 1, [reading("A", 5.0, 1)])
    assert {r.zone_name for r in feed.current_readings_table(spark, f"{base}/out").collect()} == names
