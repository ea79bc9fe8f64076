"""Inputs that test tables rarely hold: long fields, odd line ends, overflows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hydrospark import schemas
from hydrospark.operators import events, feed, quality, report


def _judged(spark, *lines):
    rows = [("f.csv", 1, "date,zone_id,zone_name,zone_size,mnf_ls,pressure_m,acoustic_alert")]
    rows += [("f.csv", n + 2, line) for n, line in enumerate(lines)]
    judged = feed.judge_lines(spark.createDataFrame(rows, schemas.FEED_LINES)).where("line_no > 1")
    return [(r.kind, r.reason) for r in judged.orderBy("line_no").collect()]


def test_very_long_quoted_field_is_parsed(spark):
    name = '"' + 'x""' * 300_000 + '"'
    assert _judged(spark, f"2025-01-05,Z,{name},Small,1.5,50,0") == [("valid", None)]


@pytest.mark.parametrize("line,reason", [
    ("2025-01-05,Z,n,Small,4.5\r,50,0", "bad_mnf"),
    ("2025-01-05,Z,n,Small,4.5\u0085,50,0", "bad_mnf"),
    ("2025-01-05,Z,n,Small,4.5,50,0\r\r", "bad_alert"),
    (",Z,n,Small,4.5,50,0", "bad_date"),
])
def test_line_ends_inside_values_are_not_numbers(spark, line, reason):
    assert _judged(spark, line) == [("invalid", reason)]


def test_null_measures_are_named_in_sentences(spark):
    day = dt.date(2025, 1, 5)
    columns = schemas.INCIDENTS.fieldNames()
    known = {"zone_id": "Z", "anomaly_class": "leak", "first_date": day, "last_date": day, "n_days": 1, "alert_days": 0}
    incident = spark.createDataFrame([tuple(known.get(c) for c in columns)], schemas.INCIDENTS)
    sentence = report.incident_sentences(incident, spark.createDataFrame([], schemas.ZONES)).first().sentence
    assert "rise n/a l/s, lowest pressure change n/a m" in sentence


def test_very_long_event_ends_with_the_calendar(spark):
    schedule = spark.createDataFrame([(1, "Z", "pipe_burst", 80, 2147483647)], schemas.SCHEDULE)
    assert events.resolve_intervals(schedule).first().end_day == 90


def test_zone_with_most_rows_is_split(spark):
    """With broadcasts off, the join to the register splits a hot zone."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k", "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        zone = F.when(F.col("id") % 3 > 0, "HOT").otherwise(F.concat(F.lit("Z"), F.col("id") % 50))
        rows = spark.range(0, 60_000, 1, 8).select(*[
            (zone if f.name == "zone_id" else F.lit(-1).cast("double") if f.name == "mnf_ls"
             else F.col("id") if f.name == "batch_id" else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schemas.FEED.fields])
        zones = spark.range(50).select(F.concat(F.lit("Z"), "id").alias("zone_id"))
        found = quality.quarantine(rows, zones)
        assert len(found.collect()) == 60_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
