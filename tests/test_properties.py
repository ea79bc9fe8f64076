"""Properties: results do not depend on partitioning or row order, and the
line parser inverts a standard CSV writer on generated text."""

import csv
import io
import random

from pyspark.sql import functions as F

from hydrospark.operators import detection, feed, readings
from hydrospark.sources import tables


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partitioning_and_order_do_not_change_results(spark, small):
    feed_rows = tables.read_feed(spark, small)
    shuffled = feed_rows.repartition(7).orderBy(F.rand(3)).repartition(5)
    assert same_rows(readings.current_readings(feed_rows), readings.current_readings(shuffled))
    a = detection.incidents(detection.classify(detection.with_residuals(readings.cleaned_readings(feed_rows))))
    b = detection.incidents(detection.classify(detection.with_residuals(readings.cleaned_readings(shuffled))))
    assert same_rows(a, b)


def _text(rng):
    # Made-up zone names with the characters that make CSV hard.
    alphabet = ["a", "Z", " ", ",", '"', "\t", "é", "Ω", "д", "東", "#", "'", ";", "-", "0"]
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))


def test_parser_inverts_csv_writer(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    header = "date,zone_id,zone_name,zone_size,mnf_ls,pressure_m,acoustic_alert"
    rows.append(("gen.csv", 1, header))
    for i in range(2, 402):
        zone = "DMA_" + _text(rng)
        name, size = _text(rng), _text(rng)
        mnf = rng.choice(["", "2.5", "1e-3", "0", "12.000"])
        pressure = rng.choice(["", "55.25", "5.0726E+01"])
        alert = rng.choice(["", "0", "1"])
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(["2025-01-02", zone, name, size, mnf, pressure, alert])
        line = buf.getvalue()
        rows.append(("gen.csv", i, line + rng.choice(["", "\r"])))
        expected[i] = (zone, name or None, size or None, float(mnf) if mnf else None,
                       float(pressure) if pressure else None, int(alert) if alert else None)
    df = spark.createDataFrame(rows, "file_name STRING, line_no INT, line STRING")
    got = {r["line_no"]: r for r in feed.judge_lines(df).collect()}
    for i, values in expected.items():
        r = got[i]
        assert r["kind"] == "valid", (rows[i - 1], r["reason"])
        assert (r["zone_id"], r["zone_name"], r["zone_size"], r["mnf_ls"], r["pressure_m"], r["acoustic_alert"]) == values
