"""Queries without a DuckDB statement, checked by their laws or by brute
force on the test tables."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from hydrospark.operators import feed
from hydrospark.plans import catalog
from hydrospark.sources import tables


def test_overlay_events_laws(spark, small):
    cur = catalog.current(spark, small).select("zone_id", "date", "mnf_ls", "pressure_m", "acoustic_alert")
    out = catalog.overlay_events(spark, small)
    assert out.count() == cur.count()
    assert out.groupBy("zone_id", "date").count().where("count > 1").count() == 0
    matches = catalog.event_interval_join(spark, small).where(
        F.col("anomaly_type").isin("pipe_burst", "background_leakage", "pressure_transient")
    )
    per_day = matches.groupBy("zone_id", "date").agg(
        F.sum((F.col("anomaly_type") == "pipe_burst").cast("int")).alias("b"),
        F.sum((F.col("anomaly_type") == "pressure_transient").cast("int")).alias("t"),
        F.sum((F.col("anomaly_type") == "background_leakage").cast("int")).alias("l"),
    )
    j = (
        cur.alias("c")
        .join(out.alias("o"), ["zone_id", "date"])
        .join(per_day, ["zone_id", "date"], "left")
        .fillna(0, ["b", "t", "l"])
        .select(
            "b", "t", "l",
            (F.col("o.mnf_ls") - F.col("c.mnf_ls")).alias("dm"),
            (F.col("c.pressure_m") - F.col("o.pressure_m")).alias("dp"),
            F.col("o.acoustic_alert").alias("alert"),
            F.col("c.acoustic_alert").alias("alert0"),
            F.col("c.mnf_ls").isNull().alias("m_null"),
        )
    )
    for r in j.collect():
        if r["b"] + r["t"] + r["l"] == 0:
            assert (r["dm"] in (0.0, None) or math.isnan(r["dm"])) and r["alert"] == r["alert0"]
            continue
        if r["b"] + r["t"] > 0:
            assert r["alert"] == 1
        if r["dm"] is not None and not math.isnan(r["dm"]):
            lo = 3.0 * r["b"] + 0.5 * r["l"] - 1e-9
            hi = 6.0 * r["b"] + 2.5 * r["l"] + 1e-9
            assert lo <= r["dm"] <= hi, r
        if r["dp"] is not None and not math.isnan(r["dp"]):
            lo = 8.0 * r["b"] + 5.0 * r["t"] + 0.5 * r["l"] - 1e-9
            hi = 15.0 * r["b"] + 10.0 * r["t"] + 3.0 * r["l"] + 1e-9
            assert lo <= r["dp"] <= hi, r


def test_approx_active_zones_within_five_percent(spark, medium):
    feed_rows = tables.read_feed(spark, medium).where("date is not null and zone_id is not null")
    exact = {r["date"]: r["n"] for r in feed_rows.groupBy("date").agg(F.countDistinct("zone_id").alias("n")).collect()}
    for r in catalog.approx_active_zones_per_day(spark, medium).collect():
        assert abs(r["approx_zones"] - exact[r["date"]]) <= 0.05 * exact[r["date"]]


def test_approx_quantiles_rank_error(spark, medium):
    values = defaultdict(list)
    for r in catalog.cleaned(spark, medium).where("mnf_ls is not null").select("date", "mnf_ls").collect():
        values[r["date"]].append(r["mnf_ls"])
    for r in catalog.approx_network_quantiles(spark, medium).collect():
        v = sorted(values[r["date"]])
        n = len(v)
        assert r["n"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == r[name]]
            assert any(abs(p - target) <= 0.01 * n + 1 for p in positions), (r["date"], name)


def test_union_keeps_every_row(spark, small):
    n_feed = tables.read_feed(spark, small).count()
    n_valid = feed.parse_lines(tables.read_feed_lines(spark, small)).count()
    assert catalog.union_readings(spark, small).count() == n_feed + n_valid


def test_duplicate_files_brute_force(spark, medium):
    lines = tables.read_feed_lines(spark, medium).collect()
    body = defaultdict(dict)
    for r in lines:
        body[r["file_name"]][r["line_no"]] = r["line"]
    groups = defaultdict(list)
    for name, content in body.items():
        groups[tuple(sorted(content.items()))].append(name)
    expected = {}
    for names in groups.values():
        if len(names) > 1:
            first = min(names, key=lambda s: s.encode("utf-8"))
            for n in names:
                expected[n] = (first, len(names))
    got = {r["file_name"]: (r["group_first"], r["group_size"]) for r in catalog.duplicate_files(spark, medium).collect()}
    assert got == expected and len(got) > 0
