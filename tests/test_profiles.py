"""Scenario profiles: laws of the draws, repeatability and independence."""

import math

import pytest
from pyspark.sql import functions as F
from hydrospark.plans import catalog


@pytest.fixture(scope="module")
def flow(spark, medium):
    return catalog.flow_profile(spark, medium).cache()


def test_flow_noise_law(flow):
    noise = flow.where(F.col("base_mnf").isNotNull()).select(
        (F.col("mnf_ls") - F.col("base_mnf") - F.lit(0.3) * F.col("day_index") / 89).alias("e")
    )
    n, mean, sd = noise.agg(F.count("e"), F.avg("e"), F.stddev_samp("e")).first()
    assert n >= 10000
    assert abs(mean) < 0.005
    assert abs(sd - 0.15) / 0.15 < 0.03


def test_flow_has_three_decimals_and_null_base_gives_null(flow):
    bad = flow.where(F.abs(F.col("mnf_ls") * 1000 - F.rint(F.col("mnf_ls") * 1000)) > 1e-6).count()
    assert bad == 0
    assert flow.where(F.col("base_mnf").isNull() & F.col("mnf_ls").isNotNull()).count() == 0


def test_pressure_law(spark, medium):
    p = catalog.pressure_profile(spark, medium)
    stats = p.groupBy("zone_id").agg(F.avg("pressure_m").alias("m"))
    dev = p.join(stats, "zone_id").select((F.col("pressure_m") - F.col("m")).alias("d"))
    n = p.count()
    sd = math.sqrt(dev.agg(F.sum(F.col("d") * F.col("d"))).first()[0] / (n - stats.count()))
    assert abs(sd - 1.2) / 1.2 < 0.03
    lo, hi, avg = stats.agg(F.min("m"), F.max("m"), F.avg("m")).first()
    assert 45 <= lo and hi <= 65 and abs(avg - 55) < 0.5


def test_alert_rate_law(spark, medium):
    a = catalog.acoustic_flags(spark, medium)
    n, ones, bad = a.agg(
        F.count("*"), F.sum("acoustic_alert"), F.sum((~F.col("acoustic_alert").isin(0, 1)).cast("int"))
    ).first()
    assert bad == 0
    assert abs(ones / n - 0.03) <= 4 * math.sqrt(0.03 * 0.97 / n)


def test_scenario_detection_quality(spark, medium):
    rows = {r["anomaly_class"]: r for r in catalog.scenario_detection_scores(spark, medium).collect()}
    assert set(rows) == {"burst", "leak", "transient"}
    for r in rows.values():
        if r["tp"] + r["fn"] >= 50:
            assert r["precision"] >= 0.85 and r["recall"] >= 0.85, r
