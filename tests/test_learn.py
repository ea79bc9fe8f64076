"""Robust refit and learned day classifiers."""

import datetime as dt
import os

from pyspark.sql import functions as F
from hydrospark.operators import detection
from hydrospark.plans import catalog


def class_scores(pred, truth, col):
    rows = pred.join(truth, ["zone_id", "date"]).groupBy("truth", col).count().collect()
    m = {(r["truth"], r[col]): r["count"] for r in rows}
    out = {}
    for c in ("burst", "leak", "transient"):
        tp = m.get((c, c), 0)
        fp = sum(v for (t, p), v in m.items() if p == c and t != c)
        fn = sum(v for (t, p), v in m.items() if t == c and p != c)
        out[c] = (tp + fn, tp / max(tp + fp, 1), tp / max(tp + fn, 1))
    return out


def test_refit_converges_and_keeps_rows(spark, small):
    out = catalog.robust_baseline_refit(spark, small)
    assert out.count() == catalog.current(spark, small).count()
    rounds = [r["rounds"] for r in out.select("rounds").distinct().collect()]
    assert len(rounds) == 1 and 1 <= rounds[0] <= 10


def test_day_classifier_quality_on_test_zones(spark, medium):
    pred = catalog.day_anomaly_classifier(spark, medium).cache()
    assert pred.count() == catalog.current(spark, medium).count()
    truth = detection.truth_labels(catalog.current(spark, medium), catalog.intervals(spark, medium))
    share = pred.agg(F.avg(F.col("in_training").cast("double"))).first()[0]
    assert 0.55 < share < 0.85
    for c, (n, precision, recall) in class_scores(pred.where(~F.col("in_training")), truth, "predicted").items():
        if n >= 50:
            assert recall >= 0.7 and precision >= 0.6, (c, n, precision, recall)


def test_scenario_trained_classifier_quality(spark, medium):
    pred = catalog.scenario_trained_classifier(spark, medium)
    truth = detection.truth_labels(catalog.current(spark, medium), catalog.intervals(spark, medium))
    for c, (n, precision, recall) in class_scores(pred, truth, "predicted").items():
        if n >= 50:
            assert recall >= 0.6 and precision >= 0.5, (c, n, precision, recall)


def test_classifier_rerun_gives_same_predictions(spark, small):
    a = catalog.day_anomaly_classifier(spark, small)
    b = catalog.day_anomaly_classifier(spark, small)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
