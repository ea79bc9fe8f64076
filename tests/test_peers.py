"""Comparison zones against brute force on made-up demand."""

from datetime import timedelta

import numpy as np

from hydrospark.operators import peers
from tests.test_flow import DAY0, log, logs


def test_shape_counts_and_not_size(spark):
    def zone(name, peak, scale=1.0, hours=24):
        return [log(DAY0 + timedelta(hours=h), scale * (9.0 if h == peak else 3.0), zone=name) for h in range(hours)]
    rows = zone("a", 7) + zone("b", 7, 50.0) + zone("c", 19) + zone("short", 7, hours=23) + zone("dry", 7, 0.0)
    found = {(r.zone_id, r.rank): (r.peer_id, round(r.distance, 6)) for r in peers.comparison_zones(logs(spark, rows)).collect()}
    apart = round(2 ** 0.5 * 6 / 3.25, 6)
    assert found == {("a", 1): ("b", 0), ("a", 2): ("c", apart), ("b", 1): ("a", 0), ("b", 2): ("c", apart), ("c", 1): ("a", apart), ("c", 2): ("b", apart)}


def test_many_zones_find_nearly_all_nearest(spark, monkeypatch):
    draw = np.random.default_rng(5)
    hours, n = np.arange(24), 3000
    peaks = [draw.normal(at, 1.5, n)[:, None] for at in (8, 19)]
    curves = 1 + sum(draw.uniform(0.3, 2, n)[:, None] * np.exp(-((hours - p) / 2) ** 2) for p in peaks) + draw.normal(0, 0.05, (n, 24))
    curves[: n // 3] = curves[0]  # a third of all zones are alike
    made = spark.createDataFrame([(f"Z{i:05}", c.tolist()) for i, c in enumerate(curves)], "zone_id string, curve array<double>")
    monkeypatch.setattr(peers, "demand_curves", lambda logs: made)
    rows = peers.comparison_zones(made, block=16).collect()
    assert len({(r.zone_id, r.rank) for r in rows}) == len({(r.zone_id, r.peer_id) for r in rows}) == len(rows) == 5 * n
    squares = (curves ** 2).sum(1)
    apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * curves @ curves.T, 0))
    np.fill_diagonal(apart, np.inf)
    fifth = np.sort(apart, 1)[:, 4]
    assert all(abs(r.distance - apart[int(r.zone_id[1:]), int(r.peer_id[1:])]) < 1e-6 for r in rows)
    unlike = [r.distance <= fifth[int(r.zone_id[1:])] + 1e-6 for r in rows if int(r.zone_id[1:]) >= n // 3]
    assert np.mean(unlike) >= 0.9
    assert all(r.distance < 1e-6 for r in rows if int(r.zone_id[1:]) < n // 3)


def test_no_logs_no_peers(spark):
    assert peers.comparison_zones(logs(spark, [])).count() == 0
