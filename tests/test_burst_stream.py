"""Burst episodes kept current while made-up logs arrive in several deliveries."""

from datetime import timedelta

from hydrospark.operators import flow
from hydrospark.session import shared_dir
from hydrospark.streaming import bursts
from tests.test_flow import DAY0, log, logs, quarters


def test_episodes_follow_late_and_revised_logs(spark):
    calm = [row for d in range(20, 36) for row in quarters(DAY0 + timedelta(days=d), [5.0] * 96, received_days=1)]
    night = DAY0 + timedelta(days=30, hours=22)  # the burst crosses the end of January
    burst = quarters(night, [9.0] * 12, pressure=40.0, received_days=2)
    undone = quarters(DAY0 + timedelta(days=34, hours=3), [9.0] * 5, pressure=40.0, received_days=2)
    deliveries = [
        calm + burst + undone + [log(DAY0, None), log(DAY0, 5.0, zone=None)],
        quarters(night + timedelta(hours=1), [5.0] * 6, received_days=20),  # splits the burst
        quarters(DAY0 + timedelta(days=34, hours=3), [5.0] * 5, received_days=30) + burst,
        [log(DAY0, float("nan"))],
    ]
    base, seen = shared_dir(spark, "burst-stream"), []
    for delivery in deliveries:
        logs(spark, delivery).write.mode("append").parquet(f"{base}/landing")
        bursts.stream_burst_episodes(spark, f"{base}/landing", f"{base}/out").awaitTermination()
        seen += delivery
        wanted = {(r.zone_id, r.started_at, r.ended_at, r.n_marked, round(r.lost_m3, 6)) for r in flow.burst_episodes(logs(spark, seen)).collect()}
        found = [(r.zone_id, r.started_at, r.ended_at, r.n_marked, round(r.lost_m3, 6)) for r in bursts.burst_episodes_table(spark, f"{base}/out").collect()]
        assert set(found) == wanted and len(found) == len(wanted)
    corrected = {(r.started_at, r.n_marked, r.new_n_marked, r.batch) for r in bursts.corrections_table(spark, f"{base}/out").collect()}
    assert corrected == {(night, 12, 4, 1), (DAY0 + timedelta(days=34, hours=3), 5, None, 2)}
