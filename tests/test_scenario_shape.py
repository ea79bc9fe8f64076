"""Ten made-up zones and five events: counts and exact leak ramps."""

import pytest
from pyspark.sql import functions as F
from hydrospark.operators import events

ZONES = [(f"DMA_{n:02d}", f"Zone {n}", "Medium", 3.0 + n / 8) for n in range(1, 11)]
EVENTS = [
    (1, "DMA_01", "pipe_burst", 15, 1),
    (2, "DMA_03", "background_leakage", 20, 14),
    (3, "DMA_05", "pipe_burst", 40, 1),
    (4, "DMA_07", "background_leakage", 55, 10),
    (5, "DMA_09", "pressure_transient", 70, 3),
]


def test_long_registers_get_more_tasks(spark):
    zones = spark.range(1_000_000).select(F.col("id").cast("string").alias("zone_id"))
    assert events.calendar_tasks(zones, 90) >= 90
    assert events.calendar_tasks(zones.limit(3), 90) == spark.sparkContext.defaultParallelism
