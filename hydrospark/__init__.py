"""hydrospark: water-network telemetry analytics on Spark DataFrames.

The package works on three kinds of tables of any size:

* a zone register (one row per district metered area, or DMA),
* an anomaly schedule (logged bursts, background leaks and pressure transients),
* a daily readings feed (minimum night flow, pressure and acoustic alerts),
  either as typed rows or as raw CSV delivery lines.

Operators are plain functions from DataFrames to DataFrames built on
``pyspark.sql.functions`` only, so Catalyst plans them and whole-stage code
generation runs them. ``hydrospark.plans`` composes them into jobs that read
and write tables, ``hydrospark.streaming`` keeps results current while the
feed arrives.
"""

__all__ = ["schemas", "session"]
