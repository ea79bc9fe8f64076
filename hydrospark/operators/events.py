"""Scheduled events on a day calendar: intervals, event days, matching and
schedule checks.

Days are zero-based from ``start`` and intervals are half open: an event
``(start_day, duration)`` covers ``[start_day, min(start_day + duration,
num_days))``. A clipped event is compressed, not cut short, so ramps over it
still reach their end values.
"""

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark import schemas

DEFAULT_START = "2025-01-01"
DEFAULT_DAYS = 90

#: Zone-days that one task lays out at most, about 60 MB as CSV.
DAYS_A_TASK = 1_000_000


def _start(start) -> F.Column:
    if isinstance(start, (_dt.date, _dt.datetime)):
        start = start.strftime("%Y-%m-%d")
    return F.lit(start).cast("date")


def _fail_on_negative_start(schedule: DataFrame) -> DataFrame:
    """A negative start day has no meaning on the calendar: fail the query."""
    return schedule.where(
        F.when(
            F.col("start_day") < 0,
            F.raise_error(F.concat(F.lit("negative start_day for event "),
                                   F.col("event_id").cast("string"))),
        ).otherwise(F.lit(True))
    )


def _with_interval(schedule: DataFrame, start, num_days: int) -> DataFrame:
    end_day = F.least(F.col("start_day").cast("long") + F.col("duration"), F.lit(num_days))
    return (
        schedule.withColumn("end_day", end_day.cast("int"))
        .withColumn("n_days", (F.col("end_day") - F.col("start_day")).cast("int"))
        .withColumn("start_date", F.date_add(_start(start), F.col("start_day")))
        .withColumn("end_date", F.date_add(_start(start), F.col("end_day")))
    )


def resolve_intervals(schedule: DataFrame, start=DEFAULT_START, num_days: int = DEFAULT_DAYS) -> DataFrame:
    """Each event with a non-empty interval, plus ``end_day``, ``n_days``,
    ``start_date`` and exclusive ``end_date``.

    Null or non-positive durations and starts at or past the horizon are
    dropped; unknown types and zones are kept. Fails on a negative start.
    """
    if num_days < 1:
        raise ValueError("num_days must be at least 1")
    checked = _fail_on_negative_start(schedule.select(*schemas.SCHEDULE.fieldNames()))
    return _with_interval(checked.where(F.col("duration").isNotNull()), start, num_days).where(
        F.col("n_days") > 0
    )


def known_intervals(intervals: DataFrame) -> DataFrame:
    """Intervals of the three types with a known signature, with their class."""
    mapping = F.create_map(*[F.lit(x) for kv in schemas.ANOMALY_CLASSES.items() for x in kv])
    return intervals.where(F.col("anomaly_type").isin(*schemas.ANOMALY_CLASSES)).withColumn(
        "anomaly_class", mapping[F.col("anomaly_type")]
    )


def event_days(intervals: DataFrame) -> DataFrame:
    """One row per event and covered day, with ``event_day`` counted from 0.

    An interval is at most ``num_days`` long, so the explosion is bounded by
    the calendar per event.
    """
    exploded = intervals.select(
        "*",
        F.posexplode(F.sequence(F.col("start_date"), F.date_sub(F.col("end_date"), 1))).alias(
            "event_day", "date"
        ),
    )
    return exploded.withColumn("event_day", F.col("event_day").cast("int"))


def match_events(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Interval join: one row per reading and event covering its date in the
    same zone.

    The intervals are exploded to days first, so the join is an equi-join on
    (zone_id, date) that Spark can hash-partition or broadcast, instead of a
    range condition evaluated against every event of a zone.
    """
    days = event_days(intervals).select("zone_id", "date", "event_id", "anomaly_type", "event_day", "n_days")
    return readings.select("zone_id", "date").join(days, ["zone_id", "date"], "inner").select(
        "zone_id", "date", "event_id", "anomaly_type", "event_day", "n_days"
    )


def schedule_overlaps(intervals: DataFrame) -> DataFrame:
    """Pairs of events in one zone whose intervals share days, listed once.

    Two intervals overlap exactly if one holds the first day of the later
    one. Days of all events are joined to those first days, so each pair
    meets once, and the shared days follow from where the intervals end.
    """
    days = event_days(intervals).select("zone_id", "date", F.col("event_id").alias("_early"))
    early = intervals.select(F.col("event_id").alias("_early"), F.col("start_day").alias("_start"), F.col("end_day").alias("_end"))
    late = intervals.select("zone_id", F.col("start_date").alias("date"), "event_id", "start_day", "end_day")
    later = (F.col("start_day") > F.col("_start")) | (
        (F.col("start_day") == F.col("_start")) & (F.col("event_id") > F.col("_early")))
    return days.join(late, ["zone_id", "date"]).join(early, "_early").where(later).select(
        "zone_id",
        F.least("_early", "event_id").alias("event_a"),
        F.greatest("_early", "event_id").alias("event_b"),
        (F.least("_end", "end_day") - F.col("start_day")).cast("int").alias("overlap_days"),
    )


def validate_schedule(schedule: DataFrame, zones: DataFrame, start=DEFAULT_START,
                      num_days: int = DEFAULT_DAYS) -> DataFrame:
    """Every event with a ``status``: the first of unknown_type,
    unknown_zone, no_duration, empty, else ok. Interval columns are filled for
    ok rows only. Fails on a negative start day."""
    known_zone = zones.select("zone_id").distinct().withColumn("_known", F.lit(True))
    checked = _fail_on_negative_start(schedule.select(*schemas.SCHEDULE.fieldNames()))
    joined = checked.join(known_zone, "zone_id", "left")
    status = (
        F.when(~F.coalesce(F.col("anomaly_type").isin(*schemas.ANOMALY_CLASSES), F.lit(False)), "unknown_type")
        .when(F.col("_known").isNull(), "unknown_zone")
        .when(F.col("duration").isNull(), "no_duration")
        .when((F.col("duration") <= 0) | (F.col("start_day") >= num_days), "empty")
        .otherwise("ok")
    )
    out = _with_interval(joined.withColumn("status", status), start, num_days)
    ok = F.col("status") == "ok"
    return out.select(
        *schemas.SCHEDULE.fieldNames(),
        "status",
        *[F.when(ok, F.col(c)).alias(c) for c in ("end_day", "n_days", "start_date", "end_date")],
    )


def describe_events(schedule: DataFrame) -> DataFrame:
    """One printable line per event: ``<zone> → <type> starting day <n>``."""
    return schedule.select(
        "event_id",
        F.concat(
            F.coalesce(F.col("zone_id"), F.lit("null")),
            F.lit(" → "),
            F.coalesce(F.col("anomaly_type"), F.lit("null")),
            F.lit(" starting day "),
            F.coalesce(F.col("start_day").cast("string"), F.lit("null")),
        ).alias("line"),
    )


def calendar_tasks(zones: DataFrame, num_days: int = DEFAULT_DAYS) -> int:
    """Tasks to lay out the calendar of ``zones`` in: one a core, or more so
    that none has much over ``DAYS_A_TASK`` rows however long the register."""
    return max(zones.sparkSession.sparkContext.defaultParallelism, -(-zones.count() * num_days // DAYS_A_TASK))


def zone_calendar(zones: DataFrame, start=DEFAULT_START, num_days: int = DEFAULT_DAYS,
                  partitions: int | None = None) -> DataFrame:
    """Every zone crossed with every calendar day: ``day_index`` and ``date``.

    The register is small and often one file, and each zone grows
    ``num_days``-fold here, so zones are spread over ``partitions`` tasks by a
    hash of their id before the explosion.
    """
    if num_days < 1:
        raise ValueError("num_days must be at least 1")
    spread = zones.repartition(partitions, "zone_id") if partitions else zones
    return spread.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(num_days - 1))).alias("day_index")
    ).withColumn("date", F.date_add(_start(start), F.col("day_index")))
