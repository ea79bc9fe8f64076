"""Burst episodes that follow quarter-hourly logs as they arrive.

Each micro-batch is merged into the kept log rows of its months. Quarter-hours
that look like a burst are judged again in those months and the next one, whose
baselines reach back, and episodes are joined anew from all marked
quarter-hours, a small part of the logs. Late and revised rows can so start,
lengthen, split or undo episodes, however late they come.

An episode has ended once its zone has sent a quarter-hour too late to belong to
it. Whatever changes in an ended episode afterwards also goes to a table of
corrections, for crews that were told the old times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hydrospark import schemas
from hydrospark.operators import flow
from hydrospark.session import staged
from hydrospark.streaming.feed import limited, run_batches
from hydrospark.streaming.month_table import MonthTable, months_of

_DATE = T.StructField("date", T.DateType())
LOGS = T.StructType([*schemas.FLOW_LOGS.fields, _DATE])
#: Marked quarter-hours; those without a rise only tell how far a zone's logs of the month reach.
MARKS = T.StructType([_DATE, T.StructField("zone_id", T.StringType()), T.StructField("quarter", T.TimestampNTZType()),
                      T.StructField("rise", T.DoubleType())])
_VALUES = [T.StructField("ended_at", T.TimestampNTZType()), T.StructField("n_marked", T.IntegerType()),
           T.StructField("lost_m3", T.DoubleType())]
_KEY = [T.StructField("zone_id", T.StringType()), T.StructField("started_at", T.TimestampNTZType())]
EPISODES = T.StructType([_DATE, *_KEY, *_VALUES, T.StructField("ended", T.BooleanType())])
CORRECTIONS = T.StructType([_DATE, *_KEY, *_VALUES, *(T.StructField(f"new_{f.name}", f.dataType) for f in _VALUES),
                            T.StructField("batch", T.LongType())])


def _table(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> MonthTable:
    return MonthTable(spark, f"{out_dir.rstrip('/')}/{name}", schema)


def _marks(logs: DataFrame) -> DataFrame:
    reach = logs.groupBy("zone_id", F.trunc("date", "month").alias("date")).agg(F.max("logged_at").alias("quarter"))
    return (flow.burst_quarters(logs.drop("date")).select(*MARKS.fieldNames())
            .unionByName(reach.withColumn("rise", F.lit(None).cast("double"))))


def _episodes(marks: DataFrame) -> DataFrame:
    reach = marks.groupBy("zone_id").agg(F.max("quarter").alias("reach"))
    return (flow.joined_quarters(marks.where("rise IS NOT NULL")).join(reach, "zone_id")
            .withColumn("date", F.to_date("started_at"))
            .withColumn("ended", F.expr("reach >= ended_at + INTERVAL 1 HOUR")).select(*EPISODES.fieldNames()))


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Episodes that differ, each with its ``old`` and ``new`` row; one of them is null where it began or is undone."""
    key = ["zone_id", "started_at"]
    pairs = old.select(*key, F.struct(*EPISODES.fieldNames()).alias("old")).join(
        new.select(*key, F.struct(*EPISODES.fieldNames()).alias("new")), key, "full")
    # Sums of doubles depend on the order of rows in their last digits.
    same = F.expr("old.ended_at <=> new.ended_at AND old.n_marked <=> new.n_marked AND old.ended <=> new.ended "
                  "AND round(old.lost_m3, 6) <=> round(new.lost_m3, 6)")
    return pairs.where(~same).withColumn("date", F.to_date("started_at"))


def stream_burst_episodes(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True,
                          files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep burst episodes and corrections of ended ones current while log files arrive.

    After a restart Spark replays an unfinished micro-batch. Every table skips
    what it already holds of it, and episodes are replaced last, so that the
    replay finds the same changes.
    """
    logs, marks = _table(spark, out_dir, "logs", LOGS), _table(spark, out_dir, "marks", MARKS)
    episodes, corrections = _table(spark, out_dir, "episodes", EPISODES), _table(spark, out_dir, "corrections", CORRECTIONS)

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.where(flow.unusable_reason().isNull()).withColumn("date", F.to_date("logged_at"))
        months = months_of(rows)
        logs.replace(epoch, months, lambda: flow.latest_logs(logs.read(months).unionByName(rows)).withColumn("date", F.to_date("quarter")))
        judged = months | {m + 1 for m in months}  # baselines reach back 28 days, and no month is shorter
        marks.replace(epoch, judged, lambda: _marks(logs.read(judged | {m - 1 for m in judged})))
        changes = staged(_changes(episodes.read(), _episodes(marks.read())), "episode-changes")
        ended = changes.where("old.ended AND NOT (new.ended_at <=> old.ended_at AND new.n_marked <=> old.n_marked "
                              "AND round(new.lost_m3, 6) <=> round(old.lost_m3, 6))")
        corrected = ended.select("date", "zone_id", "started_at", *(f"old.{f.name}" for f in _VALUES),
                                 *(F.col(f"new.{f.name}").alias(f"new_{f.name}") for f in _VALUES), F.lit(epoch).cast("long").alias("batch"))
        found = months_of(corrected)
        corrections.replace(epoch, found, lambda: corrections.read(found).unionByName(corrected))
        touched = months_of(changes)
        kept = episodes.read(touched).join(changes.select("zone_id", "started_at"), ["zone_id", "started_at"], "left_anti")
        episodes.replace(epoch, touched, lambda: kept.unionByName(changes.where("new IS NOT NULL").select("new.*")))

    reader = spark.readStream.schema(schemas.FLOW_LOGS).option("recursiveFileLookup", "true")
    arriving = limited(reader, files_per_trigger).parquet(source_dir)
    return run_batches(arriving, handle, f"{out_dir.rstrip('/')}/_checkpoint", available_now)


def burst_episodes_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Episodes as of the last micro-batch."""
    return _table(spark, out_dir, "episodes", EPISODES).read().drop("date", "ended")


def corrections_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """What changed in episodes after they had ended: old and new values, the latter null for an undone episode."""
    return _table(spark, out_dir, "corrections", CORRECTIONS).read().drop("date")
