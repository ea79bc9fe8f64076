"""Quarter-hourly flow logs: night flow, bursts to the quarter-hour and faulty loggers.

Loggers upload a day at a time, late, twice or with other values. Every
operator here starts from one kept row for each zone and quarter-hour, picked
by an aggregate that Spark combines before its shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.functions.numeric import rnd
from hydrospark.operators.detection import DAY, Rules, with_residuals

#: A burst raises inflow and lowers pressure by so much against the same quarter-hour of earlier days.
BURST_RISE, BURST_DROP = 2.0, 4.0
#: Cubic metres that one litre per second makes in a quarter-hour.
M3_PER_QUARTER = 0.9


def unusable_reason() -> Column:
    """Why a log row can't be used, or null if it can."""
    return (F.when(F.col("zone_id").isNull(), "null_zone_id")
            .when(F.col("logged_at").isNull(), "null_logged_at")
            .when(F.col("inflow_ls").isNull(), "null_inflow")
            .when(F.isnan("inflow_ls"), "nan_inflow")
            .when(F.col("inflow_ls") < 0, "negative_inflow"))


def latest_logs(logs: DataFrame) -> DataFrame:
    """The kept row of each exact zone id and clock quarter-hour, as delivered, with the start of its ``quarter``.

    Of usable rows in a quarter-hour, the last one by arrival, log time, inflow
    and pressure counts (nulls first, NaN above numbers). Rows kept before can be
    passed again together with new ones.
    """
    latest = F.max(F.struct("received_at", "logged_at", "inflow_ls", "pressure_m")).alias("r")
    return (logs.where(unusable_reason().isNull())
            .groupBy("zone_id", F.window("logged_at", "15 minutes").start.alias("quarter")).agg(latest)
            .select("zone_id", "quarter", "r.*"))


def quarter_hours(logs: DataFrame) -> DataFrame:
    """The kept row of each zone and quarter-hour with its ``date``; impossible pressures become null."""
    pressure = F.col("pressure_m")
    return latest_logs(logs).select("zone_id", "quarter", F.to_date("quarter").alias("date"), "logged_at", "inflow_ls",
                                    F.when((pressure > 0) & ~F.isnan(pressure), pressure).alias("pressure_m"))


def _slot() -> Column:
    """Quarter-hours since midnight."""
    return F.hour("quarter") * 4 + F.floor(F.minute("quarter") / 15).cast("int")


def night_flow(logs: DataFrame, until_hour: int = 6) -> DataFrame:
    """The lowest mean inflow over one hour of each zone's night.

    An hour is four successive quarter-hours between midnight and
    ``until_hour``; hours with a missing quarter don't count, and nights without
    a whole hour give no row. Ties go to the earliest hour. ``pressure_m`` is the
    mean of the hour's known pressures.
    """
    hour = Window.partitionBy("zone_id", "date").orderBy("slot").rangeBetween(0, 3)
    # Filtering the raw rows leaves three quarters of the day out of the shuffle.
    nights = quarter_hours(logs.where(F.hour("logged_at") < until_hour)).withColumn("slot", _slot())
    hours = nights.select("zone_id", "date", "quarter", F.count("*").over(hour).alias("n"),
                          rnd(F.avg("inflow_ls").over(hour), 4).alias("flow"), F.avg("pressure_m").over(hour).alias("pressure_m"))
    return (hours.where("n = 4").groupBy("zone_id", "date").agg(F.min(F.struct("flow", "quarter", "pressure_m")).alias("least"))
            .select("date", "zone_id", F.col("least.flow").alias("mnf_ls"), "least.pressure_m", F.col("least.quarter").alias("window_start")))


def burst_quarters(logs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Quarter-hours in which inflow is up and pressure down as in a burst, with their ``rise``.

    The baseline is the median of the same quarter-hour over the days before.
    """
    judged = with_residuals(quarter_hours(logs).withColumn("slot", _slot()), rules, by=("zone_id", "slot"),
                            measures=(("inflow_ls", "rise"), ("pressure_m", "change")))
    return judged.where((F.col("rise") >= BURST_RISE) & (F.col("change") <= -BURST_DROP)).drop(DAY)


def joined_quarters(marked: DataFrame, max_gap: str = "1 hour", min_quarters: int = 4) -> DataFrame:
    """Episodes of marked quarter-hours, which have ``zone_id``, ``quarter`` and ``rise``.

    Those of a zone belong together if each starts at most ``max_gap`` after the
    one before, also across midnight.
    """
    zone = Window.partitionBy("zone_id").orderBy("quarter")
    begins = F.coalesce(F.col("quarter") > F.lag("quarter").over(zone) + F.expr(f"INTERVAL {max_gap}"), F.lit(True))
    episodes = marked.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(zone))
    return (episodes.groupBy("zone_id", "episode")
            .agg(F.min("quarter").alias("started_at"), (F.max("quarter") + F.expr("INTERVAL 15 MINUTES")).alias("ended_at"),
                 F.count("*").cast("int").alias("n_marked"), F.sum(F.col("rise") * M3_PER_QUARTER).alias("lost_m3"))
            .where(F.col("n_marked") >= min_quarters).drop("episode"))


def burst_episodes(logs: DataFrame, max_gap: str = "1 hour", min_quarters: int = 4) -> DataFrame:
    """When each burst began and ended and how much water it lost."""
    return joined_quarters(burst_quarters(logs), max_gap, min_quarters)


def logger_faults(logs: DataFrame, stuck_quarters: int = 12) -> DataFrame:
    """Zones and dates whose meter was stuck at one value or whose clock was wrong.

    ``longest_same`` is the longest series of successive quarter-hours with one
    inflow, ``clock_offset_s`` the least delay of a log time behind its quarter-hour.
    """
    day = Window.partitionBy("zone_id", "date").orderBy("slot")
    same = (F.col("slot") == F.lag("slot").over(day) + 1) & (F.col("inflow_ls") == F.lag("inflow_ls").over(day))
    delay = F.floor(F.expr("timestampdiff(MICROSECOND, quarter, logged_at)") / 1_000_000)
    series = (quarter_hours(logs).withColumn("slot", _slot())
              .withColumn("begins", (~F.coalesce(same, F.lit(False))).cast("int")).withColumn("series", F.sum("begins").over(day))
              .groupBy("zone_id", "date", "series").agg(F.count("*").alias("n"), F.min(delay).alias("delay")))
    days = series.groupBy("zone_id", "date").agg(
        F.sum("n").cast("int").alias("n_quarters"), F.max("n").cast("int").alias("longest_same"), F.min("delay").cast("int").alias("clock_offset_s"))
    return (days.withColumn("stuck", F.col("longest_same") >= stuck_quarters).withColumn("clock_wrong", F.col("clock_offset_s") > 0)
            .where("stuck OR clock_wrong"))
