"""Trouble that spreads along the pipes between zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.operators.detection import DAY, with_day
from hydrospark.session import staged

#: A zone is disturbed on a day if its pressure lies so many metres below its baseline.
PRESSURE_DROP = 3.0


def neighbours(links: DataFrame) -> DataFrame:
    """Pairs of different zones joined by an open valve, each in both directions once.

    States are compared without case and surrounding white space, zone ids exactly.
    """
    state = F.lower(F.regexp_replace("valve_state", r"^\s+|\s+$", ""))
    joined = links.where((state == "open") & (F.col("zone_a") != F.col("zone_b")))
    return (joined.select(F.col("zone_a").alias("zone_id"), F.col("zone_b").alias("neighbour"))
            .union(joined.select("zone_b", "zone_a")).distinct())


def disturbed_days(residuals: DataFrame, drop: float = PRESSURE_DROP) -> DataFrame:
    """Residual days with low pressure."""
    return residuals.where(F.col("d_pressure") <= -drop)


def daily_groups(days: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``group``: the smallest zone id connected with a zone through zones of ``days`` on the same date.

    ``days`` has one row for each ``zone_id`` and ``date``. Zones take over the
    smallest id among their neighbours' groups and then that group's own group,
    so the distance covered doubles and few passes are needed. A zone with very
    many neighbours sends each of them one row a date.
    """
    keys = days.select("date", "zone_id")
    other = keys.withColumnRenamed("zone_id", "neighbour")
    edges = staged(keys.join(neighbours(links), "zone_id").join(other, ["date", "neighbour"]), "edges")
    groups = staged(edges.groupBy("date", "zone_id").agg(F.min(F.least("zone_id", "neighbour")).alias("group")), "groups")
    while True:
        of_neighbour = groups.select("date", F.col("zone_id").alias("neighbour"), F.col("group").alias("offered"))
        offered = edges.join(of_neighbour, ["date", "neighbour"]).groupBy("date", "zone_id").agg(F.min("offered").alias("offered"))
        least = groups.join(offered, ["date", "zone_id"]).select(
            "date", "zone_id", F.col("group").alias("before"), F.least("group", "offered").alias("group"))
        least = staged(least, "groups")
        onward = least.select("date", F.col("zone_id").alias("group"), F.col("group").alias("next"))
        groups = staged(least.join(onward, ["date", "group"]).select("date", "zone_id", "before", F.col("next").alias("group")), "groups")
        if groups.where("group != before").isEmpty():
            break
        groups = groups.drop("before")
    found = groups.select("date", "zone_id", F.col("group").alias("_group"))
    return days.join(found, ["date", "zone_id"], "left").withColumn("group", F.coalesce("_group", "zone_id")).drop("_group")


def located_bursts(residuals: DataFrame, links: DataFrame) -> DataFrame:
    """One row for each group of connected disturbed zones in which an acoustic logger fired.

    ``source_zone`` has the lowest pressure among the zones with an alert, the
    smallest id on ties; it is the zone to search first.
    """
    alert = F.col("acoustic_alert") == 1
    # Few days are disturbed, and the groups need them several times: find them once.
    disturbed = staged(disturbed_days(residuals), "disturbed")
    groups = daily_groups(disturbed, links).groupBy("date", "group").agg(
        F.min(F.when(alert, F.struct("d_pressure", "zone_id", "d_mnf"))).alias("source"),
        F.count("*").cast("int").alias("n_zones"), F.count_if(alert).cast("int").alias("n_alerts"),
        F.sort_array(F.collect_list("zone_id")).alias("zones"))
    return groups.where("n_alerts > 0").select(
        "date", F.col("source.zone_id").alias("source_zone"), "source.d_mnf", "source.d_pressure", "n_zones", "n_alerts", "zones")


def traced_drops(residuals: DataFrame, links: DataFrame, max_days: int = 7) -> DataFrame:
    """First days of low pressure, each traced back through connected zones.

    The predecessor of a drop is the latest one in a neighbouring zone 1 to
    ``max_days`` days earlier (ties: the lowest pressure, then the smallest zone id).
    ``origin_zone`` and ``origin_date`` are where predecessors lead in the end.
    """
    zone = Window.partitionBy("zone_id").orderBy(DAY)
    new = F.coalesce(F.lag(DAY).over(zone) < F.col(DAY) - 1, F.lit(True))
    drops = staged(with_day(disturbed_days(residuals)).withColumn("new", new).where("new")
                   .select("zone_id", "date", "d_pressure", DAY), "drops")
    earlier = drops.select(F.col("zone_id").alias("neighbour"), F.col("date").alias("from_date"),
                           F.col("d_pressure").alias("from_pressure"), F.col(DAY).alias("from_day"))
    found = (drops.join(neighbours(links), "zone_id").join(earlier, "neighbour")
             .where((F.col("from_day") < F.col(DAY)) & (F.col("from_day") >= F.col(DAY) - max_days))
             .groupBy("zone_id", "date")
             .agg(F.min(F.struct((-F.col("from_day")).alias("latest"), "from_pressure", "neighbour", "from_date")).alias("from")))
    traced = drops.drop(DAY).join(found, ["zone_id", "date"], "left").select(
        "zone_id", "date", "d_pressure", F.col("from.neighbour").alias("from_zone"), "from.from_date",
        F.coalesce("from.neighbour", "zone_id").alias("origin_zone"), F.coalesce("from.from_date", "date").alias("origin_date"),
        F.col("from").isNotNull().cast("int").alias("n_steps"))
    # Each pass doubles the number of steps taken, so chains of any length end soon.
    while True:
        traced = staged(traced, "traced")
        onward = traced.where("n_steps > 0").select(
            F.col("zone_id").alias("origin_zone"), F.col("date").alias("origin_date"),
            F.col("origin_zone").alias("_zone"), F.col("origin_date").alias("_date"), F.col("n_steps").alias("_steps"))
        if traced.join(onward, ["origin_zone", "origin_date"], "left_semi").isEmpty():
            return traced
        traced = traced.join(onward, ["origin_zone", "origin_date"], "left").select(
            "zone_id", "date", "d_pressure", "from_zone", "from_date", F.coalesce("_zone", "origin_zone").alias("origin_zone"),
            F.coalesce("_date", "origin_date").alias("origin_date"), (F.col("n_steps") + F.coalesce("_steps", F.lit(0))).alias("n_steps"))
