"""Zones whose daily demand has the most similar shape.

A zone and its nearest peers see the same weather and habits, so a rise that
only one of them shows is a leak. Comparing all zones with each other would not
scale. Instead, zones are put in order by a few random projections of their
curves and compared with those close by in any order. After that, the peers of a
zone's peers are tried in turn: they are likely peers too.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.operators.flow import quarter_hours
from hydrospark.session import staged

HOURS = 24


def demand_curves(logs: DataFrame) -> DataFrame:
    """Median inflow of each clock hour relative to the mean of all 24, as array ``curve``.

    Zones that lack an hour or never use water have no curve.
    """
    hours = quarter_hours(logs).groupBy("zone_id", F.hour("quarter").alias("hour")).agg(F.median("inflow_ls").alias("flow"))
    flows = F.transform(F.array_sort(F.collect_list(F.struct("hour", "flow"))), lambda x: x.flow)
    mean = reduce(Column.__add__, (F.get("flows", F.lit(h)) for h in range(HOURS))) / HOURS
    return (hours.groupBy("zone_id").agg(flows.alias("flows")).where(F.size("flows") == HOURS).withColumn("mean", mean)
            .where("mean > 0").select("zone_id", F.transform("flows", lambda x: x / F.col("mean")).alias("curve")))


def _distance(a: str, b: str) -> Column:
    return F.sqrt(reduce(Column.__add__, (F.pow(F.get(a, F.lit(h)) - F.get(b, F.lit(h)), 2) for h in range(HOURS))))


def _nearest(pairs: DataFrame, keep: int) -> DataFrame:
    """The nearest peers of each zone, of pairs that number a few hundred a zone."""
    found = F.collect_set(F.struct(_distance("curve", "peer_curve").alias("distance"), "peer_id"))
    return pairs.where("zone_id != peer_id").groupBy("zone_id").agg(F.slice(F.array_sort(found), 1, keep).alias("peers"))


def _close_by(curves: DataFrame, orders: int, block: int, seed: int) -> DataFrame:
    """Pairs of zones at most one block apart in one of several random orders."""
    draw = random.Random(seed)
    lines = F.array(*(reduce(Column.__add__, (F.get("curve", F.lit(h)) * draw.gauss(0, 1) for h in range(HOURS))) for _ in range(orders)))
    # Ranks count within each range partition, which starts where those before it end.
    placed = staged(curves.select("zone_id", "curve", F.posexplode(lines).alias("line", "place"))
                    .repartitionByRange("line", "place", "zone_id").withColumn("part", F.spark_partition_id()), "curve-orders")
    before = Window.partitionBy("line").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("line", "part").count().select("line", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + F.row_number().over(Window.partitionBy("line", "part").orderBy("place", "zone_id")) - 1
    ranked = placed.join(starts, ["line", "part"]).select("line", "zone_id", "curve", F.floor(rank / block).alias("block"))
    around = ranked.withColumn("block", F.explode(F.array(*(F.col("block") + k for k in (-1, 0, 1)))))
    return around.join(ranked.select("line", "block", F.col("zone_id").alias("peer_id"), F.col("curve").alias("peer_curve")), ["line", "block"])


def comparison_zones(logs: DataFrame, peers: int = 5, orders: int = 4, block: int = 32, tried: int = 24, rounds: int = 4,
                     seed: int = 42) -> DataFrame:
    """The ``peers`` zones of most similar daily demand for each zone, nearest first.

    Up to twice ``block`` zones the result is exact. Beyond, a few peers may be
    missed; more ``rounds`` or ``tried`` peers find more. Every zone gets
    ``peers`` others, or all if there are fewer.
    """
    curves = staged(demand_curves(logs), "demand-curves")
    near = staged(_nearest(_close_by(curves, orders, block, seed), tried), "zone-peers")
    other = curves.select(F.col("zone_id").alias("peer_id"), F.col("curve").alias("peer_curve"))
    for _ in range(rounds):
        through = near.select("zone_id", F.explode("peers.peer_id").alias("via"))
        beyond = near.select(F.col("zone_id").alias("via"), F.col("peers.peer_id").alias("next"))
        tries = through.join(beyond, "via").groupBy("zone_id").agg(
            F.array_distinct(F.concat(F.collect_list("via"), F.flatten(F.collect_list("next")))).alias("next"))
        pairs = tries.select("zone_id", F.explode("next").alias("peer_id")).join(other, "peer_id").join(curves, "zone_id")
        near = staged(_nearest(pairs, tried), "zone-peers")
    return near.select("zone_id", F.posexplode(F.slice("peers", 1, peers)).alias("at", "peer")).select(
        "zone_id", (F.col("at") + 1).alias("rank"), "peer.peer_id", "peer.distance")
