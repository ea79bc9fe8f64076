"""Lasting changes of a zone's night flow.

A leak or a repair moves the flow to another level and leaves it there. Each
zone's days are split into levels so that the flows lie close to the median of
their level and a new level pays for itself. The best split comes from the best
splits of all later days; zones are independent, so Spark deals them out, and a
task works on many zones at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrospark.operators.detection import median_of_sorted

MIN_DAYS = 3
#: What a further level costs: 0.5 litres per second over three days, in thousandths.
LEVEL_COST = 1500
#: Series that are split at once; their distances for all starts and ends fit a processor's cache.
SERIES = 64


def best_splits(values: np.ndarray, min_days: int = MIN_DAYS, level_cost: int = LEVEL_COST) -> list[list[int]]:
    """For each column of ``values``, the first places of the levels with the
    lowest sum of distances to medians and level costs.

    Ties go to fewer levels, then to the earliest starts. Empty if there are
    too few values for one level.
    """
    n, series = values.shape
    if n < min_days:
        return [[] for _ in range(series)]
    if int(np.abs(values).max()) + level_cost >= 2**62 // (n + 1) ** 2:
        values = values.astype(object)  # whole numbers of any size
    distance = np.zeros((n, n + 1, series), values.dtype)  # of the level from a start to an end
    level = values[None]  # the sorted values of each level of so many days, by start
    for days in range(1, n):
        level, new, starts = level[:, :-1], values[days:], np.arange(n - days)
        middle = np.minimum(np.maximum(new, level[(days - 1) // 2]), level[days // 2])
        distance[starts, starts + days + 1] = distance[starts, starts + days] + np.abs(new - middle)
        grown = np.concatenate([np.minimum(level, new), new[None]])
        np.maximum(level, grown[1:], out=grown[1:])
        level = grown
    # Cost and number of levels from a start to the last value, as one number, and where the next level starts.
    best, after = np.zeros((n + 1, series), values.dtype), np.full((n + 1, series), n)
    for start in range(n - min_days, -1, -1):
        ends = np.array([*range(start + min_days, n - min_days + 1), n])
        costs = (distance[start, ends] + level_cost) * (n + 1) + 1 + best[ends]
        pick = costs.argmin(axis=0)
        best[start], after[start] = costs[pick, np.arange(series)], ends[pick]
    found = []
    for nth in range(series):
        starts = [0]
        while (start := int(after[starts[-1], nth])) < n:
            starts.append(start)
        found.append(starts)
    return found


def best_split(values: list[int], min_days: int = MIN_DAYS, level_cost: int = LEVEL_COST) -> tuple[int, ...]:
    """``best_splits`` of one series."""
    return tuple(best_splits(np.array(values, dtype="int64").reshape(-1, 1), min_days, level_cost)[0])


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _starts(flows: pd.Series) -> pd.Series:
    found = pd.Series([None] * len(flows), index=flows.index, dtype=object)
    for _, alike in flows.groupby(flows.str.len()):
        for i in range(0, len(alike), SERIES):
            part = alike.iloc[i:i + SERIES]
            for place, starts in zip(part.index, best_splits(np.stack(part.tolist(), axis=1))):
                found.at[place] = starts
    return found


def flow_levels(cleaned: DataFrame) -> DataFrame:
    """Levels of each zone's night flow: extent, median flow and change from the level before.

    ``cleaned`` has one reading for each zone and date. Days without a flow are
    passed over; a zone with fewer than three values gives no row.
    """
    days = cleaned.where((F.col("mnf_ls") >= 0) & (F.col("mnf_ls") < float("inf"))).select(
        "zone_id", "date", F.rint(F.col("mnf_ls") * 1000).cast("long").alias("x"))
    zones = days.groupBy("zone_id").agg(F.sort_array(F.collect_list(F.struct("date", "x"))).alias("days"))
    split = zones.withColumn("starts", _starts(F.col("days.x")))
    levels = F.transform("starts", lambda start, i: F.slice(
        "days", start + 1, F.coalesce(F.try_element_at("starts", i + 2), F.size("days")) - start))
    flow = median_of_sorted(F.sort_array("level.x")) / 1000
    before = F.lag("flow_ls").over(Window.partitionBy("zone_id").orderBy("first_date"))
    return split.select("zone_id", F.explode(levels).alias("level")).select(
        "zone_id", F.col("level")[0]["date"].alias("first_date"), F.element_at("level", -1)["date"].alias("last_date"),
        F.size("level").alias("n_days"), flow.cast("double").alias("flow_ls"),
    ).withColumn("change_ls", F.col("flow_ls") - before)
