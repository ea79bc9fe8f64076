"""Sketch-based daily summaries for dashboards over very many zones.

Both use Spark's mergeable sketches (HyperLogLog++ and Greenwald-Khanna
quantile summaries): each task builds a small sketch per day, and only the
sketches cross the shuffle, so cost grows with days, not with zones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_active_zones(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact feed rows and an estimate of distinct zone ids.

    With relative standard deviation ``rsd`` = 1%, a 5% error is five
    standard deviations away.
    """
    keyed = feed.where(F.col("date").isNotNull() & F.col("zone_id").isNotNull())
    return keyed.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("zone_id", rsd).alias("approx_zones"),
    )


def approx_daily_quantiles(readings: DataFrame, quantiles=(0.1, 0.5, 0.9), accuracy: int = 1000) -> DataFrame:
    """Per date: count of non-null flows and approximate percentiles.

    ``percentile_approx`` returns a value of the data whose rank is within
    ``n / accuracy`` of the exact rank: 0.1% of the day's zones by default,
    a tenth of a 1% rank tolerance, with sketches ten times smaller than at
    the function's own default.
    """
    vals = readings.where(F.col("mnf_ls").isNotNull())
    agg = vals.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("mnf_ls", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("date", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
