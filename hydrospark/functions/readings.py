"""Helpers for picking the current delivered row and cleaning its measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Later in this order wins: arrival time, batch, then the measures. Spark
# orders nulls first and NaN above every number, which is the order wanted.
ORDER_COLUMNS = ["received_at", "batch_id", "mnf_ls", "pressure_m", "acoustic_alert"]

# Remaining columns break full ties so that the choice never depends on
# partitioning.
TIE_COLUMNS = ["zone_name", "zone_size"]


def latest_struct(*carry: str) -> Column:
    """``max`` over this struct keeps the latest row of a group.

    Its fields are the ordering columns, then tie breakers, then ``carry``.
    The aggregate is combined map-side, so a hot key is reduced to one row per
    task before any shuffle.
    """
    names = ORDER_COLUMNS + TIE_COLUMNS + [c for c in carry if c not in ORDER_COLUMNS + TIE_COLUMNS]
    return F.max(F.struct(*[F.col(c) for c in names]))


def without_names(feed: DataFrame) -> DataFrame:
    """The feed with null zone names and sizes.

    In the order of readings they only tell rows of equal measures apart, so who
    needs just the measures gets the same ones and spares sorting and moving text.
    """
    return feed.withColumns({c: F.lit(None).cast("string") for c in TIE_COLUMNS})


def clean_measures(df):
    """Null out impossible values: negative or NaN flow, non-positive or NaN
    pressure, and alerts other than 0 or 1."""
    mnf, pressure, alert = F.col("mnf_ls"), F.col("pressure_m"), F.col("acoustic_alert")
    return (
        df.withColumn("mnf_ls", F.when((mnf >= 0) & ~F.isnan(mnf), mnf))
        .withColumn("pressure_m", F.when((pressure > 0) & ~F.isnan(pressure), pressure))
        .withColumn("acoustic_alert", F.when(alert.isin(0, 1), alert))
    )
