"""Current readings, enrichment and the readings set operations.

The feed repeats rows (re-sent batches), revises readings (later rows for the
same zone and day) and skews badly (one trunk zone re-sends every few
minutes). :func:`current_readings` reduces it to one row per zone and day with
an aggregate, not a window: the aggregate is combined map-side, so each task
sends at most one row per key to the shuffle however hot the key is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrospark import schemas
from hydrospark.functions.readings import clean_measures, latest_struct, without_names


def current_readings(feed: DataFrame, *first: Column) -> DataFrame:
    """One row per non-null (zone_id, date): the latest delivered row.

    Latest means last by received_at, batch_id, mnf_ls, pressure_m,
    acoustic_alert, with nulls first and NaN above numbers. All nine columns
    come back as delivered; zone ids are compared exactly.

    ``first`` are functions of zone id and date that the aggregate sorts by
    before these two; they change no row.
    """
    keyed = feed.where(F.col("zone_id").isNotNull() & F.col("date").isNotNull())
    latest = keyed.groupBy(*first, "zone_id", "date").agg(latest_struct().alias("r"))
    return latest.select(
        "date",
        "zone_id",
        *[F.col("r." + c).alias(c) for c in schemas.FEED_COLUMNS if c not in ("date", "zone_id")],
    ).select(*schemas.FEED_COLUMNS)


def cleaned_readings(feed: DataFrame, *first: Column) -> DataFrame:
    """Current readings in the seven readings columns with impossible measures
    nulled (see :func:`hydrospark.functions.clean_measures`)."""
    return clean_measures(current_readings(feed, *first).select(*schemas.READING_COLUMNS))


def measured_days(feed: DataFrame) -> DataFrame:
    """Zone, date and cleaned measures of the current readings.

    Zone ids tend to begin alike, and Spark sorts fast by the first eight bytes
    only, so a hash goes first.
    """
    return cleaned_readings(without_names(feed), F.hash("zone_id", "date").alias("_hash")).drop("zone_name", "zone_size")


def conform_zones(zones: DataFrame) -> DataFrame:
    """The register in the zone schema, values exactly as stored."""
    return zones.select(
        F.col("zone_id").cast("string"),
        F.col("zone_name").cast("string"),
        F.col("zone_size").cast("string"),
        F.col("base_mnf").cast("double"),
    )


def enrich_readings(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Replace the sender's zone name and size with the register's.

    A left join on the exact zone id keeps every reading; an unknown zone gets
    nulls. The register is far smaller than the readings, so AQE broadcasts it
    whenever it measures under the broadcast threshold.
    """
    register = zones.select("zone_id", "zone_name", "zone_size")
    return (
        readings.drop("zone_name", "zone_size")
        .join(register, "zone_id", "left")
        .select(*schemas.READING_COLUMNS)
    )


def union_readings(*frames: DataFrame) -> DataFrame:
    """UNION ALL of readings frames by column name, cast to the readings
    types. Duplicates are kept."""
    typed = [
        f.select(*[F.col(fld.name).cast(fld.dataType) for fld in schemas.READINGS.fields])
        for f in frames
    ]
    out = typed[0]
    for f in typed[1:]:
        out = out.unionByName(f)
    return out


def dataset_summary(feed: DataFrame) -> DataFrame:
    """Row count (repeats included), distinct exact zone ids, distinct dates."""
    return feed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("zone_id").alias("n_zones"),
        F.countDistinct("date").alias("n_days"),
    )


def preview(readings: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` readings by zone id (binary order), then date."""
    return readings.orderBy("zone_id", "date").limit(n).select(*schemas.READING_COLUMNS)
