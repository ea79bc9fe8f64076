"""Plain-English incident sentences and their delivery rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrospark import schemas
from hydrospark.functions.numeric import rnd
from hydrospark.operators.network import neighbours

# How each detected class is named in a report sentence.
CLASS_LABELS = {
    "burst": "suspected pipe burst",
    "leak": "suspected background leakage",
    "transient": "pressure transient",
}


def _two_decimals(x: Column) -> Column:
    """Half-even to exactly two decimals, 'n/a' for null; no negative zero."""
    return F.when(x.isNull(), "n/a").otherwise(F.format_string("%.2f", rnd(x, 2)))


def incident_sentences(incidents: DataFrame, zones: DataFrame) -> DataFrame:
    """Incidents with the registered ``zone_name`` (null when unknown) and a
    templated ``sentence`` naming the zone by name, or by id when it has none.
    """
    register = zones.select("zone_id", "zone_name")
    joined = incidents.join(register, "zone_id", "left")
    labels = F.create_map(*[F.lit(x) for kv in CLASS_LABELS.items() for x in kv])
    name = F.coalesce(F.col("zone_name"), F.col("zone_id"))
    sentence = F.concat(
        name,
        F.lit(" ("),
        F.col("zone_id"),
        F.lit("): "),
        F.coalesce(labels[F.col("anomaly_class")], F.col("anomaly_class")),
        F.lit(" from "),
        F.date_format("first_date", "yyyy-MM-dd"),
        F.lit(" to "),
        F.date_format("last_date", "yyyy-MM-dd"),
        F.lit(" ("),
        F.col("n_days").cast("string"),
        F.lit(" days), peak night-flow rise "),
        _two_decimals(F.col("peak_d_mnf")),
        F.lit(" l/s, lowest pressure change "),
        _two_decimals(F.col("min_d_pressure")),
        F.lit(" m, "),
        F.col("alert_days").cast("string"),
        F.lit(" alert days."),
    )
    return joined.select(*schemas.INCIDENTS.fieldNames(), "zone_name", sentence.alias("sentence"))


def incident_facts(found: DataFrame, residuals: DataFrame, zones: DataFrame, links: DataFrame, days_before: int = 14) -> DataFrame:
    """What a writer needs to report on each incident, in one row.

    Adds the registered name and size of the zone and three lists: ``days``, the
    readings from ``days_before`` before the incident to its end; ``earlier``,
    the zone's incidents before it; ``nearby``, incidents of neighbouring zones
    that share a date with it. Lists without entries are empty.
    """
    key = ["zone_id", "first_date"]
    inc = found.select(*key, "last_date", "anomaly_class", "peak_d_mnf", "min_d_pressure")
    day = ("date", "mnf_ls", "pressure_m", "acoustic_alert", "d_mnf", "d_pressure")
    days = (inc.select(*key, "last_date").join(residuals, "zone_id")
            .where((F.col("date") <= F.col("last_date")) & (F.col("date") >= F.date_sub("first_date", days_before)))
            .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct(*day))).alias("days")))
    before = Window.partitionBy("zone_id").orderBy("first_date").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.collect_list(F.struct("anomaly_class", "first_date", "last_date")).over(before)
    other = inc.select(F.col("zone_id").alias("neighbour"), F.struct(
        F.col("zone_id"), F.col("first_date"), F.col("anomaly_class"), F.col("last_date")).alias("other"))
    nearby = (inc.select(*key, "last_date").join(neighbours(links), "zone_id").join(other, "neighbour")
              .where((F.col("other.first_date") <= F.col("last_date")) & (F.col("other.last_date") >= F.col("first_date")))
              .groupBy(*key).agg(F.sort_array(F.collect_list("other")).alias("others")))
    in_order = F.transform("others", lambda x: F.struct(x.zone_id.alias("zone_id"), x.anomaly_class.alias("anomaly_class"),
                                                        x.first_date.alias("first_date"), x.last_date.alias("last_date")))
    return (inc.withColumn("earlier", earlier).join(days, key, "left").join(nearby, key, "left")
            .join(zones.select("zone_id", "zone_name", "zone_size"), "zone_id", "left")
            .select("zone_id", "first_date", "last_date", "anomaly_class", "peak_d_mnf", "min_d_pressure", "zone_name", "zone_size", "days", "earlier",
                    F.coalesce(in_order, F.array().cast("array<struct<zone_id: string, anomaly_class: string, first_date: date, last_date: date>>"))
                    .alias("nearby")))
