"""Summaries of cleaned current readings: per day, per zone, per week, per
size band, trends, rolling means and outliers.

All are aggregates or zone-partitioned windows over one row per zone and day.
Aggregates are combined map-side before their shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.operators.events import DEFAULT_START

def _alert_day():
    return F.when(F.col("acoustic_alert") == 1, 1).otherwise(0)


def network_daily_summary(readings: DataFrame) -> DataFrame:
    """Per date: readings, non-null flows, total flow, mean pressure and
    readings with an alert."""
    return readings.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.count("mnf_ls").alias("n_mnf"),
        F.sum("mnf_ls").alias("total_mnf"),
        F.avg("pressure_m").alias("mean_pressure"),
        F.sum(_alert_day()).cast("long").alias("alert_zones"),
    )


def size_band(size: F.Column) -> F.Column:
    """Small, Medium or Large from free-text sizes; anything else Unknown."""
    norm = F.lower(F.regexp_replace(size, r"^\s+|\s+$", ""))
    return (
        F.when(norm == "small", "Small")
        .when(norm == "medium", "Medium")
        .when(norm == "large", "Large")
        .otherwise("Unknown")
    )


def size_band_daily(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Per date and normalised register size band: readings and mean measures."""
    register = zones.select("zone_id", F.col("zone_size").alias("_reg_size"))
    joined = readings.select("zone_id", "date", "mnf_ls", "pressure_m").join(register, "zone_id", "left")
    return joined.groupBy("date", size_band(F.col("_reg_size")).alias("size_band")).agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.avg("mnf_ls").alias("mean_mnf"),
        F.avg("pressure_m").alias("mean_pressure"),
    )


def zone_flow_stats(readings: DataFrame) -> DataFrame:
    return readings.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count("mnf_ls").alias("n_mnf"),
        F.avg("mnf_ls").alias("mean_mnf"),
        F.stddev_samp("mnf_ls").alias("sd_mnf"),
        F.min("mnf_ls").alias("min_mnf"),
        F.max("mnf_ls").alias("max_mnf"),
        F.avg("pressure_m").alias("mean_pressure"),
        F.stddev_samp("pressure_m").alias("sd_pressure"),
    )


def alert_rate_by_zone(readings: DataFrame) -> DataFrame:
    return readings.groupBy("zone_id").agg(
        F.count("acoustic_alert").alias("n_days"),
        F.sum(_alert_day()).cast("long").alias("alert_days"),
    ).withColumn("alert_rate", F.try_divide(F.col("alert_days").cast("double"), F.col("n_days").cast("double")))


def weekly_zone_summary(readings: DataFrame) -> DataFrame:
    """Per zone and Monday-started week."""
    return readings.groupBy("zone_id", F.trunc("date", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("mnf_ls").alias("mean_mnf"),
        F.max("mnf_ls").alias("max_mnf"),
        F.min("pressure_m").alias("min_pressure"),
        F.sum(_alert_day()).cast("long").alias("alert_days"),
    )


def zone_flow_trend(readings: DataFrame, origin: str = DEFAULT_START) -> DataFrame:
    """Least-squares line of flow against days since ``origin`` per zone.

    Slope is ``covar_pop(t, y) / var_pop(t)``, from Spark's numerically stable
    streaming moments; zones with fewer than two dates give no row.
    """
    t = F.date_diff(F.col("date"), F.lit(origin).cast("date")).cast("double")
    pts = readings.where(F.col("mnf_ls").isNotNull()).select("zone_id", t.alias("t"), F.col("mnf_ls").alias("y"))
    fit = pts.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("t", "y").alias("_cov"),
        F.var_pop("t").alias("_var"),
        F.avg("t").alias("_mt"),
        F.avg("y").alias("_my"),
    )
    fit = fit.where((F.col("n") >= 2) & (F.col("_var") > 0))
    slope = F.col("_cov") / F.col("_var")
    return fit.select("zone_id", "n", slope.alias("slope"), (F.col("_my") - slope * F.col("_mt")).alias("intercept"))


def rolling_flow(readings: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of flow over the calendar days d-(days-1) to d."""
    w = Window.partitionBy("zone_id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return readings.select(
        "zone_id",
        "date",
        "mnf_ls",
        F.avg("mnf_ls").over(w).alias("mean_7d"),
        F.count("mnf_ls").over(w).cast("int").alias("n_7d"),
    )


def flow_zscore_outliers(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings at least ``threshold`` sample standard deviations from their
    zone's mean flow."""
    w = Window.partitionBy("zone_id")
    stats = readings.select(
        "zone_id",
        "date",
        "mnf_ls",
        F.avg("mnf_ls").over(w).alias("zone_mean"),
        F.stddev_samp("mnf_ls").over(w).alias("zone_sd"),
    )
    z = (F.col("mnf_ls") - F.col("zone_mean")) / F.col("zone_sd")
    return stats.where(
        F.col("mnf_ls").isNotNull()
        & (F.col("zone_sd") > 0)
        & (F.abs(F.col("mnf_ls") - F.col("zone_mean")) >= F.lit(threshold) * F.col("zone_sd"))
    ).withColumn("z", z)


def zone_excess_flow(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean flow above the registered base flow, per registered zone."""
    per_zone = readings.where(F.col("mnf_ls").isNotNull()).groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("mnf_ls").alias("mean_mnf")
    )
    base = zones.where(F.col("base_mnf").isNotNull()).select("zone_id", "base_mnf")
    joined = per_zone.join(base, "zone_id")
    excess = F.col("mean_mnf") - F.col("base_mnf")
    return joined.select(
        "zone_id",
        "n_days",
        "base_mnf",
        "mean_mnf",
        excess.alias("excess"),
        F.when(F.col("base_mnf") != 0, excess / F.col("base_mnf")).alias("excess_share"),
    )


def monthly_incident_summary(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy(F.trunc("first_date", "month").alias("month"), "anomaly_class").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.countDistinct("zone_id").alias("n_zones"),
        F.sum("n_days").cast("long").alias("total_days"),
        F.sum("alert_days").cast("long").alias("alert_days"),
    )


def zone_scorecard(classified: DataFrame) -> DataFrame:
    """Per zone with detected days: days per class, incidents and the latest
    detected date, in one pass over the numbered incident days (an incident
    is counted at its first day), so the detection runs once."""
    from hydrospark.operators.detection import incident_days

    days = incident_days(classified)
    return days.groupBy("zone_id").agg(
        *[F.sum((F.col("class") == c).cast("long")).alias(f"{c}_days") for c in ("burst", "leak", "transient")],
        F.sum(F.col("_new").cast("long")).alias("n_incidents"),
        F.max("date").alias("last_date"),
    )


def top_leaking_zones(classified: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` zones with most leak days; a ranked top-k report."""
    per_zone = classified.where(F.col("class") == "leak").groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("leak_days"), F.avg("d_mnf").alias("mean_excess")
    )
    order = [F.col("leak_days").desc(), F.col("mean_excess").desc_nulls_last(), F.col("zone_id").asc()]
    top = per_zone.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "zone_id", "leak_days", "mean_excess"
    )


def daily_detection_summary(classified: DataFrame) -> DataFrame:
    """Per date: zones with a reading and zones in each detected class."""
    return classified.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_zones"),
        *[F.sum((F.col("class") == c).cast("long")).alias(f"{c}_zones") for c in ("burst", "leak", "transient")],
    )


# Litres per second sustained over a day, in cubic metres: 86,400 s / 1,000 l.
M3_PER_LS_DAY = 86.4


def incident_excess_volume(classified: DataFrame) -> DataFrame:
    """Estimated water lost per incident: the night-flow rise above baseline,
    taken as lasting the whole day, summed over the incident's days.

    Night flow is the least-demand hour, so this is a standard first
    estimate of leakage, not a metered volume. It is one more aggregate over
    the incident grouping, so no join is needed.
    """
    from hydrospark.operators.detection import incidents

    excess = F.sum(F.greatest(F.coalesce(F.col("d_mnf"), F.lit(0.0)), F.lit(0.0))) * F.lit(M3_PER_LS_DAY)
    return incidents(classified, excess.alias("excess_m3")).select(
        "zone_id", "first_date", "anomaly_class", "n_days", "excess_m3"
    )


def incident_timeline(incidents: DataFrame) -> DataFrame:
    """Per date and class: incidents that opened (first day) and closed
    (last day) on that date, for notifying field crews once per change.

    Each incident yields its opening and its closing as two rows of one
    generator, so the incidents are computed once and then aggregated.
    """
    events = incidents.select(
        "anomaly_class",
        F.inline(
            F.array(
                F.struct(F.col("first_date").alias("date"), F.lit(1).alias("o"), F.lit(0).alias("c")),
                F.struct(F.col("last_date").alias("date"), F.lit(0).alias("o"), F.lit(1).alias("c")),
            )
        ),
    )
    return events.groupBy("date", "anomaly_class").agg(
        F.sum("o").cast("long").alias("opened"), F.sum("c").cast("long").alias("closed")
    )


def pressure_compliance(cleaned: DataFrame, minimum: float = 45.0) -> DataFrame:
    """Days per zone with pressure below the service minimum.

    Days without a known pressure don't count; a zone that has none keeps its
    row, with nulls. A pressure of exactly ``minimum`` complies.
    """
    below = F.col("pressure_m") < minimum
    return cleaned.groupBy("zone_id").agg(
        F.count("pressure_m").alias("n_days"), F.count_if(below).alias("days_below"),
        F.min("pressure_m").alias("lowest_pressure"), F.max(F.when(below, F.col("date"))).alias("last_below"),
    ).select("zone_id", "n_days", "days_below", F.try_divide(F.col("days_below").cast("double"), F.col("n_days").cast("double")).alias("share_below"),
             "lowest_pressure", "last_below")
