"""Rule-based anomaly detection on daily readings.

A day's residual is its reading minus the zone's median of the previous
``lookback`` calendar days. Bursts jump in flow and drop in pressure with the
acoustic logger firing; transients drop pressure with the logger firing while
flow stays near baseline; background leaks keep flow above baseline for
several consecutive days. Each day gets one class (burst over transient over
leak), and consecutive days of one class form an incident.

Every step is a window or aggregate partitioned by ``zone_id``: after the one
shuffle that groups a zone's readings, frames are bounded by the lookback, and
later windows reuse the same partitioning and sort order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrospark import schemas
from hydrospark.functions.numeric import rnd
from hydrospark.operators.events import event_days, known_intervals

CLASSES = ("burst", "leak", "transient")


@dataclass(frozen=True)
class Rules:
    """Thresholds of the detector; residuals are in l/s and m."""

    lookback: int = 28
    min_obs: int = 7
    burst_mnf: float = 2.0
    burst_pressure: float = -4.0
    transient_pressure: float = -3.0
    transient_mnf: float = 0.5
    leak_mnf: float = 0.4
    leak_min_days: int = 3


DEFAULT_RULES = Rules()


def median_of_sorted(values: Column) -> Column:
    """Median of a sorted array, null if it is empty."""
    n = F.size(values)
    mid = F.floor(n / 2).cast("int")
    odd = F.try_element_at(values, mid + 1)
    even = (F.try_element_at(values, mid) + F.try_element_at(values, mid + 1)) / 2.0
    return F.when(n % 2 == 1, odd).otherwise(even)


def residual(value: Column, history: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """``value`` minus the median of ``history``, the sorted earlier values."""
    enough = F.size(history) >= rules.min_obs
    return F.when(enough & value.isNotNull(), rnd(value - median_of_sorted(history), 6))


DAY = "_day"


def with_day(df: DataFrame) -> DataFrame:
    """Add the integer day number ``_day`` that every zone window orders by.

    Ordering by one stored column, rather than an expression each window
    would alias anew, lets Spark see that a zone's days are already sorted:
    the whole detection chain then needs one shuffle and one sort.
    """
    return df if DAY in df.columns else df.withColumn(DAY, F.unix_date(F.col("date")))


def _zone_days() -> Window:
    return Window.partitionBy("zone_id").orderBy(DAY)


#: Measures of daily readings and the names of their residuals.
DAILY_MEASURES = (("mnf_ls", "d_mnf"), ("pressure_m", "d_pressure"))


def with_residuals(readings: DataFrame, rules: Rules = DEFAULT_RULES, include: Column | None = None,
                   by: tuple[str, ...] = ("zone_id",), measures: tuple[tuple[str, str], ...] = DAILY_MEASURES) -> DataFrame:
    """Add ``d_mnf`` and ``d_pressure``: the measure minus the median of the
    zone's non-null values on dates d-lookback to d-1, rounded half-even to 6
    decimals; null with fewer than ``min_obs`` such values.

    ``include`` optionally restricts which earlier days may enter a baseline
    (used by the robust refit to leave flagged days out). ``by`` names the
    columns that make a series with one row a day, ``measures`` its values
    and their residuals.
    """
    frame = Window.partitionBy(*by).orderBy(DAY).rangeBetween(-rules.lookback, -1)
    # One bounded list per measure and day, built once and then reused: the
    # frame holds at most ``lookback`` values, so the window is O(rows).
    out = with_day(readings).select(
        "*",
        *[
            F.sort_array(
                F.collect_list(F.col(m) if include is None else F.when(include, F.col(m))).over(frame)
            ).alias("_h_" + m)
            for m, _ in measures
        ],
    )
    for measure, name in measures:
        out = out.withColumn(name, residual(F.col(measure), F.col("_h_" + measure), rules))
    return out.drop(*["_h_" + m for m, _ in measures])


def day_flags(rules: Rules = DEFAULT_RULES, prefix: str = "") -> dict[str, Column]:
    """What a day's own residuals and alert tell. A day with no flag is in no incident.

    ``prefix`` begins the names of the columns that hold them."""
    d_mnf, d_p, alert = (F.col(prefix + name) for name in ("d_mnf", "d_pressure", "acoustic_alert"))
    flags = {
        "is_burst": (d_mnf >= rules.burst_mnf) & (d_p <= rules.burst_pressure) & (alert == 1),
        "is_transient": (d_p <= rules.transient_pressure) & (d_mnf < rules.transient_mnf) & (alert == 1),
        "_marked": d_mnf >= rules.leak_mnf,
    }
    return {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}


def flag_days(residuals: DataFrame, rules: Rules = DEFAULT_RULES, with_runs: bool = False) -> DataFrame:
    """Add the three rule flags of each day.

    ``is_burst`` and ``is_transient`` are row filters. A leak mark is
    ``d_mnf >= leak_mnf``; ``is_leak`` marks days in a run of at least
    ``leak_min_days`` marked days on consecutive dates. With one reading per
    zone and date, k marked readings within k calendar days are k consecutive
    marked dates, so two bounded frames decide it: does a full run of k end
    on this day, and does one end within the next k - 1 days. Both frames
    hold at most k rows and share the zone's sort order.

    ``with_runs`` also adds the exact ``run_start`` and ``run_length`` of each
    marked day's maximal run (one more local sort per zone).
    """
    w = _zone_days()
    k = rules.leak_min_days
    flagged = with_day(residuals).withColumns(day_flags(rules))
    flagged = flagged.withColumn(
        "_run_ends", F.sum(F.col("_marked").cast("int")).over(w.rangeBetween(-(k - 1), 0)) == k
    )
    flagged = flagged.withColumn(
        "is_leak", F.col("_marked") & F.max(F.col("_run_ends")).over(w.rangeBetween(0, k - 1))
    ).drop("_run_ends")
    if with_runs:
        follows = F.date_diff(F.col("date"), F.lag("date").over(w)) == 1
        new_run = F.col("_marked") & ~F.coalesce(F.lag("_marked").over(w) & follows, F.lit(False))
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        flagged = flagged.withColumn("_new_run", new_run).withColumn(
            "_run", F.sum(F.col("_new_run").cast("int")).over(running)
        ).withColumn("_run_start", F.max(F.when(F.col("_new_run"), F.col("date"))).over(running))
        per_run = Window.partitionBy("zone_id", "_run")
        flagged = flagged.withColumn("_run_len", F.sum(F.col("_marked").cast("int")).over(per_run))
        flagged = flagged.withColumn("run_start", F.when(F.col("_marked"), F.col("_run_start"))).withColumn(
            "run_length", F.when(F.col("_marked"), F.col("_run_len")).cast("int")
        ).drop("_new_run", "_run", "_run_start", "_run_len")
    return flagged.drop("_marked")


def classify(residuals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``class``: burst, else transient, else leak, else none.

    Leak runs are found on all days before the priority applies, so a burst
    inside a run stays a burst and the run keeps its other days.
    """
    flagged = flag_days(residuals, rules)
    cls = (
        F.when(F.col("is_burst"), "burst")
        .when(F.col("is_transient"), "transient")
        .when(F.col("is_leak"), "leak")
        .otherwise("none")
    )
    return flagged.withColumn("class", cls).drop("is_burst", "is_transient", "is_leak")


RESIDUAL_COLUMNS = ["zone_id", "date", "mnf_ls", "pressure_m", "acoustic_alert", "d_mnf", "d_pressure"]


def detect_bursts(residuals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    d_mnf, d_p = F.col("d_mnf"), F.col("d_pressure")
    return residuals.where(
        (d_mnf >= rules.burst_mnf) & (d_p <= rules.burst_pressure) & (F.col("acoustic_alert") == 1)
    ).select("zone_id", "date", "mnf_ls", "pressure_m", "d_mnf", "d_pressure")


def detect_transients(residuals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    d_mnf, d_p = F.col("d_mnf"), F.col("d_pressure")
    return residuals.where(
        (d_p <= rules.transient_pressure) & (d_mnf < rules.transient_mnf) & (F.col("acoustic_alert") == 1)
    ).select("zone_id", "date", "mnf_ls", "pressure_m", "d_mnf", "d_pressure")


def detect_leaks(residuals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Marked days of runs of at least ``leak_min_days`` consecutive dates.
    Retrospective: a run's first days are output once the run is long enough."""
    return flag_days(residuals, rules, with_runs=True).where(F.col("is_leak")).select(
        "zone_id", "date", "d_mnf", "run_start", "run_length"
    )


def incident_days(classified: DataFrame) -> DataFrame:
    """Non-none days numbered by incident within their zone (``_inc``).

    A missing date or another class starts a new incident. Runs are numbered
    by a running sum over the zone's days, which keeps the zone partitioning
    of the classified days.
    """
    days = with_day(classified).where(F.col("class") != "none")
    w = _zone_days()
    new = ~F.coalesce(
        (F.lag("class").over(w) == F.col("class"))
        & (F.date_diff(F.col("date"), F.lag("date").over(w)) == 1),
        F.lit(False),
    )
    return days.withColumn("_new", new).withColumn(
        "_inc", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def incidents(classified: DataFrame, *extra: Column) -> DataFrame:
    """Merge consecutive days of one class within a zone into incidents:
    extent, peak flow rise, lowest pressure change and alert days.
    ``extra`` adds further aggregates over the incident's days."""
    agg = incident_days(classified).groupBy("zone_id", "_inc").agg(
        F.first("class").alias("anomaly_class"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("d_mnf").alias("peak_d_mnf"),
        F.min("d_pressure").alias("min_d_pressure"),
        F.sum(F.when(F.col("acoustic_alert") == 1, 1).otherwise(0)).cast("int").alias("alert_days"),
        *extra,
    )
    names = [c for c in agg.columns if c not in ("zone_id", "_inc") and c not in schemas.INCIDENTS.fieldNames()]
    return agg.select(*schemas.INCIDENTS.fieldNames(), *names)


def truth_days(intervals: DataFrame) -> DataFrame:
    """Per (zone_id, date) covered by a known-type event: its truth class
    (burst over transient over leak) and the number of covering events."""
    days = event_days(known_intervals(intervals))
    agg = days.groupBy("zone_id", "date").agg(
        F.max((F.col("anomaly_class") == "burst").cast("int")).alias("_b"),
        F.max((F.col("anomaly_class") == "transient").cast("int")).alias("_t"),
        F.count(F.lit(1)).cast("int").alias("n_events"),
    )
    truth = F.when(F.col("_b") == 1, "burst").when(F.col("_t") == 1, "transient").otherwise("leak")
    return agg.select("zone_id", "date", truth.alias("truth"), "n_events")


def truth_labels(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """One row per reading with its logged class, or none."""
    joined = readings.select("zone_id", "date").join(truth_days(intervals), ["zone_id", "date"], "left")
    return joined.select(
        "zone_id",
        "date",
        F.coalesce(F.col("truth"), F.lit("none")).alias("truth"),
        F.coalesce(F.col("n_events"), F.lit(0)).cast("int").alias("n_events"),
    )


def with_truth(days: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``truth`` (and ``n_events``) to any zone-day rows, such as
    classified days, by one left join with the known-type event days."""
    joined = days.join(truth_days(intervals), ["zone_id", "date"], "left")
    return joined.withColumn("truth", F.coalesce(F.col("truth"), F.lit("none"))).withColumn(
        "n_events", F.coalesce(F.col("n_events"), F.lit(0)).cast("int")
    )


def confusion(classified: DataFrame, truth: DataFrame) -> DataFrame:
    """Days per (truth, predicted) pair that occurs."""
    joined = classified.select("zone_id", "date", "class").join(
        truth.select("zone_id", "date", "truth"), ["zone_id", "date"]
    )
    return confusion_of(joined)


def confusion_of(labelled: DataFrame) -> DataFrame:
    """Confusion counts of days carrying both ``class`` and ``truth``."""
    return labelled.groupBy("truth", F.col("class").alias("predicted")).agg(F.count(F.lit(1)).alias("n_days"))


def scores(classified: DataFrame, truth: DataFrame) -> DataFrame:
    """Day-level tp, fp, fn, precision and recall per class; three rows.

    One global aggregate computes all nine counts, so the result has three
    rows even when no day matches.
    """
    joined = classified.select("zone_id", "date", "class").join(
        truth.select("zone_id", "date", "truth"), ["zone_id", "date"]
    )
    return scores_of(joined)


def scores_of(labelled: DataFrame) -> DataFrame:
    """Per-class scores of days carrying both ``class`` and ``truth``."""
    joined = labelled
    p, t = F.col("class"), F.col("truth")
    aggs = []
    for c in CLASSES:
        aggs += [
            F.sum(((p == c) & (t == c)).cast("long")).alias(f"tp_{c}"),
            F.sum(((p == c) & (t != c)).cast("long")).alias(f"fp_{c}"),
            F.sum(((t == c) & (p != c)).cast("long")).alias(f"fn_{c}"),
        ]
    counts = joined.agg(*aggs)
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("anomaly_class"),
                        F.coalesce(F.col(f"tp_{c}"), F.lit(0)).alias("tp"),
                        F.coalesce(F.col(f"fp_{c}"), F.lit(0)).alias("fp"),
                        F.coalesce(F.col(f"fn_{c}"), F.lit(0)).alias("fn"),
                    )
                    for c in CLASSES
                ]
            )
        ).alias("s")
    ).select("s.*")
    return stacked.select(
        "anomaly_class",
        F.col("tp").cast("long"),
        F.col("fp").cast("long"),
        F.col("fn").cast("long"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
    )


def event_status(intervals: DataFrame, classified: DataFrame) -> DataFrame:
    """Per known-type event: days with readings, days caught as its class,
    first caught date and delay from the event's start."""
    events = known_intervals(intervals)
    days = event_days(events).select("event_id", "zone_id", "date", "anomaly_class")
    matched = days.join(classified.select("zone_id", "date", F.col("class")), ["zone_id", "date"])
    caught = F.col("class") == F.col("anomaly_class")
    per_event = matched.groupBy("event_id").agg(
        F.count(F.lit(1)).cast("int").alias("observed_days"),
        F.sum(caught.cast("int")).cast("int").alias("caught_days"),
        F.min(F.when(caught, F.col("date"))).alias("first_caught"),
    )
    out = events.join(per_event, "event_id", "left")
    return out.select(
        "event_id",
        "zone_id",
        "anomaly_type",
        "n_days",
        F.coalesce(F.col("observed_days"), F.lit(0)).alias("observed_days"),
        F.coalesce(F.col("caught_days"), F.lit(0)).alias("caught_days"),
        (F.coalesce(F.col("caught_days"), F.lit(0)) > 0).alias("detected"),
        "first_caught",
        F.date_diff(F.col("first_caught"), F.col("start_date")).cast("int").alias("delay_days"),
    )
