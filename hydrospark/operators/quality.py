"""Feed and register quality: validation rules, quarantine, gaps, lags and
volume.

Rules are evaluated on raw feed rows with narrow expressions; the only join
is against the register's distinct zone ids, a table far smaller than the
feed (broadcast by AQE when it measures small, skew-split otherwise).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrospark import schemas
from hydrospark.operators.events import DEFAULT_DAYS, DEFAULT_START

# Row rules of the readings feed, in reporting order.
ROW_RULES = [
    "null_zone_id",
    "null_date",
    "date_out_of_calendar",
    "unknown_zone",
    "bad_mnf",
    "bad_pressure",
    "bad_alert",
]


def _calendar_bounds(start: str, num_days: int):
    first = F.lit(start).cast("date")
    return first, F.date_add(first, num_days - 1)


def with_zone_known(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``_known``: the row's zone id equals a register id exactly.

    Register ids must be unique. They are joined as they are: an aggregate
    before the join would keep Spark from splitting a zone with many rows.
    """
    known = zones.select("zone_id").withColumn("_known", F.lit(True))
    return feed.join(known, "zone_id", "left")


def rule_flags(df: DataFrame, start: str = DEFAULT_START, num_days: int = DEFAULT_DAYS) -> dict:
    """Boolean column per row rule; needs ``_known`` from
    :func:`with_zone_known`."""
    first, last = _calendar_bounds(start, num_days)
    mnf, pressure, alert = F.col("mnf_ls"), F.col("pressure_m"), F.col("acoustic_alert")
    return {
        "null_zone_id": F.col("zone_id").isNull(),
        "null_date": F.col("date").isNull(),
        "date_out_of_calendar": F.coalesce((F.col("date") < first) | (F.col("date") > last), F.lit(False)),
        "unknown_zone": F.col("zone_id").isNotNull() & F.col("_known").isNull(),
        "bad_mnf": F.coalesce(F.isnan(mnf) | (mnf < 0), F.lit(False)),
        "bad_pressure": F.coalesce(F.isnan(pressure) | (pressure <= 0), F.lit(False)),
        "bad_alert": F.coalesce(~alert.isin(0, 1), F.lit(False)),
    }


def quarantine(feed: DataFrame, zones: DataFrame, start: str = DEFAULT_START,
               num_days: int = DEFAULT_DAYS) -> DataFrame:
    """Every feed row breaking at least one rule, with ``reasons`` in rule
    order. Repeated rows stay repeated."""
    flagged = with_zone_known(feed, zones)
    flags = rule_flags(flagged, start, num_days)
    reasons = F.filter(F.array(*[F.when(flags[r], F.lit(r)) for r in ROW_RULES]), lambda x: x.isNotNull())
    broken = flags[ROW_RULES[0]]
    for r in ROW_RULES[1:]:
        broken = broken | flags[r]
    return flagged.where(broken).select(*schemas.FEED_COLUMNS, reasons.alias("reasons"))


def quality_report(feed: DataFrame, zones: DataFrame, start: str = DEFAULT_START,
                   num_days: int = DEFAULT_DAYS) -> DataFrame:
    """Rows breaking each of twelve rules; every rule appears, 0 when none.

    The feed is first reduced to its distinct rows with their multiplicity
    (an aggregate combined map-side, which also collapses a chattering
    zone's identical re-sends). Row rules are then counted on distinct rows
    weighted by multiplicity; ``exact_repeat`` counts rows beyond the first of
    identical rows and ``superseded`` the distinct keyed rows that are not
    their key's current reading.
    """
    distinct_rows = feed.groupBy(*schemas.FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    flags = rule_flags(distinct_rows, start, num_days)
    flags.update(
        {
            "null_mnf": F.col("mnf_ls").isNull(),
            "null_pressure": F.col("pressure_m").isNull(),
            "null_alert": F.col("acoustic_alert").isNull(),
        }
    )
    order = ROW_RULES + ["null_mnf", "null_pressure", "null_alert"]
    by_row = [n for n in order if n != "unknown_zone"]
    # One chain: per (zone_id, date), the distinct versions, their rows and
    # the rows breaking each rule; then one global row of all twelve counts.
    per_key = distinct_rows.groupBy("zone_id", "date").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum("_n").alias("_rows"),
        *[F.sum(F.when(flags[n], F.col("_n")).otherwise(0)).alias(n) for n in by_row],
    )
    # Only these counts meet the register, so a zone with many rows is as light as any.
    per_key = with_zone_known(per_key, zones).withColumn(
        "unknown_zone", F.when(F.col("zone_id").isNotNull() & F.col("_known").isNull(), F.col("_rows")).otherwise(0))
    keyed = F.col("zone_id").isNotNull() & F.col("date").isNotNull()
    totals = per_key.agg(
        *[F.sum(n).alias(n) for n in order],
        F.sum(F.col("_rows") - F.col("_versions")).alias("exact_repeat"),
        F.sum(F.when(keyed, F.col("_versions") - 1)).alias("superseded"),
    )
    return _as_rule_rows(totals, order + ["exact_repeat", "superseded"])


def _as_rule_rows(one_row: DataFrame, names) -> DataFrame:
    """Turn a one-row aggregate into (rule, n_rows) rows, nulls as 0."""
    return one_row.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("rule"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("n_rows"))
                  for n in names]
            )
        ).alias("s")
    ).select("s.rule", "s.n_rows")


def zone_register_check(zones: DataFrame) -> DataFrame:
    """Register rows with missing or non-standard attributes, issues in order."""
    name, size, base = F.col("zone_name"), F.col("zone_size"), F.col("base_mnf")
    checks = [
        ("name_null", name.isNull()),
        ("name_spaces", F.coalesce(name.rlike(r"^\s|\s$"), F.lit(False))),
        ("size_null", size.isNull()),
        ("size_nonstandard", F.coalesce(~size.isin("Small", "Medium", "Large"), F.lit(False))),
        ("base_null", base.isNull()),
        ("base_nonpositive", F.coalesce(base <= 0, F.lit(False))),
    ]
    issues = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return zones.select("zone_id", "zone_name", "zone_size", "base_mnf", issues.alias("issues")).where(
        F.size("issues") > 0
    )


def reading_gaps(feed: DataFrame, start: str = DEFAULT_START, num_days: int = DEFAULT_DAYS) -> DataFrame:
    """Per zone: reporting span in the calendar, days present and missing,
    and the longest run of missing days inside the span."""
    first, last = _calendar_bounds(start, num_days)
    dates = (
        feed.where(F.col("zone_id").isNotNull() & (F.col("date") >= first) & (F.col("date") <= last))
        .select("zone_id", "date")
        .distinct()
    )
    w = Window.partitionBy("zone_id").orderBy("date")
    gaps = dates.withColumn("_gap", F.date_diff(F.col("date"), F.lag("date").over(w)) - 1)
    agg = gaps.groupBy("zone_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("n_present"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )
    return agg.select(
        "zone_id",
        "first_date",
        "last_date",
        "n_present",
        (F.date_diff(F.col("last_date"), F.col("first_date")) + 1 - F.col("n_present")).cast("int").alias("n_missing"),
        "longest_gap",
    )


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Rows and zones per delivery lag in days."""
    lag = F.date_diff(F.to_date(F.col("received_at")), F.col("date")).cast("int")
    return feed.where(F.col("date").isNotNull()).groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("zone_id").alias("n_zones")
    )


def feed_volume_by_zone(feed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` zone ids (null included) with most feed rows; a top-k report."""
    per_zone = feed.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("date").alias("n_dates")
    )
    # The total is a scalar subquery, evaluated once and not joined; a row
    # count reads no column data.
    total = feed.agg(F.count(F.lit(1))).scalar()
    top = per_zone.orderBy(F.col("n_rows").desc(), F.col("zone_id").asc_nulls_first()).limit(n)
    return top.select("zone_id", "n_rows", "n_dates", (F.col("n_rows") / total).alias("share"))
