"""End-to-end jobs that read inputs, write their tables and return results.

Every job writes its intermediate results as tables before reading them
back: each stage then starts from durable files, a lost executor costs at
most one stage, and no plan is computed twice. Outputs are replaced on rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark import schemas
from hydrospark.functions.readings import clean_measures
from hydrospark.operators import detection, events, feed, flow, history, levels, network, profiles, quality, readings, tuning
from hydrospark.operators.report import incident_facts, incident_sentences
from hydrospark.plans.zone_table import ZoneTable
from hydrospark.session import staged
from hydrospark.sources import csvio

DEFAULT_START = events.DEFAULT_START
DEFAULT_DAYS = events.DEFAULT_DAYS


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write a parquet table, replacing earlier output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- scenario dataset

@dataclass
class ScenarioRun:
    readings: DataFrame  # the rows read back from the written CSV
    summary: DataFrame  # n_rows, n_zones, n_days of the written data
    preview: DataFrame  # first five rows by zone_id, date
    event_lines: DataFrame  # one printable line per schedule row


def run_scenario(spark: SparkSession, zones_path: str, schedule_path: str, out_path: str,
                 start: str = DEFAULT_START, days: int = DEFAULT_DAYS, seed: int = 42) -> ScenarioRun:
    """Build scenario readings for every registered zone and day with the
    schedule's signatures, write them as CSV with a header and no index
    column (replacing earlier output) and summarise the written data."""
    zones = spark.read.schema(schemas.ZONES).parquet(zones_path)
    schedule = spark.read.schema(schemas.SCHEDULE).parquet(schedule_path)
    built = profiles.build_readings(zones, schedule, start, days, seed, events.calendar_tasks(zones, days))
    csvio.write_readings_csv(built, out_path)
    written = csvio.read_readings_csv(spark, out_path)
    return ScenarioRun(
        readings=written,
        summary=readings.dataset_summary(written),
        preview=readings.preview(written, 5),
        event_lines=events.describe_events(schedule),
    )


# ---------------------------------------------------------------- readings ingest

def unusable_reasons(feed_rows: DataFrame, zones: DataFrame, start: str, days: int) -> DataFrame:
    """Feed rows with ``reasons``: the rules that make a row unusable."""
    flagged = quality.with_zone_known(feed_rows, zones)
    flags = quality.rule_flags(flagged, start, days)
    names = ["null_zone_id", "null_date", "date_out_of_calendar", "unknown_zone"]
    reasons = F.filter(F.array(*[F.when(flags[n], F.lit(n)) for n in names]), lambda x: x.isNotNull())
    return flagged.withColumn("reasons", reasons).select(*schemas.FEED_COLUMNS, "reasons")


def run_readings_ingest(spark: SparkSession, feed_path: str, zones_path: str, out_dir: str,
                        start: str = DEFAULT_START, days: int = DEFAULT_DAYS) -> DataFrame:
    """Validate the raw feed, quarantine unusable rows, keep the current
    reading per zone and day with cleaned measures and the register's name
    and size, and write ``readings`` and ``quarantine`` under ``out_dir``."""
    feed_rows = spark.read.schema(schemas.FEED).parquet(feed_path)
    zones = spark.read.schema(schemas.ZONES).parquet(zones_path)
    judged = _write(unusable_reasons(feed_rows, zones, start, days), f"{out_dir}/_judged")
    judged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    usable = judged.where(F.size("reasons") == 0).select(*schemas.FEED_COLUMNS)
    cur = clean_measures(readings.current_readings(usable))
    register = zones.select("zone_id", F.col("zone_name").alias("_name"), F.col("zone_size").alias("_size"))
    clean = cur.join(register, "zone_id").select(
        "date",
        "zone_id",
        F.col("_name").alias("zone_name"),
        F.col("_size").alias("zone_size"),
        "mnf_ls",
        "pressure_m",
        "acoustic_alert",
        "received_at",
        "batch_id",
    )
    return _write(clean, f"{out_dir}/readings")


# ---------------------------------------------------------------- detection report

def run_leak_detection(spark: SparkSession, feed_path: str, zones_path: str, out_dir: str,
                       rules: detection.Rules = detection.DEFAULT_RULES) -> DataFrame:
    """From the raw feed to report rows: writes ``residuals``,
    ``day_classes``, ``incidents`` and ``report`` (parquet, plus
    ``report_csv`` for delivery) under ``out_dir``; returns the report rows
    (incident columns, registered zone name and sentence)."""
    feed_rows = spark.read.schema(schemas.FEED).parquet(feed_path)
    zones = spark.read.schema(schemas.ZONES).parquet(zones_path)
    # Classes follow in the sort order of the residuals, which are then copied from their table without a shuffle.
    judged = detection.classify(detection.with_residuals(readings.measured_days(feed_rows), rules), rules)
    classes = _write(judged.select(*detection.RESIDUAL_COLUMNS, detection.DAY, "class"), f"{out_dir}/day_classes")
    classes.select(*detection.RESIDUAL_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/residuals")
    inc = _write(detection.incidents(classes), f"{out_dir}/incidents")
    report = _write(incident_sentences(inc, zones), f"{out_dir}/report")
    csvio.write_csv(report, f"{out_dir}/report_csv")
    return report


def export_incident_csv(spark: SparkSession, report: DataFrame, out_path: str) -> DataFrame:
    """Write report rows as a CSV file set with a header and read them back
    with the declared schema."""
    rows = report.select(*schemas.INCIDENT_REPORT_ROWS.fieldNames())
    csvio.write_csv(rows, out_path)
    return csvio.read_csv(spark, out_path, schemas.INCIDENT_REPORT_ROWS)


# ---------------------------------------------------------------- flow logs and pipe links

def run_night_flow(spark: SparkSession, logs_path: str, feed_path: str, out_dir: str) -> DataFrame:
    """Derive daily readings from quarter-hourly logs, in the columns that the
    detectors read, with the delivered acoustic alert of zone and day. Writes
    ``readings`` and, with their ``reason``, the ``unusable`` log rows."""
    logs = spark.read.schema(schemas.FLOW_LOGS).parquet(logs_path)
    logs.withColumn("reason", flow.unusable_reason()).where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{out_dir}/unusable")
    alerts = readings.measured_days(spark.read.schema(schemas.FEED).parquet(feed_path)).select("zone_id", "date", "acoustic_alert")
    nights = flow.night_flow(logs).join(alerts, ["zone_id", "date"], "left")
    return _write(nights.select("date", "zone_id", "mnf_ls", "pressure_m", "acoustic_alert", "window_start"), f"{out_dir}/readings")


def _feed_residuals(spark: SparkSession, feed_path: str, *more: str) -> DataFrame:
    cleaned = readings.measured_days(spark.read.schema(schemas.FEED).parquet(feed_path))
    return detection.with_residuals(cleaned).select(*detection.RESIDUAL_COLUMNS, *more)


def run_burst_location(spark: SparkSession, feed_path: str, links_path: str, out_dir: str) -> DataFrame:
    """Write one row for each disturbance of connected zones, as table ``bursts``."""
    links = spark.read.schema(schemas.ZONE_LINKS).parquet(links_path)
    return _write(network.located_bursts(_feed_residuals(spark, feed_path), links), f"{out_dir}/bursts")


def run_pressure_origin(spark: SparkSession, feed_path: str, links_path: str, out_dir: str) -> DataFrame:
    """Write each pressure drop with the drop it came from and the first of its chain, as table ``drops``."""
    links = spark.read.schema(schemas.ZONE_LINKS).parquet(links_path)
    return _write(network.traced_drops(_feed_residuals(spark, feed_path), links), f"{out_dir}/drops")


def run_report_facts(spark: SparkSession, feed_path: str, zones_path: str, links_path: str, out_dir: str) -> DataFrame:
    """Write the facts for a report on each incident as one JSON document a line, under ``facts``."""
    residuals = staged(_feed_residuals(spark, feed_path), "residuals")
    found = staged(detection.incidents(detection.classify(residuals)), "incidents")
    facts = incident_facts(found, residuals, spark.read.schema(schemas.ZONES).parquet(zones_path),
                           spark.read.schema(schemas.ZONE_LINKS).parquet(links_path))
    facts.write.mode("overwrite").json(f"{out_dir}/facts")
    return spark.read.schema(facts.schema).json(f"{out_dir}/facts")


def run_flow_levels(spark: SparkSession, feed_path: str, out_dir: str) -> DataFrame:
    """Write the lasting levels of each zone's night flow, as table ``levels``."""
    cleaned = readings.measured_days(spark.read.schema(schemas.FEED).parquet(feed_path))
    return _write(levels.flow_levels(cleaned), f"{out_dir}/levels")


def run_detector_tuning(spark: SparkSession, feed_path: str, schedule_path: str, out_dir: str, tune_before: str = "2025-03-01",
                        start: str = DEFAULT_START, days: int = DEFAULT_DAYS) -> DataFrame:
    """Score the detector's thresholds on logged events and write them, the
    chosen ones marked, as table ``thresholds``; ``tuned_rules`` reads the choice."""
    intervals = events.resolve_intervals(spark.read.schema(schemas.SCHEDULE).parquet(schedule_path), start, days)
    # With their day number, days stay in the sort order of the residuals while runs are found.
    met = tuning.with_met(_feed_residuals(spark, feed_path, detection.DAY)).select("zone_id", "date", "met")
    labelled = detection.with_truth(met, intervals)
    return _write(tuning.threshold_scores(labelled, tune_before), f"{out_dir}/thresholds")


def tuned_rules(spark: SparkSession, tuning_dir: str) -> detection.Rules:
    """The rules that a tuning run chose, for ``run_leak_detection``."""
    return tuning.chosen_rules(spark.read.parquet(f"{tuning_dir}/thresholds"))


# ---------------------------------------------------------------- schedule load

def run_schedule_load(spark: SparkSession, schedule_path: str, zones_path: str, out_dir: str,
                      start: str = DEFAULT_START, days: int = DEFAULT_DAYS) -> DataFrame:
    """Validate the anomaly log; write ``intervals`` (ok events) and
    ``rejected`` (others, with their status). Fails on a negative start day."""
    schedule = spark.read.schema(schemas.SCHEDULE).parquet(schedule_path)
    zones = spark.read.schema(schemas.ZONES).parquet(zones_path)
    status = _write(events.validate_schedule(schedule, zones, start, days), f"{out_dir}/schedule_status")
    status.where(F.col("status") == "ok").write.mode("overwrite").parquet(f"{out_dir}/intervals")
    status.where(F.col("status") != "ok").select(*schemas.SCHEDULE.fieldNames(), "status").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/rejected")
    return status


# ---------------------------------------------------------------- CSV deliveries

def run_feed_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse delivery lines (``file_name, line_no, line``) and write them once,
    as table ``lines`` under ``out_dir`` with a folder for each kind: parsed
    ``valid`` lines, a quarantine of ``invalid`` ones with their reason, and
    each ``bad_header``. Returns the parsed readings."""
    path = f"{out_dir}/lines"
    feed.kept_lines(lines).write.mode("overwrite").partitionBy("kind").parquet(path)
    return feed.ingested_readings(spark, path)


# ---------------------------------------------------------------- delivery batches

def merge_readings(spark: SparkSession, feed_rows: DataFrame, out_dir: str) -> DataFrame:
    """Keep a table of the current readings after every delivery batch.

    Returns the versions of each reading; ``history.as_of`` gives the readings
    after any batch or after the last one. A rerun takes up new deliveries
    only, a stopped run is repeated, and no batch counts twice.
    """
    return ZoneTable(spark, f"{out_dir}/readings").refresh(feed_rows, history.reading_versions)


def track_incidents(spark: SparkSession, feed_rows: DataFrame, out_dir: str,
                    rules: detection.Rules = detection.DEFAULT_RULES) -> DataFrame:
    """Keep a table of the incidents after every delivery batch.

    As ``merge_readings``: only zones with new deliveries are detected again.
    """
    return ZoneTable(spark, f"{out_dir}/incidents").refresh(feed_rows, lambda feed: history.incident_versions(feed, rules))
