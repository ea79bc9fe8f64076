"""Ready-made queries over a folder of parquet tables.

Each function takes a session and the folder holding ``dma_zones``,
``anomaly_schedule``, ``zone_readings``, ``feed_lines``, ``zone_links`` and
``flow_logs`` as ``<name>.parquet``, and returns a lazy DataFrame. Queries that write files
put them under a fresh folder below the session's shared checkpoint folder.
Defaults throughout: calendar from 2025-01-01 for 90 days, seed 42, the
detection rules of :class:`hydrospark.operators.detection.Rules`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark import schemas
from hydrospark.operators import approx, detection, events, feed, flow, history, overlays, peers, profiles, quality, readings, stats
from hydrospark.sources import tables

START = events.DEFAULT_START
DAYS = events.DEFAULT_DAYS
SEED = 42


# ---------------------------------------------------------------- inputs

def current(spark: SparkSession, d: str) -> DataFrame:
    """Current readings with all nine columns, as delivered."""
    return readings.current_readings(tables.read_feed(spark, d))


def cleaned(spark: SparkSession, d: str) -> DataFrame:
    """Zone, date and measures of the current readings, impossible ones nulled."""
    return readings.measured_days(tables.read_feed(spark, d))


def intervals(spark: SparkSession, d: str) -> DataFrame:
    return events.resolve_intervals(tables.read_schedule(spark, d), START, DAYS)


def residuals(spark: SparkSession, d: str) -> DataFrame:
    return detection.with_residuals(cleaned(spark, d)).select(*detection.RESIDUAL_COLUMNS)


def classified_days(spark: SparkSession, d: str) -> DataFrame:
    """Classified days with the window day number kept, for further zone
    windows without another sort."""
    return detection.classify(detection.with_residuals(cleaned(spark, d)))


def classified(spark: SparkSession, d: str) -> DataFrame:
    return classified_days(spark, d).select(*detection.RESIDUAL_COLUMNS, "class")


def incident_rows(spark: SparkSession, d: str) -> DataFrame:
    return detection.incidents(classified_days(spark, d))


# ---------------------------------------------------------------- register and schedule

def zone_dimension(spark: SparkSession, d: str) -> DataFrame:
    return readings.conform_zones(tables.read_zones(spark, d))


def zone_register_check(spark: SparkSession, d: str) -> DataFrame:
    return quality.zone_register_check(tables.read_zones(spark, d))


def zone_calendar(spark: SparkSession, d: str) -> DataFrame:
    zones = tables.read_zones(spark, d).select("zone_id")
    cal = events.zone_calendar(zones, START, DAYS, events.calendar_tasks(zones, DAYS))
    return cal.select("zone_id", F.col("day_index").cast("int"), "date")


def event_intervals(spark: SparkSession, d: str) -> DataFrame:
    return intervals(spark, d)


def event_days(spark: SparkSession, d: str) -> DataFrame:
    return events.event_days(intervals(spark, d)).select(
        "event_id", "zone_id", "anomaly_type", "date", "event_day", "n_days"
    )


def event_summary(spark: SparkSession, d: str) -> DataFrame:
    return events.describe_events(tables.read_schedule(spark, d))


def schedule_overlaps(spark: SparkSession, d: str) -> DataFrame:
    return events.schedule_overlaps(intervals(spark, d))


# ---------------------------------------------------------------- feed views

def current_readings(spark: SparkSession, d: str) -> DataFrame:
    return current(spark, d)


def dataset_summary(spark: SparkSession, d: str) -> DataFrame:
    return readings.dataset_summary(tables.read_feed(spark, d))


def readings_preview(spark: SparkSession, d: str) -> DataFrame:
    return readings.preview(current(spark, d), 5)


def zone_enrichment(spark: SparkSession, d: str) -> DataFrame:
    cur = current(spark, d).select(*schemas.READING_COLUMNS)
    return readings.enrich_readings(cur, tables.read_zones(spark, d))


def union_readings(spark: SparkSession, d: str) -> DataFrame:
    typed = tables.read_feed(spark, d).select(*schemas.READING_COLUMNS)
    parsed = feed.parse_lines(tables.read_feed_lines(spark, d)).select(*schemas.READING_COLUMNS)
    return readings.union_readings(typed, parsed)


def readings_quality_report(spark: SparkSession, d: str) -> DataFrame:
    return quality.quality_report(tables.read_feed(spark, d), tables.read_zones(spark, d), START, DAYS)


def readings_quarantine(spark: SparkSession, d: str) -> DataFrame:
    return quality.quarantine(tables.read_feed(spark, d), tables.read_zones(spark, d), START, DAYS)


def reading_gaps(spark: SparkSession, d: str) -> DataFrame:
    return quality.reading_gaps(tables.read_feed(spark, d), START, DAYS)


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    return quality.late_arrivals(tables.read_feed(spark, d))


def feed_volume_by_zone(spark: SparkSession, d: str) -> DataFrame:
    return quality.feed_volume_by_zone(tables.read_feed(spark, d), 20)


def approx_active_zones_per_day(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_active_zones(tables.read_feed(spark, d))


def approx_network_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_daily_quantiles(cleaned(spark, d))


# ---------------------------------------------------------------- CSV deliveries

def feed_file_inventory(spark: SparkSession, d: str) -> DataFrame:
    return feed.file_inventory(tables.read_feed_lines(spark, d))


def duplicate_files(spark: SparkSession, d: str) -> DataFrame:
    return feed.duplicate_files(tables.read_feed_lines(spark, d))


# ---------------------------------------------------------------- statistics

def network_daily_summary(spark: SparkSession, d: str) -> DataFrame:
    return stats.network_daily_summary(cleaned(spark, d))


def size_band_daily(spark: SparkSession, d: str) -> DataFrame:
    return stats.size_band_daily(cleaned(spark, d), tables.read_zones(spark, d))


def zone_flow_stats(spark: SparkSession, d: str) -> DataFrame:
    return stats.zone_flow_stats(cleaned(spark, d))


def alert_rate_by_zone(spark: SparkSession, d: str) -> DataFrame:
    return stats.alert_rate_by_zone(cleaned(spark, d))


def weekly_zone_summary(spark: SparkSession, d: str) -> DataFrame:
    return stats.weekly_zone_summary(cleaned(spark, d))


def zone_flow_trend(spark: SparkSession, d: str) -> DataFrame:
    return stats.zone_flow_trend(cleaned(spark, d), START)


def rolling_7day_flow(spark: SparkSession, d: str) -> DataFrame:
    return stats.rolling_flow(cleaned(spark, d), 7)


def flow_zscore_outliers(spark: SparkSession, d: str) -> DataFrame:
    return stats.flow_zscore_outliers(cleaned(spark, d), 3.0)


def zone_excess_flow(spark: SparkSession, d: str) -> DataFrame:
    return stats.zone_excess_flow(cleaned(spark, d), tables.read_zones(spark, d))


# ---------------------------------------------------------------- detection

def baseline_residuals(spark: SparkSession, d: str) -> DataFrame:
    return residuals(spark, d)


def detect_bursts(spark: SparkSession, d: str) -> DataFrame:
    return detection.detect_bursts(residuals(spark, d))


def detect_transients(spark: SparkSession, d: str) -> DataFrame:
    return detection.detect_transients(residuals(spark, d))


def detect_background_leaks(spark: SparkSession, d: str) -> DataFrame:
    return detection.detect_leaks(residuals(spark, d))


def day_classification(spark: SparkSession, d: str) -> DataFrame:
    return classified(spark, d)


def incidents(spark: SparkSession, d: str) -> DataFrame:
    return incident_rows(spark, d)


def truth_labels(spark: SparkSession, d: str) -> DataFrame:
    return detection.truth_labels(current(spark, d), intervals(spark, d))


def detection_scores(spark: SparkSession, d: str) -> DataFrame:
    return detection.scores_of(detection.with_truth(classified(spark, d), intervals(spark, d)))


def confusion_matrix(spark: SparkSession, d: str) -> DataFrame:
    return detection.confusion_of(detection.with_truth(classified(spark, d), intervals(spark, d)))


def event_detection_status(spark: SparkSession, d: str) -> DataFrame:
    return detection.event_status(intervals(spark, d), classified(spark, d))


def monthly_incident_summary(spark: SparkSession, d: str) -> DataFrame:
    return stats.monthly_incident_summary(incident_rows(spark, d))


def zone_scorecard(spark: SparkSession, d: str) -> DataFrame:
    return stats.zone_scorecard(classified_days(spark, d))


def top_leaking_zones(spark: SparkSession, d: str) -> DataFrame:
    return stats.top_leaking_zones(classified(spark, d), 20)


def incident_report(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.operators.report import incident_sentences

    rows = incident_sentences(incident_rows(spark, d), tables.read_zones(spark, d))
    return rows.select("zone_id", "first_date", "anomaly_class", "sentence")


# ---------------------------------------------------------------- overlays and scenarios

def _overlay_input(spark: SparkSession, d: str):
    return current(spark, d).select(*schemas.READING_COLUMNS), intervals(spark, d)


def overlay_burst(spark: SparkSession, d: str) -> DataFrame:
    cur, iv = _overlay_input(spark, d)
    return overlays.overlay_bursts(cur, iv, SEED)


def overlay_background_leak(spark: SparkSession, d: str) -> DataFrame:
    cur, iv = _overlay_input(spark, d)
    return overlays.overlay_leaks(cur, iv)


def overlay_transient(spark: SparkSession, d: str) -> DataFrame:
    cur, iv = _overlay_input(spark, d)
    return overlays.overlay_transients(cur, iv, SEED)


def overlay_events(spark: SparkSession, d: str) -> DataFrame:
    cur, iv = _overlay_input(spark, d)
    return overlays.overlay_events(cur, iv, SEED)


def event_interval_join(spark: SparkSession, d: str) -> DataFrame:
    return events.match_events(current(spark, d), intervals(spark, d))


def _calendar(spark: SparkSession, d: str) -> DataFrame:
    zones = tables.read_zones(spark, d)
    return events.zone_calendar(zones, START, DAYS, events.calendar_tasks(zones, DAYS))


def flow_profile(spark: SparkSession, d: str) -> DataFrame:
    out = profiles.with_flow(_calendar(spark, d), DAYS, seed=SEED)
    return out.select("zone_id", "date", F.col("day_index").cast("int"), "base_mnf", "mnf_ls")


def pressure_profile(spark: SparkSession, d: str) -> DataFrame:
    out = profiles.with_pressure(_calendar(spark, d), seed=SEED)
    return out.select("zone_id", "date", F.col("day_index").cast("int"), "pressure_m")


def acoustic_flags(spark: SparkSession, d: str) -> DataFrame:
    out = profiles.with_alerts(_calendar(spark, d), seed=SEED)
    return out.select("zone_id", "date", F.col("day_index").cast("int"), "acoustic_alert")


def scenario(spark: SparkSession, d: str) -> DataFrame:
    zones = tables.read_zones(spark, d)
    return profiles.build_readings(
        zones, tables.read_schedule(spark, d), START, DAYS, SEED, events.calendar_tasks(zones, DAYS)
    )


def scenario_readings(spark: SparkSession, d: str) -> DataFrame:
    return scenario(spark, d)


def scenario_detection_scores(spark: SparkSession, d: str) -> DataFrame:
    """Scenario readings scored like current readings, values cleaned the
    same way (a zone with base flow 0 can draw negative flows)."""
    from hydrospark.functions.readings import clean_measures

    readings_ = clean_measures(scenario(spark, d))
    cls = detection.classify(detection.with_residuals(readings_))
    return detection.scores_of(detection.with_truth(cls, intervals(spark, d)))


# ---------------------------------------------------------------- jobs writing under the shared folder

def csv_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.session import shared_dir
    from hydrospark.sources import csvio

    out = shared_dir(spark, "csv_roundtrip")
    csvio.write_readings_csv(current(spark, d), out)
    return csvio.read_readings_csv(spark, out)


def scenario_dataset_job(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.plans import jobs
    from hydrospark.session import shared_dir

    run = jobs.run_scenario(
        spark,
        tables.table_path(d, "dma_zones"),
        tables.table_path(d, "anomaly_schedule"),
        shared_dir(spark, "scenario_dataset_job"),
        START,
        DAYS,
        SEED,
    )
    return run.readings


def readings_ingest_job(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.plans import jobs
    from hydrospark.session import shared_dir

    return jobs.run_readings_ingest(
        spark, tables.table_path(d, "zone_readings"), tables.table_path(d, "dma_zones"),
        shared_dir(spark, "readings_ingest_job"), START, DAYS,
    )


def leak_detection_report_job(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.plans import jobs
    from hydrospark.session import shared_dir

    return jobs.run_leak_detection(
        spark, tables.table_path(d, "zone_readings"), tables.table_path(d, "dma_zones"),
        shared_dir(spark, "leak_detection_report_job"),
    )


def incident_csv_export(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.plans import jobs
    from hydrospark.session import shared_dir

    report = leak_detection_report_job(spark, d)
    return jobs.export_incident_csv(spark, report, shared_dir(spark, "incident_csv_export"))


def schedule_load_job(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.plans import jobs
    from hydrospark.session import shared_dir

    return jobs.run_schedule_load(
        spark, tables.table_path(d, "anomaly_schedule"), tables.table_path(d, "dma_zones"),
        shared_dir(spark, "schedule_load_job"), START, DAYS,
    )


def feed_csv_ingest(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.plans import jobs
    from hydrospark.session import shared_dir

    return jobs.run_feed_ingest(spark, tables.read_feed_lines(spark, d), shared_dir(spark, "feed_csv_ingest"))


def readings_merge_by_batch(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.plans import jobs
    from hydrospark.session import shared_dir

    return history.as_of(jobs.merge_readings(spark, tables.read_feed(spark, d), shared_dir(spark, "readings_merge_by_batch")))


def incident_history_job(spark: SparkSession, d: str) -> DataFrame:
    """Every incident the table held after some batch, with the batches it held for."""
    from hydrospark.plans import jobs
    from hydrospark.session import shared_dir

    return jobs.track_incidents(spark, tables.read_feed(spark, d), shared_dir(spark, "incident_history"))


def incremental_detection(spark: SparkSession, d: str) -> DataFrame:
    """The incidents after the last batch, from the table that holds those after every batch."""
    return history.as_of(incident_history_job(spark, d))


# ---------------------------------------------------------------- iterative and learned detectors

def robust_baseline_refit(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.operators import learn

    return learn.robust_refit(cleaned(spark, d))


def day_anomaly_classifier(spark: SparkSession, d: str) -> DataFrame:
    """Train on about 70% of zones (a fixed split by zone id) against the
    logged schedule; predict every current reading."""
    from hydrospark.operators import learn
    from hydrospark.session import staged

    feats = detection.with_truth(learn.day_features(cleaned(spark, d)), intervals(spark, d))
    feats = staged(feats.select("zone_id", "date", "truth", *learn.FEATURES, learn.in_training(F.col("zone_id")).alias("in_training")),
                   "day_features")
    model = learn.DayClassifier().fit(feats.where(F.col("in_training")))
    return model.predict(feats).select("zone_id", "date", "predicted", "in_training")


def scenario_trained_classifier(spark: SparkSession, d: str) -> DataFrame:
    """Train on scenario readings built from the register and schedule, where
    the truth is exact; predict the observed current readings."""
    from hydrospark.operators import learn
    from hydrospark.session import staged

    from hydrospark.functions.readings import clean_measures

    synthetic = clean_measures(scenario(spark, d)).drop("zone_name", "zone_size")
    train = detection.with_truth(learn.day_features(synthetic), intervals(spark, d))
    model = learn.DayClassifier().fit(staged(train.select("zone_id", "date", "truth", *learn.FEATURES), "scenario_features"))
    observed = learn.day_features(cleaned(spark, d))
    return model.predict(observed).select("zone_id", "date", "predicted")


# ---------------------------------------------------------------- further reports

def daily_detection_summary(spark: SparkSession, d: str) -> DataFrame:
    return stats.daily_detection_summary(classified(spark, d))


def incident_excess_volume(spark: SparkSession, d: str) -> DataFrame:
    return stats.incident_excess_volume(classified_days(spark, d))


def incident_timeline(spark: SparkSession, d: str) -> DataFrame:
    return stats.incident_timeline(incident_rows(spark, d))


def zone_pressure_compliance(spark: SparkSession, d: str) -> DataFrame:
    return stats.pressure_compliance(cleaned(spark, d))


# ---------------------------------------------------------------- flow logs and pipe links

def burst_episodes(spark: SparkSession, d: str) -> DataFrame:
    return flow.burst_episodes(tables.read_table(spark, d, "flow_logs"))


def logger_faults(spark: SparkSession, d: str) -> DataFrame:
    return flow.logger_faults(tables.read_table(spark, d, "flow_logs"))


def comparison_zones(spark: SparkSession, d: str) -> DataFrame:
    return peers.comparison_zones(tables.read_table(spark, d, "flow_logs"))


def night_flow_job(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.plans import jobs
    from hydrospark.session import shared_dir

    return jobs.run_night_flow(spark, tables.table_path(d, "flow_logs"), tables.table_path(d, "zone_readings"),
                               shared_dir(spark, "night_flow_job"))


def burst_location_job(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.plans import jobs
    from hydrospark.session import shared_dir

    return jobs.run_burst_location(spark, tables.table_path(d, "zone_readings"), tables.table_path(d, "zone_links"),
                                   shared_dir(spark, "burst_location_job"))


def pressure_origin_job(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.plans import jobs
    from hydrospark.session import shared_dir

    return jobs.run_pressure_origin(spark, tables.table_path(d, "zone_readings"), tables.table_path(d, "zone_links"),
                                    shared_dir(spark, "pressure_origin_job"))


def detector_tuning_job(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.plans import jobs
    from hydrospark.session import shared_dir

    return jobs.run_detector_tuning(spark, tables.table_path(d, "zone_readings"), tables.table_path(d, "anomaly_schedule"),
                                    shared_dir(spark, "detector_tuning_job"))


def flow_level_job(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.plans import jobs
    from hydrospark.session import shared_dir

    return jobs.run_flow_levels(spark, tables.table_path(d, "zone_readings"), shared_dir(spark, "flow_level_job"))


def report_facts_job(spark: SparkSession, d: str) -> DataFrame:
    from hydrospark.plans import jobs
    from hydrospark.session import shared_dir

    return jobs.run_report_facts(spark, *(tables.table_path(d, t) for t in ("zone_readings", "dma_zones", "zone_links")),
                                 shared_dir(spark, "report_facts_job"))
