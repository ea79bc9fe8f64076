"""The catalog's deterministic queries restated as DuckDB SQL.

Each constant computes the same rows as the catalog function of the same
name (without ``_SQL``), over views named after the tables: ``dma_zones``,
``anomaly_schedule``, ``zone_readings``, ``feed_lines``, ``zone_links`` and
``flow_logs``. The test suite
runs both engines and compares. Queries with random draws, sketches or
trained models have no constant here; their tests check laws instead.
"""

# Current reading per (zone_id, date): the last row by arrival, batch and
# measures (NaN sorts above numbers in both engines), ties broken by text.
_CUR = """
cur AS (
  SELECT date, zone_id, zone_name, zone_size, mnf_ls, pressure_m, acoustic_alert, received_at, batch_id
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY zone_id, date
      ORDER BY received_at DESC NULLS LAST, batch_id DESC NULLS LAST, mnf_ls DESC NULLS LAST,
               pressure_m DESC NULLS LAST, acoustic_alert DESC NULLS LAST,
               zone_name DESC NULLS LAST, zone_size DESC NULLS LAST) AS rn
    FROM zone_readings WHERE zone_id IS NOT NULL AND date IS NOT NULL)
  WHERE rn = 1
)"""

_CLEAN = _CUR + """,
clean AS (
  SELECT date, zone_id, zone_name, zone_size,
    CASE WHEN mnf_ls >= 0 AND NOT isnan(mnf_ls) THEN mnf_ls END AS mnf_ls,
    CASE WHEN pressure_m > 0 AND NOT isnan(pressure_m) THEN pressure_m END AS pressure_m,
    CASE WHEN acoustic_alert IN (0, 1) THEN acoustic_alert END AS acoustic_alert
  FROM cur
)"""

_INTERVALS = """
iv AS (
  SELECT event_id, zone_id, anomaly_type, start_day, duration,
    CAST(least(start_day + duration, 90) AS INTEGER) AS end_day,
    CAST(least(start_day + duration, 90) - start_day AS INTEGER) AS n_days,
    CAST(DATE '2025-01-01' + start_day AS DATE) AS start_date,
    CAST(DATE '2025-01-01' + least(start_day + duration, 90) AS DATE) AS end_date
  FROM anomaly_schedule
  WHERE duration IS NOT NULL AND least(start_day + duration, 90) - start_day > 0
)"""

_EVENT_DAYS = _INTERVALS + """,
ed AS (
  SELECT iv.*, CAST(d - start_day AS INTEGER) AS event_day, CAST(DATE '2025-01-01' + CAST(d AS INTEGER) AS DATE) AS date
  FROM iv, LATERAL (SELECT unnest(range(start_day, end_day)) AS d)
)"""

_RESIDUALS = _CLEAN + """,
hist AS (
  SELECT zone_id, date, mnf_ls, pressure_m, acoustic_alert,
    median(mnf_ls) OVER w AS med_mnf, count(mnf_ls) OVER w AS n_mnf,
    median(pressure_m) OVER w AS med_p, count(pressure_m) OVER w AS n_p
  FROM clean
  WINDOW w AS (PARTITION BY zone_id ORDER BY date
               RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
res AS (
  SELECT zone_id, date, mnf_ls, pressure_m, acoustic_alert,
    CASE WHEN n_mnf >= 7 AND mnf_ls IS NOT NULL
         THEN round_even((mnf_ls - med_mnf) * 1000000, 0) / 1000000 + 0.0 END AS d_mnf,
    CASE WHEN n_p >= 7 AND pressure_m IS NOT NULL
         THEN round_even((pressure_m - med_p) * 1000000, 0) / 1000000 + 0.0 END AS d_pressure
  FROM hist
)"""

_CLASSES = _RESIDUALS + """,
marked AS (
  SELECT zone_id, date, d_mnf,
    date - CAST(row_number() OVER (PARTITION BY zone_id ORDER BY date) AS INTEGER) AS grp
  FROM res WHERE d_mnf >= 0.4
),
runs AS (
  SELECT zone_id, date, d_mnf,
    min(date) OVER (PARTITION BY zone_id, grp) AS run_start,
    CAST(count(*) OVER (PARTITION BY zone_id, grp) AS INTEGER) AS run_length
  FROM marked
),
leaks AS (SELECT * FROM runs WHERE run_length >= 3),
cls AS (
  SELECT r.*,
    CASE WHEN d_mnf >= 2 AND d_pressure <= -4 AND acoustic_alert = 1 THEN 'burst'
         WHEN d_pressure <= -3 AND d_mnf < 0.5 AND acoustic_alert = 1 THEN 'transient'
         WHEN EXISTS (SELECT 1 FROM leaks l WHERE l.zone_id = r.zone_id AND l.date = r.date) THEN 'leak'
         ELSE 'none' END AS class
  FROM res r
)"""

_INCIDENTS = _CLASSES + """,
inc_days AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY zone_id, class ORDER BY date) AS INTEGER) AS grp
  FROM cls WHERE class <> 'none'
),
inc AS (
  SELECT zone_id, class AS anomaly_class, min(date) AS first_date, max(date) AS last_date,
    CAST(count(*) AS INTEGER) AS n_days, max(d_mnf) AS peak_d_mnf, min(d_pressure) AS min_d_pressure,
    CAST(sum(CASE WHEN acoustic_alert = 1 THEN 1 ELSE 0 END) AS INTEGER) AS alert_days
  FROM inc_days GROUP BY zone_id, class, grp
)"""

_TRUTH = """
truth AS (
  SELECT c.zone_id, c.date,
    CASE WHEN bool_or(ed.anomaly_type = 'pipe_burst') THEN 'burst'
         WHEN bool_or(ed.anomaly_type = 'pressure_transient') THEN 'transient'
         WHEN bool_or(ed.anomaly_type = 'background_leakage') THEN 'leak'
         ELSE 'none' END AS truth,
    CAST(count(ed.event_id) AS INTEGER) AS n_events
  FROM cur c LEFT JOIN ed ON ed.zone_id = c.zone_id AND ed.date = c.date
    AND ed.anomaly_type IN ('pipe_burst', 'pressure_transient', 'background_leakage')
  GROUP BY c.zone_id, c.date
)"""

ZONE_DIMENSION_SQL = "SELECT zone_id, zone_name, zone_size, base_mnf FROM dma_zones"

EVENT_INTERVALS_SQL = "WITH" + _INTERVALS + " SELECT * FROM iv"

EVENT_DAYS_SQL = "WITH" + _EVENT_DAYS + """
SELECT event_id, zone_id, anomaly_type, date, event_day, n_days FROM ed"""

EVENT_SUMMARY_SQL = """
SELECT event_id, coalesce(zone_id, 'null') || ' → ' || coalesce(anomaly_type, 'null')
  || ' starting day ' || CAST(start_day AS VARCHAR) AS line
FROM anomaly_schedule"""

SCHEDULE_OVERLAPS_SQL = "WITH" + _INTERVALS + """
SELECT a.zone_id, a.event_id AS event_a, b.event_id AS event_b,
  CAST(least(a.end_day, b.end_day) - greatest(a.start_day, b.start_day) AS INTEGER) AS overlap_days
FROM iv a JOIN iv b ON a.zone_id = b.zone_id AND a.event_id < b.event_id
  AND a.start_day < b.end_day AND b.start_day < a.end_day"""

ZONE_CALENDAR_SQL = """
SELECT zone_id, CAST(k AS INTEGER) AS day_index, CAST(DATE '2025-01-01' + CAST(k AS INTEGER) AS DATE) AS date
FROM dma_zones, range(0, 90) t(k)"""

CURRENT_READINGS_SQL = "WITH" + _CUR + " SELECT * FROM cur"

DATASET_SUMMARY_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT zone_id) AS n_zones, count(DISTINCT date) AS n_days
FROM zone_readings"""

READINGS_PREVIEW_SQL = "WITH" + _CUR + """
SELECT date, zone_id, zone_name, zone_size, mnf_ls, pressure_m, acoustic_alert
FROM cur ORDER BY zone_id, date LIMIT 5"""

ZONE_ENRICHMENT_SQL = "WITH" + _CUR + """
SELECT c.date, c.zone_id, z.zone_name, z.zone_size, c.mnf_ls, c.pressure_m, c.acoustic_alert
FROM cur c LEFT JOIN dma_zones z ON z.zone_id = c.zone_id"""

_RULES = """
flags AS (
  SELECT r.*,
    r.zone_id IS NULL AS null_zone_id,
    r.date IS NULL AS null_date,
    coalesce(r.date < DATE '2025-01-01' OR r.date > DATE '2025-03-31', false) AS date_out_of_calendar,
    r.zone_id IS NOT NULL AND z.zone_id IS NULL AS unknown_zone,
    coalesce(isnan(r.mnf_ls) OR r.mnf_ls < 0, false) AS bad_mnf,
    coalesce(isnan(r.pressure_m) OR r.pressure_m <= 0, false) AS bad_pressure,
    coalesce(r.acoustic_alert NOT IN (0, 1), false) AS bad_alert
  FROM zone_readings r LEFT JOIN (SELECT DISTINCT zone_id FROM dma_zones) z ON z.zone_id = r.zone_id
)"""

READINGS_QUARANTINE_SQL = "WITH" + _RULES + """
SELECT date, zone_id, zone_name, zone_size, mnf_ls, pressure_m, acoustic_alert, received_at, batch_id,
  list_filter([
    CASE WHEN null_zone_id THEN 'null_zone_id' END, CASE WHEN null_date THEN 'null_date' END,
    CASE WHEN date_out_of_calendar THEN 'date_out_of_calendar' END,
    CASE WHEN unknown_zone THEN 'unknown_zone' END, CASE WHEN bad_mnf THEN 'bad_mnf' END,
    CASE WHEN bad_pressure THEN 'bad_pressure' END, CASE WHEN bad_alert THEN 'bad_alert' END],
    lambda x: x IS NOT NULL) AS reasons
FROM flags
WHERE null_zone_id OR null_date OR date_out_of_calendar OR unknown_zone OR bad_mnf OR bad_pressure OR bad_alert"""

READINGS_QUALITY_REPORT_SQL = "WITH" + _RULES + "," + _CUR + """,
counts AS (
  SELECT
    sum(CAST(null_zone_id AS BIGINT)) AS null_zone_id, sum(CAST(null_date AS BIGINT)) AS null_date,
    sum(CAST(date_out_of_calendar AS BIGINT)) AS date_out_of_calendar,
    sum(CAST(unknown_zone AS BIGINT)) AS unknown_zone, sum(CAST(bad_mnf AS BIGINT)) AS bad_mnf,
    sum(CAST(bad_pressure AS BIGINT)) AS bad_pressure, sum(CAST(bad_alert AS BIGINT)) AS bad_alert,
    sum(CAST(mnf_ls IS NULL AS BIGINT)) AS null_mnf, sum(CAST(pressure_m IS NULL AS BIGINT)) AS null_pressure,
    sum(CAST(acoustic_alert IS NULL AS BIGINT)) AS null_alert,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM zone_readings)) AS exact_repeat,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM zone_readings WHERE zone_id IS NOT NULL AND date IS NOT NULL))
      - (SELECT count(*) FROM cur) AS superseded
  FROM flags
)
SELECT rule, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows
FROM counts UNPIVOT INCLUDE NULLS (n_rows FOR rule IN (null_zone_id, null_date, date_out_of_calendar,
  unknown_zone, bad_mnf, bad_pressure, bad_alert, null_mnf, null_pressure, null_alert, exact_repeat, superseded))"""

ZONE_REGISTER_CHECK_SQL = """
SELECT * FROM (
  SELECT zone_id, zone_name, zone_size, base_mnf,
    list_filter([
      CASE WHEN zone_name IS NULL THEN 'name_null' END,
      CASE WHEN regexp_matches(zone_name, '^\\s|\\s$') THEN 'name_spaces' END,
      CASE WHEN zone_size IS NULL THEN 'size_null' END,
      CASE WHEN zone_size NOT IN ('Small', 'Medium', 'Large') THEN 'size_nonstandard' END,
      CASE WHEN base_mnf IS NULL THEN 'base_null' END,
      CASE WHEN base_mnf <= 0 THEN 'base_nonpositive' END], lambda x: x IS NOT NULL) AS issues
  FROM dma_zones)
WHERE len(issues) > 0"""

READING_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT zone_id, date FROM zone_readings
  WHERE zone_id IS NOT NULL AND date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
), g AS (
  SELECT zone_id, date, date_diff('day', lag(date) OVER (PARTITION BY zone_id ORDER BY date), date) - 1 AS gap
  FROM d
)
SELECT zone_id, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS n_present,
  CAST(date_diff('day', min(date), max(date)) + 1 - count(*) AS INTEGER) AS n_missing,
  CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM g GROUP BY zone_id"""

LATE_ARRIVALS_SQL = """
SELECT CAST(date_diff('day', date, CAST(received_at AS DATE)) AS INTEGER) AS lag_days,
  count(*) AS n_rows, count(DISTINCT zone_id) AS n_zones
FROM zone_readings WHERE date IS NOT NULL GROUP BY 1"""

FEED_VOLUME_BY_ZONE_SQL = """
SELECT zone_id, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
  count(*) / (SELECT count(*) FROM zone_readings) AS share
FROM zone_readings GROUP BY zone_id
ORDER BY n_rows DESC, zone_id ASC NULLS FIRST LIMIT 20"""

NETWORK_DAILY_SUMMARY_SQL = "WITH" + _CLEAN + """
SELECT date, count(*) AS n_zones, count(mnf_ls) AS n_mnf, sum(mnf_ls) AS total_mnf,
  avg(pressure_m) AS mean_pressure, CAST(sum(CASE WHEN acoustic_alert = 1 THEN 1 ELSE 0 END) AS BIGINT) AS alert_zones
FROM clean GROUP BY date"""

SIZE_BAND_DAILY_SQL = "WITH" + _CLEAN + """
SELECT c.date,
  CASE lower(regexp_replace(z.zone_size, '^\\s+|\\s+$', '', 'g'))
    WHEN 'small' THEN 'Small' WHEN 'medium' THEN 'Medium' WHEN 'large' THEN 'Large' ELSE 'Unknown' END AS size_band,
  count(*) AS n_zones, avg(c.mnf_ls) AS mean_mnf, avg(c.pressure_m) AS mean_pressure
FROM clean c LEFT JOIN dma_zones z ON z.zone_id = c.zone_id GROUP BY 1, 2"""

ZONE_FLOW_STATS_SQL = "WITH" + _CLEAN + """
SELECT zone_id, count(*) AS n_days, count(mnf_ls) AS n_mnf, avg(mnf_ls) AS mean_mnf, stddev_samp(mnf_ls) AS sd_mnf,
  min(mnf_ls) AS min_mnf, max(mnf_ls) AS max_mnf, avg(pressure_m) AS mean_pressure,
  stddev_samp(pressure_m) AS sd_pressure
FROM clean GROUP BY zone_id"""

ALERT_RATE_BY_ZONE_SQL = "WITH" + _CLEAN + """
SELECT zone_id, count(acoustic_alert) AS n_days,
  CAST(sum(CASE WHEN acoustic_alert = 1 THEN 1 ELSE 0 END) AS BIGINT) AS alert_days,
  CASE WHEN count(acoustic_alert) > 0
       THEN sum(CASE WHEN acoustic_alert = 1 THEN 1 ELSE 0 END) / count(acoustic_alert) END AS alert_rate
FROM clean GROUP BY zone_id"""

WEEKLY_ZONE_SUMMARY_SQL = "WITH" + _CLEAN + """
SELECT zone_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS n_days,
  avg(mnf_ls) AS mean_mnf, max(mnf_ls) AS max_mnf, min(pressure_m) AS min_pressure,
  CAST(sum(CASE WHEN acoustic_alert = 1 THEN 1 ELSE 0 END) AS BIGINT) AS alert_days
FROM clean GROUP BY 1, 2"""

ZONE_FLOW_TREND_SQL = "WITH" + _CLEAN + """,
pts AS (SELECT zone_id, CAST(date_diff('day', DATE '2025-01-01', date) AS DOUBLE) AS t, mnf_ls AS y
        FROM clean WHERE mnf_ls IS NOT NULL)
SELECT zone_id, count(*) AS n, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept
FROM pts GROUP BY zone_id HAVING count(*) >= 2 AND var_pop(t) > 0"""

ROLLING_7DAY_FLOW_SQL = "WITH" + _CLEAN + """
SELECT zone_id, date, mnf_ls, avg(mnf_ls) OVER w AS mean_7d, CAST(count(mnf_ls) OVER w AS INTEGER) AS n_7d
FROM clean
WINDOW w AS (PARTITION BY zone_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

FLOW_ZSCORE_OUTLIERS_SQL = "WITH" + _CLEAN + """,
s AS (SELECT zone_id, date, mnf_ls, avg(mnf_ls) OVER (PARTITION BY zone_id) AS zone_mean,
        stddev_samp(mnf_ls) OVER (PARTITION BY zone_id) AS zone_sd FROM clean)
SELECT zone_id, date, mnf_ls, zone_mean, zone_sd, (mnf_ls - zone_mean) / zone_sd AS z
FROM s WHERE mnf_ls IS NOT NULL AND zone_sd > 0 AND abs(mnf_ls - zone_mean) >= 3 * zone_sd"""

ZONE_EXCESS_FLOW_SQL = "WITH" + _CLEAN + """
SELECT c.zone_id, count(*) AS n_days, any_value(z.base_mnf) AS base_mnf, avg(c.mnf_ls) AS mean_mnf,
  avg(c.mnf_ls) - any_value(z.base_mnf) AS excess,
  CASE WHEN any_value(z.base_mnf) <> 0 THEN (avg(c.mnf_ls) - any_value(z.base_mnf)) / any_value(z.base_mnf) END
    AS excess_share
FROM clean c JOIN dma_zones z ON z.zone_id = c.zone_id
WHERE z.base_mnf IS NOT NULL AND c.mnf_ls IS NOT NULL GROUP BY c.zone_id"""

BASELINE_RESIDUALS_SQL = "WITH" + _RESIDUALS + " SELECT * FROM res"

DETECT_BURSTS_SQL = "WITH" + _RESIDUALS + """
SELECT zone_id, date, mnf_ls, pressure_m, d_mnf, d_pressure FROM res
WHERE d_mnf >= 2 AND d_pressure <= -4 AND acoustic_alert = 1"""

DETECT_TRANSIENTS_SQL = "WITH" + _RESIDUALS + """
SELECT zone_id, date, mnf_ls, pressure_m, d_mnf, d_pressure FROM res
WHERE d_pressure <= -3 AND d_mnf < 0.5 AND acoustic_alert = 1"""

DETECT_BACKGROUND_LEAKS_SQL = "WITH" + _CLASSES + " SELECT zone_id, date, d_mnf, run_start, run_length FROM leaks"

DAY_CLASSIFICATION_SQL = "WITH" + _CLASSES + " SELECT * FROM cls"

INCIDENTS_SQL = "WITH" + _INCIDENTS + " SELECT * FROM inc"

TRUTH_LABELS_SQL = "WITH" + _CUR + "," + _EVENT_DAYS + "," + _TRUTH + " SELECT * FROM truth"

CONFUSION_MATRIX_SQL = "WITH" + _CLASSES + "," + _EVENT_DAYS + "," + _TRUTH + """
SELECT t.truth, c.class AS predicted, count(*) AS n_days
FROM cls c JOIN truth t ON t.zone_id = c.zone_id AND t.date = c.date GROUP BY 1, 2"""

DETECTION_SCORES_SQL = "WITH" + _CLASSES + "," + _EVENT_DAYS + "," + _TRUTH + """,
j AS (SELECT c.class AS p, t.truth AS t FROM cls c JOIN truth t ON t.zone_id = c.zone_id AND t.date = c.date),
k AS (SELECT unnest(['burst', 'leak', 'transient']) AS anomaly_class),
s AS (
  SELECT anomaly_class,
    CAST(count(*) FILTER (WHERE p = anomaly_class AND t = anomaly_class) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE p = anomaly_class AND t <> anomaly_class) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE t = anomaly_class AND p <> anomaly_class) AS BIGINT) AS fn
  FROM k LEFT JOIN j ON true GROUP BY anomaly_class
)
SELECT anomaly_class, tp, fp, fn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM s"""

EVENT_DETECTION_STATUS_SQL = "WITH" + _CLASSES + "," + _EVENT_DAYS + """,
known AS (SELECT * FROM iv WHERE anomaly_type IN ('pipe_burst', 'background_leakage', 'pressure_transient')),
m AS (
  SELECT ed.event_id, ed.date,
    c.class = CASE ed.anomaly_type WHEN 'pipe_burst' THEN 'burst' WHEN 'background_leakage' THEN 'leak'
                                   ELSE 'transient' END AS caught
  FROM ed JOIN cls c ON c.zone_id = ed.zone_id AND c.date = ed.date
)
SELECT k.event_id, k.zone_id, k.anomaly_type, k.n_days,
  CAST(count(m.event_id) AS INTEGER) AS observed_days,
  CAST(count(*) FILTER (WHERE m.caught) AS INTEGER) AS caught_days,
  count(*) FILTER (WHERE m.caught) > 0 AS detected,
  min(m.date) FILTER (WHERE m.caught) AS first_caught,
  CAST(date_diff('day', any_value(k.start_date), min(m.date) FILTER (WHERE m.caught)) AS INTEGER) AS delay_days
FROM known k LEFT JOIN m ON m.event_id = k.event_id
GROUP BY k.event_id, k.zone_id, k.anomaly_type, k.n_days"""

MONTHLY_INCIDENT_SUMMARY_SQL = "WITH" + _INCIDENTS + """
SELECT CAST(date_trunc('month', first_date) AS DATE) AS month, anomaly_class, count(*) AS n_incidents,
  count(DISTINCT zone_id) AS n_zones, CAST(sum(n_days) AS BIGINT) AS total_days,
  CAST(sum(alert_days) AS BIGINT) AS alert_days
FROM inc GROUP BY 1, 2"""

ZONE_SCORECARD_SQL = "WITH" + _INCIDENTS + """,
d AS (
  SELECT zone_id,
    CAST(count(*) FILTER (WHERE class = 'burst') AS BIGINT) AS burst_days,
    CAST(count(*) FILTER (WHERE class = 'leak') AS BIGINT) AS leak_days,
    CAST(count(*) FILTER (WHERE class = 'transient') AS BIGINT) AS transient_days,
    max(date) AS last_date
  FROM cls WHERE class <> 'none' GROUP BY zone_id
)
SELECT d.zone_id, burst_days, leak_days, transient_days,
  CAST((SELECT count(*) FROM inc WHERE inc.zone_id = d.zone_id) AS BIGINT) AS n_incidents, last_date
FROM d"""

TOP_LEAKING_ZONES_SQL = "WITH" + _CLASSES + """,
z AS (SELECT zone_id, count(*) AS leak_days, avg(d_mnf) AS mean_excess FROM cls WHERE class = 'leak' GROUP BY zone_id)
SELECT CAST(row_number() OVER (ORDER BY leak_days DESC, mean_excess DESC NULLS LAST, zone_id ASC) AS INTEGER) AS rank,
  zone_id, leak_days, mean_excess
FROM z ORDER BY rank LIMIT 20"""

INCIDENT_REPORT_SQL = "WITH" + _INCIDENTS + """,
fmt AS (
  SELECT i.*, z.zone_name,
    coalesce(printf('%.2f', round_even(peak_d_mnf * 100, 0) / 100 + 0.0), 'n/a') AS p,
    coalesce(printf('%.2f', round_even(min_d_pressure * 100, 0) / 100 + 0.0), 'n/a') AS q
  FROM inc i LEFT JOIN dma_zones z ON z.zone_id = i.zone_id
)
SELECT zone_id, first_date, anomaly_class,
  coalesce(zone_name, zone_id) || ' (' || zone_id || '): '
  || CASE anomaly_class WHEN 'burst' THEN 'suspected pipe burst' WHEN 'leak' THEN 'suspected background leakage'
          ELSE 'pressure transient' END
  || ' from ' || strftime(first_date, '%Y-%m-%d') || ' to ' || strftime(last_date, '%Y-%m-%d')
  || ' (' || CAST(n_days AS VARCHAR) || ' days), peak night-flow rise ' || p || ' l/s, lowest pressure change '
  || q || ' m, ' || CAST(alert_days AS VARCHAR) || ' alert days.' AS sentence
FROM fmt"""

EVENT_INTERVAL_JOIN_SQL = "WITH" + _CUR + "," + _INTERVALS + """
SELECT c.zone_id, c.date, iv.event_id, iv.anomaly_type,
  CAST(date_diff('day', iv.start_date, c.date) AS INTEGER) AS event_day, iv.n_days
FROM cur c JOIN iv ON iv.zone_id = c.zone_id AND c.date >= iv.start_date AND c.date < iv.end_date"""

OVERLAY_BACKGROUND_LEAK_SQL = "WITH" + _CUR + "," + _EVENT_DAYS + """,
dl AS (
  SELECT zone_id, date,
    sum(0.5 + 2.0 * CASE WHEN n_days > 1 THEN event_day / (n_days - 1) ELSE 0 END) AS d_mnf,
    sum(0.5 + 2.5 * CASE WHEN n_days > 1 THEN event_day / (n_days - 1) ELSE 0 END) AS d_p
  FROM ed WHERE anomaly_type = 'background_leakage' GROUP BY zone_id, date
)
SELECT c.date, c.zone_id, c.zone_name, c.zone_size,
  CASE WHEN dl.zone_id IS NULL THEN c.mnf_ls ELSE c.mnf_ls + dl.d_mnf END AS mnf_ls,
  CASE WHEN dl.zone_id IS NULL THEN c.pressure_m ELSE c.pressure_m - dl.d_p END AS pressure_m,
  c.acoustic_alert
FROM cur c LEFT JOIN dl ON dl.zone_id = c.zone_id AND dl.date = c.date"""

DUPLICATE_FILES_SQL = """
WITH f AS (
  SELECT file_name, count(*) AS n, string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM feed_lines GROUP BY file_name
), g AS (
  SELECT file_name, min(file_name) OVER (PARTITION BY n, body) AS group_first,
    CAST(count(*) OVER (PARTITION BY n, body) AS INTEGER) AS group_size
  FROM f
)
SELECT * FROM g WHERE group_size > 1"""


CSV_ROUNDTRIP_SQL = "WITH" + _CUR + """
SELECT date, zone_id, zone_name, zone_size, mnf_ls, pressure_m, acoustic_alert FROM cur"""

READINGS_MERGE_BY_BATCH_SQL = CURRENT_READINGS_SQL

INCREMENTAL_DETECTION_SQL = INCIDENTS_SQL

LEAK_DETECTION_REPORT_JOB_SQL = "WITH" + _INCIDENTS + """,
fmt AS (
  SELECT i.*, z.zone_name,
    coalesce(printf('%.2f', round_even(peak_d_mnf * 100, 0) / 100 + 0.0), 'n/a') AS p,
    coalesce(printf('%.2f', round_even(min_d_pressure * 100, 0) / 100 + 0.0), 'n/a') AS q
  FROM inc i LEFT JOIN dma_zones z ON z.zone_id = i.zone_id
)
SELECT zone_id, anomaly_class, first_date, last_date, n_days, peak_d_mnf, min_d_pressure, alert_days, zone_name,
  coalesce(zone_name, zone_id) || ' (' || zone_id || '): '
  || CASE anomaly_class WHEN 'burst' THEN 'suspected pipe burst' WHEN 'leak' THEN 'suspected background leakage'
          ELSE 'pressure transient' END
  || ' from ' || strftime(first_date, '%Y-%m-%d') || ' to ' || strftime(last_date, '%Y-%m-%d')
  || ' (' || CAST(n_days AS VARCHAR) || ' days), peak night-flow rise ' || p || ' l/s, lowest pressure change '
  || q || ' m, ' || CAST(alert_days AS VARCHAR) || ' alert days.' AS sentence
FROM fmt"""

INCIDENT_CSV_EXPORT_SQL = LEAK_DETECTION_REPORT_JOB_SQL

READINGS_INGEST_JOB_SQL = """
WITH usable AS (
  SELECT r.* FROM zone_readings r
  WHERE r.zone_id IS NOT NULL AND r.date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
    AND r.zone_id IN (SELECT zone_id FROM dma_zones)
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY zone_id, date
      ORDER BY received_at DESC NULLS LAST, batch_id DESC NULLS LAST, mnf_ls DESC NULLS LAST,
               pressure_m DESC NULLS LAST, acoustic_alert DESC NULLS LAST,
               zone_name DESC NULLS LAST, zone_size DESC NULLS LAST) AS rn
    FROM usable) WHERE rn = 1
)
SELECT c.date, c.zone_id, z.zone_name, z.zone_size,
  CASE WHEN c.mnf_ls >= 0 AND NOT isnan(c.mnf_ls) THEN c.mnf_ls END AS mnf_ls,
  CASE WHEN c.pressure_m > 0 AND NOT isnan(c.pressure_m) THEN c.pressure_m END AS pressure_m,
  CASE WHEN c.acoustic_alert IN (0, 1) THEN c.acoustic_alert END AS acoustic_alert,
  c.received_at, c.batch_id
FROM cur c JOIN dma_zones z ON z.zone_id = c.zone_id"""

SCHEDULE_LOAD_JOB_SQL = """
WITH s AS (
  SELECT a.*,
    CASE WHEN a.anomaly_type IS NULL OR a.anomaly_type NOT IN ('pipe_burst', 'background_leakage', 'pressure_transient')
           THEN 'unknown_type'
         WHEN a.zone_id NOT IN (SELECT zone_id FROM dma_zones) THEN 'unknown_zone'
         WHEN a.duration IS NULL THEN 'no_duration'
         WHEN a.duration <= 0 OR a.start_day >= 90 THEN 'empty'
         ELSE 'ok' END AS status
  FROM anomaly_schedule a
)
SELECT event_id, zone_id, anomaly_type, start_day, duration, status,
  CASE WHEN status = 'ok' THEN CAST(least(start_day + duration, 90) AS INTEGER) END AS end_day,
  CASE WHEN status = 'ok' THEN CAST(least(start_day + duration, 90) - start_day AS INTEGER) END AS n_days,
  CASE WHEN status = 'ok' THEN CAST(DATE '2025-01-01' + start_day AS DATE) END AS start_date,
  CASE WHEN status = 'ok' THEN CAST(DATE '2025-01-01' + least(start_day + duration, 90) AS DATE) END AS end_date
FROM s"""


DAILY_DETECTION_SUMMARY_SQL = "WITH" + _CLASSES + """
SELECT date, count(*) AS n_zones,
  CAST(count(*) FILTER (WHERE class = 'burst') AS BIGINT) AS burst_zones,
  CAST(count(*) FILTER (WHERE class = 'leak') AS BIGINT) AS leak_zones,
  CAST(count(*) FILTER (WHERE class = 'transient') AS BIGINT) AS transient_zones
FROM cls GROUP BY date"""

INCIDENT_EXCESS_VOLUME_SQL = "WITH" + _INCIDENTS + """
SELECT i.zone_id, i.first_date, i.anomaly_class, i.n_days,
  sum(greatest(coalesce(c.d_mnf, 0.0), 0.0)) * 86.4 AS excess_m3
FROM inc i JOIN cls c ON c.zone_id = i.zone_id AND c.class = i.anomaly_class
  AND c.date BETWEEN i.first_date AND i.last_date
GROUP BY i.zone_id, i.first_date, i.anomaly_class, i.n_days"""


INCIDENT_TIMELINE_SQL = "WITH" + _INCIDENTS + """,
o AS (SELECT first_date AS date, anomaly_class, count(*) AS opened FROM inc GROUP BY 1, 2),
c AS (SELECT last_date AS date, anomaly_class, count(*) AS closed FROM inc GROUP BY 1, 2)
SELECT coalesce(o.date, c.date) AS date, coalesce(o.anomaly_class, c.anomaly_class) AS anomaly_class,
  CAST(coalesce(opened, 0) AS BIGINT) AS opened, CAST(coalesce(closed, 0) AS BIGINT) AS closed
FROM o FULL OUTER JOIN c ON o.date = c.date AND o.anomaly_class = c.anomaly_class"""


ZONE_PRESSURE_COMPLIANCE_SQL = "WITH" + _CLEAN + """
SELECT zone_id, count(pressure_m) AS n_days, count(*) FILTER (pressure_m < 45) AS days_below,
  count(*) FILTER (pressure_m < 45) / nullif(count(pressure_m), 0) AS share_below,
  min(pressure_m) AS lowest_pressure, max(date) FILTER (pressure_m < 45) AS last_below
FROM clean GROUP BY zone_id"""

# The kept log row of each zone and quarter-hour.
_QUARTERS = """
quarters AS (
  SELECT zone_id, quarter, CAST(quarter AS DATE) AS date, CAST(quarter AS TIME) AS slot, logged_at, inflow_ls,
    CASE WHEN pressure_m > 0 AND NOT isnan(pressure_m) THEN pressure_m END AS pressure_m
  FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, logged_at) AS quarter, row_number() OVER (
      PARTITION BY zone_id, time_bucket(INTERVAL 15 MINUTES, logged_at)
      ORDER BY received_at DESC, logged_at DESC, inflow_ls DESC, pressure_m DESC NULLS LAST) AS rn
    FROM flow_logs WHERE zone_id IS NOT NULL AND logged_at IS NOT NULL AND inflow_ls >= 0 AND NOT isnan(inflow_ls))
  WHERE rn = 1
)"""

NIGHT_FLOW_JOB_SQL = "WITH" + _CLEAN + "," + _QUARTERS + """,
hours AS (
  SELECT zone_id, date, quarter, count(*) OVER w AS n, round_even(avg(inflow_ls) OVER w, 4) AS flow, avg(pressure_m) OVER w AS pressure_m
  FROM quarters WHERE hour(quarter) < 6
  WINDOW w AS (PARTITION BY zone_id, date ORDER BY quarter RANGE BETWEEN CURRENT ROW AND INTERVAL 45 MINUTES FOLLOWING)
),
nights AS (
  SELECT * FROM hours WHERE n = 4 QUALIFY row_number() OVER (PARTITION BY zone_id, date ORDER BY flow, quarter) = 1
)
SELECT n.date, n.zone_id, n.flow AS mnf_ls, n.pressure_m, c.acoustic_alert, n.quarter AS window_start
FROM nights n LEFT JOIN clean c ON c.zone_id = n.zone_id AND c.date = n.date"""

BURST_EPISODES_SQL = "WITH" + _QUARTERS + """,
base AS (
  SELECT *, median(inflow_ls) OVER w AS flow, count(inflow_ls) OVER w AS n_flow,
    median(pressure_m) OVER w AS pressure, count(pressure_m) OVER w AS n_pressure
  FROM quarters
  WINDOW w AS (PARTITION BY zone_id, slot ORDER BY date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
marked AS (
  SELECT zone_id, quarter, round_even(inflow_ls - flow, 6) AS rise FROM base
  WHERE n_flow >= 7 AND n_pressure >= 7 AND round_even(inflow_ls - flow, 6) >= 2 AND round_even(pressure_m - pressure, 6) <= -4
),
begun AS (
  SELECT *, coalesce(quarter > lag(quarter) OVER (PARTITION BY zone_id ORDER BY quarter) + INTERVAL 1 HOUR, true) AS begins FROM marked
),
numbered AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY zone_id ORDER BY quarter) AS episode FROM begun)
SELECT zone_id, min(quarter) AS started_at, max(quarter) + INTERVAL 15 MINUTES AS ended_at,
  CAST(count(*) AS INTEGER) AS n_marked, sum(rise * 0.9::DOUBLE) AS lost_m3
FROM numbered GROUP BY zone_id, episode HAVING count(*) >= 4"""

COMPARISON_ZONES_SQL = "WITH" + _QUARTERS + """,
hours AS (SELECT zone_id, hour(quarter) AS hour, median(inflow_ls) AS flow FROM quarters GROUP BY ALL),
curves AS (
  SELECT zone_id, list(flow / mean ORDER BY hour) AS curve
  FROM (SELECT *, avg(flow) OVER (PARTITION BY zone_id) AS mean FROM hours)
  WHERE mean > 0 GROUP BY zone_id HAVING count(*) = 24
),
pairs AS (
  SELECT a.zone_id, b.zone_id AS peer_id, list_distance(a.curve, b.curve) AS distance
  FROM curves a JOIN curves b ON a.zone_id != b.zone_id
)
SELECT zone_id, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY distance, peer_id) AS INTEGER) AS rank, peer_id, distance
FROM pairs QUALIFY rank <= 5"""

LOGGER_FAULTS_SQL = "WITH" + _QUARTERS + """,
begun AS (
  SELECT *, NOT coalesce(quarter = lag(quarter) OVER w + INTERVAL 15 MINUTES AND inflow_ls = lag(inflow_ls) OVER w, false) AS begins
  FROM quarters WINDOW w AS (PARTITION BY zone_id, date ORDER BY quarter)
),
series AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY zone_id, date ORDER BY quarter) AS series FROM begun),
sizes AS (
  SELECT zone_id, date, series, count(*) AS n, min(epoch_us(logged_at) - epoch_us(quarter)) AS late FROM series GROUP BY ALL
),
days AS (
  SELECT zone_id, date, CAST(sum(n) AS INTEGER) AS n_quarters, CAST(max(n) AS INTEGER) AS longest_same,
    CAST(min(late) // 1000000 AS INTEGER) AS clock_offset_s
  FROM sizes GROUP BY zone_id, date
)
SELECT *, longest_same >= 12 AS stuck, clock_offset_s > 0 AS clock_wrong FROM days WHERE longest_same >= 12 OR clock_offset_s > 0"""

_NEIGHBOURS = """
joined AS (
  SELECT zone_a, zone_b FROM zone_links
  WHERE lower(regexp_replace(valve_state, '^\\s+|\\s+$', '', 'g')) = 'open' AND zone_a <> zone_b
),
neighbours AS (SELECT zone_a AS zone_id, zone_b AS neighbour FROM joined UNION SELECT zone_b, zone_a FROM joined)"""

BURST_LOCATION_JOB_SQL = "WITH RECURSIVE" + _RESIDUALS + "," + _NEIGHBOURS + """,
low AS (SELECT * FROM res WHERE d_pressure <= -3),
reached AS (
  SELECT date, zone_id, zone_id AS member FROM low
  UNION
  SELECT r.date, r.zone_id, l.zone_id FROM reached r JOIN neighbours n ON n.zone_id = r.member
    JOIN low l ON l.date = r.date AND l.zone_id = n.neighbour
),
grouped AS (SELECT date, zone_id, min(member) AS grp FROM reached GROUP BY date, zone_id)
SELECT l.date, arg_min(l.zone_id, {'p': d_pressure, 'z': l.zone_id}) FILTER (acoustic_alert = 1) AS source_zone,
  arg_min(d_mnf, {'p': d_pressure, 'z': l.zone_id}) FILTER (acoustic_alert = 1) AS d_mnf,
  min(d_pressure) FILTER (acoustic_alert = 1) AS d_pressure,
  CAST(count(*) AS INTEGER) AS n_zones, CAST(count(*) FILTER (acoustic_alert = 1) AS INTEGER) AS n_alerts,
  list(l.zone_id ORDER BY l.zone_id) AS zones
FROM low l JOIN grouped g ON g.date = l.date AND g.zone_id = l.zone_id
GROUP BY l.date, grp HAVING count(*) FILTER (acoustic_alert = 1) > 0"""

PRESSURE_ORIGIN_JOB_SQL = "WITH RECURSIVE" + _RESIDUALS + "," + _NEIGHBOURS + """,
low AS (SELECT * FROM res WHERE d_pressure <= -3),
drops AS (SELECT * FROM low WHERE NOT EXISTS (SELECT 1 FROM low b WHERE b.zone_id = low.zone_id AND b.date = low.date - 1)),
found AS (
  SELECT d.zone_id, d.date, d.d_pressure, e.zone_id AS from_zone, e.date AS from_date
  FROM drops d LEFT JOIN (neighbours n JOIN drops e ON e.zone_id = n.neighbour)
    ON n.zone_id = d.zone_id AND e.date BETWEEN d.date - 7 AND d.date - 1
  QUALIFY row_number() OVER (PARTITION BY d.zone_id, d.date ORDER BY e.date DESC NULLS LAST, e.d_pressure, e.zone_id) = 1
),
traced AS (
  SELECT *, zone_id AS origin_zone, date AS origin_date, 0 AS n_steps FROM found
  UNION ALL
  SELECT t.zone_id, t.date, t.d_pressure, t.from_zone, t.from_date, f.from_zone, f.from_date, n_steps + 1
  FROM traced t JOIN found f ON f.zone_id = t.origin_zone AND f.date = t.origin_date WHERE f.from_zone IS NOT NULL
)
SELECT * FROM traced QUALIFY row_number() OVER (PARTITION BY zone_id, date ORDER BY n_steps DESC) = 1"""

DETECTOR_TUNING_JOB_SQL = "WITH" + _RESIDUALS + "," + _EVENT_DAYS + "," + _TRUTH + """,
days AS (SELECT res.*, truth.truth FROM res JOIN truth USING (zone_id, date)),
rules AS (
  SELECT 'burst' AS anomaly_class, r AS rise, d AS drop, NULL::INTEGER AS min_days
  FROM (SELECT unnest([1, 2, 3]::DOUBLE[]) AS r), (SELECT unnest([2, 4, 6]::DOUBLE[]) AS d)
  UNION ALL
  SELECT 'transient', r, d, NULL FROM (SELECT unnest([0.3, 0.5, 1]::DOUBLE[]) AS r), (SELECT unnest([2, 3, 4]::DOUBLE[]) AS d)
  UNION ALL
  SELECT 'leak', r, NULL, k FROM (SELECT unnest([0.2, 0.4, 0.6]::DOUBLE[]) AS r), (SELECT unnest([2, 3, 4]) AS k)
),
rises AS (
  SELECT rise, zone_id, date, date - CAST(row_number() OVER (PARTITION BY rise, zone_id ORDER BY date) AS INTEGER) AS run
  FROM days JOIN (SELECT DISTINCT rise FROM rules WHERE anomaly_class = 'leak') r ON d_mnf >= r.rise
),
runs AS (SELECT rise, zone_id, date, count(*) OVER (PARTITION BY rise, zone_id, run) AS length FROM rises),
judged AS (
  SELECT r.*, d.date < DATE '2025-03-01' AS tunes, d.truth = r.anomaly_class AS is_true,
    coalesce(CASE r.anomaly_class
      WHEN 'burst' THEN d_mnf >= r.rise AND d_pressure <= -r.drop AND acoustic_alert = 1
      WHEN 'transient' THEN d_mnf < r.rise AND d_pressure <= -r.drop AND acoustic_alert = 1
      ELSE runs.length >= r.min_days END, false) AS met
  FROM days d CROSS JOIN rules r
  LEFT JOIN runs ON r.anomaly_class = 'leak' AND runs.rise = r.rise AND runs.zone_id = d.zone_id AND runs.date = d.date
),
counts AS (
  SELECT anomaly_class, rise, drop, min_days,
    count(*) FILTER (tunes AND met AND is_true) AS tp, count(*) FILTER (tunes AND met AND NOT is_true) AS fp,
    count(*) FILTER (tunes AND NOT met AND is_true) AS fn,
    2 * count(*) FILTER (NOT tunes AND met AND is_true) AS hits, count(*) FILTER (NOT tunes AND met <> is_true) AS misses
  FROM judged GROUP BY ALL
),
scored AS (SELECT *, 2 * tp / nullif(2 * tp + fp + fn, 0) AS tune_f1, hits / nullif(hits + misses, 0) AS test_f1 FROM counts)
SELECT anomaly_class, rise, drop, min_days, tp, fp, fn, tune_f1, test_f1,
  tune_f1 IS NOT NULL AND row_number() OVER (
    PARTITION BY anomaly_class ORDER BY tune_f1 DESC NULLS LAST, rise DESC, coalesce(drop, min_days) DESC) = 1 AS chosen
FROM scored"""


def all_sql() -> dict:
    """Query name to SQL for every constant in this module."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
