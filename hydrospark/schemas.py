"""Declared schemas of every table the library reads or writes."""

from pyspark.sql import types as T

ZONES = T.StructType(
    [
        T.StructField("zone_id", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("zone_size", T.StringType()),
        T.StructField("base_mnf", T.DoubleType()),
    ]
)

SCHEDULE = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("start_day", T.IntegerType()),
        T.StructField("duration", T.IntegerType()),
    ]
)

# The seven columns of a daily reading, in their published order.
READINGS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("zone_size", T.StringType()),
        T.StructField("mnf_ls", T.DoubleType()),
        T.StructField("pressure_m", T.DoubleType()),
        T.StructField("acoustic_alert", T.IntegerType()),
    ]
)
READING_COLUMNS = [f.name for f in READINGS.fields]

# A delivered reading: the seven columns plus arrival time and batch.
FEED = T.StructType(
    READINGS.fields
    + [
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED.fields]

FEED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Pipe connections between zones, without a direction.
ZONE_LINKS = T.StructType(
    [
        T.StructField("link_id", T.LongType()),
        T.StructField("zone_a", T.StringType()),
        T.StructField("zone_b", T.StringType()),
        T.StructField("valve_state", T.StringType()),
    ]
)

# Quarter-hourly logger data.
FLOW_LOGS = T.StructType(
    [
        T.StructField("zone_id", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("inflow_ls", T.DoubleType()),
        T.StructField("pressure_m", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Readings parsed from CSV delivery lines, keyed by file and line.
PARSED_LINES = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + READINGS.fields
)

# Delivery lines that an ingest keeps, by kind: valid, invalid and bad_header.
KEPT_LINES = T.StructType(PARSED_LINES.fields + [T.StructField(n, T.StringType()) for n in ("line", "reason", "kind")])

INCIDENTS = T.StructType(
    [
        T.StructField("zone_id", T.StringType()),
        T.StructField("anomaly_class", T.StringType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("n_days", T.IntegerType()),
        T.StructField("peak_d_mnf", T.DoubleType()),
        T.StructField("min_d_pressure", T.DoubleType()),
        T.StructField("alert_days", T.IntegerType()),
    ]
)

INCIDENT_REPORT_ROWS = T.StructType(
    INCIDENTS.fields
    + [
        T.StructField("zone_name", T.StringType()),
        T.StructField("sentence", T.StringType()),
    ]
)

# The three anomaly types with a known signature and the class each maps to.
ANOMALY_CLASSES = {
    "pipe_burst": "burst",
    "background_leakage": "leak",
    "pressure_transient": "transient",
}
