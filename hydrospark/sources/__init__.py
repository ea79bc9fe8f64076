"""Readers and writers: parquet tables, CSV readings and raw CSV deliveries."""

from hydrospark.sources.tables import (
    read_feed,
    read_feed_lines,
    read_schedule,
    read_table,
    read_zones,
    table_path,
)
from hydrospark.sources.csvio import read_readings_csv, write_readings_csv, read_delivery_files

__all__ = [
    "read_delivery_files",
    "read_feed",
    "read_feed_lines",
    "read_readings_csv",
    "read_schedule",
    "read_table",
    "read_zones",
    "table_path",
    "write_readings_csv",
]
