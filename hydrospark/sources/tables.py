"""Parquet tables read with their declared schemas.

A declared schema skips inference and lets Catalyst push filters and column
pruning into the scan.
"""

from pyspark.sql import DataFrame, SparkSession

from hydrospark import schemas

_SCHEMAS = {
    "dma_zones": schemas.ZONES,
    "anomaly_schedule": schemas.SCHEDULE,
    "zone_readings": schemas.FEED,
    "feed_lines": schemas.FEED_LINES,
    "zone_links": schemas.ZONE_LINKS,
    "flow_logs": schemas.FLOW_LOGS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lies in a folder of parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder, with its declared schema when it has one."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dma_zones")


def read_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "anomaly_schedule")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered readings feed, repeats and revisions included."""
    return read_table(spark, tables_dir, "zone_readings")


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")
