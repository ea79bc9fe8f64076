"""Months of a table replaced as a whole."""

from pyspark.sql import functions as F

from hydrospark.session import shared_dir
from hydrospark.streaming.month_table import MonthTable


def test_months_are_written_where_their_rows_are(spark):
    rows = spark.range(0, 300, 1, 3).select(F.lit("2025-01-05").cast("date").alias("date"), "id")
    table = MonthTable(spark, shared_dir(spark, "months"), rows.schema)
    table.replace(0, {2025 * 12}, lambda: rows)
    assert len(table.read().inputFiles()) == 3  # a file from each task, so no row was moved
    assert table.read().count() == 300
