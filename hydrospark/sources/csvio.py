"""CSV files: readings written and read back, and raw delivery files.

Written CSV is RFC 4180: a header row, comma separators, fields quoted when
they hold a comma, quote or line break, quotes doubled. Spark's defaults trim
white space and escape quotes with a backslash, so both are switched off: text
with leading or trailing spaces, tabs, quotes or non-ASCII letters reads back
byte for byte. A null is an empty field and an empty string is ``""``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from hydrospark import schemas

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV file set with a header, replacing earlier output."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


# Spark turns a token equal to ``nullValue`` into null after reading, and a
# quoted empty field ``""`` would equal the empty ``nullValue``. Quoted empties
# are therefore read as this marker and turned back into empty strings.
_EMPTY_MARK = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file set written by :func:`write_csv` with a declared schema.

    ``multiLine`` keeps quoted line breaks inside one record; parallelism is
    then one task per file, and a writer produces one file per partition.
    An empty field is null and ``""`` is an empty string.
    """
    raw = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_readings_csv(readings: DataFrame, path: str) -> None:
    """Write readings in the seven readings columns, with no index column."""
    write_csv(readings.select(*schemas.READING_COLUMNS), path)


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.READINGS)


def read_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV delivery files as lines: ``file_name, line_no, line``.

    Each file is read whole (a delivery is one outstation's week) and split on
    line feeds, so line numbers are exact and a trailing carriage return stays
    on its line for the parser to judge. A final empty piece after the last
    line feed is not a line.
    """
    files = spark.read.option("wholetext", "true").text(path)
    lines = files.select(
        F.input_file_name().alias("file_name"),
        F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"),
        F.size(F.split(F.col("value"), "\n")).alias("n"),
        F.col("value").endswith("\n").alias("ends_nl"),
    )
    return lines.where(~(F.col("ends_nl") & (F.col("pos") == F.col("n") - 1))).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
