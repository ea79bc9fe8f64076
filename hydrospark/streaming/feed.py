"""Streaming jobs over the readings feed and the CSV deliveries.

The readings feed arrives as files of delivered rows. Each micro-batch is
merged into the stored current readings of the months it touches, and derived
tables are computed again from those months:

* network daily totals: a revision replaces its old contribution;
* burst alerts: also of the month after, whose baselines reach back. A revision
  can withdraw an alert.

Spark replays an unfinished micro-batch after a restart. Every table knows the
last one it holds and skips it, so no row is lost or applied twice. Late rows are
never dropped: there is no watermark, because the latest reading of a day may
arrive weeks later and state lives in files, not in the stream's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from hydrospark import schemas
from hydrospark.functions.readings import clean_measures, without_names
from hydrospark.operators import detection
from hydrospark.operators.feed import ingested_readings, kept_lines
from hydrospark.operators.readings import current_readings
from hydrospark.operators.stats import network_daily_summary
from hydrospark.streaming.month_table import MonthTable, months_of

TOTALS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("n_zones", T.LongType()),
        T.StructField("n_mnf", T.LongType()),
        T.StructField("total_mnf", T.DoubleType()),
        T.StructField("mean_pressure", T.DoubleType()),
        T.StructField("alert_zones", T.LongType()),
    ]
)

BURSTS = T.StructType(
    [
        T.StructField("zone_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("mnf_ls", T.DoubleType()),
        T.StructField("pressure_m", T.DoubleType()),
        T.StructField("d_mnf", T.DoubleType()),
        T.StructField("d_pressure", T.DoubleType()),
    ]
)


def limited(reader: DataStreamReader, files_per_trigger: int | None) -> DataStreamReader:
    """Take at most so many new files at once; all of them by default."""
    return reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Delivered readings files as a stream, with the declared feed schema; they may lie in subfolders."""
    reader = spark.readStream.schema(schemas.FEED).option("recursiveFileLookup", "true")
    return limited(reader, files_per_trigger).parquet(source_dir)


def read_delivery_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw CSV delivery files landing in a folder, as ``file_name, line_no,
    line`` rows; each file is read whole, so its lines arrive together."""
    files = (
        limited(spark.readStream.format("text"), files_per_trigger)
        .option("wholetext", "true")
        .load(source_dir)
    )
    parts = files.select(
        F.input_file_name().alias("file_name"),
        F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"),
        F.size(F.split(F.col("value"), "\n")).alias("n"),
        F.col("value").endswith("\n").alias("ends_nl"),
    )
    return parts.where(~(F.col("ends_nl") & (F.col("pos") == F.col("n") - 1))).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def run_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Pass each micro-batch to ``handler``: once all that has landed, or every minute."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _start(spark: SparkSession, source_dir: str, out_dir: str, derived: MonthTable | None, derive, months_on: int,
           available_now: bool, files_per_trigger: int | None) -> StreamingQuery:
    """Merge arriving rows into the current readings, then derive a table from the months that may have changed.

    ``derive`` makes its rows from current readings; a change counts for its
    own month and ``months_on`` after it, and its rows may look as far back. It
    needs no zone names, so they are neither moved nor kept for it.
    """
    out = out_dir.rstrip("/")
    readings = _readings(spark, out)

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.where("zone_id IS NOT NULL AND date IS NOT NULL").select(*schemas.FEED_COLUMNS)
        months = months_of(rows)
        rows = rows if derived is None else without_names(rows)
        readings.replace(epoch, months, lambda: current_readings(readings.read(months).unionByName(rows)))
        if derived is not None:
            changed = {m + k for m in months for k in range(months_on + 1)}
            needed = changed | {m - months_on for m in changed}
            derived.replace(epoch, changed, lambda: derive(clean_measures(readings.read(needed).select(*schemas.READING_COLUMNS))))

    return run_batches(read_feed_stream(spark, source_dir, files_per_trigger), handle, f"{out}/_checkpoint", available_now)


def _readings(spark: SparkSession, out_dir: str) -> MonthTable:
    return MonthTable(spark, f"{out_dir.rstrip('/')}/readings", schemas.FEED)


def stream_current_readings(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True,
                            files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the current reading per zone and day while feed files arrive."""
    return _start(spark, source_dir, out_dir, None, None, 0, available_now, files_per_trigger)


def current_readings_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _readings(spark, out_dir).read()


def _totals(spark: SparkSession, out_dir: str) -> MonthTable:
    return MonthTable(spark, f"{out_dir.rstrip('/')}/daily_totals", TOTALS)


def stream_network_daily_totals(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True,
                                files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep network daily totals current while feed files arrive."""
    return _start(spark, source_dir, out_dir, _totals(spark, out_dir), network_daily_summary, 0, available_now, files_per_trigger)


def network_daily_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily totals: one row per date."""
    return _totals(spark, out_dir).read()


def _alerts(spark: SparkSession, out_dir: str) -> MonthTable:
    return MonthTable(spark, f"{out_dir.rstrip('/')}/burst_alerts", BURSTS)


def stream_burst_alerts(spark: SparkSession, source_dir: str, out_dir: str, rules: detection.Rules = detection.DEFAULT_RULES,
                        available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep burst alerts current while feed files arrive, judged against each
    zone's trailing median baseline; revisions can raise or withdraw alerts."""
    months_on = -(-rules.lookback // 28)  # no month is shorter
    return _start(spark, source_dir, out_dir, _alerts(spark, out_dir),
                  lambda days: detection.detect_bursts(detection.with_residuals(days, rules), rules), months_on,
                  available_now, files_per_trigger)


def burst_alerts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _alerts(spark, out_dir).read()


def stream_feed_files(spark: SparkSession, lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Parse streamed delivery lines exactly as the batch ingest does.

    Lines are judged one by one, so the stream keeps no state. They are
    parsed once and written to one table ``lines``, partitioned by kind; its
    log makes each file count once, also after a restart.
    """
    out = out_dir.rstrip("/")
    writer = (
        kept_lines(lines).writeStream.format("parquet").partitionBy("kind")
        .option("path", f"{out}/lines").option("checkpointLocation", f"{out}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def feed_files_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return ingested_readings(spark, f"{out_dir.rstrip('/')}/lines")


def feed_lines_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Delivery lines stored as parquet files of whole deliveries, as a stream."""
    return limited(spark.readStream.schema(schemas.FEED_LINES), files_per_trigger).parquet(
        source_dir
    )
