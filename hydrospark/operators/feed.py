"""Raw CSV deliveries as lines: parsing, quarantine, inventory and
duplicate files.

Every line is judged on its own text and line number, so parsing is a narrow
projection that runs in whatever tasks hold the lines; only the per-file
reports aggregate by file name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark import schemas
from hydrospark.functions import csvline


def judge_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (header, skipped, valid or invalid), ``reason`` for
    invalid lines and the parsed readings columns for valid ones.

    A trailing carriage return is dropped from every line and a byte-order
    mark from line 1. Line 1 is the header; blank and ``#`` lines are skipped.
    A data line is valid when it splits into exactly seven well-formed fields,
    the date is a real zero-padded ``yyyy-MM-dd``, the zone id is not empty,
    flow and pressure are empty or plain/exponent numbers with a dot, and the
    alert is empty, 0 or 1. Empty fields become null; text keeps its spaces
    and case.
    """
    text = csvline.strip_line_end(F.col("line"))
    text = F.when(F.col("line_no") == 1, csvline.strip_bom(text)).otherwise(text)
    df = lines.withColumn("_text", text).withColumn("_raw", csvline.raw_fields(F.col("_text")))
    df = df.select("*", *[csvline.unquote(F.try_element_at(F.col("_raw"), F.lit(i + 1))).alias(f"_f{i}") for i in range(7)])
    f = [F.col(f"_f{i}") for i in range(7)]
    shaped = csvline.well_formed(F.col("_text"), F.col("_raw")) & (F.size("_raw") == 7)
    checks = [
        ("field_count", ~shaped),
        ("bad_date", ~F.coalesce(csvline.is_iso_date(f[0]), F.lit(False))),
        ("empty_zone_id", f[1].isNull()),
        ("bad_mnf", ~(f[4].isNull() | csvline.is_number(f[4]))),
        ("bad_pressure", ~(f[5].isNull() | csvline.is_number(f[5]))),
        ("bad_alert", ~(f[6].isNull() | f[6].isin("0", "1"))),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when((F.col("_text") == "") | F.col("_text").startswith("#"), "skipped")
        .when(reason.isNull(), "valid")
        .otherwise("invalid")
    )
    df = df.withColumn("kind", kind).withColumn("reason", F.when(F.col("kind") == "invalid", reason))
    valid = F.col("kind") == "valid"
    parsed = [
        F.when(valid, F.to_date(f[0], "yyyy-MM-dd")).alias("date"),
        F.when(valid, f[1]).alias("zone_id"),
        F.when(valid, f[2]).alias("zone_name"),
        F.when(valid, f[3]).alias("zone_size"),
        F.when(valid, f[4].try_cast("double")).alias("mnf_ls"),
        F.when(valid, f[5].try_cast("double")).alias("pressure_m"),
        F.when(valid, f[6].try_cast("int")).alias("acoustic_alert"),
    ]
    # The judged record leaves through a generator, so a later filter on
    # ``kind`` runs on the result instead of being pushed below and
    # re-evaluating every pattern.
    record = F.struct(
        F.col("file_name"), F.col("line_no"), F.col("line"), F.col("_text"), F.col("kind"), F.col("reason"), *parsed
    )
    return df.select(F.inline(F.array(record)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed readings of every valid line, keyed by file name and line."""
    return judge_lines(lines).where(F.col("kind") == "valid").select(*schemas.PARSED_LINES.fieldNames())


def kept_lines(lines: DataFrame) -> DataFrame:
    """Lines that an ingest keeps, all judged once: parsed ``valid`` ones,
    ``invalid`` ones with their reason and each ``bad_header``."""
    bad_header = (F.col("kind") == "header") & (F.col("_text") != csvline.EXPECTED_HEADER)
    return (
        judge_lines(lines)
        .withColumn("kind", F.when(bad_header, "bad_header").otherwise(F.col("kind")))
        .where(F.col("kind").isin("valid", "invalid", "bad_header"))
        .select(*schemas.KEPT_LINES.fieldNames())
    )


def ingested_readings(spark: SparkSession, path: str) -> DataFrame:
    """Parsed readings of a table of kept lines that is partitioned by kind."""
    kept = spark.read.schema(schemas.KEPT_LINES).parquet(path)
    return kept.where(F.col("kind") == "valid").select(*schemas.PARSED_LINES.fieldNames())


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: each invalid data line with its first failed check."""
    return judge_lines(lines).where(F.col("kind") == "invalid").select("file_name", "line_no", "line", "reason")


def bad_headers(lines: DataFrame) -> DataFrame:
    """Files whose cleaned first line is not the expected header."""
    judged = judge_lines(lines.where(F.col("line_no") == 1))
    return judged.where(F.col("_text") != csvline.EXPECTED_HEADER).select(
        "file_name", F.col("line").alias("header")
    )


def file_inventory(lines: DataFrame) -> DataFrame:
    """Per file: lines, header check, CRLF endings and line counts by kind."""
    judged = judge_lines(lines)
    return judged.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.coalesce(
            F.max(F.when(F.col("kind") == "header", F.col("_text") == csvline.EXPECTED_HEADER)), F.lit(False)
        ).alias("header_ok"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
        F.sum((F.col("kind") == "skipped").cast("int")).cast("int").alias("n_skipped"),
        F.sum((F.col("kind") == "valid").cast("int")).cast("int").alias("n_valid"),
        F.sum((F.col("kind") == "invalid").cast("int")).cast("int").alias("n_invalid"),
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once: same line count and byte-equal text at
    every line number.

    Each file gets an order-independent 128-bit fingerprint (line count plus
    two sums of 64-bit hashes of (line_no, line)), computed by an aggregate
    that never gathers a file's lines in one place. Files that share a
    fingerprint are then compared line by line with the first of them, by a
    join whose large keys Spark can split. A group of any size is only ever
    counted, never held by one task.
    """
    keyed = lines.select(
        "file_name",
        F.xxhash64(F.lit("a"), F.col("line_no"), F.col("line")).cast("decimal(38,0)").alias("_h1"),
        F.xxhash64(F.lit("b"), F.col("line"), F.col("line_no")).cast("decimal(38,0)").alias("_h2"),
    )
    prints = keyed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_h1").alias("_s1"), F.sum("_h2").alias("_s2")
    )
    shared = prints.groupBy("_n", "_s1", "_s2").agg(
        F.min("file_name").alias("group_first"), F.count(F.lit(1)).alias("_members")
    ).where(F.col("_members") > 1)
    members = prints.join(shared, ["_n", "_s1", "_s2"]).select("file_name", "group_first", "_n")
    firsts = lines.join(members.where(F.col("file_name") == F.col("group_first")).select("file_name"), "file_name").select(
        F.col("file_name").alias("group_first"), "line_no", F.col("line").alias("_first")
    )
    same = (
        lines.select("file_name", "line_no", "line").join(members, "file_name").join(firsts, ["group_first", "line_no"])
        .groupBy("file_name", "group_first", "_n")
        .agg(F.sum((F.col("line") == F.col("_first")).cast("long")).alias("_same"))
        .where(F.col("_same") == F.col("_n"))
    )
    sizes = same.groupBy("group_first").agg(F.count(F.lit(1)).cast("int").alias("group_size")).where("group_size > 1")
    return same.join(sizes, "group_first").select("file_name", "group_first", "group_size")
