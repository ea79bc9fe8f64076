"""Command-line entry points for the jobs.

    python -m hydrospark.plans.cli scenario --zones Z --schedule S --out O [--start D] [--days N] [--seed K]
    python -m hydrospark.plans.cli ingest --readings R --zones Z --out O
    python -m hydrospark.plans.cli detect --readings R --zones Z --out O [--tuned T]     (T: --out of a tune run)
    python -m hydrospark.plans.cli tune --readings R --schedule S --out O
    python -m hydrospark.plans.cli night-flow --logs L --readings R --out O
    python -m hydrospark.plans.cli locate --readings R --links K --out O
    python -m hydrospark.plans.cli trace --readings R --links K --out O
    python -m hydrospark.plans.cli levels --readings R --out O
    python -m hydrospark.plans.cli facts --readings R --zones Z --links K --out O
    python -m hydrospark.plans.cli schedule --schedule S --zones Z --out O
    python -m hydrospark.plans.cli feed --lines L --out O          (L: parquet lines or a folder of CSV files)
    python -m hydrospark.plans.cli merge --readings R --out O [--batch B]     (what held after batch B)
    python -m hydrospark.plans.cli incidents --readings R --out O [--batch B]

Inputs are parquet paths unless stated; every job replaces its earlier
output under ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from hydrospark import schemas
from hydrospark.operators.history import as_of
from hydrospark.plans import jobs
from hydrospark.session import build_session
from hydrospark.sources import csvio


def _scenario(spark, a) -> None:
    run = jobs.run_scenario(spark, a.zones, a.schedule, a.out, a.start, a.days, a.seed)
    s = run.summary.first()
    print(f"scenario readings in {a.out}: {s['n_rows']:,} for {s['n_zones']:,} zones on {s['n_days']:,} days")
    run.preview.show(truncate=False)
    events_out = a.out.rstrip("/") + "_events"
    csvio.write_csv(run.event_lines, events_out)
    print(f"one line for each event in {events_out}")


def _ingest(spark, a) -> None:
    n = jobs.run_readings_ingest(spark, a.readings, a.zones, a.out).count()
    print(f"clean readings: {n:,} rows in {a.out}/readings; quarantine in {a.out}/quarantine")


def _detect(spark, a) -> None:
    rules = jobs.tuned_rules(spark, a.tuned) if a.tuned else jobs.detection.DEFAULT_RULES
    n = jobs.run_leak_detection(spark, a.readings, a.zones, a.out, rules).count()
    print(f"incidents: {n:,}; tables residuals, day_classes, incidents, report and report_csv in {a.out}")


def _tune(spark, a) -> None:
    jobs.run_detector_tuning(spark, a.readings, a.schedule, a.out).where("chosen").show()
    print(f"all thresholds in {a.out}/thresholds")


def _night_flow(spark, a) -> None:
    n = jobs.run_night_flow(spark, a.logs, a.readings, a.out).count()
    print(f"daily readings: {n:,} in {a.out}/readings; unusable log rows in {a.out}/unusable")


def _locate(spark, a) -> None:
    n = jobs.run_burst_location(spark, a.readings, a.links, a.out).count()
    print(f"located disturbances: {n:,} in {a.out}/bursts")


def _levels(spark, a) -> None:
    n = jobs.run_flow_levels(spark, a.readings, a.out).count()
    print(f"flow levels: {n:,} in {a.out}/levels")


def _facts(spark, a) -> None:
    n = jobs.run_report_facts(spark, a.readings, a.zones, a.links, a.out).count()
    print(f"incidents with their facts: {n:,} in {a.out}/facts")


def _trace(spark, a) -> None:
    n = jobs.run_pressure_origin(spark, a.readings, a.links, a.out).count()
    print(f"traced pressure drops: {n:,} in {a.out}/drops")


def _schedule(spark, a) -> None:
    status = jobs.run_schedule_load(spark, a.schedule, a.zones, a.out)
    status.groupBy("status").count().orderBy("status").show()


def _feed(spark, a) -> None:
    if a.csv:
        lines = csvio.read_delivery_files(spark, a.lines)
    else:
        lines = spark.read.schema(schemas.FEED_LINES).parquet(a.lines)
    n = jobs.run_feed_ingest(spark, lines, a.out).count()
    print(f"parsed readings: {n:,} rows in {a.out}/lines, beside invalid lines and bad headers")


def _merge(spark, a) -> None:
    versions = jobs.merge_readings(spark, spark.read.schema(schemas.FEED).parquet(a.readings), a.out)
    print(f"readings: {as_of(versions, a.batch).count():,}; with all earlier ones {versions.count():,} in {a.out}/readings")


def _incidents(spark, a) -> None:
    versions = jobs.track_incidents(spark, spark.read.schema(schemas.FEED).parquet(a.readings), a.out)
    print(f"incidents: {as_of(versions, a.batch).count():,}; with all earlier ones {versions.count():,} in {a.out}/incidents")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="hydrospark")
    sub = p.add_subparsers(dest="job", required=True)
    s = sub.add_parser("scenario")
    s.add_argument("--zones", required=True)
    s.add_argument("--schedule", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--start", default=jobs.DEFAULT_START)
    s.add_argument("--days", type=int, default=jobs.DEFAULT_DAYS)
    s.add_argument("--seed", type=int, default=42)
    s.set_defaults(run=_scenario)
    for name, fn in (("ingest", _ingest), ("detect", _detect)):
        q = sub.add_parser(name)
        q.add_argument("--readings", required=True)
        q.add_argument("--zones", required=True)
        q.add_argument("--out", required=True)
        if name == "detect":
            q.add_argument("--tuned", help="output folder of a tune run whose thresholds to use")
        q.set_defaults(run=fn)
    for name, inputs, fn in (("tune", ("readings", "schedule"), _tune), ("night-flow", ("logs", "readings"), _night_flow),
                             ("locate", ("readings", "links"), _locate), ("trace", ("readings", "links"), _trace), ("levels", ("readings",), _levels),
                             ("facts", ("readings", "zones", "links"), _facts)):
        q = sub.add_parser(name)
        for option in (*inputs, "out"):
            q.add_argument(f"--{option}", required=True)
        q.set_defaults(run=fn)
    q = sub.add_parser("schedule")
    q.add_argument("--schedule", required=True)
    q.add_argument("--zones", required=True)
    q.add_argument("--out", required=True)
    q.set_defaults(run=_schedule)
    q = sub.add_parser("feed")
    q.add_argument("--lines", required=True)
    q.add_argument("--csv", action="store_true", help="--lines is a folder of raw CSV files")
    q.add_argument("--out", required=True)
    q.set_defaults(run=_feed)
    for name, fn in (("merge", _merge), ("incidents", _incidents)):
        q = sub.add_parser(name)
        q.add_argument("--readings", required=True)
        q.add_argument("--out", required=True)
        q.add_argument("--batch", type=int, help="count what held after this delivery batch")
        q.set_defaults(run=fn)
    args = p.parse_args(argv)
    spark = build_session()
    try:
        args.run(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
