"""Tables that are computed zone by zone from a growing feed and kept up to date."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ZoneTable:
    """A table under ``path`` with the rows of every zone computed from the zone's deliveries.

    A refresh computes only zones that have new deliveries, whichever batch
    they came in. It writes the table as a new folder and then one small record
    that names it, so readers see the old rows or the new ones, and a refresh that
    is stopped leaves no trace but an unused folder. One job at a time refreshes a
    table. Older folders stay for those who still read them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _current(self) -> tuple[int, str | None]:
        """Number and folder of the newest version; (0, None) if there is none."""
        try:
            records = self.spark.read.schema("number long, folder string").json(f"{self.path}/versions")
            newest = records.agg(F.max(F.struct("number", "folder")).alias("v")).first().v
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            newest = None
        return tuple(newest) if newest else (0, None)

    def read(self) -> DataFrame:
        """The rows of the newest version."""
        return self.spark.read.parquet(f"{self._current()[1]}/rows")

    def refresh(self, feed: DataFrame, compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``compute`` to all deliveries of the zones that have new ones, and return the table.

        ``feed`` holds all deliveries so far. Zones are told by their number of
        rows, as deliveries are only ever added.
        """
        number, old = self._current()
        new = f"{self.path}/{uuid.uuid4().hex}"
        counts = feed.where("zone_id IS NOT NULL").groupBy("zone_id").agg(F.count("*").alias("n"))
        counts.write.parquet(f"{new}/zones")
        if old:
            known = self.spark.read.parquet(f"{old}/zones")
            changed = self.spark.read.parquet(f"{new}/zones").join(known, ["zone_id", "n"], "left_anti").select("zone_id")
            if changed.isEmpty():
                return self.read()
            kept = self.spark.read.parquet(f"{old}/rows").join(changed, "zone_id", "left_anti")
            rows = kept.unionByName(compute(feed.join(changed, "zone_id", "left_semi")))
        else:
            rows = compute(feed)
        rows.write.parquet(f"{new}/rows")
        self.spark.createDataFrame([(number + 1, new)], "number long, folder string").coalesce(1).write.mode("append").json(f"{self.path}/versions")
        return self.read()
