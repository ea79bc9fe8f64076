"""A table of dated rows whose months are replaced as a whole."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _month() -> Column:
    """Months count from year 0."""
    return F.year("date") * 12 + F.month("date") - 1


def months_of(rows: DataFrame) -> set[int]:
    """Months of the rows' dates; their number depends on the calendar, not on the rows."""
    return {r.month for r in rows.select(_month().alias("month")).distinct().collect()}


class MonthTable:
    """Rows with a ``date`` under ``path``, in a folder for each time a month was replaced.

    New rows are written first and then one small record that names their folder
    and the micro-batch they come from, so readers see a month as it was or as
    it is, and a replayed micro-batch changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _folders(self) -> dict[int, tuple[int, str]]:
        """Per month, the newest micro-batch and its folder, null if it left no rows."""
        try:
            records = self.spark.read.schema("epoch long, month int, folder string").json(f"{self.path}/versions")
            newest = records.groupBy("month").agg(F.max(F.struct("epoch", "folder")).alias("v")).collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r.month: tuple(r.v) for r in newest}

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """The current rows, of all months or some."""
        found = self._folders()
        wanted = found.keys() if months is None else found.keys() & set(months)
        paths = [f"{found[m][1]}/month={m}" for m in sorted(wanted) if found[m][1]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, epoch: int, months: set[int], rows: Callable[[], DataFrame]) -> None:
        """Replace ``months`` by what ``rows`` gives for them, unless micro-batch ``epoch`` has done so before."""
        if any(done >= epoch for done, _ in self._folders().values()):
            return
        folder = f"{self.path}/{uuid.uuid4().hex}"
        new = rows().select(*self.schema.fieldNames()).withColumn("month", _month())
        # Each task writes a file a month: gathering months first would move all rows once more.
        new.where(F.col("month").isin(months)).write.partitionBy("month").option("compression", "zstd").parquet(folder)
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("month", T.IntegerType())])).parquet(folder)
        filled = {r.month for r in stored.select("month").distinct().collect()}
        records = [(epoch, m, folder if m in filled else None) for m in months or {-1}]  # -1 notes a micro-batch without rows
        self.spark.createDataFrame(records, "epoch long, month int, folder string").coalesce(1).write.mode("append").json(f"{self.path}/versions")
