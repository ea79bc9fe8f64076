"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.session import shared_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    Later steps then read files that outlive any executor instead of
    computing ``df`` again.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """A side of a join that grows with the corpus, so it is never broadcast."""
    return df.hint("merge")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key that is never null: rows share it if id and text are equal."""
    return F.struct(F.xxhash64(doc_id, text).alias("of_row"), F.hash(text).alias("of_text"))


def ranked(df: DataFrame, group: str, order: list[str], rank: str, slices: int = 256) -> DataFrame:
    """Number the rows of each group from 0, without gaps, in column ``rank``.

    A group is dealt over ``slices`` by a hash of its order columns; each
    slice is numbered alone and starts where the slices before it end, so a
    group that holds most rows is not sorted in one task.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "_slice").agg(F.count("*").alias("_n"))
              .select(group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(group, "_slice").orderBy(*order)
    return (sliced.withColumn("_place", F.row_number().over(within) - 1)
            .join(starts, [group, "_slice"])
            .withColumn(rank, F.col("_start") + F.col("_place"))
            .drop("_slice", "_place", "_start"))
