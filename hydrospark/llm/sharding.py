"""Even shards by way of a fixed number of virtual slots.

Records are hashed into thousands of slots, and a small versioned map says
which shard holds each slot. Rebalancing edits the map: a shard that is too
full gives slots away, all others stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.llm.common import ranked, stage

SLOTS = 4096


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Size, checksum and virtual slot of each record.

    A null text has no bytes. Records of equal id and text share a slot.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).alias("virtual_slot"))


def _placed(slots: Column, loads: Column) -> Column:
    """Put slots, in their order, each into the shard that is emptiest then."""
    def put(state: Column, slot: Column) -> Column:
        shard = F.array_position(state.loads, F.array_min(state.loads)).cast("int") - 1
        return F.struct(
            F.transform(state.loads, lambda x, i: F.when(i == shard, x + slot.bytes).otherwise(x)).alias("loads"),
            F.concat(state.shards, F.array(shard)).alias("shards"))
    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("shards"))
    return F.aggregate(slots, start, put).shards


def slot_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot-to-shard map.

    ``sizes`` has ``virtual_slot`` and ``bytes``, one row per slot, so a few
    thousand rows at any corpus size. From ``previous`` (an earlier result)
    every shard keeps its largest slots up to an even share; the rest, and
    all slots that are new or whose shard is gone, go to the emptiest shards,
    largest first. Returns ``virtual_slot``, ``bytes``, ``shard``, ``version``.
    """
    if previous is None:
        known = sizes.withColumn("old", F.lit(None).cast("int")).withColumn("version", F.lit(1))
    else:
        known = (sizes.join(previous.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot", "left")
                 .crossJoin(previous.agg((F.coalesce(F.max("version"), F.lit(0)) + 1).alias("version"))))
    largest = Window.partitionBy("old").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    known = known.withColumn("stays", F.coalesce((F.col("old") < shards) & (F.sum("bytes").over(largest) <= share), F.lit(False)))
    kept = F.array_compact(F.collect_list(F.when(F.col("stays"), F.struct("virtual_slot", "bytes", F.col("old").alias("shard")))))
    moved = F.array_compact(F.collect_list(F.when(~F.col("stays"), F.struct("bytes", "virtual_slot"))))
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.aggregate(
        "kept", F.lit(0).cast("long"), lambda total, x: total + F.when(x.shard == shard, x.bytes).otherwise(0)))
    return (known.groupBy("version").agg(kept.alias("kept"), F.sort_array(moved, asc=False).alias("moved"))
            .withColumn("shards", _placed(F.col("moved"), loads))
            .select("version", F.inline(F.concat("kept", F.zip_with("moved", "shards", lambda x, shard: F.struct(
                x.virtual_slot.alias("virtual_slot"), x.bytes.alias("bytes"), shard.alias("shard"))))))
            .select("virtual_slot", "bytes", "shard", "version"))


def save_slot_map(plan: DataFrame, folder: str) -> None:
    """Keep a version of the map under ``folder``; a version that exists is never replaced.

    The map of an empty corpus has no version, so there is nothing to keep.
    """
    version = plan.agg(F.max("version")).first()[0]
    if version is not None:
        plan.drop("version").coalesce(1).write.parquet(f"{folder.rstrip('/')}/version={version}")


def load_slot_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A kept version of the map, the last one unless ``version`` names another."""
    kept = spark.read.parquet(folder)
    if version is None:
        version = kept.agg(F.max("version")).first()[0]
    return kept.where(F.col("version") == version)


def shard_documents(docs: DataFrame, shards: int, previous: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Deal documents over shards of nearly equal bytes.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    the rows, each with ``doc_id``, ``size`` (UTF-8 bytes and one for the
    separator), ``text_crc32``, ``virtual_slot``, ``shard`` and ``place``
    (from 0 without gaps in its shard), and the map, to be passed as
    ``previous`` when the corpus has grown or the number of shards changes.
    ``save_slot_map`` and ``load_slot_map`` keep it from run to run.
    """
    sized = with_slots(docs)
    plan = stage(slot_map(sized.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")), shards, previous), "slot-map")
    # The map has one row per virtual slot.
    rows = sized.join(F.broadcast(plan.select("virtual_slot", "shard")), "virtual_slot")
    return ranked(rows, "shard", ["doc_id", "text_crc32"], "place"), plan
