"""What the readings and incidents were after any delivery batch.

Rows carry the batches from which and until which they held (``from_batch``
included, ``to_batch`` excluded, null while they still hold), so the state after
batch b is a filter and needs no replay of deliveries.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter
from statistics import median

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrospark import schemas
from hydrospark.functions.numeric import rnd
from hydrospark.functions.readings import clean_measures, latest_struct, without_names
from hydrospark.operators import detection

MEASURES = ("mnf_ls", "pressure_m", "acoustic_alert")


def as_of(versions: DataFrame, batch_id: int | None = None) -> DataFrame:
    """The rows that held after a batch, or after the last one."""
    held = F.col("to_batch").isNull()
    if batch_id is not None:
        held = (F.col("from_batch") <= batch_id) & (held | (F.col("to_batch") > batch_id))
    return versions.where(held).drop("from_batch", "to_batch")


def reading_versions(feed: DataFrame) -> DataFrame:
    """Every reading that was the current one of its zone and day after some batch.

    Batches count in ascending id, whenever they arrived. A batch gives a new
    version only if its row is later in the reading order than all before, so a
    resent old row changes nothing. A batch seldom has a zone's day twice, so
    there is little to combine before rows move: they go to the task of their
    zone and day at once, and both the latest row of each batch and the window
    over batches are found there in one sort order.
    """
    day = Window.partitionBy("zone_id", "date").orderBy("batch_id")
    keyed = feed.where(F.col("zone_id").isNotNull() & F.col("date").isNotNull())
    rows = keyed.repartition("zone_id", "date").groupBy("zone_id", "date", "batch_id").agg(latest_struct().alias("r"))
    wins = rows.withColumn("best", F.max("r").over(day)).where("best.batch_id = batch_id")
    return (wins.withColumn("to_batch", F.lead("batch_id").over(day))
            .select("date", "zone_id", *(f"r.{c}" for c in schemas.FEED_COLUMNS if c not in ("date", "zone_id")),
                    F.col("batch_id").alias("from_batch"), "to_batch").select(*schemas.FEED_COLUMNS, "from_batch", "to_batch"))


def _judged(changes: Iterator[tuple], rules: detection.Rules) -> Iterator[tuple]:
    """Measures, alert and baselines of one zone's days after each batch that changed them,
    followed by those that the day had before.

    ``changes`` are rows of zone, batch, day, measures and alert in batch order.
    """
    held: dict[int, tuple] = {}  # day -> its measures and alert so far
    judged: dict[int, tuple] = {}  # day -> what was last found for it
    nothing = (None,) * (len(MEASURES) + len(detection.DAILY_MEASURES))
    for (zone, batch), new in groupby(changes, itemgetter(0, 1)):
        touched = set()
        for _, _, day, *values in new:
            held[day] = tuple(values)
            touched.update(d for d in range(day, day + rules.lookback + 1) if d in held)
        for day in touched:
            past = [held[d] for d in range(day - rules.lookback, day) if d in held]
            bases = []
            for i in range(len(detection.DAILY_MEASURES)):
                values = [v[i] for v in past if v[i] == v[i]]  # without nulls, which come as NaN
                bases.append(median(values) if len(values) >= max(rules.min_obs, 1) else None)
            found = (*held[day], *bases)
            yield zone, batch, day, *found, *judged.get(day, nothing)
            judged[day] = found


def residual_versions(feed: DataFrame, rules: detection.Rules = detection.DEFAULT_RULES) -> DataFrame:
    """Every residual and alert that a zone's day had after some batch.

    A day is judged again only after batches that change a measure of it or of
    a day that its baseline looks back to. Columns that begin with ``old_`` hold
    what the day had before, null if it is new.
    """
    day = Window.partitionBy("zone_id", "date").orderBy("from_batch")
    changes = (clean_measures(reading_versions(without_names(feed))).withColumn("r", F.struct(*MEASURES))
               .withColumn("old", F.lag("r").over(day)).where("NOT r <=> old"))
    schema = f"zone_id string, from_batch long, {detection.DAY} int, " + ", ".join(
        f"{old}mnf_ls double, {old}pressure_m double, {old}acoustic_alert int, {old}base_mnf_ls double, {old}base_pressure_m double"
        for old in ("", "old_"))
    columns = [field.split()[0] for field in schema.split(", ")]

    def judge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(part.itertuples(index=False, name=None) for part in parts)
        found = chain.from_iterable(_judged(zone, rules) for _, zone in groupby(rows, itemgetter(0)))
        while some := list(islice(found, 20_000)):
            yield pd.DataFrame(some, columns=columns)

    judged = (detection.with_day(changes).select("zone_id", "from_batch", detection.DAY, *MEASURES)
              .repartition("zone_id").sortWithinPartitions("zone_id", "from_batch").mapInPandas(judge, schema))
    return judged.select("zone_id", F.date_from_unix_date(detection.DAY).alias("date"), detection.DAY, "from_batch", "acoustic_alert", "old_acoustic_alert", *(
        rnd(F.col(old + m) - F.col(f"{old}base_{m}"), 6).alias(old + name) for old in ("", "old_") for m, name in detection.DAILY_MEASURES))


def incident_versions(feed: DataFrame, rules: detection.Rules = detection.DEFAULT_RULES) -> DataFrame:
    """Every incident that the table held after some batch, with the batches it held for.

    A day without a flag counts like a day without a reading, so only changes
    from or to a flag matter and others are left out before any rows move. No
    incident crosses a day that never had a flag. So a zone's flagged days fall
    into spells of consecutive dates, and only a spell's own days are laid out
    again for each batch that changed one of them. An incident that vanishes and
    returns unchanged gives a second row.
    """
    day = Window.partitionBy("zone_id", detection.DAY)
    spell = Window.partitionBy("zone_id", "spell")
    judged = [name for _, name in detection.DAILY_MEASURES] + ["acoustic_alert"]
    flagged = reduce(Column.__or__, chain.from_iterable(detection.day_flags(rules, old).values() for old in ("", "old_")))
    changed = ~F.struct(*judged).eqNullSafe(F.struct(*(F.col(f"old_{name}").alias(name) for name in judged)))
    versions = (residual_versions(feed, rules).where(flagged & changed).select("zone_id", "date", detection.DAY, "from_batch", *judged)
                .withColumn("spell", F.col(detection.DAY) - F.dense_rank().over(Window.partitionBy("zone_id").orderBy(detection.DAY)))
                .withColumn("nth", F.dense_rank().over(spell.orderBy("from_batch")))
                .withColumn("next_batch", F.min("from_batch").over(spell.orderBy("nth").rangeBetween(1, 1)))
                .withColumn("states", F.max("nth").over(spell))
                .withColumn("until", F.coalesce(F.lead("nth").over(day.orderBy("nth")), F.col("states") + 1)))
    # Each state of a spell is a zone of its own for the detection. It began with the latest of its rows.
    held = versions.withColumn("state", F.explode(F.sequence("nth", F.col("until") - 1))).select(
        F.struct("zone_id", "spell", F.col("state").alias("nth")).alias("zone_id"), "date", *judged,
        F.struct("from_batch", "next_batch").alias("began"))
    days = held.withColumn("began", F.max("began").over(Window.partitionBy("zone_id")))
    found = detection.incidents(detection.classify(days, rules), F.first("began").alias("began"))
    columns = schemas.INCIDENTS.fieldNames()
    rows = found.select("zone_id.*", "began.*", *(c for c in columns if c != "zone_id"))
    same = Window.partitionBy(*columns).orderBy("nth")
    return (rows.withColumn("series", F.col("nth") - F.row_number().over(same)).groupBy(*columns, "series")
            .agg(F.min("from_batch").alias("from_batch"), F.max_by("next_batch", "nth").alias("to_batch"))
            .drop("series"))
