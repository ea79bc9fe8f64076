"""Detection thresholds chosen from logged events."""

from collections.abc import Iterator
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.operators.detection import CLASSES, DAY, DEFAULT_RULES, Rules, with_day

#: Values tried for each class: flow rise with pressure drop, or for leaks with the days a rise lasts.
GRID = {
    "burst": ((1.0, 2.0, 3.0), (2.0, 4.0, 6.0)),
    "transient": ((0.3, 0.5, 1.0), (2.0, 3.0, 4.0)),
    "leak": ((0.2, 0.4, 0.6), (2, 3, 4)),
}


def _combinations() -> Iterator[tuple[str, float, float]]:
    for name in CLASSES:
        for rise, other in product(*GRID[name]):
            yield name, rise, other


#: Flow rises tried for leaks, and the numbers of days they last.
_RISES, _LENGTHS = (sorted(set(values)) for values in GRID["leak"])


def with_runs(days: DataFrame) -> DataFrame:
    """Add ``_run_<n>`` for each number of days tried for leaks: how many of the flow rises
    all days reach in the best run of n consecutive dates around this day.

    Days near this one are looked up once and serve all rules.
    """
    zone = Window.partitionBy("zone_id").orderBy(DAY)
    reached = sum(F.coalesce((F.col("d_mnf") >= rise).cast("int"), F.lit(0)) for rise in _RISES)
    near = range(1 - _LENGTHS[-1], _LENGTHS[-1])
    found = days.withColumn("_reached", reached)
    found = found.select("*", *(F.coalesce(F.max("_reached").over(zone.rangeBetween(k, k)), F.lit(0)).alias(f"_near_{k}") for k in near))
    runs = {f"_run_{n}": F.greatest(*(F.least(*(f"_near_{k}" for k in range(first, first + n))) for first in range(1 - n, 1)))
            for n in _LENGTHS}
    return found.withColumns(runs).drop("_reached", *(f"_near_{k}" for k in near))


def _qualifies(name: str, rise: float, other: float) -> Column:
    """Whether a day meets the rule of a class by itself; nulls never do."""
    if name == "leak":
        return F.col(f"_run_{other}") > _RISES.index(rise)
    flow = F.col("d_mnf") >= rise if name == "burst" else F.col("d_mnf") < rise
    return flow & (F.col("d_pressure") <= -other) & (F.col("acoustic_alert") == 1)


def with_met(days: DataFrame) -> DataFrame:
    """Add ``met`` to residual days: a number with a bit for each combination of thresholds that a day meets.

    It is all that scores need of a day's measures, so it is best added before
    days are joined with anything, while those of a zone are still together.
    """
    if "met" in days.columns:
        return days
    bits = [F.coalesce(_qualifies(*rule).cast("long"), F.lit(0)) for rule in _combinations()]
    return with_runs(with_day(days)).select(*days.columns, sum(F.shiftleft(bit, i) for i, bit in enumerate(bits)).alias("met"))


def threshold_scores(labelled: DataFrame, tune_before: str) -> DataFrame:
    """Score every combination of thresholds on residual days, or days with ``met``, and their logged ``truth``.

    Days before ``tune_before`` choose, later ones test the choice; runs of leak
    days may cross it. Each day is reduced to one number with a bit for each
    combination, so one pass and one small aggregate serve them all. Returns
    ``anomaly_class``, ``rise``, ``drop``, ``min_days`` (the last two null where unused),
    ``tp``, ``fp``, ``fn``, ``tune_f1``, ``test_f1`` and ``chosen`` for the best of each class.
    """
    rules = list(_combinations())
    tunes = F.col("date") < F.lit(tune_before).cast("date")
    kinds = with_met(labelled).groupBy("truth", tunes.alias("tunes"), "met").agg(F.count("*").alias("n"))

    rule = F.explode(F.array(*(F.struct(
        F.lit(i).alias("i"), F.lit(name).alias("anomaly_class"), F.lit(rise).alias("rise"),
        F.lit(None if name == "leak" else other).cast("double").alias("drop"),
        F.lit(other if name == "leak" else None).cast("int").alias("min_days")) for i, (name, rise, other) in enumerate(rules))))
    met = F.expr("getbit(met, rule.i) = 1")
    true = F.col("truth") == F.col("rule.anomaly_class")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counts = kinds.select("*", rule.alias("rule")).groupBy("rule").agg(*(
        total((F.col("tunes") == tunes) & found).alias(name + suffix)
        for tunes, suffix in ((True, ""), (False, "_test"))
        for name, found in (("tp", met & true), ("fp", met & ~true), ("fn", ~met & true))))

    def f1(suffix: str) -> Column:
        tp, fp, fn = (F.col(name + suffix) for name in ("tp", "fp", "fn"))
        return F.try_divide((2 * tp).cast("double"), (2 * tp + fp + fn).cast("double"))

    scored = counts.select("rule.*", "tp", "fp", "fn", f1("").alias("tune_f1"), f1("_test").alias("test_f1")).drop("i")
    best = Window.partitionBy("anomaly_class").orderBy(
        F.desc_nulls_last("tune_f1"), F.desc("rise"), F.desc(F.coalesce("drop", "min_days")))
    return scored.withColumn("chosen", (F.row_number().over(best) == 1) & F.col("tune_f1").isNotNull())


def chosen_rules(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> Rules:
    """Detection rules with the chosen thresholds; classes without a choice keep those of ``rules``."""
    for row in scores.where("chosen").collect():  # one row a class at most
        if row.anomaly_class == "burst":
            rules = replace(rules, burst_mnf=row.rise, burst_pressure=-row["drop"])
        elif row.anomaly_class == "transient":
            rules = replace(rules, transient_mnf=row.rise, transient_pressure=-row["drop"])
        else:
            rules = replace(rules, leak_mnf=row.rise, leak_min_days=row.min_days)
    return rules
