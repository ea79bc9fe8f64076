"""A quality classifier made of a few weighted rules over text statistics.

A small forest learns where quality changes. Every path from a root is a rule
that joins the conditions along it. A logistic model with a lasso penalty
weighs the rules and drops most. What is left becomes one Spark column, so
scoring a corpus needs nothing but expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrospark.llm.common import let, row_key, stage

Condition = tuple[str, str, float]


def _per(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0)).cast("double")


def statistics(text: str = "text") -> list[Column]:
    """Numbers that describe a text in any language; 0 where it has no words."""
    given = F.coalesce(F.col(text), F.lit(""))
    counted = lambda pattern: F.regexp_count(given, F.lit(pattern))
    length = F.length(given)
    words = F.array_remove(F.split(given, r"\s+"), "")
    return [
        F.size(words).cast("double").alias("words"),
        let(words, lambda w: _per(F.size(F.array_distinct(w)), F.size(w))).alias("distinct_words"),
        _per(length, F.size(words)).alias("word_length"),
        _per(counted(r"\p{Lu}"), length).alias("capitals"),
        _per(counted(r"[0-9]"), length).alias("digits"),
        _per(counted(r"[.,;:]"), length).alias("punctuation"),
        _per(counted(r"[^\p{L}\p{M}0-9\s.,;:]"), length).alias("symbols"),
        _per(counted(r"([^\p{L}\p{M}0-9\s])\1"), length).alias("doubled_symbols"),
        _per(counted(r"\n"), length).alias("line_breaks"),
    ]


def tree_paths(tree: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """All paths from the root in a tree's printed form."""
    path: list[Condition] = []
    found = set()
    for line in tree.splitlines():
        if m := re.match(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = path[:len(m[1]) - 2] + [(names[int(m[2])], m[3], float(m[4]))]
            found.add(tuple(path))
    return found


def _holds(rule: tuple[Condition, ...]) -> Column:
    tests = [F.col(name) <= value if sign == "<=" else F.col(name) > value for name, sign, value in rule]
    return reduce(Column.__and__, tests).cast("double")


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score lies between 0 and 1."""

    rules: tuple[tuple[tuple[Condition, ...], float], ...]
    intercept: float

    def score(self) -> Column:
        total = reduce(Column.__add__, (_holds(rule) * weight for rule, weight in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, label: str = "label", rows: int = 20_000, trees: int = 12, depth: int = 3,
              penalty: float = 0.001, seed: int = 5) -> RuleModel:
    """Learn rules from rows of ``statistics`` with a 0/1 label.

    At most ``rows`` labelled rows are used, chosen by a hash of their
    values. Rows without a label are left out. Where only one class is
    given, or no row at all, the score is the same for every text.
    """
    names = [c for c in labelled.columns if c != label]
    given = labelled.where(F.col(label).isNotNull()).withColumn(label, F.col(label).cast("double"))
    sample = stage(given.orderBy(F.xxhash64(*names)).limit(rows), "labelled-statistics")
    classes = sorted(r[0] for r in sample.select(label).distinct().collect())
    if len(classes) < 2:
        return RuleModel((), 10.0 if classes == [1.0] else -10.0 if classes else 0.0)

    vectors = VectorAssembler(inputCols=names, outputCol="vector").transform(sample)
    forest = RandomForestClassifier(featuresCol="vector", labelCol=label, numTrees=trees, maxDepth=depth, seed=seed)
    rules = sorted(set().union(*(tree_paths(t.toDebugString, names) for t in forest.fit(vectors).trees)))
    if not rules:
        return RuleModel((), 0.0)
    held = sample.select(label, *(_holds(rule).alias(f"rule{i}") for i, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="vector").transform(held)
    lasso = LogisticRegression(featuresCol="vector", labelCol=label, elasticNetParam=1.0, regParam=penalty, maxIter=50)
    fitted = lasso.fit(held.select(label, "vector"))
    return RuleModel(tuple((rule, float(w)) for rule, w in zip(rules, fitted.coefficients) if w), fitted.intercept)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each document as its labels would mark it.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (1 for good, 0 for bad) for some of them. Returns ``doc_id``
    and ``score`` (0 to 1, higher: better) for every row of ``docs``; null
    and empty texts are scored by their statistics, all 0.
    """
    return keyed_scores(docs, labels).drop("key")


def keyed_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``quality_scores`` with the ``row_key`` of each row as ``key``."""
    described = stage(docs.select("doc_id", row_key().alias("key"), *statistics()), "text-statistics")
    known = described.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id").drop("doc_id", "key")
    return described.select("doc_id", "key", fit_rules(known).score().alias("score"))
