"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark.llm.common import stage


def _is_settled(links: DataFrame) -> bool:
    """Whether each node has one parent and no parent has one itself."""
    parents = links.select(F.col("parent").alias("node")).distinct()
    return (links.join(parents, links.node == parents.node, "left_semi").isEmpty()
            and links.groupBy("node").count().where("count > 1").isEmpty())


def component_roots(links: DataFrame) -> DataFrame:
    """Link every node straight to the smallest node of its component.

    ``links`` has columns ``node`` and ``parent`` in either order of size.
    Returns the same columns for all nodes but the smallest ones. Each round
    hangs a node's larger neighbours, then its smaller ones, onto the
    smallest; links never outnumber those given, and the number of rounds
    grows with the logarithm of the longest path.
    """
    links = stage(
        links.where("node != parent")
        .select(F.greatest("node", "parent").alias("node"), F.least("node", "parent").alias("parent")).distinct(),
        "links")
    while not _is_settled(links):
        both = links.union(links.select("parent", "node"))
        least = both.groupBy("node").agg(F.min("parent").alias("least"))
        larger = (both.where("parent > node").join(least, "node")
                  .select(F.col("parent").alias("node"), F.least("node", "least").alias("parent")).distinct())
        least = larger.groupBy("node").agg(F.min("parent").alias("least"))
        smaller = larger.join(least, "node")
        links = stage(
            smaller.select("node", F.col("least").alias("parent"))
            .union(smaller.where("parent != least").select("parent", "least")).distinct(),
            "links")
    return links
