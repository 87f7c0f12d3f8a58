"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.llm.common import written


def _smallest(links: DataFrame) -> DataFrame:
    """Per node ``a`` the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node with a link.

    ``links`` has the columns ``a`` and ``b`` in any order; repeats and links
    of a node to itself do no harm.  Rounds alternate between tying the larger
    neighbours of each node to its smallest neighbour and tying the smaller
    ones to it, until the links are stars; the number of rounds grows with the
    logarithm of the largest component.  Every step is an aggregate and a
    join, so no node's neighbours are ever gathered.
    """
    links = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = written(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).distinct()
        before = state
        both = links.union(links.select(F.col("b"), F.col("a")))
        larger = both.join(_smallest(both), "a").where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.col("low").alias("b")).where(F.col("a") != F.col("b")).distinct()
        low = _smallest(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            low.select("a", "low")).where(F.col("a") != F.col("b")).distinct()
        links = written(smaller, "links")
