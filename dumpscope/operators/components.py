"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpscope.sinks.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id it is linked with.

    Each pass points the neighbours of every id at the smallest of them, first the
    larger ones and then the smaller ones, until only stars are left.  Minimums are taken
    before rows move, and the joins have one row per id on one side, so an id with
    very many links costs no more than its rows.
    """
    pairs = _downward(links.select("a", "b"))
    while True:
        pairs = stored(_downward(_small_star(_large_star(pairs))), "components")
        if _are_stars(pairs):
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every id with a link to a smaller one has no other link."""
    ends = pairs.select(F.col("a").alias("id"), F.lit(1).alias("down")).unionAll(pairs.select("b", F.lit(0)))
    links = ends.groupBy("id").agg(F.sum("down").alias("down"), F.min("down").alias("least"))
    return links.filter("down > 1 OR down = 1 AND least = 0").isEmpty()


def _downward(pairs: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id."""
    return pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionAll(pairs.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(pairs: DataFrame) -> DataFrame:
    lowest = _downward(pairs).groupBy("a").agg(F.min("b").alias("low"))
    moved = _downward(pairs).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(lowest.select("a", F.col("low").alias("b")))
