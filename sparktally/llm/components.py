"""Connected components of graphs that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.common import stage


def _distinct_links(rows: DataFrame) -> DataFrame:
    return rows.filter("a != b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at the smallest node it knows."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _distinct_links(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _distinct_links(moved.union(least.select("a", F.col("m").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that has a link, ``root`` the smallest node it reaches.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter. Alternates two steps that turn every component
    into a star. Each step keeps at most as many links as there were, a hub's
    links are spread over tasks by the join's skew handling, and the links of
    a round are written out so that a lost executor costs one round.
    """
    a, b = links.columns
    links = stage(_distinct_links(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            break
        before, links = state, stage(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())
