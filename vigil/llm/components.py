"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import saved


def _mark(links: DataFrame) -> tuple:
    """Changes whenever a set of links does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (a, b) except the smallest ones themselves.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Links then
    form stars around the smallest nodes after a number of rounds that grows
    with the logarithm of the longest path. Each round is written to the shared
    folder. Links with a null end or of a node to itself are ignored.
    """
    links = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    mark, last = _mark(links), None
    while mark != last:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        up = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()
        least = up.groupBy("b").agg(F.min("a").alias("least"))
        down = up.join(least, "b").select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        links = saved(down.where("a <> b").distinct(), "links")
        mark, last = _mark(links), mark
    return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
