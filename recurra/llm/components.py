"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of `links` (a long, b long): node, component.

    Alternates two steps until nothing changes: each node hands the smallest node it knows to its
    larger neighbours, then to its smaller ones. Links only ever move, so their number never grows,
    and the rounds grow with the logarithm of the longest chain. Every round is written to the
    shared work folder.
    """
    both = links.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = stored(both, "components"), None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b")).distinct()
        before = state
        around = edges.union(edges.select("b", "a"))
        least = around.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = around.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("n", "m"))
        edges = stored(small.where("a <> b").distinct(), "components")
