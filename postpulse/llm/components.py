"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has columns a and b. Each round hangs the larger neighbours of a
    node, then the smaller ones, onto its smallest neighbour, until every
    component is a star. Links stay in tables and no node's links are gathered
    in one place.
    """
    def hung(edges: DataFrame) -> DataFrame:
        """For each (a, b), also the smallest node among a and its neighbours."""
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        return edges.join(stored(least, "least_neighbours"), "a")

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        mark = state
        both = stored(edges.union(edges.select("b", "a")), "links_both_ways")
        larger = stored(hung(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        down = hung(larger)
        edges = stored(
            down.select("a", F.col("least").alias("b")).union(down.where("b != least").select("b", "least")).distinct(), "links"
        )
