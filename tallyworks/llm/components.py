"""Connected components of a large link table, by repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has two columns of one ordered type, one row for each undirected link. Each pass
    hangs the neighbours of every node under its smallest neighbour, first the larger ones and
    then the smaller ones, until only stars are left; the passes needed grow with the logarithm
    of the longest path. Every pass is written once, so a lost executor never repeats earlier
    ones. Links with a null or between a node and itself are ignored.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = materialize(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        both = edges.union(edges.select("v", "u"))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(smaller.union(lowest).distinct())
