"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.llm.work import written


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``component``.

    Each round points every node's neighbours at the smallest of them, first
    upwards and then downwards, until each component is a star around its
    smallest node. Rounds grow with the logarithm of the longest path. Nodes
    without a link to another node are not returned.
    """
    edges = written(
        links.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v")).where("u > v").distinct(), "links"
    )
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        raised = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        least = raised.groupBy("u").agg(F.min("v").alias("m"))
        lowered = raised.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
        edges = written(lowered.where("u > v").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        mark = now
