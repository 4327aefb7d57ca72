"""Connected components of a graph given as links, by alternating stars.

Each round links every node's larger neighbours to the smallest node near it,
then every node's smaller neighbours likewise, until all nodes of a component
hang on its smallest one.  Rounds grow with the logarithm of the longest path.
Links stay in Spark; each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.sinks.stage import stage


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node."""
    edges = stage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "edges")
    mark, last = _mark(edges), None
    while mark != last:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stage(small.union(low).distinct(), "edges")
        mark, last = _mark(edges), mark
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())
