"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: node and root, the component's smallest node.

    ``edges`` has the columns a and b, in any order and with repeats. In each
    round every node hands its larger, then its smaller neighbours to the
    smallest node it knows; a component has become a star around its smallest
    node after a number of rounds that grows with the logarithm of its size.
    Each round's edges are written to the shared folder.
    """
    # Every edge runs from its larger node to its smaller one.
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stage_table(edges, "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("other")).join(least, "a").select(F.col("other").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stage_table(smaller.unionByName(least.withColumnRenamed("root", "b")).distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
