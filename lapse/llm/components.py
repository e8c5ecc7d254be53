"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.session import fresh_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``), where the
    component is its smallest node.

    Each round links the larger neighbours of a node, then the smaller ones, to its
    smallest neighbour, until every link leads from a node to its component. Rounds
    grow with the logarithm of the longest path, and links never grow in number.
    """
    spark = links.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = fresh_path(spark, "links")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    def to_smallest(pairs: DataFrame) -> DataFrame:
        """Link both ends of ``node, neighbour`` rows to the node's smallest neighbour or itself."""
        least = pairs.groupBy("node").agg(F.least(F.min("neighbour"), F.first("node")).alias("least"))
        return pairs.join(least, "node")

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("neighbour")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("neighbour")))
        larger = to_smallest(both).where("neighbour > node").select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
        larger = larger.distinct()
        smaller = to_smallest(larger)
        after = stored(
            smaller.select(F.col("neighbour").alias("a"), F.col("least").alias("b"))
            .unionByName(smaller.select(F.col("node").alias("a"), F.col("least").alias("b")))
            .where("a <> b").distinct())
        same = after.count() == edges.count() and after.exceptAll(edges).isEmpty()
        edges = after
        if same:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(roots)
