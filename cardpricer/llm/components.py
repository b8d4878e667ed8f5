"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpricer.session import shared_dir


def contract(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link each node's neighbours (larger ones, or else smaller ones and itself) to the smallest it knows."""
    down = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    near = down.union(edges.select("low", "high")) if upwards else down
    lowest = near.groupBy("node").agg(F.min("other").alias("lowest")).withColumn("lowest", F.least("node", "lowest"))
    moved = near.filter("other > node") if upwards else near
    found = moved.join(lowest, "node").select(F.col("other").alias("high"), F.col("lowest").alias("low"))
    if not upwards:
        found = found.union(lowest.select("node", "lowest"))
    return found.filter("high != low").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes with a link, the component named by its smallest node.

    ``links`` has two columns of one type, without nulls. The number of passes
    grows with the logarithm of the longest path; edges are written to the
    checkpoint folder after each.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    edges = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
        state = now
        edges = contract(contract(edges, upwards=True), upwards=False).checkpoint()
