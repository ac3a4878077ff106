"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmatrix.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of a link.

    ``links`` has two columns a and b of long values. Each pass hangs the
    larger and then the smaller neighbours of every node on the smallest one
    known, until all links are stars. Only minima are gathered for each node, so
    a node with very many links needs no more memory than any other.
    """
    down = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = saved(down(links), "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        # every larger neighbour of a node goes to the smallest node around it
        links = down(links.join(least, F.col("b") == F.col("n")).select("a", F.col("m").alias("b")))
        # every smaller neighbour, and the node itself, goes to its smallest neighbour
        least = links.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        joined = links.join(least, F.col("a") == F.col("n"))
        links = saved(down(joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select("b", F.col("b").alias("root")).distinct().withColumnRenamed("b", "node"))
