"""Connected components of an undirected graph, by joins and aggregates only."""

from pyspark.sql import DataFrame, functions as F

from fragline.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    least = down.groupBy("node").agg(F.min("near").alias("least"))
    moved = down.join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    return (moved.union(least.select("node", "least")).where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node.

    ``edges`` has two columns of one orderable type.  Alternating star operations shrink
    every component to a star in a number of rounds logarithmic in its size; each round
    is written to the shared folder, and only a count and a checksum reach the driver.
    Loops and edges with a null end are ignored.
    """
    edges = stored(edges.toDF("a", "b").where("a <> b").distinct(), "components")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        edges = stored(_small_star(_large_star(edges)), "components")
