"""Connected components of a graph of any size, kept in Spark throughout.

Large-star and small-star steps in turn: the first links every neighbour that
is larger than a node to the node's smallest neighbour, the second links all
that is smaller. Stars form after a number of steps that grows with the
logarithm of the graph's size, however long its chains are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _starred(edges: DataFrame) -> DataFrame:
    """Link the ends ``b`` of each node ``a`` to the smallest of them and ``a``."""
    # Stored, so that the join below can split a node with very many edges over tasks.
    low = materialize(edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m")))
    return edges.join(low, "a")


def component_labels(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, label`` for every node with a link to another; the label is the component's smallest node."""
    a, b = F.col("a"), F.col("b")
    edges = materialize(links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                        .where(a != b).distinct())
    before = None
    while True:
        both = edges.union(edges.select(b, a))
        large = materialize(_starred(both).where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct())
        small = _starred(large)
        edges = materialize(small.select(b.alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
                            .where(a != b).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(a.alias("node"), b.alias("label"))
        before = now
