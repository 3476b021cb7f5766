"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.frames import stored


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest of a and all its neighbours b; summed map-side, so busy nodes are no burden."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return edges.join(smallest, "a")


def _step(edges: DataFrame) -> DataFrame:
    """Hang larger neighbours, then smaller ones, on the smallest node known to each node."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _with_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    large = large.filter("a != b").distinct()  # here a > b
    small = _with_smallest(large)
    small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
    return small.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (two columns of ids, no nulls) to the smallest id it is connected with.

    Returns ``doc_id, component_id`` for all nodes that have an edge to
    another node, but for the smallest node of each component.  The number of
    passes grows with the logarithm of the longest chain.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct()
    known = None
    while True:
        edges = stored(_step(edges), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        known = state
