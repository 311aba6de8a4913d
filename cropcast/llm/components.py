"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the smallest node it reaches.

    Returns ``node``, ``component``, one row per node. Alternates the two star
    operations of Kiveris et al. (2014): first every larger neighbour of a
    node, then every smaller one, is linked to the smallest neighbour. The
    number of edges never grows, a round costs one aggregation and one join,
    and the last edges are the labels. Edges with a null end are ignored; an
    empty table gives an empty result.
    """
    edges = stored(
        edges.filter("a is not null and b is not null")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = None
    while True:
        edges = stored(_small_star(_large_star(edges)))
        now = edges.filter("a <> b").agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.filter("a <> b").select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    larger = both.filter("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return larger.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.union(least.select("a", F.col("m").alias("b"))).distinct()
