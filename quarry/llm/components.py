"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges(src, dst)`` with the smallest node it can reach: ``(node, component)``.

    Nodes can be of any type that sorts. Edges with a null end and loops are
    ignored, so a node without any other edge is not returned. An empty table
    gives an empty result.

    Alternating star contraction: each node's larger, then its smaller neighbours
    are linked to the smallest node around it, until every component is a star.
    That takes a number of passes that grows with the logarithm of the longest
    path. Minima are aggregated map-side, so a node with very many neighbours
    only costs a skewed join, which adaptive execution splits.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where("src <> dst")
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == seen:
            break
        seen = state
        links = _link_smaller(_link_larger(links)).checkpoint()
    return (links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .union(links.select("dst", "dst").distinct()))


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among the node and its neighbours."""
    around = links.union(links.select("dst", "src"))
    lowest = around.groupBy(F.col("src").alias("hub")).agg(F.min("dst").alias("low"))
    return (links.join(lowest, F.col("dst") == F.col("hub"))
            .select("src", F.least("hub", "low").alias("dst")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy(F.col("src").alias("hub")).agg(F.min("dst").alias("low"))
    others = (links.join(lowest, F.col("src") == F.col("hub")).where("dst <> low")
              .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return others.union(lowest.select("hub", "low")).distinct()
