"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.llm.tables import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for links (a, b); a component is named by its smallest node.

    Every step ties the neighbours of each node to the smallest of them, first
    the larger ones, then the smaller ones, until each node hangs on the smallest
    node of its component.  Steps grow with the logarithm of a component's size.
    No link: no rows.
    """
    edges = links.where("a != b").selectExpr("greatest(a, b) AS node", "least(a, b) AS low").distinct()
    edges, before = materialise(edges, "components"), None
    while before != (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()):
        before = now
        both = edges.union(edges.select("low", "node")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("low"))
        large = (both.where("next > node").join(least, "node")
                 .selectExpr("next AS node", "least(low, node) AS low").distinct())
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node")
        small = small.where("low != least").selectExpr("low AS node", "least AS low").union(
            least.select("node", "least")).distinct()
        edges = materialise(small, "components")
    return edges.toDF("node", "component").union(edges.select("low", "low").distinct())
