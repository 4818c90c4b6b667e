"""Connected components of an edge table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.session import stored


def _downhill(edges: DataFrame) -> DataFrame:
    """Distinct edges from the greater to the smaller end, loops dropped."""
    return edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the node's least neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return _downhill(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    others = edges.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return _downhill(others.unionByName(least.select("u", F.col("least").alias("v"))))


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link to another node.

    ``edges`` has columns ``src`` and ``dst``; direction, repeats, loops and
    rows with a null end do not matter.  ``component`` is the least node that
    can be reached.  Each pass links nodes to smaller ones until every
    component is a star around its least node, which takes a number of passes
    in the order of the logarithm of the node count.  The edge table never
    grows, no group is gathered in one task, and each pass is written to the
    shared folder.
    """
    links = stored(_downhill(edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).dropna()), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        links = stored(_small_star(_large_star(links)), "links")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every row of ``nodes`` (column ``node``)."""
    return nodes.join(component_roots(edges), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
