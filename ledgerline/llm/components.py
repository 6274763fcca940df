"""Connected components of a graph given as a table of edges.

The edges are rewritten until every component is a star around its smallest
node. Each round first links all neighbours of a node to the smallest of them,
larger neighbours, then smaller ones; the number of rounds grows with the
logarithm of a component's size, not with its diameter. Every round is written
to shared storage, and only two counts ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import written


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with the smallest neighbour of its node.

    The minimum is aggregated before the shuffle and written before the join: Spark splits the
    rows of a node with very many neighbours only where both join sides come straight from a shuffle.
    """
    least = written(edges.groupBy("node").agg(F.min("other").alias("least")), "smallest-neighbours")
    # Both sides grow with the graph, so neither is ever gathered on the driver to be broadcast.
    return edges.join(least.hint("merge"), "node")


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = F.least("least", "node")
    return _nearest(both).filter("other > node").select(F.col("other").alias("node"), least.alias("other")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    found = _nearest(edges)  # node > other holds for every edge here
    links = found.filter("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return links.unionByName(found.select("node", F.col("least").alias("other"))).distinct()


def _is_star(edges: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    roles = edges.select("node", F.lit(1).alias("links")).unionByName(
        edges.select(F.col("other").alias("node"), F.lit(0).alias("links")).distinct())
    per_node = roles.groupBy("node").agg(F.sum("links").alias("links"), F.count("*").alias("roles"))
    return per_node.filter("links > 0 and roles > 1").isEmpty()


def connected_components(edges: DataFrame, one: str = "a", two: str = "b") -> DataFrame:
    """(node, component) for every node that an edge names; the component is its smallest node.

    Edges may repeat, point either way or join a node to itself; edges with a null end are ignored.
    A node that only has an edge to itself is not listed.
    """
    ends = edges.filter(F.col(one) != F.col(two))
    links = written(ends.select(F.greatest(one, two).alias("node"), F.least(one, two).alias("other")).distinct(), "links")
    while not _is_star(links):
        links = written(_link_smaller(written(_link_larger(links), "links")), "links")
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(roots)
