"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xshred.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id that occurs in ``links`` (columns a, b: long).

    Each round lets every node point to the smallest of itself and its
    neighbours, and replaces both ends of each link by what they point to. Nodes
    are compared by a one-to-one hash of their ids, so chains of falling ids stay
    short and the graph shrinks by a constant factor a round. Only links between
    different nodes go on. Repeated links, links in both directions and links of
    a node to itself do no harm; null ends are ignored.

    Returns id, component (both long), one row per id.
    """
    links = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).dropna()
    links = saved(links, "links")
    members = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    members = members.select("id", F.xxhash64("id").alias("root"))
    edges = links.select(F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v")).where("u != v")
    while True:
        both = edges.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e"))
        points = both.groupBy(F.col("e.u").alias("node")).agg(F.min("e.v").alias("least"))
        points = saved(points.select("node", F.least("node", "least").alias("to")), "points")
        if points.isEmpty():
            break
        members = members.join(points, members.root == points.node, "left")
        members = saved(members.select("id", F.coalesce("to", "root").alias("root")), "members")
        for end in ("u", "v"):
            edges = edges.join(points, edges[end] == points.node).drop(end, "node").withColumnRenamed("to", end)
        edges = saved(edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where("u != v").distinct(), "edges")
    names = members.groupBy("root").agg(F.min("id").alias("component"))
    return members.join(names, "root").select("id", "component")
