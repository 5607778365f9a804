"""Connected components of a link table, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelake.session import written


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type, in any
    direction and with any repeats. Returns ``node`` and ``root`` for every
    node that has a link to another; nodes without links, and links with a
    null end, give no row.

    Each step replaces links by links to smaller neighbours, alternating
    between larger and smaller neighbours of every node. The steps end when
    every node is linked to its root alone. A step keeps at most as many
    links as it got. The smallest neighbours are written before they are
    joined: Spark then either broadcasts them or splits the links of a hub
    with very many neighbours over several tasks.
    """
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b"), F.col("b")).distinct()
            )
        before = now
        edges = written(_to_smaller(_to_larger(edges)), "links")


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = written(around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
    return around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = written(edges.groupBy("a").agg(F.min("b").alias("m")), "least")
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
