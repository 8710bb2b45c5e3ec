"""Connected components of a large graph.

Alternating star contraction: links are redirected towards the smallest node
nearby until every node points straight at the smallest one it can reach. The
number of passes grows with the logarithm of a component's length, and each
pass only groups and joins links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.llm.staging import stage


def _towards_least(links: DataFrame, upward: bool) -> DataFrame:
    """Point each node's neighbours at the least node beside it.

    ``upward`` redirects the larger neighbours, else the smaller ones and the node itself.
    """
    if upward:
        around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    joined = around.join(least, F.col("a") == F.col("node"))
    if upward:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for each node in ``links`` (``a``, ``b``).

    Links have no direction; repeated ones and links of a node to itself do no
    harm, and those with a null end are left out. Nodes without links aren't listed.
    """
    links = stage(links.filter("a <> b"), "links")
    state = None
    while True:
        links = stage(_towards_least(_towards_least(links, True), False), "links")
        before, state = state, links.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
