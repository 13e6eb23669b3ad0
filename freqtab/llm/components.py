"""Connected components of a link table, by alternating stars.

Each round hangs every node below the smallest node in its neighbourhood,
first its larger neighbours and then its smaller ones, until the links are
stars around the smallest node of each component. The number of rounds grows
with the logarithm of the graph's size. The links stay in Spark tables
throughout; only a count and a checksum per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqtab.workspace import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links (node, low), node > low, after one star operation."""
    back = links.select(F.col("low").alias("node"), F.col("node").alias("low"))
    around = links.unionByName(back) if larger else links
    # Stored before the join, so that adaptive execution can split a node with very many links.
    lowest = materialize(around.groupBy("node").agg(F.least("node", F.min("low")).alias("root")))
    hung = around.join(lowest, "node")
    if larger:
        moved = hung.where(F.col("low") > F.col("node")).select(F.col("low").alias("node"), F.col("root").alias("low"))
    else:
        moved = hung.select(F.col("low").alias("node"), F.col("root").alias("low")).unionByName(
            lowest.select("node", F.col("root").alias("low")))
    return moved.where(F.col("node") > F.col("low")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another; ``component`` is its smallest reachable node.

    Links may repeat, run in either direction or join a node to itself; links with a null end are ignored.
    """
    current = materialize(links.where(F.col(a) != F.col(b))
                          .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    before = None
    while True:
        summary = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if summary == before or summary[0] == 0:
            return current.select("node", F.col("low").alias("component"))
        before = summary
        current = materialize(_star(materialize(_star(current, larger=True)), larger=False))
