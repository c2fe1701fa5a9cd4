"""Connected components of a link table, by alternating star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.session import written


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or else smaller) neighbours onto the smallest node next to it.

    `links` holds (node, root) with root < node.
    """
    turned = links.select(F.col("root").alias("node"), F.col("node").alias("root"))
    sides = links.unionAll(turned) if larger else links
    least = sides.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    moved = sides.join(least, "node")
    if larger:
        moved = moved.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        moved = moved.select(F.col("root").alias("node"), F.col("least").alias("root")).unionAll(
            least.select("node", F.col("least").alias("root")))
    return moved.where("root < node").distinct()


def _mark(links: DataFrame) -> tuple:
    """A fingerprint of the link set, to see that a round changed nothing."""
    wide = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(wide)).first())


def components(pairs: DataFrame) -> DataFrame:
    """Each linked node with the smallest node reachable from it: (node, root), without the roots themselves.

    `pairs` has two columns of comparable ids; loops and repeats do no harm. Every round writes its links, so a lost
    executor costs one round. The number of rounds grows with the logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in pairs.columns)
    links = written(pairs.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .where("root < node").distinct(), "links")
    mark = _mark(links)
    while mark[0]:
        links = written(_contract(_contract(links, larger=True), larger=False), "links")
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links
