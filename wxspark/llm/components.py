"""Connected components of a table of links, found by joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wxspark.session import stage


def connect(links: DataFrame) -> DataFrame:
    """Each ``node`` of the links ``a``, ``b`` with its component's smallest node as ``root``; roots themselves have no row.

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest of them, until nothing changes. Rounds grow with the logarithm of
    the longest chain.
    """
    tree = stage(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct(), "links")
    before = None
    while (now := tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = now
        both = tree.union(tree.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        tree = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).where("node != root").distinct()
        least = tree.groupBy("node").agg(F.min("root").alias("least"))
        hung = tree.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        tree = stage(hung.union(least).distinct(), "links")
    return tree
