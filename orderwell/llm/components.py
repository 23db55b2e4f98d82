"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Replace each neighbour list, given as (node, near), by links to its smallest member.

    The smallest member is a grouped minimum, combined before the shuffle, and
    joins back to the links, where Spark can split a node with very many.
    """
    least = (pairs.groupBy(F.col("node").alias("centre")).agg(F.min("near").alias("least"))
                  .withColumn("least", F.least("centre", "least")))
    return pairs.join(least, pairs["node"] == least["centre"])


def smallest_linked(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): the smallest node it connects to.

    Alternates two steps until the links stop changing: each node hands its
    larger neighbours to its smallest one, then its smaller neighbours. The
    links become stars around the smallest node of each component in a number of
    rounds that grows with the logarithm of the component. Each round's links are
    checkpointed, so a lost executor costs one round at most. Nodes that are
    roots themselves are not returned.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).where("node > near")
    edges = edges.distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = _to_smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        small = _to_smallest(large.distinct())
        nearer = small.select(F.col("near").alias("node"), F.col("least").alias("near"))
        own = small.select("node", F.col("least").alias("near"))
        edges = nearer.unionByName(own).where("node > near").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, near))")).first()
        if now == state:
            return edges.withColumnRenamed("near", "root")
        state = now
