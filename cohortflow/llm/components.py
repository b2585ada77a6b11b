"""Connected components of very many links, as joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.shared import cut


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to by any path, for every node of ``links``.

    ``links`` has two columns of one type, a row for each link; nulls, loops
    and repeats don't matter. Nodes without a link to another have no row.

    Each turn hands every node's larger neighbours, then its smaller ones,
    to the smallest neighbour, until only stars are left: a number of turns
    that grows with the logarithm of the longest path, over no more links
    than there were. Minima are aggregated before the shuffle, so a node with
    very many links is no bottleneck.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = cut(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(a != b).distinct())
    seen = None
    while (now := _signature(edges)) != seen:
        seen = now
        both = edges.union(edges.select("root", "node"))
        nearest = both.groupBy("node").agg(F.min("root").alias("low"))
        nearest = nearest.select("node", F.least("node", "low").alias("low"))
        edges = both.where("root > node").join(nearest, "node").select(F.col("root").alias("node"), "low")
        lowest = edges.groupBy("node").agg(F.min("low").alias("root"))
        handed = edges.join(lowest, "node").where("low > root").select(F.col("low").alias("node"), "root")
        edges = cut(lowest.union(handed).distinct())
    return edges.union(edges.select("root", "root").distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).first())
