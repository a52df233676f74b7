"""Connected components of a link table by alternating star contraction.

Each round points every node at the smallest node it can see, first for its larger
neighbours and then for its smaller ones, so that chains shrink by a factor in each
round.  Links stay in tables on shared storage; the driver sees two numbers a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest it reaches.

    ``a`` and ``b`` are of one orderable type.  Links of a node to itself and repeated
    links do no harm; an empty table gives an empty result.
    """
    edges = links.where("a is not null and b is not null and a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = work.keep(edges, "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = edges.distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = edges.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = work.keep(edges.select("e.a", "e.b").where("a <> b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        state = now
