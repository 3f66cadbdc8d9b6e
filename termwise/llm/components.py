"""Connected components of a link table, as joins and grouped minima over the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Keep a frame's rows in the shared checkpoint folder, so a lost executor does not lose them."""
    checkpoint_root(df.sparkSession)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def _large_star(links: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a node to the smallest node among the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Attach a node and its smaller neighbours to the smallest of them. Links point from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest node reachable) for every node that has a link.

    ``links`` has long columns ``a`` and ``b``; direction, repeats, self links and nulls do not matter. Each round
    is two grouped minima joined back to the links, so a node with very many links is combined before the shuffle
    and no component is gathered in one place. Rounds grow with the logarithm of a component's size.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = cut_lineage(links)
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        links = cut_lineage(_small_star(_large_star(links).distinct()).distinct())
