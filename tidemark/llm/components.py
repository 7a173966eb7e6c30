"""Connected components of a table of links, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import Workspace


def connected_components(space: Workspace, links: DataFrame, name: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for all nodes of ``links`` (``a``, ``b``).

    Every link is hung on the smallest node next to it, from both of its ends in
    turn, until each component is a star around its smallest node.
    """
    both = lambda t: t.select(F.col("a").alias("u"), F.col("b").alias("v")).union(t.select(F.col("b").alias("u"), F.col("a").alias("v")))
    now = space.store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}0")
    turn = 0
    while True:
        sides = both(now)
        least = sides.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = sides.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        lower = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lower, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        after = space.store(smaller.select("l.a", "l.b").where("a <> b").distinct(), f"{name}{turn + 1}")
        # A star has no node that is both an end and a centre, and no end with two centres.
        chained = after.join(after.select(F.col("b").alias("a")).distinct(), "a", "left_semi").limit(1).count()
        split = after.groupBy("a").count().where("count > 1").limit(1).count()
        space.drop(f"{name}{turn}")
        turn, now = turn + 1, after
        if not chained and not split:
            break
    centres = now.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
