"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchbook.llm.batches import stored


def _rank(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("id"))


def connect(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)``: nodes with equal roots are linked, directly or through others.

    Each round, every node moves to its lowest neighbour in a random order and
    the links between what remains are carried over, so the graph shrinks
    until no link is left.  A node's links are only counted and joined, never
    gathered, and both sides of each join are stored tables, so Spark can
    split those of a hub.  Only the loop runs on the driver.
    """
    rest = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b"))
    roots = None
    while not rest.isEmpty():
        both = rest.unionByName(rest.select(F.col("a").alias("b"), F.col("b").alias("a")))
        moves = stored(both.groupBy("a").agg(F.min(_rank("b")).alias("low")).select(
            F.col("a").alias("from"), F.least(_rank("a"), "low")["id"].alias("to")))
        step = moves.select(F.col("from").alias("root"), "to")
        roots = moves.select(F.col("from").alias("node"), F.col("to").alias("root")) if roots is None else stored(
            roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root")))
        rest = stored(rest.join(moves.select(F.col("from").alias("a"), F.col("to").alias("to_a")), "a").join(
            moves.select(F.col("from").alias("b"), F.col("to").alias("to_b")), "b").filter("to_a != to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    if roots is None:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
