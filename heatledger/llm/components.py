"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.llm.shared import saved


#: Parts into which the links of every node are dealt, so that a hot node is not one task's.
SALTS = 16


def with_least(edges: DataFrame) -> DataFrame:
    """Add ``m``, the smallest of ``u`` and all its neighbours ``v``, to every edge."""
    least = (edges.groupBy("u").agg(F.min("v").alias("_v")).select("u", F.least("u", "_v").alias("m"))
             .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))))
    return edges.withColumn("_salt", F.pmod(F.xxhash64("v"), F.lit(SALTS))).join(least, ["u", "_salt"]).drop("_salt")


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour."""
    both = edges.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e"))
    return with_least(both.select("e.*")).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them; edges run from larger to smaller."""
    linked = with_least(edges).select(F.explode(F.array(
        F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
    return linked.select("e.*").filter("u > v").distinct()


def roots(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``) that is not its component's least.

    Steps repeat until the edges no longer change; they then link every node to its
    root.  Each round starts from a saved table.
    """
    linked = edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    current, before = saved(linked, "edges"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before, current = state, saved(small_star(large_star(current)), "edges")
