"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsift.operators.persist import write_table
from roadsift.operators.skew import look_up
from roadsift.settings import scratch_path

def connected_components(edges: DataFrame) -> DataFrame:
    """Name each linked node's component by its smallest node: ``node`` and ``root``.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type; nulls and self-links are ignored,
    so a node without links to others is not in the result. Two steps take turns until nothing
    changes: every node's larger neighbours are linked to its smallest neighbour, then its smaller
    neighbours to the smallest of them. Chains halve with each round, which makes long ones cheap, and a
    node with very many links does not bring them to one task.
    """
    spark = edges.sparkSession
    out = scratch_path(spark, "components")

    def written(links: DataFrame, step: int) -> DataFrame:
        return write_table(links.distinct(), f"{out}/{step}")

    links = written(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    before, step = None, 0
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                          F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before, step = state, step + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.count("*").alias("n"), F.least("a", F.min("b")).alias("m"))
        large = look_up(both, least, "a", 2 * state[0]).where("b > a AND b != m").select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("m"))
        small = look_up(large, least, "a", state[0]).where("b != m").select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(small.union(least.select("a", F.col("m").alias("b"))), step)
