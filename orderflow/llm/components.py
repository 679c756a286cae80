"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.sources.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, component``: the smallest node that links ``a, b`` reach, for every linked node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest one, then every node hands all its smaller neighbours to the smallest.
    The number of rounds grows with the logarithm of the longest chain. The smallest
    neighbour is a map-side aggregate, so a node with very many links does not gather them
    in one task. Each round is written to the shared folder, which keeps the plan short.
    """
    edges = scratch.store(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges-0",
    )
    before, round_no = None, 0
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before, round_no = state, round_no + 1
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
            .select("e.a", F.col("e.m").alias("b"))
            .where("a != b")
            .distinct()
        )
        edges = scratch.store(small, f"edges-{round_no}")
        scratch.drop(f"edges-{round_no - 1}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
