"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclotab.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``: long) with the smallest
    node that it can reach: one row ``node``, ``component_id`` per node.

    Each round gives all nodes a random priority, merges every node into the
    best node within two links and keeps only the links between merged nodes.
    The random order halves long chains as well, so the number of rounds grows
    with the logarithm of the graph. A node with very many links is reduced by
    partial aggregation before any shuffle. Null ends and self-links only add
    their node; repeated links change nothing; an empty table gives no rows.
    """
    clean = links.select(F.col("a").cast("long"), F.col("b").cast("long"))
    labels = stored(
        clean.select(F.explode(F.array("a", "b")).alias("node")).where("node IS NOT NULL").distinct()
        .select("node", F.col("node").alias("root")), "nodes")
    open_links = stored(clean.where("a <> b").distinct(), "links")
    turn = 0
    while not open_links.isEmpty():
        turn += 1

        def best(column: str, seed: int = turn):
            return F.min(F.struct(F.xxhash64(F.lit(seed), column).alias("priority"), F.col(column).alias("id")))

        both = open_links.select("a", "b").union(open_links.select("b", "a"))
        near = both.groupBy("a").agg(best("b").alias("m"))
        near = near.select(F.col("a").alias("b"), F.least("m", F.struct(
            F.xxhash64(F.lit(turn), "a").alias("priority"), F.col("a").alias("id"))).alias("m"))
        merged = stored(both.join(near, "b").groupBy("a").agg(F.min("m").alias("m"))
                        .select(F.col("a").alias("node"), F.col("m.id").alias("to")), "merged")
        open_links = stored(
            open_links.join(merged.toDF("a", "to_a"), "a").join(merged.toDF("b", "to_b"), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        labels = stored(labels.join(merged.toDF("root", "to"), "root", "left")
                        .select("node", F.coalesce("to", "root").alias("root")), "nodes")
    smallest = labels.groupBy("root").agg(F.min("node").alias("component_id"))
    return labels.join(smallest, "root").select("node", "component_id")
