"""Connected components of a large graph, by randomised contraction.

Each step points every node at the neighbour (or itself) with the lowest
hash, contracts the graph along those pointers and goes on with what is left;
a step removes a constant share of the nodes on average, whatever the graph
looks like. A hub costs one row per task after partial aggregation. Nothing
but row counts reaches the driver, and every step is checkpointed to the
session's shared folder, so lost executors cost one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.workspace import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: bigint); one root per component.

    Loops and edges with a null end are ignored; an empty input gives no rows.
    """
    checkpoint_root(edges.sparkSession)
    left = edges.where("a <> b").selectExpr("least(a, b) a", "greatest(a, b) b").distinct().checkpoint()
    steps = []
    while not left.isEmpty():
        seed = F.lit(len(steps))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = F.min(F.struct(F.xxhash64(seed, "b").alias("h"), F.col("b").alias("id"))).alias("low")
        own = F.struct(F.xxhash64(seed, "a").alias("h"), F.col("a").alias("id"))
        hop = both.groupBy("a").agg(lowest).select(F.col("a").alias("node"), F.least("low", own)["id"].alias("next"))
        hop = hop.checkpoint()
        steps.append(hop)
        ends = left.join(hop.toDF("a", "na"), "a").join(hop.toDF("b", "nb"), "b").where("na <> nb")
        left = ends.selectExpr("least(na, nb) a", "greatest(na, nb) b").distinct().checkpoint()
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    # A node that a step contracted is followed through the later, ever smaller steps.
    roots = steps[-1].toDF("node", "root")
    for hop in reversed(steps[:-1]):
        later = roots.toDF("next", "root")
        roots = hop.join(later, "next", "left").select("node", F.coalesce("root", "next").alias("root"))
    return roots
