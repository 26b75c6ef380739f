"""Connected components of a bipartite graph (nodes linked through shared items).

Min-label propagation with pointer jumping over the items shared by two or
more nodes, all as DataFrame joins and grouped minimums:

1. each item takes the smallest label of its nodes;
2. each node takes the smallest label of its items (and keeps its own if smaller);
3. each node jumps to its label's label, which halves chain lengths;

until no label changes.  Labels only decrease and always name a node of the
same component, so the fixpoint labels every node with the smallest node of
its component.  Each round's labels are checkpointed to the shared checkpoint
folder, which keeps the plan flat and makes a lost executor recompute at most
one round.  Grouped minimums are combined map-side, so a hot item or node is
cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstat.session import cut_lineage, reuse


def connected_components(
    nodes: DataFrame, edges: DataFrame, node: str = "node", item: str = "item"
) -> DataFrame:
    """(node, component) where component is the smallest node of its component.

    ``nodes`` has column ``node`` (every node, linked or not); ``edges`` has
    ``node`` and ``item``.  Only items shared by two or more nodes can link
    anything, so the iteration runs on those edges alone and every other node
    is its own component.
    """
    e = edges.select(F.col(node).alias("n"), F.col(item).alias("i")).distinct()
    shared = e.groupBy("i").agg(F.count(F.lit(1)).alias("__k")).where(F.col("__k") >= 2).select("i")
    e = reuse(e.join(shared, "i", "left_semi"))
    labels = cut_lineage(e.select("n").distinct().withColumn("l", F.col("n")))
    while True:
        item_min = e.join(labels, "n").groupBy("i").agg(F.min("l").alias("il"))
        via_items = e.join(item_min, "i").groupBy("n").agg(F.min("il").alias("vl"))
        step = reuse(
            labels.join(via_items, "n").select(
                "n",
                F.least(F.col("l"), F.col("vl")).alias("l"),
                (F.col("vl") < F.col("l")).alias("moved"),
            )
        )
        # a full pass over the step, so that it is materialised before the
        # previous labels are released; no move means a fixpoint
        moved = step.agg(F.max(F.col("moved").cast("int"))).first()[0]
        jump = step.join(
            step.select(F.col("n").alias("l"), F.col("l").alias("ll")), "l", "left"
        ).select("n", F.least(F.col("l"), F.coalesce(F.col("ll"), F.col("l"))).alias("l"))
        # checkpoint every round: each round's plan refers to the previous
        # labels several times, so without a cut the plan would grow geometrically
        new_labels = cut_lineage(jump)
        labels.unpersist()
        step.unpersist()
        labels = new_labels
        if not moved:
            linked = labels
            e.unpersist()
            alone = (
                nodes.select(F.col(node).alias("n"))
                .distinct()
                .join(linked.select("n"), "n", "left_anti")
                .withColumn("l", F.col("n"))
            )
            return linked.unionByName(alone).select(
                F.col("n").alias(node), F.col("l").alias("component")
            )
