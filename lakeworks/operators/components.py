"""Connected components, and the clusters of rows linked by shared ids or equal payloads.

Most rows link to others through their id alone and never join two ids. So the graph holds ids
only, with an edge where one payload occurs under two of them; rows are given their cluster once
at the end, and an id or payload held by a large share of all rows is a single vertex or edge.

Labels shrink by alternating propagation along the edges with pointer jumping
(``label = label(label)``) until no label changes, which takes a number of rounds logarithmic in
the chain length. Each round is a few joins and aggregates, and its result is checkpointed to the
shared checkpoint folder so lineage stays short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clusters(rows: DataFrame, node: str, link: str, payload: Sequence[str]) -> DataFrame:
    """``(node, cluster_id, cluster_size)`` of rows chained by equal ``link`` or equal ``payload``.

    ``cluster_id`` is the cluster's lowest ``node``. A NULL ``link`` links nothing; NULL payload
    columns equal each other. Repeated rows of one node count once.
    """
    one = rows.select(node, link, *payload).dropDuplicates([node])
    groups = one.groupBy(*payload).agg(F.min(link).alias("hub"), F.min(node).alias("first"))
    same = [one[c].eqNullSafe(groups[c]) for c in payload]
    # A payload that never has an id stands alone: its lowest node takes the place of the id.
    alone = F.when(F.col("hub").isNull(), F.col("first")).alias("alone")
    keyed = one.join(groups, same).select(F.col(node).alias("node"), F.col(link).alias("link"), "hub", alone).checkpoint()

    edges = keyed.where(F.col("link") != F.col("hub")).select(F.col("link").alias("src"), F.col("hub").alias("dst")).distinct()
    ends = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    joined = components(ends, edges).withColumnRenamed("node", "hub")

    per_hub = keyed.groupBy("hub", "alone").agg(F.min("node").alias("low"), F.count(F.lit(1)).alias("n")).join(joined, "hub", "left")
    per_hub = per_hub.withColumn("component", F.coalesce("component", "hub"))
    sizes = per_hub.groupBy("component", "alone").agg(F.min("low").alias("cluster_id"), F.sum("n").alias("cluster_size"))
    found = per_hub.select("hub", "alone", "component").alias("h").join(
        sizes.alias("s"), F.expr("h.component <=> s.component and h.alone <=> s.alone")
    ).select("hub", "h.alone", "cluster_id", "cluster_size")
    own = F.expr("k.hub <=> f.hub and k.alone <=> f.alone")
    return keyed.alias("k").join(found.alias("f"), own).select("node", "cluster_id", "cluster_size")


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: the lowest node reachable from each node."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = both.checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node"))
    while True:  # labels only ever fall, so this ends
        via_edges = both.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("nl")), "dst").groupBy(
            F.col("src").alias("node")
        ).agg(F.min("nl").alias("edge_label"))
        parent = labels.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        step = labels.join(via_edges, "node", "left").join(parent, "label", "left")
        new = step.select(
            "node",
            F.least(F.col("label"), F.col("edge_label"), F.col("grand")).alias("label"),
            (F.least(F.col("label"), F.col("edge_label"), F.col("grand")) != F.col("label")).alias("changed"),
        ).checkpoint()
        labels = new.select("node", "label")
        if new.where("changed").limit(1).count() == 0:
            return labels.withColumnRenamed("label", "component")
