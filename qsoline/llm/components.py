"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qsoline.llm.common import join_groups


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``); root is the smallest node reachable.

    Each step gives a node the smallest root among its neighbours and then its
    root's own root, so a chain shortens to about half each time.  Every step
    is checkpointed in the shared folder; only a count reaches the driver.  The
    nodes of a large component are not gathered at its root.
    """
    both = (links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
            .checkpoint())
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    roots = roots.select("node", F.least("node", "near").alias("root")).checkpoint()
    while True:
        near = (both.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        lower = (roots.join(near, "node")
                 .select("node", F.least("root", "near").alias("root"),
                         F.col("root").alias("before"))).checkpoint()
        nodes = lower.groupBy("root").agg(F.count(F.lit(1)).alias("nodes"))
        jump = (lower.select(F.col("node").alias("root"), F.col("root").alias("top"))
                .join(nodes, "root").checkpoint())
        moved = (join_groups(lower, jump, "root", "nodes")
                 .select("node", F.col("top").alias("root"), (F.col("top") < F.col("before")).alias("moved"))
                 .checkpoint())
        if moved.where("moved").isEmpty():
            return moved.select("node", "root")
        roots = moved.select("node", "root")
