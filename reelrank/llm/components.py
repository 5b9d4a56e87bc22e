"""Connected components of a large graph, by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node of its component, for every node of the edges (a, b).

    Each round takes the smallest label among a node's neighbours and then that label's own label, so the
    rounds needed grow with the logarithm of a component's width. Every round's labels are written out.
    """
    both = settle(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = settle(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        closer = labels.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("root").alias("far"))
        moved = settle(closer.join(jump, "next").select("node", F.least("next", "far").alias("root"), (F.least("next", "far") < F.col("root")).alias("moved")), "labels")
        labels = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return labels
