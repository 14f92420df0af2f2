"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixmodel.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges``
    (``a``, ``b``). Each round takes the neighbours' smallest label and then that label's own
    label, so the number of rounds grows with the logarithm of a component's width."""
    links = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = cut_lineage(links.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (links.join(labels, links["b"] == labels["node"]).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        up = lower.select(F.col("node").alias("up"), F.col("component").alias("next"))
        jumped = cut_lineage(lower.join(up, lower["component"] == up["up"]).select(
            "node", "old", F.least("component", "next").alias("component")))
        if jumped.where(F.col("component") != F.col("old")).isEmpty():
            return jumped.select("node", "component")
        labels = jumped.select("node", "component")
