"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of the links ``(a, b)``; a component is
    called by its smallest node.

    Each round gives a node the smallest label among its neighbours, then the
    label of that label, so long chains shorten by half.  Every round is stored,
    and rounds end when no label changes.
    """
    links = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("component")).checkpoint()
    while True:
        heard = links.join(labels, links["b"] == labels["node"]).groupBy("a").agg(
            F.min("component").alias("heard"))
        nearer = labels.join(heard, labels["node"] == heard["a"]).select(
            "node", F.col("component").alias("was"), F.least("component", "heard").alias("near"))
        parents = labels.select(F.col("node").alias("parent"), F.col("component").alias("above"))
        moved = nearer.join(parents, nearer["near"] == parents["parent"], "left").select(
            "node", "was", F.least("near", F.coalesce("above", "near")).alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component != was").isEmpty():
            return labels
