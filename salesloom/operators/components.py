"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.sources.tables import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it is linked with directly or through others.

    edges has two columns of one type; each edge links both ways. In every round a node takes
    the smallest label among its neighbours and then that label's own label, so a chain of n
    nodes needs about log n rounds. Rounds go on until no label changes. Labels are stored
    each round, so a lost executor does not repeat earlier ones.
    """
    work_root(edges.sparkSession)
    a, b = (edges[c] for c in edges.columns)
    ways = edges.select(a.alias("node"), b.alias("near")).union(edges.select(b, a)).distinct().checkpoint()
    labels = ways.groupBy("node").agg(F.least("node", F.min("near")).alias("component")).checkpoint()
    while True:
        near = ways.join(labels.select(F.col("node").alias("near"), "component"), "near").groupBy("node").agg(F.min("component").alias("best"))
        least = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "best").alias("label"))
        ends = labels.select(F.col("node").alias("label"), "component")
        moved = least.join(ends, "label").select("node", "old", F.least("label", "component").alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels
