"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.session import Scratch


def connected_components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Every pass takes the smallest label among a node's neighbours and then that
    label's own label, so paths shorten by doubling.  Labels are written after each
    pass; nothing but the number of changed labels reaches the driver.
    """
    edges = scratch.table(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "edges"
    )
    labels = scratch.table(
        edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels"
    )
    while True:
        near = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        step = labels.join(near, "node").withColumn("best", F.least("component", "near"))
        parents = labels.select(F.col("node").alias("best"), F.col("component").alias("parent"))
        after = scratch.table(
            step.join(parents, "best").select(
                "node",
                F.least("best", "parent").alias("component"),
                (F.least("best", "parent") < F.col("component")).alias("changed"),
            ),
            "labels",
        )
        scratch.drop(labels)
        labels = after
        if labels.where("changed").isEmpty():
            scratch.drop(edges)
            return labels.select("node", "component")
