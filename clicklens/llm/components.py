"""Connected components of an edge table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.plans.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: long) with the smallest id
    of its component; returns ``id``, ``component``.

    Each round a node takes the smallest label among its neighbours and then
    the label of that label, so long chains shrink geometrically.  A round
    keeps one row per node, aggregates before it shuffles, and is written to
    the shared checkpoint folder; only the number of changed labels reaches
    the driver.
    """
    both = materialize(
        edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    if labels.isEmpty():
        return labels
    while True:
        seen = (
            both.join(labels, both["b"] == labels["id"])
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        lowered = labels.join(seen, labels["id"] == seen["a"]).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("new")
        )
        target = labels.select(F.col("id").alias("new"), F.col("component").alias("jump"))
        labels_next = materialize(
            lowered.join(target, "new").select("id", "old", F.least("new", "jump").alias("component"))
        )
        if labels_next.where("component <> old").isEmpty():
            return labels_next.select("id", "component")
        labels = labels_next.select("id", "component")
