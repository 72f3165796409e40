"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.llm.storage import discard, materialize


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of links (a, b).

    Each round gives a node the smallest label around it and then that label's own label, so the
    number of rounds grows with the logarithm of the longest path. No round gathers a component.
    """
    both = materialize(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(around, labels["node"] == around["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        own = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        jumped = lower.join(own, lower["component"] == own["label"]).select("node", "old", F.least("component", "further").alias("component"))
        after = materialize(jumped, "labels")
        settled = after.filter("old <> component").isEmpty()
        discard(labels)
        labels = after
        if settled:
            discard(both)
            return labels.select("node", "component")
