"""Connected components of a link table, by repeated smallest-label steps on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each step gives a node the smallest label among its neighbours' and then
    the label of that label, so chains shrink by more than half.  Steps go on
    until no label changes.  Every step is saved with a reliable checkpoint.
    """
    both = links.union(links.select("b", "a")).toDF("node", "other").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels.toDF("other", "label"), "other")
                .groupBy("node").agg(F.min("label").alias("label")))
        hooked = labels.join(near, "node").select("node", "component", F.least("component", "label").alias("label"))
        jumped = (hooked.join(labels.toDF("label", "further"), "label")
                  .select("node", F.col("component").alias("before"), F.least("label", "further").alias("component"))
                  .checkpoint())
        labels = jumped.select("node", "component")
        if jumped.where("before <> component").isEmpty():
            return labels
