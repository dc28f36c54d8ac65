"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsenrich.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges`` (``a, b``); the component's name is its smallest node.

    Each step gives every node the smallest label among itself and its neighbours, then that label's own label, and writes the
    labels to the shared folder.  Chains thus halve at each step.  Only whether a label changed reaches the Spark driver.
    """
    both = stored(edges.select("a", "b").unionAll(edges.select("b", "a")).where("a != b").distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "labels")
    while True:
        reached = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        lowest = labels.unionByName(reached).groupBy("node").agg(F.min("component").alias("next"))
        of_label = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        jumped = lowest.join(of_label, "next").select("node", F.least("next", "beyond").alias("component"))
        changed = jumped.join(labels.withColumnRenamed("component", "was"), "node").withColumn("moved", F.col("component") != F.col("was")).drop("was")
        step = stored(changed, "labels")
        labels = step.drop("moved")
        if step.where("moved").isEmpty():
            return labels
