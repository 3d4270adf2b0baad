"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node of ``links`` (left, right).

    Every node takes the smallest label among its neighbours and then the label
    of that label, so paths shorten by more than half in each round. Links and
    labels stay in tables; only the number of changes comes to the driver.
    """
    both = links.select("left", "right").union(links.select("right", "left")).distinct()
    both = saved(both.toDF("node", "other"), "links")
    labels = saved(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = both.join(labels.toDF("other", "label"), "other").groupBy("node").agg(F.min("label").alias("label"))
        lower = labels.join(near, "node").select("node", F.least("component", "label").alias("to"), F.col("component").alias("was"))
        jump = lower.join(labels.toDF("to", "beyond"), "to").select("node", F.least("to", "beyond").alias("component"), "was")
        found = saved(jump, "labels")
        labels = found.drop("was")
        if found.where("component != was").isEmpty():
            return labels
