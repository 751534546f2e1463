"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revwell.llm.storage import stored


def merged_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``set_id, component``) after joining the components that ``links`` (``a, b``) connect.

    Every component takes the smallest label beside it, then the label of that
    label's component, until no link lies between two. Both tables stay distributed.
    """
    while True:
        ends = links.join(labels.select(F.col("set_id").alias("a"), F.col("component").alias("from")), "a").join(
            labels.select(F.col("set_id").alias("b"), F.col("component").alias("to")), "b"
        )
        between = stored(ends.where("from <> to").select("from", "to").distinct())
        if between.isEmpty():
            return labels
        both = between.unionByName(between.select(F.col("to").alias("from"), F.col("from").alias("to")))
        hooks = both.groupBy("from").agg(F.min("to").alias("to")).where("to < from")
        for _ in range(3):
            further = hooks.select(F.col("from").alias("to"), F.col("to").alias("beyond"))
            hooks = stored(hooks.join(further, "to", "left").select("from", F.coalesce("beyond", "to").alias("to")))
        labels = stored(
            labels.join(hooks, labels["component"] == hooks["from"], "left").select(
                "set_id", F.coalesce("to", "component").alias("component")
            )
        )
