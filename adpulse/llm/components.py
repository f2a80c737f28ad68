"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each end of the edges ``a``, ``b``.

    Returns ``id`` and ``component`` for every id in an edge. Each round gives
    an id the smallest label among its neighbours and passes that on to the id
    that its old label names, so whole groups move together. It then follows
    the new label to that one's own label. Long paths thus take few rounds.
    """
    both = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                    .select(F.col("a").alias("id"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
                .withColumnRenamed("a", "id"))
        lower = stored(labels.join(near, "id").select("id", "component", F.least("component", "near").alias("next")), "lower")
        passed = (lower.filter("next < component").groupBy(F.col("component").alias("id")).agg(F.min("next").alias("passed")))
        reached = lower.join(passed, "id", "left").select("id", "component", F.least("next", "passed").alias("next"))
        beyond = labels.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        updated = stored(reached.join(beyond, "next").select(
            "id", F.least("next", "beyond").alias("component"),
            (F.least("next", "beyond") < F.col("component")).alias("changed")), "labels")
        labels = updated.select("id", "component")
        if updated.filter("changed").isEmpty():
            return labels
