"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folia.llm.staging import staged


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link, where ``component``
    is the smallest node that links lead to.

    Each round gives a node the smallest component among its neighbours and then
    that component's own component, so paths halve. A hub with very many links is
    reached by a join that Spark can split and by a minimum that is taken before
    the shuffle; no node's links meet in one task. Rounds are written to shared
    storage.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b")
    both = staged(links.union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                .groupBy("a").agg(F.min("component").alias("near")))
        old = labels.withColumnRenamed("component", "old")
        hooked = staged(old.join(near, old["node"] == near["a"])
                        .select("node", "old", F.least("old", "near").alias("component")), "hooked")
        roots = hooked.select(F.col("node").alias("root"), F.col("component").alias("above"))
        labels = staged(hooked.join(roots, hooked["component"] == roots["root"])
                        .select("node", "old", F.col("above").alias("component")), "labels")
        if not labels.filter("component < old").limit(1).count():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
