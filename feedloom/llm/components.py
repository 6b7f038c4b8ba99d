"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``), where
    ``component`` is the smallest node that can be reached.

    Each round merges every node into its smallest neighbour and carries the
    links over to the merged nodes, until none is left. A node with very many
    links costs no more than any other: the smallest neighbour is a partial
    aggregate, and the joins read stored tables, so Spark can split them.
    Links to a null or to the node itself are ignored.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "components")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = stored(
            both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("parent")), "components"
        )
        if labels is None:
            labels = parents.select("node", F.col("parent").alias("component"))
        else:
            moved = parents.select(F.col("node").alias("component"), "parent")
            labels = labels.join(moved, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")
            )
            labels = stored(labels, "components")
        ends = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        other = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        links = stored(
            links.join(ends, "a").join(other, "b").select(F.col("pa").alias("a"), F.col("pb").alias("b"))
            .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
            "components",
        )
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
