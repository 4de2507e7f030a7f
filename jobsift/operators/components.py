"""Connected components of a graph given as edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.config import shared_dir


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint()


def components(edges: DataFrame, store: Callable[[DataFrame], DataFrame] = _checkpointed) -> DataFrame:
    """(node, label) for each node of the (a, b) ``edges``: the smallest node within reach.

    Every round looks for the smallest label's label among neighbours and gives it
    to the node and also to the node's present label, so whole trees join others
    at once and long chains take few rounds. ``store`` keeps the labels of each
    round, and rounds go on until nothing changes. Nodes can be of any type with an order.
    """
    shared_dir(edges.sparkSession)
    both = store(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    labels = store(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("label")))
    while True:
        tops = labels.select(F.col("node").alias("label"), F.col("label").alias("top"))
        trees = labels.join(tops, "label").select("node", "label", "top")
        near = both.join(trees, both["b"] == trees["node"]).groupBy("a").agg(F.min("top").alias("near"))
        found = trees.join(near, trees["node"] == near["a"]).select("node", "label", F.least("top", "near").alias("low"))
        own = F.struct("node", "low", F.col("label").alias("old"))
        root = F.struct(F.col("label").alias("node"), "low", F.lit(None).cast(both.schema["a"].dataType).alias("old"))
        moved = store(found.select(F.inline(F.array(own, root))).groupBy("node")
                      .agg(F.min("low").alias("label"), F.max("old").alias("old")))
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels
