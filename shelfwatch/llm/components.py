"""Connected components of an undirected graph, by contraction.

Every node hooks onto its smallest smaller neighbour; the resulting trees are
flattened by pointer doubling and contracted to their roots.  Each round at
least halves the nodes that still have links, and all work is joins and
minimum aggregates over the remaining links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged


def _relabelled(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``df`` with the values of ``column`` replaced by their roots."""
    found = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    return (df.join(found, F.col(column) == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_root", column)).drop("_node", "_root"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links`` (columns ``a``, ``b``);
    the component is its smallest node.  Self-links and repeats are allowed."""
    open_links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    labels = staged(open_links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .withColumn("component", F.col("node")), "labels")
    open_links = open_links.where("a > b")
    while not open_links.isEmpty():
        roots = staged(open_links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")), "roots")
        while True:
            above = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
            doubled = staged(roots.join(above, F.col("root") == F.col("_node"), "left")
                             .select("node", F.coalesce("_root", "root").alias("root"),
                                     F.col("_root").isNotNull().alias("moved")), "roots")
            roots = doubled.select("node", "root")
            if doubled.where("moved").isEmpty():
                break
        labels = staged(_relabelled(labels, "component", roots), "labels")
        moved = _relabelled(_relabelled(open_links, "a", roots), "b", roots)
        open_links = staged(moved.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                            .distinct(), "links")
    return labels
