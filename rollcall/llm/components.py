"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import Workspace

# So few links fit in one task whatever the input; merging them by shuffles would take most steps.
LAST_LINKS = 10_000


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest node that each end of some links, all in this task, can reach."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array([root(n) for n in nodes], pa.int64())], ["a", "head"])


def _relabelled(labels: DataFrame, heads: DataFrame) -> DataFrame:
    return labels.join(heads.toDF("component", "head"), "component", "left") \
        .select("node", F.coalesce("head", "component").alias("component"))


def connected_components(links: DataFrame, work: Workspace, last_links: int = LAST_LINKS) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of the links ``a``, ``b``.

    Each step merges every group of nodes into the neighbour that a hash, new for each step, puts
    first, and keeps only the links between what is left. Links and groups shrink by a constant
    factor per step, long chains included. The last ``last_links`` are followed to their ends in one
    task.
    """
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = work.store(nodes.withColumn("component", F.col("node")))
    edges = work.store(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    step = 0
    while left := edges.limit(last_links + 1).count():
        step += 1
        if left <= last_links:
            heads = edges.coalesce(1).mapInArrow(_roots, "a bigint, head bigint")
            labels = work.store(_relabelled(labels, heads))
            break
        first = F.min(F.struct(F.xxhash64("b", F.lit(step)), "b"))["b"]
        ends = edges.union(edges.select("b", "a")).union(edges.select("a", F.col("a").alias("b"))) \
            .union(edges.select("b", F.col("b").alias("a")))
        heads = work.store(ends.groupBy("a").agg(first.alias("head")))
        of_a, of_b = heads.toDF("a", "head_a"), heads.toDF("b", "head_b")
        merged = edges.join(of_a, "a").join(of_b, "b").where("head_a <> head_b") \
            .select(F.least("head_a", "head_b").alias("a"), F.greatest("head_a", "head_b").alias("b")).distinct()
        old_edges, old_labels = edges, labels
        edges = work.store(merged)
        labels = work.store(_relabelled(labels, heads))
        work.drop(old_edges, old_labels, heads)
    smallest = labels.groupBy("component").agg(F.min("node").alias("least"))
    return labels.join(smallest, "component").select("node", F.col("least").alias("component"))
