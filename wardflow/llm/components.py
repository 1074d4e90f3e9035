"""Connected components of links, by repeatedly turning neighbourhoods into stars."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import written

LINKS = "a long, b long"


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links and, for each, the smallest that the links lead to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b):
            np.minimum.at(new, root[end], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of one batch as stars around each component's smallest member."""
    for batch in batches:
        nodes, root = roots(*(c.to_numpy() for c in batch.columns))
        moved = nodes != root
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(root[moved])], ["a", "b"])


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node in a link of ``a`` and ``b`` other than itself.

    The component is its smallest member.  Links are first contracted within
    each task.  Then two steps alternate until nothing changes: every node's
    larger neighbours, and then its smaller ones, are linked to the smallest.
    Minima are aggregated before they are joined, so a node with many links is
    spread over tasks.
    """

    def starred(edges: DataFrame, larger: bool) -> DataFrame:
        """Edges go from a larger to a smaller node."""
        both = edges.union(edges.select("b", "a")).toDF("a", "b") if larger else edges
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = both.join(low, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        return moved.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.toDF("a", "b")).distinct()

    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).mapInArrow(_forest, LINKS)
    edges, before = written(spark, edges.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first()
        if state == before:
            return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
        before = state
        edges = written(spark, starred(starred(edges, True), False), "links")
