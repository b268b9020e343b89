"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    ``links`` holds two long columns ``a`` and ``b``. Each pass joins every node's
    larger neighbours to its smallest one, then the smaller ones likewise, until
    nothing moves; the number of passes grows with the logarithm of the longest
    chain. Each pass is written to the shared folder. Nodes with very many links
    are safe: minima are aggregated before the shuffle and stored, since only a join
    of two stored tables can be split.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "component-links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = stored(both.groupBy("u").agg(F.min("v").alias("low")), "component-lowest")
        large = stored(both.where("v > u").join(low, "u")
                       .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct(), "component-links")
        low = stored(large.groupBy("u").agg(F.min("v").alias("low")), "component-lowest")
        small = (large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(low.select("u", F.col("low").alias("v"))).distinct())
        edges = stored(small, "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 30))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now


def local_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 with links a-b, the smallest node of each one's component."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        if (label == before).all():
            break
    return label
