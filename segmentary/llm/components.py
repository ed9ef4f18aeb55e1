"""Connected components of a graph of links, by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the classes of linked positions; each label is the smallest position of its class."""
    while len(left):
        a, b = labels[left], labels[right]
        open_links = a != b
        left, right, a, b = left[open_links], right[open_links], a[open_links], b[open_links]
        low = np.minimum(a, b)
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that it reaches.

    ``links`` has the columns ``a`` and ``b``. Returns ``node`` and ``root``, one row per node that has a
    link to another one and isn't itself the root. Each round replaces links by links to smaller
    neighbours, so chains shorten by a factor, and no round builds the pairs of a component. Rounds are
    written to the shared folder, and run until the links no longer change. Links with a null end or from
    a node to itself are ignored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").where("a <> b").distinct(), "links")
