"""Connected components of link tables of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xgscope.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, root), both long, one row a node.

    ``links`` has the columns src and dst; direction, repeats and self-links don't
    matter. Rounds of star contraction: every node's larger neighbours move to its
    smallest one, then every node's smaller neighbours do. The number of rounds
    grows with the logarithm of the longest chain, and no node's links have to fit
    in one task. Rows with a null end are left out.
    """
    edges = links.where("src != dst").select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
    )
    edges, before = written(edges.distinct(), "links"), None
    while (state := _fingerprint(edges)) != before:
        before = state
        smallest = (
            edges.select(F.col("a").alias("b"), F.col("b").alias("m"))
            .union(edges.select("b", F.col("b").alias("m")))
            .groupBy("b").agg(F.min("m").alias("m"))
        )
        # Every edge's smaller end has a row in smallest, at least its own.
        edges = edges.join(smallest, "b").select("a", F.col("m").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(moved.union(smallest).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 with links a-b, each node's smallest reachable node."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after
