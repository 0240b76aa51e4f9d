"""Near-duplicate vectors by exact cosine, comparing few dimensions of most pairs.

Vectors are scaled to length 1 and turned to their principal axes, so the first
dimensions hold most of every product. Tiles of vectors are compared a few dimensions at
a time: what the remaining ones can still add to a product is at most the product of the
two suffixes' lengths (Cauchy-Schwarz), and a tile pair is left as soon as no pair in it
can reach the threshold. Pairs that stay are decided by their cosine in double precision.

Linked vectors differ by at most sqrt(2 - 2 * threshold) on any axis. So each group of
vectors is cut into slabs of that width along the first axis, and only tiles of the same
or neighbouring slabs meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xgscope.llm.components import connected_components, local_roots
from xgscope.llm.storage import written

TILE_ROWS = 2048
#: How many leading dimensions are compared before each look at the bounds, as shares of all.
STEPS = (0.125, 0.25, 0.5, 1.0)
#: Rounding room when products of turned vectors are held against the threshold.
SLACK = 1e-9


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine reaches the threshold.

    Needs vec_id, embedding (an array of numbers) and label; other columns are ignored.
    Returns a row per input row: vec_id, n_links (other rows linked directly), component_id
    (the smallest vec_id reachable by links, itself included), kept (vec_id = component_id).
    Vectors that are null, zero, or hold a null or non-finite number link with nothing, nor
    do rows without a label or vectors of different lengths. Equal vectors of a label are compared
    with others once. Rows without a vec_id take part too, but never name a component that
    has an id.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    usable = F.expr(
        "label is not null and embedding is not null and size(embedding) > 0"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x != 0)"
    )
    marked = vectors.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn(
        "node", F.when(F.col("usable"), F.xxhash64("label", "embedding"))
    )
    distinct = written(
        marked.where("usable").groupBy("node").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("times"), F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
        ).withColumn("label", F.struct("label", F.size("embedding").alias("size"))),
        "vectors",
    )
    found = written(_compared(distinct, _principal_axes(distinct), threshold), "vector-links")
    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    members = connected_components(found.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    first = members.join(distinct, "node").groupBy("root").agg(F.min("vec_id").alias("first_id"))
    known = distinct.select("node", "times", F.col("vec_id").alias("own_id")).join(links, "node", "left").join(
        members.join(first, "root").select("node", "first_id"), "node", "left"
    ).select(
        "node", (F.coalesce("n", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("first_id", "own_id").alias("first_id")
    )
    return marked.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("first_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _unit(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The rows' vectors, which have one length, scaled to length 1."""
    rows = np.array(batch["embedding"].to_pylist(), float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _principal_axes(distinct: DataFrame) -> dict[int, np.ndarray]:
    """For every length of vectors a matrix whose columns are the principal axes, the widest first."""

    def products(table: pa.Table) -> pa.Table:
        rows = _unit(table)
        return pa.table({"size": [rows.shape[1]], "products": [(rows.T @ rows).ravel()]})

    # One matrix for each group of some thousand vectors; their sums have one row a length of vectors.
    part = F.pmod(F.col("node"), F.lit(max(1, distinct.count() // 20_000)))
    sums = (
        distinct.select("embedding", part.alias("part"), F.size("embedding").alias("size"))
        .groupBy("size", "part").applyInArrow(products, "size long, products array<double>")
        .select("size", F.posexplode("products").alias("at", "x"))
        .groupBy("size", "at").agg(F.sum("x").alias("x"))
        .groupBy("size").agg(F.sort_array(F.collect_list(F.struct("at", "x"))).alias("sums"))
    )
    return {
        r["size"]: np.linalg.eigh(np.array([s["x"] for s in r["sums"]]).reshape(r["size"], r["size"]))[1][:, ::-1]
        for r in sums.collect()
    }


def _compared(distinct: DataFrame, axes: dict[int, np.ndarray], threshold: float) -> DataFrame:
    """For each node and tile pair: n, the rows it is linked with there, and another node that it hangs together with."""
    width = (2 - 2 * threshold) ** 0.5 + SLACK
    first_axis = F.lit(None).cast("double")
    for size, matrix in axes.items():
        weights = F.array(*[F.lit(float(x)) for x in matrix[:, 0]])
        dot = F.aggregate(F.zip_with("embedding", weights, lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x)
        norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
        first_axis = F.when(F.size("embedding") == size, dot / norm).otherwise(first_axis)
    slabs = distinct.withColumn("slab", F.floor(F.coalesce(first_axis, F.lit(0.0)) / width).cast("int"))
    tiles = slabs.groupBy("label", "slab").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    beside = tiles.select("label", (F.col("slab") - 1).alias("slab"), F.col("tiles").alias("above"))
    below = tiles.select("label", (F.col("slab") + 1).alias("slab"), F.col("tiles").alias("below"))
    tiles = tiles.join(beside, ["label", "slab"], "left").join(below, ["label", "slab"], "left")
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    upto = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))
    pair = lambda slab, x, y, second: F.struct(slab.alias("slab"), x.alias("x"), y.alias("y"), second.alias("second"))
    meets = F.concat(
        F.transform(upto("tiles"), lambda t: pair(F.col("slab"), F.least(t, own), F.greatest(t, own), own > t)),
        F.transform(upto("above"), lambda t: pair(F.col("slab"), own, -1 - t, F.lit(False))),
        F.transform(upto("below"), lambda t: pair(F.col("slab") - 1, t, -1 - own, F.lit(True))),
    )

    def compare(table: pa.Table) -> pa.Table:
        rows, nodes = _unit(table), np.asarray(table["node"])
        times, second = np.asarray(table["times"]), np.asarray(table["second"])
        i, j = _close_pairs(rows, np.flatnonzero(~second), np.flatnonzero(second), axes[rows.shape[1]], threshold)
        n = np.bincount(i, times[j], len(nodes)) + np.bincount(j, times[i], len(nodes))
        root, linked = local_roots(len(nodes), i, j), np.flatnonzero(n)
        return pa.table({"node": nodes[linked], "n": n[linked].astype(np.int64), "other": nodes[root[linked]]})

    spread = slabs.join(tiles, ["label", "slab"]).select("label", "node", "times", "embedding", F.explode(meets).alias("tile"))
    return spread.select("label", "node", "times", "embedding", "tile.slab", "tile.x", "tile.y", "tile.second").groupBy(
        "label", "slab", "x", "y"
    ).applyInArrow(compare, "node long, n long, other long")


def _close_pairs(rows: np.ndarray, a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs of a row in a with one in b; if b is empty, of two rows in a."""
    alone = not len(b)
    if alone:
        b = a
    turned = rows @ axes
    left, right, low = turned[a], turned[b], 0
    products = np.zeros((len(a), len(b)))
    for share in STEPS:
        high = max(low + 1, round(share * rows.shape[1]))
        products += left[:, low:high] @ right[:, low:high].T
        low = high
        rest = np.linalg.norm(left[:, high:], axis=1)[:, None] * np.linalg.norm(right[:, high:], axis=1)
        open_pairs = products + rest >= threshold - SLACK
        if not open_pairs.any() or high >= rows.shape[1]:
            break
    i, j = np.nonzero(open_pairs)
    i, j = a[i], b[j]
    if alone:
        i, j = i[i < j], j[i < j]
    exact = np.concatenate([(rows[x] * rows[y]).sum(axis=1) for x, y in zip(
        np.array_split(i, len(i) // 100_000 + 1), np.array_split(j, len(j) // 100_000 + 1), strict=True)])
    return i[exact >= threshold], j[exact >= threshold]
