"""Near-duplicate documents by a multi-index Hamming join over b-bit MinHash signatures.

A document's set holds its distinct word shingles. Its signature has 84 MinHash
values of 16 bits each; two sets' signatures differ in about (1 - similarity) of
them. The signature is split into 12 chunks of 7 values. If two signatures differ
in at most 23 values, some chunk differs in at most one (pigeonhole), so each chunk
is indexed once for every value that may be wrong, with that value left out, and
such a pair meets under at least one index key. At a similarity of 0.85 a pair
misses every key with a probability below one in a million.

Keys only bring documents together. Inside the resulting groups links are confirmed
on the full sets, outward from one document to those not reached yet, so a group of
thousands of near copies needs few comparisons and never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xgscope.llm.components import connected_components, local_roots
from xgscope.llm.storage import written
from xgscope.llm.textarrays import Texts, hash_ranges, mix, span_hashes, split_words, text_chunks, window_hashes, window_starts

CHUNKS, CHUNK_VALUES = 12, 7
VALUES = CHUNKS * CHUNK_VALUES
#: Above this many differing values a pair is not worth a look at its sets; at similarity 0.8 one pair in a million is.
FAR = 42
#: Shingles whose groups are compared in one task; larger groups are cut into tiles.
TILE_SHINGLES = 2_000_000
#: Index entries gathered in one task.
RANGE_ENTRIES = 2_000_000

_SEEDS = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64))
_ADD = (_SEEDS[:VALUES] >> np.uint64(32)).astype(np.uint32)
_FACTOR = (_SEEDS[VALUES:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each text's begin.

    A text with fewer words than ``width`` has one shingle, its whole word sequence; one without words has none.
    """
    words = split_words(texts)
    hashes = span_hashes(texts.data, words.start, words.end, lower=True)
    starts = window_starts(words, width)
    owner, values = words.text_of()[starts], window_hashes(hashes, width)[starts]
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < width))
    if len(short):
        whole = [window_hashes(hashes[words.first[i] : words.first[i + 1]], words.counts()[i])[0] for i in short]
        owner, values = np.append(owner, short), np.append(values, np.array(whole, np.uint64))
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    owner, values = owner[new], values[new]
    return values, np.searchsorted(owner, np.arange(len(texts) + 1))


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """b-bit MinHash signatures: a row of VALUES 16-bit numbers for each non-empty set."""
    low = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first), VALUES), np.uint16)
    for k in range(VALUES if len(first) else 0):
        out[:, k] = np.minimum.reduceat((low ^ _ADD[k]) * _FACTOR[k], first)
    return out


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Needs doc_id and text; other columns are ignored. A-Z count as a-z, and words end
    at the space and the controls 9 to 13. Two documents are linked when the sets'
    intersection has at least ``percent`` hundredths of their union. Returns a row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id reachable, itself
    included), kept (doc_id = component_id). Null and wordless texts link with nothing;
    a null doc_id is kept only if no document of its group has an id. The index is made for
    ``percent`` of 80 and more; lower values are refused.
    """
    if percent < 80:
        raise ValueError("percent must be at least 80")
    docs = written(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            lambda batches: _describe(batches, shingle_words),
            "doc_id long, set_key long, n_shingles long, signature binary",
        ),
        "minhash",
    )
    sets = docs.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n")
    )
    sets = written(sets, "minhash-sets")
    groups = connected_components(_shared_keys(sets))
    links = _confirmed(documents, sets.join(groups.withColumnRenamed("node", "set_key"), "set_key"), shingle_words, percent)
    members = connected_components(links).withColumnRenamed("node", "set_key")
    smallest = members.join(sets, "set_key").groupBy("root").agg(F.min("doc_id").alias("first_id"))
    members = members.join(smallest, "root").select("set_key", "first_id")
    alone = sets.select("set_key", F.col("doc_id").alias("own_id"))
    first = alone.join(members, "set_key", "left").select(
        "set_key", F.coalesce("first_id", "own_id").alias("component_id")
    )
    found = docs.where("n_shingles > 0").join(first, "set_key", "left")
    empty = docs.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return found.unionByName(empty).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            values, first = shingle_sets(texts, width)
            size = np.diff(first)
            full = np.flatnonzero(size)
            rows = signatures(values, first[full])
            keys, signed = np.zeros(len(texts), np.int64), [None] * len(texts)
            for row, i in zip(rows, full, strict=True):
                digest = blake2b(values[first[i] : first[i + 1]].tobytes(), digest_size=8).digest()
                keys[i], signed[i] = int.from_bytes(digest, "little", signed=True), row.tobytes()
            yield pa.record_batch(
                [batch.column(0).slice(texts.first_row, len(texts)), pa.array(keys), pa.array(size), pa.array(signed, pa.binary())],
                ["doc_id", "set_key", "n_shingles", "signature"],
            )


def index_keys(signed: np.ndarray) -> np.ndarray:
    """The VALUES index keys of each signature: every chunk with each of its values left out."""
    spread = mix(signed.astype(np.uint64) + (np.arange(VALUES, dtype=np.uint64) << np.uint64(16)) + np.uint64(1))
    chunks = spread.reshape(len(signed), CHUNKS, CHUNK_VALUES)
    left_out = chunks.sum(axis=2, keepdims=True, dtype=np.uint64) - chunks
    return mix(left_out.reshape(len(signed), VALUES) + np.arange(1, VALUES + 1, dtype=np.uint64))


def _shared_keys(sets: DataFrame) -> DataFrame:
    """Links between sets that share an index key, as a star for each key.

    A task links the sets that share a key in its own rows and passes on one of them, so a key
    that very many sets have sends one entry a task. Entries travel packed, by ranges of keys.
    """
    ranges = max(1, -(-sets.count() * VALUES // RANGE_ENTRIES))

    def stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        centre = nodes[new][np.cumsum(new) - 1]
        other = centre != nodes
        links = np.unique(np.stack([nodes[other], centre[other]]), axis=1)
        return keys[new], nodes[new], links[0], links[1]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            signed = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, VALUES)
            nodes = np.repeat(np.asarray(batch.column(0)), VALUES)
            keys, nodes, src, dst = stars(index_keys(signed).ravel(), nodes)
            parts, edges = hash_ranges(keys, ranges)
            rows = [
                (i, keys[a:b].tobytes(), nodes[a:b].tobytes(), b"", b"")
                for i, a, b in zip(parts.tolist(), edges[:-1].tolist(), edges[1:].tolist(), strict=True)
            ]
            rows[0] = (*rows[0][:3], src.tobytes(), dst.tobytes())
            yield pa.record_batch(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 4], strict=True)],
                ["part", "keys", "nodes", "src", "dst"],
            )

    def gather(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        *_, src, dst = stars(join("keys", np.uint64), join("nodes", np.int64))
        return pa.table({"src": np.append(src, join("src", np.int64)), "dst": np.append(dst, join("dst", np.int64))})

    return (
        sets.select("set_key", "signature")
        .mapInArrow(emit, "part int, keys binary, nodes binary, src binary, dst binary")
        .groupBy("part").applyInArrow(gather, "src long, dst long")
    )


def _confirmed(documents: DataFrame, grouped: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (src, dst) that keep together exactly the sets linked by their full contents."""
    grouped = written(grouped.select("set_key", "doc_id", "signature", "n", "root"), "minhash-groups")
    # Linked sets differ in size by at most the threshold, so they fall in the same or the next size class.
    grouped = grouped.withColumn("size_class", F.floor(F.log("n") / -np.log(percent / 100 - 1e-9)).cast("int"))
    tiles = grouped.groupBy("root").agg(F.sum("n").alias("whole")).where(F.col("whole") > TILE_SHINGLES)
    sizes = grouped.join(tiles, "root").groupBy("root", "size_class").agg(
        F.ceil(2 * F.sum("n") / TILE_SHINGLES).cast("int").alias("tiles")
    )
    above = sizes.select("root", (F.col("size_class") - 1).alias("size_class"), F.col("tiles").alias("tiles_above"))
    below = sizes.select("root", (F.col("size_class") + 1).alias("size_class"), F.col("tiles").alias("tiles_below"))
    grouped = grouped.join(
        sizes.join(above, ["root", "size_class"], "left").join(below, ["root", "size_class"], "left"),
        ["root", "size_class"], "left",
    )
    own = F.pmod(F.xxhash64("set_key"), F.coalesce("tiles", F.lit(1))).cast("int")
    # A tile meets every tile of its own class and of the two beside it, once each.
    meets = F.when(F.col("tiles").isNull(), F.array(F.struct(F.lit(0).alias("c"), F.lit(0).alias("x"), F.lit(0).alias("y")))).otherwise(
        F.concat(
            F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(
                F.col("size_class").alias("c"), F.least(t, own).alias("x"), F.greatest(t, own).alias("y"))),
            F.transform(_upto(F.col("tiles_above")), lambda t: F.struct(
                F.col("size_class").alias("c"), own.alias("x"), (-1 - t).alias("y"))),
            F.transform(_upto(F.col("tiles_below")), lambda t: F.struct(
                (F.col("size_class") - 1).alias("c"), t.alias("x"), (-1 - own).alias("y"))),
        )
    )
    wanted = grouped.select("doc_id", "set_key", "signature", "root", meets.alias("meets"))
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = texts.join(wanted, F.col("id").eqNullSafe(F.col("doc_id"))).select("text", "set_key", "signature", "root", "meets")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(0)):
                values, first = shingle_sets(texts, width)
                contents = [values[first[i] : first[i + 1]].tobytes() for i in range(len(texts))]
                part = batch.slice(texts.first_row, len(texts))
                # Where a doc_id is repeated, other rows' texts came along.
                own = [blake2b(c, digest_size=8).digest() for c in contents]
                right = np.array([int.from_bytes(d, "little", signed=True) for d in own]) == np.asarray(part.column(1))
                yield pa.record_batch(
                    [*part.columns[1:], pa.array(contents, pa.binary())], ["set_key", "signature", "root", "meets", "contents"]
                ).filter(pa.array(right))

    contents = found.mapInArrow(
        sets_of, "set_key long, signature binary, root long, meets array<struct<c:int,x:int,y:int>>, contents binary"
    )
    return (
        contents.select("set_key", "signature", "contents", "root", F.explode("meets").alias("tile"))
        .groupBy("root", "tile").applyInArrow(lambda table: _linked(table, percent), "src long, dst long")
    )


def _upto(count: F.Column) -> F.Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Spanning links of one group's sets, outward from each set to those not reached yet."""
    keys, at = np.unique(np.asarray(table["set_key"]), return_index=True)
    table = table.take(pa.array(at))
    signed = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, VALUES)
    sets = [np.frombuffer(x, np.uint64) for x in table["contents"].to_pylist()]
    size = np.array([len(s) for s in sets])
    root, left = np.arange(len(keys)), np.ones(len(keys), bool)
    for i in range(len(keys)):
        if not left[i]:
            continue
        left[i], queue = False, [i]
        while queue and left.any():
            x = queue.pop()
            others = np.flatnonzero(left)
            others = others[(100 * np.minimum(size[others], size[x]) >= percent * np.maximum(size[others], size[x]))]
            others = others[(signed[others] != signed[x]).sum(axis=1) <= FAR]
            for y in others:
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * both >= percent * (size[x] + size[y] - both):
                    root[y], left[y] = i, False
                    queue.append(y)
    other = root != np.arange(len(keys))
    return pa.table({"src": keys[other], "dst": keys[root[other]]})
