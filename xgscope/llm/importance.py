"""Draw documents so that their wording resembles a target's.

Words and short runs of words are hashed to buckets. A bucket that the target uses more than
the corpus does has a positive gain; a document's weight is the sum over its runs, and
random noise on top turns the highest scores into a sample without replacement.

Tasks intern runs in an open-addressed table: a run's xxhash64 gives its first slot, the runs'
bytes decide whether two are the same, each distinct run's bucket is worked out once, and
every occurrence picks it up by its slot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from xgscope.llm.bytewords import word_lists, word_table
from xgscope.llm.storage import written
from xgscope.llm.textarrays import release_memory

#: Words whose runs are interned together, give or take a text's piece.
BATCH_WORDS = 30_000
_WORD_BYTES = word_table(digits=True)
_ID = np.dtype("<u2")


def importance_resample(
    documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, longest: int = 3, buckets: int = 10_000, seed: int = 42
) -> DataFrame:
    """Weigh every document by the target's wording and draw ``percent`` of those with ``min_words`` words or more.

    Needs doc_id and text in ``documents`` and text in ``target``. Words are runs of ASCII
    letters and digits and of characters beyond ASCII, A-Z lower-cased; features are all runs of up to
    ``longest`` words. Null and empty texts have no features and weight 0. Returns a row for every
    document: doc_id, n_features, weight, score and rank, which is null if not drawn. Equal scores
    go by doc_id, null first; equal rows in any order. An empty target prefers what is rare.
    """
    features = written(_features(documents.select("doc_id", "text"), longest, buckets), "document-features")
    targets = _features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), longest, buckets)
    gains = _gains(_bucket_counts(features, buckets), _bucket_counts(targets, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, weights = batch.column(2), []
            for packed in lists:
                weights.append(int(gains[np.frombuffer(packed.as_buffer(), _ID)].sum()))
            n_features = pc.divide(pc.cast(pc.binary_length(lists), pa.int64()), _ID.itemsize)
            yield pa.record_batch([batch.column(0), batch.column(1), n_features, pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    weighed = features.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((drawn_by.cast("long") + 0.5) / float(1 << 32)))).cast("long")
    scored = written(weighed.select("*", (F.col("weight") + noise).alias("score"), F.monotonically_increasing_id().alias("row")), "scored-documents")
    return _ranked(scored, F.col("n_words") >= min_words, percent)


def _ranked(scored: DataFrame, eligible: F.Column, percent: int) -> DataFrame:
    """Ranks by score. Rows are dealt to ranges of scores, so that a range's ranks follow from the sizes of those before it."""
    order = F.desc("score"), F.asc("doc_id"), F.asc("row")
    ranges = written(scored.where(eligible).repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "score-ranges")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("range")) - F.col("n")
    # The windows without partitions see one row a range.
    sizes = written(sizes.select("range", before.alias("before"), F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("size")), "range-sizes")
    placed = ranges.join(sizes, "range")
    rank = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    result = ["doc_id", "n_features", "weight", "score"]
    reached = placed.where("before < size").withColumn("rank", rank)
    none = F.lit(None).cast("long").alias("rank")
    return (
        reached.select(*result, F.when(F.col("rank") <= F.col("size"), F.col("rank")).cast("long").alias("rank"))
        .union(placed.where("before >= size").select(*result, none)).union(scored.where(~eligible).select(*result, none))
    )


def _features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """The buckets of every text's features, packed in no order; they are worked out once and then counted and weighed."""
    if buckets > np.iinfo(_ID).max:
        raise ValueError(f"at most {np.iinfo(_ID).max} buckets")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed: list[bytes] = [b""] * len(batch)
            n_words = np.zeros(len(batch), np.int64)
            for runs in _runs(batch.column(1), longest):
                slots, bucket = intern(runs.text, runs.start, runs.end, buckets)
                order = np.argsort(runs.row, kind="stable")
                found = bucket[slots][order].astype(_ID)
                rows, first = np.unique(runs.row[order], return_index=True)
                for row, part in zip(rows.tolist(), np.split(found, first[1:]), strict=True):
                    packed[row] += part.tobytes()
                n_words += np.bincount(runs.row, runs.single, len(batch)).astype(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(n_words), pa.array(packed, pa.binary())], ["doc_id", "n_words", "features"])
            release_memory()

    return texts.mapInArrow(pack, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, features binary")


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts each bucket has; the driver gets one number a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                found += np.bincount(np.frombuffer(packed.as_buffer(), _ID), minlength=buckets)
        filled = np.flatnonzero(found)
        yield pa.record_batch([pa.array(filled), pa.array(found[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def _gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target and in the corpus, rounded down."""
    corpus_all, target_all, n = int(corpus.sum()), int(target.sum()), len(corpus)
    ratios = [(t + 1) * (corpus_all + n) / ((s + 1) * (target_all + n)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


@dataclass
class Runs:
    """Runs of words as byte spans start:end of text, with each one's row and whether it is a single word."""

    text: bytes
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    single: np.ndarray


def _runs(column: pa.Array, longest: int) -> Iterator[Runs]:
    """All runs of up to ``longest`` words of a text column, some texts or a part of a long one at a time."""
    words: list[bytes] = []
    rows, lengths, known = [], [], []
    for row, text in enumerate(column.cast(pa.large_binary())):
        last: list[bytes] = []
        for found in word_lists(text.as_py() or b"", _WORD_BYTES):
            # The words before a part are there again for the runs that reach into it.
            part = last + found
            words += part
            rows.append(row)
            lengths.append(len(part))
            known.append(len(last))
            last = part[len(part) - longest + 1 :] if len(part) >= longest else part
            if len(words) >= BATCH_WORDS:
                yield _spans(words, np.array(rows), np.array(lengths), np.array(known), longest)
                words, rows, lengths, known = [], [], [], []
    if words:
        yield _spans(words, np.array(rows), np.array(lengths), np.array(known), longest)


def _spans(words: list[bytes], rows: np.ndarray, lengths: np.ndarray, known: np.ndarray, longest: int) -> Runs:
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    start = end - size
    part = np.repeat(np.arange(len(rows)), lengths)
    is_new = np.arange(len(words)) >= np.repeat(np.cumsum(lengths) - lengths + known, lengths)
    firsts, lasts = [], []
    for more in range(min(longest, len(words))):
        first = np.flatnonzero((part[: len(part) - more] == part[more:]) & is_new[more:])
        firsts.append(first)
        lasts.append(first + more)
    first, last = np.concatenate(firsts), np.concatenate(lasts)
    return Runs(b" ".join(words), start[first], end[last], rows[part[first]], first == last)


def intern(text: bytes, start: np.ndarray, end: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """A slot for every span start:end, the same for equal spans only, and every slot's bucket.

    All spans look at their slots at once. An empty slot goes to one of the spans that found it; whoever has
    other bytes than the owner moves on by one. Equal spans move together, so they end in one slot.
    """
    n = len(start)
    spans = [text[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
    keys = np.fromiter(map(xxh64_intdigest, spans), np.uint64, n)
    slots = 1 << max(4, (2 * n - 1).bit_length())
    owners = np.full(slots, -1, np.int64)
    at = (keys & np.uint64(slots - 1)).view(np.int64)
    looking = np.arange(n)
    while len(looking):
        here = at[looking]
        found = owners[here]
        empty = found < 0
        owners[here[empty]] = looking[empty]
        owner = owners[here]
        other = np.flatnonzero(owner != looking)
        same = keys[owner[other]] == keys[looking[other]]
        same[same] = _same_bytes(text, start, end, owner[other[same]], looking[other[same]])
        looking = looking[other[~same]]
        at[looking] = (at[looking] + 1) & (slots - 1)
    owners = np.sort(owners[owners >= 0])
    bucket = np.zeros(slots, np.int64)
    bucket[at[owners]] = np.fromiter((crc32(spans[i]) for i in owners.tolist()), np.int64, len(owners)) % buckets
    return at, bucket


def _same_bytes(text: bytes, start: np.ndarray, end: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the spans a and b have the same bytes, compared eight at a time."""
    padded = text + bytes(8)
    eights = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    size = end[a] - start[a]
    same = size == end[b] - start[b]
    at, left = 0, np.flatnonzero(same)
    while len(left):
        differ = eights[start[a[left]] + at] ^ eights[start[b[left]] + at]
        rest = size[left] - at
        differ <<= np.where(rest < 8, 8 * (8 - rest), 0).astype(np.uint64)
        same[left] = differ == 0
        at += 8
        left = left[(differ == 0) & (rest > 8)]
    return same
