"""Substring dedup: remove every word that lies in a repeated window of words.

All windows of a fixed number of words get a Rabin-Karp hash. Counting one row per
window would move several times the text, so documents are dealt into chunks, and each
chunk sends its distinct hashes, sorted and packed, to tasks that own a range of hash
values. Such a task finds the hashes that another chunk has too and answers with one bit
a hash. Back in its chunk, every repeated window marks its words; windows that touch or
overlap thus merge into maximal intervals, which are removed.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from xgscope.llm.textarrays import Texts, hash_ranges, span_hashes, split_words, text_chunks, window_hashes, window_starts

#: Text in one chunk, and window hashes counted in one task.
CHUNK_TEXT_BYTES = 8 << 20
RANGE_WINDOWS = 2_000_000


def remove_repeated_windows(documents: DataFrame, window_words: int = 35) -> DataFrame:
    """Cut from each text the words of all windows whose word sequence starts anywhere else too.

    Needs a column text. Words end at the space and the controls 9 to 13 and are compared
    unchanged; windows are judged on the input, not on what is left. Returns row (the input
    row, as a struct of all its columns but text), n_words, n_removed, kept_text (the text
    as it was if nothing is removed, else the kept words joined by one space) and
    kept_sha256 (of the kept words joined by one space, in UTF-8). A null text counts and
    returns as an empty one; repeated rows lose all their windows.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, -(-size // CHUNK_TEXT_BYTES))
    # A word with its space takes some six bytes.
    ranges = max(1, size // 6 // RANGE_WINDOWS)
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    dealt = documents.select(others.alias("row"), "text").withColumn(
        "chunk", F.pmod(F.xxhash64(F.to_json("row"), "text"), F.lit(chunks)).cast("int")
    )
    result = StructType([
        dealt.schema["row"], StructField("n_words", LongType()), StructField("n_removed", LongType()),
        StructField("kept_text", StringType()), StructField("kept_sha256", StringType()),
    ])

    def send(table: pa.Table) -> pa.Table:
        found = np.unique(np.concatenate([w for *_, w in _windows(table, window_words)]))
        parts, edges = hash_ranges(found, ranges)
        return pa.table({
            "part": pa.array(parts, pa.int32()),
            "chunk": pa.array([table["chunk"][0].as_py()] * len(parts), pa.int32()),
            "hashes": pa.array([x.tobytes() for x in np.split(found, edges[1:-1])][: len(parts)], pa.binary()),
        })

    def count(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        ordered = np.sort(np.concatenate(sent))
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        bits = [np.packbits(_contains(repeated, x)).tobytes() for x in sent]
        return table.drop(["hashes"]).append_column("bits", pa.array(bits, pa.binary()))

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        read = list(_windows(texts, window_words))
        found = np.sort(np.concatenate([w for *_, w in read]))
        new = np.append(np.ones(min(1, len(found)), bool), found[1:] != found[:-1])
        repeated = np.append(~new[1:], np.zeros(min(1, len(found)), bool))[new]
        found = found[new]
        parts, edges = hash_ranges(found, ranges)
        for part, bits in zip(answers["part"].to_pylist(), answers["bits"].to_pylist(), strict=True):
            at = np.searchsorted(parts, part)
            low, high = edges[at], edges[at + 1]
            repeated[low:high] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=high - low).astype(bool)
        found = found[repeated]
        rows: list[tuple] = []
        for chunk, first, starts, hashes in read:
            rows += _without(chunk, first, starts[_contains(found, hashes)], window_words)
        n_words, n_removed, kept, digest = zip(*rows, strict=True)
        return pa.table({
            "row": texts["row"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()), "kept_sha256": pa.array(digest),
        })

    answers = (
        dealt.groupBy("chunk").applyInArrow(send, "part int, chunk int, hashes binary")
        .groupBy("part").applyInArrow(count, "part int, chunk int, bits binary")
    )
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(cut, result)


def _windows(table: pa.Table, width: int):
    """Per part of the table's texts: the texts, their first words, and the windows' first words and hashes."""
    for column in table["text"].chunks:
        for texts in text_chunks(column):
            words = split_words(texts)
            starts = window_starts(words, width)
            hashes = window_hashes(span_hashes(texts.data, words.start, words.end), width)[starts]
            yield texts, words.first, starts.astype(np.int32), hashes


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values)
    return ordered[np.minimum(at, len(ordered) - 1)] == values


def _without(texts: Texts, first: np.ndarray, repeated: np.ndarray, width: int) -> list[tuple[int, int, bytes, str]]:
    """Per text: its words, how many are removed, what is left, and the SHA-256 of the words left."""
    change = np.zeros(first[-1] + 1, np.int32)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + width, -1)
    removed = np.cumsum(change[:-1]) > 0
    out = []
    for i in range(len(texts)):
        a, b = first[i], first[i + 1]
        gone = removed[a:b]
        n = int(gone.sum())
        text = texts.raw(i)
        kept = b" ".join([w for w, g in zip(text.split(), gone.tolist(), strict=True) if not g] if n else text.split())
        out.append((int(b - a), n, kept if n else text, sha256(kept).hexdigest()))
    return out
