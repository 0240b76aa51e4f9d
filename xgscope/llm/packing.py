"""Pack documents into training sequences by the minimum bin slack rule.

Sequences are filled one after the other, each as full as the documents that are left
allow: a bitset of reachable sums over the available lengths gives the fullest
combination, which is then removed. Only lengths matter, so the rule runs on the number
of pieces of each length, which is a small table for a corpus of any size, and takes a
combination as many times in a row as its lengths last. Spark then gives every piece the
place that its rank among the pieces of its length has in that plan. Ids are kept out of
the ranking, where many pieces of one length meet, and join their places afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xgscope.llm.storage import written
from xgscope.llm.textarrays import list_column, text_chunks
from xgscope.llm.wordtokens import DocumentTokenizer

#: Parts into which the pieces of one length are dealt before they are numbered.
SALTS = 64


def fullest(lengths: list[int], counts: list[int], room: int) -> dict[int, int]:
    """A multiset of the available lengths with the largest sum up to ``room``: its lengths and times.

    ``lengths`` fall; bit s of a bitset says that the sum s can be reached.
    """
    reached, steps, everything = 1, [], (1 << room + 1) - 1
    for length, count in zip(lengths, counts, strict=True):
        if length > room:
            continue
        for _ in range(min(count, room // length)):
            more = (reached | reached << length) & everything
            if more == reached:
                break
            steps.append((length, reached))
            reached = more
        if reached >> room:
            break
    total, out = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> total & 1:
            out[length] = out.get(length, 0) + 1
            total -= length
    return out


def plan_sequences(histogram: dict[int, int], size: int) -> np.ndarray:
    """Slots for every piece, by length and rank: rows (length, first rank, first sequence, times, offset).

    From its first rank on, ``times`` pieces of that length at a time go to one sequence after the other, side by side
    from the offset on.
    """
    left = {length: n for length, n in sorted(histogram.items(), reverse=True) if n}
    ranks, sequence, rows = dict.fromkeys(left, 0), 0, []
    while left:
        largest = next(iter(left))
        lengths = list(left)
        counts = [left[x] - (x == largest) for x in lengths]
        chosen = fullest(lengths, counts, size - largest)
        chosen[largest] = chosen.get(largest, 0) + 1
        repeats, offset = min(left[x] // n for x, n in chosen.items()), 0
        for length, n in chosen.items():
            rows.append((length, ranks[length], sequence, n, offset))
            offset += length * n
            ranks[length] += n * repeats
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize whole texts and place them in as few sequences of up to ``size`` ids as the rule finds.

    Needs doc_id and text; other columns are ignored. Each document's ids end with ``end_id``; a null text has only
    that. Only documents longer than ``size`` are cut, every ``size`` ids. Returns a row per piece: doc_id, piece (from
    0), start (its document's ids before it), length, ids, sequence_id and offset (its place there; sequences have no gaps,
    so a sequence is its pieces' ids in the order of their offsets). Rows with equal doc_ids are packed each on its own.
    """
    tokenizer = DocumentTokenizer.from_file(tokenizer_path, end_id)
    # Ids travel as bytes of the narrowest type, which Spark stores and shuffles faster than arrays.
    narrow = tokenizer.id_type()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                ids, first = tokenizer.encode(texts)
                pieces = -(-np.diff(first) // size)
                row = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = first[row] + piece * size
                cuts = np.append(begin, len(ids))
                parts = [None, pa.py_buffer((cuts * narrow.itemsize).astype(np.int32)), pa.py_buffer(ids.astype(narrow))]
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(row + texts.first_row)), pa.array(piece), pa.array(piece * size),
                        pa.array(np.diff(cuts)), pa.Array.from_buffers(pa.binary(), len(row), parts),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    pieces = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece long, start long, length long, ids binary"
    )
    pieces = pieces.withColumns({"row": F.monotonically_increasing_id(), "hash": F.xxhash64("doc_id", "piece", "ids")})
    pieces = written(pieces.withColumn("salt", F.pmod("hash", F.lit(SALTS))), "pieces")
    # At most size x SALTS rows, whatever the number of documents.
    counts = written(pieces.groupBy("length", "salt").count(), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = plan_sequences(histogram, size)

    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "hash")
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    ranked = pieces.drop("ids").withColumn("rank", F.row_number().over(within) - 1).join(shifts, ["length", "salt"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            length, rank = np.asarray(batch.column("length")), np.asarray(batch.column("rank"))
            _, first, sequence, times, offset = slots[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            turn, side = np.divmod(rank - first, times)
            yield pa.record_batch(
                [batch.column("row"), pa.array(sequence + turn), pa.array(offset + side * length)],
                ["row", "sequence_id", "offset"],
            )

    places = ranked.select("row", "length", (F.col("rank") + F.col("shift")).alias("rank")).mapInArrow(
        place, "row long, sequence_id long, offset long"
    )

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            i = batch.schema.get_field_index("ids")
            column = batch.column(i).cast(pa.large_binary())
            _, offsets, data = column.buffers()
            offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
            ids = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(narrow)
            yield batch.set_column(i, "ids", list_column(ids.astype(np.int32), (offsets - offsets[0]) // narrow.itemsize, pa.int32()))

    return pieces.join(places, "row").select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset").mapInArrow(
        widen, "doc_id long, piece long, start long, length long, ids array<int>, sequence_id long, offset long"
    )
