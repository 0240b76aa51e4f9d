"""Token files: one long id array, with Elias-Fano encoded document boundaries.

A file holds the ids of consecutive documents without gaps. Where each document begins
is a rising sequence, and so are the documents' numbers in ascending order; Elias-Fano
coding stores a rising sequence in about two bits an entry more than its low bits, and
sampled positions of its set bits return any single entry without decoding the rest.

Layout, little-endian: the magic TOKF0001; six unsigned 64-bit numbers (documents, ids,
documents without a number, bytes an id, bytes of the two sequences); the sequence of
document numbers; the sequence of boundaries; the ids.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xgscope.llm.storage import file_folder, open_folder, written
from xgscope.llm.textarrays import list_column, text_chunks
from xgscope.llm.wordtokens import DocumentTokenizer

MAGIC = b"TOKF0001"
_HEAD = struct.Struct("<6Q")
_SEQUENCE = struct.Struct("<qQQ")
#: Every so many set bits of a sequence's upper part, the place of one is kept.
SAMPLE = 256


class EliasFano:
    """A rising sequence of 64-bit integers in near-minimal space."""

    def __init__(self, base: int, n: int, low_bits: int, samples: np.ndarray, high: np.ndarray, low: np.ndarray):
        self.base, self.n, self.low_bits, self.samples, self.high, self.low = base, n, low_bits, samples, high, low

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        base = int(values[0]) if n else 0
        steps = values.astype(np.int64).view(np.uint64) - np.uint64(base & (1 << 64) - 1)
        top = int(steps[-1]) if n else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        ones = (steps >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros((int(ones[-1]) + 1) if n else 0, np.uint8)
        bits[ones] = 1
        low = (steps[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        pack = lambda b: np.packbits(b.astype(np.uint8), bitorder="little")
        return cls(base, n, low_bits, ones[::SAMPLE].astype("<u4"), pack(bits), pack(low.ravel()))

    def select(self, i: int) -> int:
        """Entry i, found from the nearest sampled bit before it."""
        at, ones = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at >> 3
        bits = int(self.high[byte]) >> (at & 7) << (at & 7)
        while (here := bits.bit_count()) <= ones:
            ones -= here
            byte += 1
            bits = int(self.high[byte])
        for _ in range(ones):
            bits &= bits - 1
        upper = (byte << 3) + (bits & -bits).bit_length() - 1 - i
        first = i * self.low_bits
        chunk = int.from_bytes(self.low[first >> 3 : (first + self.low_bits + 7) >> 3].tobytes(), "little")
        lower = chunk >> (first & 7) & (1 << self.low_bits) - 1
        return self.base + (upper << self.low_bits | lower)

    def all(self) -> np.ndarray:
        upper = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        low = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        lower = (low.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        steps = (upper.astype(np.uint64) << np.uint64(self.low_bits)) + lower
        return (steps + np.uint64(self.base & (1 << 64) - 1)).view(np.int64)

    def tobytes(self) -> bytes:
        return _SEQUENCE.pack(self.base, self.n, self.low_bits) + b"".join(
            x.tobytes() for x in (self.samples, self.high, self.low)
        )

    @classmethod
    def frombytes(cls, data: bytes) -> EliasFano:
        base, n, low_bits = _SEQUENCE.unpack_from(data)
        samples = np.frombuffer(data, "<u4", -(-n // SAMPLE), _SEQUENCE.size)
        rest = np.frombuffer(data, np.uint8, offset=_SEQUENCE.size + samples.nbytes)
        low = (n * low_bits + 7) // 8
        return cls(base, n, low_bits, samples, rest[: len(rest) - low], rest[len(rest) - low :])


class TokenFile:
    """Reads a token file from an open, seekable binary file."""

    def __init__(self, file):
        self.file = file
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a token file")
        self.documents, self.tokens, self.unnumbered, self.width, numbers, bounds = _HEAD.unpack(file.read(_HEAD.size))
        self.numbers, self.bounds = EliasFano.frombytes(file.read(numbers)), EliasFano.frombytes(file.read(bounds))
        self.ids_at = len(MAGIC) + _HEAD.size + numbers + bounds

    def ids(self, low: int, high: int) -> np.ndarray:
        """The ids low:high of the file's array."""
        self.file.seek(self.ids_at + low * self.width)
        return np.frombuffer(self.file.read((high - low) * self.width), f"<u{self.width}").astype("<u4")

    def document(self, i: int) -> np.ndarray:
        """The ids of the file's document i; only these are read."""
        return self.ids(self.bounds.select(i), self.bounds.select(i + 1))


def pack_documents(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """A token file of documents in ascending order of doc_id, nulls first."""
    width = 4 if any(x.dtype.itemsize > 2 for x in ids) else 2
    numbered = np.array([d for d in doc_ids if d is not None], np.int64)
    numbers = EliasFano.encode(numbered).tobytes()
    bounds = np.append(0, np.cumsum([len(x) for x in ids], dtype=np.int64)).astype(np.int64)
    packed = EliasFano.encode(bounds).tobytes()
    head = _HEAD.pack(len(ids), int(bounds[-1]), len(ids) - len(numbered), width, len(numbers), len(packed))
    return b"".join([MAGIC, head, numbers, packed, *(x.astype(f"<u{width}").tobytes() for x in ids)])


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int = 1, file_tokens: int = 32_000_000) -> DataFrame:
    """Tokenize whole texts and write them in ascending doc_id order; returns a row a file.

    Needs doc_id and text; other columns are ignored. Each document's ids end with
    ``end_id``; a null text has only that. Null doc_ids come first; rows with equal doc_ids
    follow each other in any order. Rows: path, place (a pair that orders the files),
    documents, tokens. A task that is run again writes new files, and only the files named
    here count.
    """
    tokenizer = DocumentTokenizer.from_file(tokenizer_path, end_id)
    folder = file_folder(documents.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        store.create_dir(base)
        place, doc_ids, ids, tokens, number = TaskContext.get().partitionId(), [], [], 0, 0

        def close() -> pa.RecordBatch:
            path = f"{base}/{uuid4().hex}.tok"
            with store.open_output_stream(path, compression=None) as file:
                file.write(pack_documents(doc_ids, ids))
            row = {"path": path, "place": {"task": place, "file": number}, "documents": len(ids), "tokens": tokens}
            return pa.RecordBatch.from_pylist([row], _FILES)

        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                found, first = tokenizer.encode(texts)
                doc_ids += batch.column(0).slice(texts.first_row, len(texts)).to_pylist()
                ids += np.split(found.astype(np.uint16 if found.max() < 1 << 16 else np.uint32), first[1:-1])
                tokens += len(found)
                if tokens >= file_tokens:
                    yield close()
                    doc_ids, ids, tokens, number = [], [], 0, number + 1
        if ids:
            yield close()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(
        ordered.mapInArrow(write, "path string, place struct<task:int,file:int>, documents long, tokens long"), "token-file-list"
    ).withColumn("folder", F.lit(folder))


_FILES = pa.schema([
    ("path", pa.string()), ("place", pa.struct([("task", pa.int32()), ("file", pa.int32())])),
    ("documents", pa.int64()), ("tokens", pa.int64()),
])


def read_token_files(files: DataFrame) -> DataFrame:
    """Read files that write_token_files lists: a row per document.

    Returns doc_id, start (ids of all documents before it) and ids, with the end id. For single
    documents, open a file as TokenFile.
    """
    count = files.count()
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("folder", "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, _ = open_folder(row["folder"])
            with store.open_input_file(row["path"]) as raw:
                file = TokenFile(raw)
                bounds = file.bounds.all()
                doc_ids = [None] * file.unnumbered + file.numbers.all().tolist()
                at = 0
                while at < file.documents:
                    end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + (1 << 20), "right")) - 1)
                    ids = file.ids(bounds[at], bounds[end])
                    yield pa.record_batch(
                        [pa.array(doc_ids[at:end], pa.int64()), pa.array(bounds[at:end] + row["start"]), list_column(ids.view(np.int32), bounds[at : end + 1] - bounds[at], pa.int32())],
                        ["doc_id", "start", "ids"],
                    )
                    at = end

    return placed.repartition(max(1, count)).mapInArrow(read, "doc_id long, start long, ids array<int>")
