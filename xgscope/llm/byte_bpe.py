"""Byte-level BPE encoding and decoding from a table of merge ranks.

Merging the pair with the lowest rank first needs a queue. Here each merge rank has a
bucket of positions, and a bitmap of three levels tells which buckets hold any, so the
next rank is found with three find-first-set steps. Tokens form a linked list; entries
whose tokens were merged meanwhile are stale and skipped. The work for one piece of text
thus grows almost in proportion to its length, also if it is very long.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xgscope.llm.idpool import IdPool, end_to_end, ranges, shared_pool
from xgscope.llm.textarrays import SPACES, Texts, byte_set, list_column, text_chunks

#: How the rank table's vocabulary splits text into pieces that are encoded on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in UTF-8 beyond the space and the controls 9 to 13.
_RARE_SPACE = re.compile(
    rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)
_IS_SPACE = byte_set(SPACES)


class RankQueue:
    """Positions by merge rank; the lowest rank comes first, within it the leftmost position.

    A rank's three digits in base 64 are its places in the bitmaps of the three levels.
    """

    __slots__ = ("buckets", "low", "middle", "top")

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.top, self.middle, self.low = 0, {}, {}

    def push(self, rank: int, position: int) -> None:
        if bucket := self.buckets.get(rank):
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        b = rank >> 6
        if bits := self.low.get(b):
            self.low[b] = bits | 1 << (rank & 63)
            return
        self.low[b] = 1 << (rank & 63)
        a = b >> 6
        self.middle[a] = self.middle.get(a, 0) | 1 << (b & 63)
        self.top |= 1 << a

    def pop(self) -> tuple[int, int]:
        """The next rank and position; the queue must not be empty (top is 0 then)."""
        top, middle, low = self.top, self.middle, self.low
        a = (top & -top).bit_length() - 1
        bits = middle[a]
        b = a << 6 | (bits & -bits).bit_length() - 1
        bits = low[b]
        rank = b << 6 | (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        low[b] = bits & bits - 1
        if not low[b]:
            middle[a] &= middle[a] - 1
            if not middle[a]:
                self.top = top & top - 1
        return rank, bucket.pop()


class ByteBPE:
    """Encoder and decoder of one rank table (token bytes to id, which is also the merge rank)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.length = np.fromiter(map(len, tokens), np.int64)
        self.start = np.cumsum(self.length) - self.length

    @classmethod
    def from_text(cls, table: bytes) -> ByteBPE:
        """Read a .tiktoken table: lines of a token in base64 and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())})

    def encode(self, text: str) -> list[int]:
        """Ids of a text: each match of the split pattern is encoded on its own."""
        pieces = self.split(text)
        if len(pieces) == 1:
            return self.encode_piece(pieces[0].encode())
        return [i for piece in pieces for i in self.encode_piece(piece.encode())]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The ids' bytes, end to end."""
        return self.bytes[ranges(self.start[ids], self.length[ids])]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Merge the bytes of one piece, always the pair of the lowest rank, the leftmost first."""
        ranks = self.ranks
        if (whole := ranks.get(piece)) is not None:
            return [whole]
        n, rank_of = len(piece), ranks.get
        # The token at i ends where the next one begins, at after[i]; pair[i] is the rank at which the two merge.
        after, before = list(range(1, n + 2)), list(range(-1, n))
        pair = [rank_of(piece[i : i + 2]) for i in range(n - 1)]
        pair += (None, None)
        queue = RankQueue()
        push, pop = queue.push, queue.pop
        for i, rank in enumerate(pair):
            if rank is not None:
                push(rank, i)
        while queue.top:
            rank, i = pop()
            if pair[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            pair[gone] = pair[i] = None
            before[end] = i
            if end < n and (new := rank_of(piece[i : after[end]])) is not None:
                pair[i] = new
                push(new, i)
            if (left := before[i]) >= 0:
                new = pair[left] = rank_of(piece[left:end])
                if new is not None:
                    push(new, left)
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : after[i]]])
            i = after[i]
        return out


def _spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of white space and the word after it, and each text's first span.

    No match of the split pattern goes from a word on into white space, so such spans can be encoded on their own. A
    text with rare kinds of white space stays one span.
    """
    space = _IS_SPACE[texts.data]
    begins = np.append(False, space[1:] & ~space[:-1]) if len(space) else space
    rare = np.fromiter((m.start() for m in _RARE_SPACE.finditer(texts.data)), np.int64)
    for i in np.unique(np.searchsorted(texts.offsets, rare, "right") - 1):
        begins[texts.offsets[i] : texts.offsets[i + 1]] = False
    begins[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    start = np.flatnonzero(begins)
    return start, np.append(start[1:], len(space))[: len(start)], np.searchsorted(start, texts.offsets)


@lru_cache(maxsize=2)
def _codec(table: bytes) -> ByteBPE:
    """This worker's encoder and decoder for a .tiktoken table."""
    return ByteBPE.from_text(table)


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text.

    Needs doc_id and text; other columns are ignored. ``ranks_path`` is a .tiktoken file
    that the caller can read; tasks get its contents. Returns a row per input row: doc_id
    and ids. Null texts count as empty ones, which have no ids. Texts are pieced by
    SPLIT_PATTERN; there are no special tokens.
    """
    with open(ranks_path, "rb") as file:
        table = file.read()
    key = sha256(table).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _codec(table)
        pool = shared_pool(key, lambda: IdPool(lambda spans: end_to_end(map(bpe.encode, spans))))
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                start, end, first = _spans(texts)
                ids, count = pool.encode(texts.data, start, end)
                first = np.append(0, np.cumsum(count))[first]
                yield pa.record_batch(
                    [batch.column(0).slice(texts.first_row, len(texts)), list_column(ids.astype(np.int32), first, pa.int32())],
                    ["doc_id", "ids"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add the column text, decoded from the column ids; null ids give an empty text.

    ``ranks_path`` is the .tiktoken file that the ids are from. Ids that end within a
    character give a text that ends with a part of its bytes.
    """
    with open(ranks_path, "rb") as file:
        table = file.read()

    def decode(ids: pa.Array) -> pa.Array:
        bpe, values = _codec(table), np.asarray(ids.values)
        return pa.array([bpe.decode(values[a:b]).tobytes() for a, b in pairwise(ids.offsets.to_pylist())], pa.binary())

    return encoded.withColumn("text", F.arrow_udf(decode, "binary")("ids").cast("string"))
