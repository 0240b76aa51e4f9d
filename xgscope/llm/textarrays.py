"""Whole texts as NumPy arrays: words, word hashes and rolling window hashes.

Tasks get documents as Arrow batches. Here a batch's UTF-8 bytes become flat
arrays, so that splitting into words and hashing every window takes a few array
operations a batch instead of Python steps a word. Hashes have 64 bits and are the
same in every task.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once, which bounds a task's memory; one longer text is taken whole.
CHUNK_BYTES = 2 << 20
#: The characters that end a word: the space and the controls 9 to 13.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_MASK = (1 << 64) - 1
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, kept as far as they were asked for."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (_geometric(b, n) for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


def _geometric(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_WORD_POWERS = _Powers(_WORD_BASE)
_FACTORS = [mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE)) | np.uint64(1)]


def _place_factors(n: int) -> np.ndarray:
    """A factor for each place of spans of up to ``n`` bytes, kept as far as they were asked for."""
    if len(_FACTORS[0]) < n:
        _FACTORS[0] = mix(np.arange(1, 2 * n + 1, dtype=np.uint64) * np.uint64(_BYTE_BASE)) | np.uint64(1)
    return _FACTORS[0]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_WORD_BASE))
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def byte_set(chars: bytes) -> np.ndarray:
    """A 256-entry truth table of the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_IS_SPACE = byte_set(SPACES)
# The GNU C library has it; elsewhere freed memory stays with the worker.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Return freed memory to the system.

    Python workers outlive their tasks and share an executor's memory, so what one keeps is missing to all others.
    """
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


@dataclass
class Texts:
    """Consecutive texts: their UTF-8 bytes and, for text i, the span offsets[i]:offsets[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def raw(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column, some megabytes at a time; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, "right")) - 1)
        low = offsets[at]
        yield Texts(data[low : offsets[end]], offsets[at : end + 1] - low, at)
        at = end
    release_memory()


def field(rows: pa.StructArray, name: str) -> pa.Array:
    """A column of the rows that a struct column holds."""
    return rows.flatten()[rows.type.get_field_index(name)]


@dataclass
class Words:
    """Words of some texts: byte spans start:end, and for text i the words first[i]:first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def split_words(texts: Texts, outside: np.ndarray = _IS_SPACE) -> Words:
    """Maximal runs of bytes that are not in the truth table ``outside``, never across two texts."""
    inside = ~outside[texts.data]
    n = len(inside)
    if not n:
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, np.zeros(len(texts) + 1, np.int64))
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[0] = after[-1] = False
    before[1:], after[:-1] = inside[:-1], inside[1:]
    borders = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    before[borders] = False
    after[borders - 1] = False
    start = np.flatnonzero(inside & ~before)
    return Words(start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, texts.offsets))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash the byte spans start:end (ascending, not overlapping); ``lower`` reads A-Z as a-z.

    Every place in a span has a random factor of its own. Powers of one base would not do: modulo 2**64
    there are long words, built from two letters, that any base takes for equal.
    """
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        stop = max(at + 1, int(np.searchsorted(end, low + CHUNK_BYTES, "right")))
        s, e = (start[at:stop] - low).astype(np.int32), (end[at:stop] - low).astype(np.int32)
        n, longest = int(e[-1]), int((e - s).max(initial=1))
        place = np.arange(n, dtype=np.int32) - np.repeat(s, np.diff(s, append=np.int32(n)))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[low : low + n]] * _place_factors(longest).take(place, mode="clip"), out=sums[1:])
        out[at:stop] = sums[e] - sums[s] + (e - s).astype(np.uint64)
        at = stop
    return mix(out)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rolling (Rabin-Karp) hash of every ``width`` consecutive word hashes, from each start on."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _WORD_POWERS.get(len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up, out=sums[1:])
    return mix((sums[width:] - sums[:n]) * down[:n] + np.uint64(width))


def window_starts(words: Words, width: int) -> np.ndarray:
    """The words at which a window of ``width`` words starts that stays inside one text."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    last = np.repeat(words.first[1:] - width, words.counts())[:n]
    return np.flatnonzero(np.arange(n) <= last)


def hash_ranges(ordered: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal sorted hashes to equal ranges of hash values.

    Returns the numbers of the ranges that have any, and where each one's hashes begin, with the whole number at the end.
    """
    owner = np.minimum(ordered // np.uint64(((1 << 64) - 1) // ranges), np.uint64(ranges - 1))
    numbers, first = np.unique(owner, return_index=True)
    return numbers.astype(np.int64), np.append(first, len(ordered))


def list_column(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column of flat values cut at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
