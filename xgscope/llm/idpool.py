"""Token ids of whole texts, with each distinct word tokenized once per worker.

Words make up most of a tokenizer's work and repeat all the time. Where a tokenizer
treats the spans of a text separately, their ids can be looked up by the spans' hashes
and put together with array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

from xgscope.llm.textarrays import span_hashes

#: Remembered spans and ids, after which a worker starts afresh; together up to some 100 MB.
MAX_SPANS, MAX_IDS = 2_000_000, 10_000_000

_POOLS: dict[object, IdPool] = {}


class IdPool:
    """Ids of the spans seen so far, by hash. ``encode`` gives new spans' ids end to end, and each span's number of ids."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode_new = encode
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the UTF-8 spans start:end, end to end, and each span's number of ids."""
        hashes, first, inverse = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.known) > MAX_SPANS or self.used > MAX_IDS:
            self._clear()
        at = np.searchsorted(self.known, hashes)
        missing = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        missing[inside] = self.known[at[inside]] != hashes[inside]
        if missing.any():
            self._add(data, hashes[missing], start[first[missing]], end[first[missing]], at[missing])
            at = np.searchsorted(self.known, hashes)
        at = at[inverse]
        count = self.count[at]
        return self.ids[ranges(self.start[at], count)], count

    def _add(self, data: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray) -> None:
        ids, count = self.encode_new([data[a:b].tobytes().decode() for a, b in zip(start.tolist(), end.tolist(), strict=True)])
        need = self.used + len(ids)
        if need > len(self.ids):
            self.ids = np.append(self.ids[: self.used], np.zeros(need, np.uint32))
        self.ids[self.used : need] = ids
        self.known = np.insert(self.known, at, hashes)
        self.start = np.insert(self.start, at, self.used + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.used = need


def end_to_end(found: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array, and each list's length."""
    parts = [np.array(ids, np.uint32) for ids in found]
    return np.concatenate(parts), np.array([len(x) for x in parts])


def shared_pool(key: object, make: Callable[[], IdPool]) -> IdPool:
    """This worker's pool for a tokenizer; workers serve many tasks and keep it."""
    if key not in _POOLS:
        _POOLS[key] = make()
    return _POOLS[key]


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers start:start + count of every entry, end to end."""
    out = np.cumsum(count)
    total = int(out[-1]) if len(out) else 0
    return np.arange(total) + np.repeat(start - (out - count), count)
