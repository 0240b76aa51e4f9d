"""Ids of whole documents by a tokenizers-library vocabulary that drops white space."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

from xgscope.llm.idpool import IdPool, shared_pool
from xgscope.llm.textarrays import Texts, split_words

#: Words that the tokenizer gets in one call.
CALL_WORDS = 100


def encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' ids end to end, and each word's number of ids."""
    ids, counts = [], []
    for i in range(0, len(words), CALL_WORDS):
        part = words[i : i + CALL_WORDS]
        found = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
        ids.append(np.array(found.ids, np.uint32))
        counts.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
    return np.concatenate(ids), np.concatenate(counts)


class DocumentTokenizer:
    """Encodes texts word by word; each document ends with ``end_id``.

    The tokenizer must split at white space and drop it, as word-level BPE vocabularies do: then a text's ids are its
    words' ids in a row. ``definition`` is the tokenizer's JSON file's text, so that tasks need no file.
    """

    def __init__(self, definition: str, end_id: int = 1):
        self.definition, self.end_id = definition, end_id
        self.key = sha256(definition.encode()).hexdigest()

    @classmethod
    def from_file(cls, path: str, end_id: int = 1) -> DocumentTokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), end_id)

    def id_type(self) -> np.dtype:
        """The narrowest unsigned type that holds every id."""
        return np.min_scalar_type(max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()))

    def _pool(self) -> IdPool:
        tokenizer = Tokenizer.from_str(self.definition)
        return IdPool(lambda words: encode_words(tokenizer, words))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids (unsigned 32-bit) end to end, and where each text's begin, with the whole number at the end."""
        words = split_words(texts)
        ids, count = shared_pool(self.key, self._pool).encode(texts.data, words.start, words.end)
        first = np.append(0, np.cumsum(count))[words.first]
        out = np.full(len(ids) + len(texts), self.end_id, np.uint32)
        own = np.ones(len(out), bool)
        own[first[1:] + np.arange(len(texts))] = False
        out[own] = ids
        return out, first + np.arange(len(texts) + 1)
