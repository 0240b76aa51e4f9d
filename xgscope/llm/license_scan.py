"""Find licence notices: set phrases, and blocks of text that contain a notice's words.

The second part is an exact set-similarity join of text blocks with notice templates. A
block matches a template if it holds at least a given share of the template's distinct
words. Template words are ordered by how often they occur in the whole corpus, rarest
first. A matching block must hold one of the template's first few words in that order
(prefix filter), have enough words (length filter), and have enough of them besides
repeats of the words found so far to still reach the threshold (positional filter). So nearly all
blocks are passed over after looking for rare words only.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xgscope.llm.textarrays import Texts, byte_set, span_hashes, split_words, text_chunks

#: Phrases that name a licence, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Public notices that their licences ask users to copy, a paragraph each, one or more for a label.
TEMPLATES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with"
        " the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed"
        " on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied"
        " warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "This work is licensed under the GNU General Public License",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Lesser General Public License along with this library",
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General"
        " Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
        " disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
        " disclaimer in the documentation and/or other materials provided with the distribution.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES,"
        " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE"
        " DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,"
        " SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR"
        " SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,"
        " WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE"
        " OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ],
    "cc-by": ["This work is licensed under a Creative Commons Attribution International License"],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution ShareAlike International License"],
    "cc-by-nc": ["Licensed under CC BY-NC", "licensed under a Creative Commons Attribution NonCommercial License"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form"
        " or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
}
#: ASCII characters that end a word here: all but letters and digits.
_OUTSIDE = byte_set(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_NEWLINE = byte_set(b"\n")


def scan_licenses(documents: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Licence labels of every whole text.

    Needs doc_id and text; other columns are ignored. A-Z count as a-z, and words are runs
    of ASCII letters, digits and non-ASCII characters. A block is a line, or the lines
    between two blank ones. Returns a row per input row: doc_id, n_words, n_base (places
    where a phrase stands), first_word and last_word (the smallest and largest start of
    one, else null), base_labels (the phrases'), labels (with those of templates of whose
    distinct words a block has the share ``threshold``; both distinct, sorted, joined by
    commas), score (the largest such share, 1 for a phrase, 0 for nothing) and blocks:
    every block that matches a template, with its label, the template's place among the label's,
    the block's first and end word, and the share. Null and empty texts have no words and no labels.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    words = {w for notices in TEMPLATES.values() for n in notices for w in _word_hashes(n)}
    known = np.array(sorted(words), np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(known), np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                hashes = _words(chunk)[1]
                seen += np.bincount(_find(known, hashes), minlength=len(known) + 1)[:-1]
        yield pa.record_batch([pa.array(range(len(known)), pa.int32()), pa.array(seen)], ["word", "n"])

    # One row a template word, however large the corpus is.
    often = {r["word"]: r["n"] for r in texts.select("text").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    templates = []
    for label, notices in TEMPLATES.items():
        for number, notice in enumerate(notices):
            order = sorted(set(_find(known, _word_hashes(notice)).tolist()), key=lambda w: (often.get(w, 0), w))
            templates.append((label, number, order, ceil(threshold * len(order) - 1e-9)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                yield _scan(chunk, known, templates, batch.column(0).slice(chunk.first_row, len(chunk)))

    return texts.mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "blocks array<struct<label: string, template: int, first_word: long, end_word: long, share: double>>",
    )


_BLOCKS = pa.list_(pa.struct([
    ("label", pa.string()), ("template", pa.int32()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("share", pa.float64()),
]))


def _words(texts: Texts):
    words = split_words(texts, _OUTSIDE)
    return words, span_hashes(texts.data, words.start, words.end, lower=True)


def _word_hashes(text: str) -> np.ndarray:
    return _words(next(text_chunks(pa.array([text]))))[1]


def _find(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Each hash's place among the known ones, or their number if it isn't there."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, len(known))


def _most_shared(found: np.ndarray, n_words: int, n_rest: int) -> int:
    """The most distinct template words that a block can hold: those found, and of the ``n_rest`` others one a word left."""
    return len(np.unique(found)) + min(n_rest, n_words - len(found))


def _scan(texts: Texts, known: np.ndarray, templates: list, doc_id: pa.Array) -> pa.RecordBatch:
    words, hashes = _words(texts)
    owner, n = words.text_of(), len(texts)
    # A line between blank ones is a block in both ways, but one match.
    base, matches = [set() for _ in range(n)], [set() for _ in range(n)]
    places = []
    for phrase, label in PHRASES.items():
        want = _word_hashes(phrase)
        at = np.flatnonzero(hashes[: max(0, len(hashes) - len(want) + 1)] == want[0])
        for step in range(1, len(want)):
            at = at[(hashes[at + step] == want[step]) & (owner[at + step] == owner[at])]
        places.append(at)
        for i in np.unique(owner[at]):
            base[i].add(label)
    at = np.concatenate(places)
    n_base = np.bincount(owner[at], minlength=n)
    first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
    np.minimum.at(first, owner[at], at - words.first[owner[at]])
    np.maximum.at(last, owner[at], at - words.first[owner[at]])

    word = _find(known, hashes)
    for begins, ends in _blocks(texts, words):
        for label, number, order, least in templates:
            # Prefix filter: a block that misses all of these can't have enough of the others.
            place = np.full(len(known) + 1, len(order))
            place[order[: len(order) - least + 1]] = range(len(order) - least + 1)
            hits = np.flatnonzero(place[word] < len(order))
            block = np.searchsorted(ends, hits, "right")
            for b in np.unique(block):
                low, high = begins[b], ends[b]
                if high - low < least or _most_shared(word[hits[block == b]], high - low, least - 1) < least:
                    continue
                share = len(set(order).intersection(word[low:high].tolist())) / len(order)
                if share * len(order) >= least - 1e-9:
                    i = owner[low]
                    matches[i].add((label, number, int(low - words.first[i]), int(high - words.first[i]), share))
    none = n_base == 0
    labels = [b | {m[0] for m in found} for b, found in zip(base, matches, strict=True)]
    score = [max((m[-1] for m in found), default=0.0) for found in matches]
    names = [field.name for field in _BLOCKS.value_type]
    blocks = [[dict(zip(names, m, strict=True)) for m in sorted(found)] for found in matches]
    return pa.record_batch(
        [
            doc_id, pa.array(words.counts()), pa.array(n_base), pa.array(first, mask=none), pa.array(last, mask=none),
            pa.array([",".join(sorted(b)) for b in base]), pa.array([",".join(sorted(x)) for x in labels]),
            pa.array(np.where(none, score, 1.0)), pa.array(blocks, _BLOCKS),
        ],
        ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks"],
    )


def _blocks(texts: Texts, words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First and end words of all blocks with a word: of the lines, then of the runs of lines between blank ones."""
    lines = split_words(texts, _NEWLINE)
    low, high = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    yield low[high > low], high[high > low]
    # A run goes on where the next line with a word follows after a single line break in the same text.
    joined = np.zeros(len(lines) + 1, bool)
    joined[1:-1] = (lines.start[1:] == lines.end[:-1] + 1) & (lines.text_of()[1:] == lines.text_of()[:-1]) & (high > low)[1:] & (high > low)[:-1]
    begins, ends = low[~joined[:-1]], high[~joined[1:]]
    yield begins[ends > begins], ends[ends > begins]
