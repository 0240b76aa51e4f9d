"""Document quality from many weak rules whose accuracies are estimated, not set.

Each rule looks at one figure of a document and votes good or bad, or abstains. No rule
decides alone: expectation-maximisation over all documents' votes estimates how often
each rule votes each way on good and on bad documents, and a document's posterior
probability of being good replaces passing every rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from xgscope.llm.textarrays import (
    Texts, byte_set, field, mix, span_hashes, split_words, text_chunks, window_hashes, window_starts,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Each rule: a name, its figure, and from which value on it votes bad and up to which it votes good.
RULES = {
    "symbols": ("100 * n_symbols / word_chars", 5.0, 1.0),
    "marked_words": ("100 * n_marked_words / n_words", 20.0, 5.0),
    "capitals": ("100 * n_capitals / word_chars", 30.0, 10.0),
    "shouting": ("100 * n_shouts / n_words", 20.0, 5.0),
    "repeats": ("100 * n_repeat_words / n_words", 40.0, 20.0),
    "same_word_again": ("100 * n_echoes / n_words", 20.0, 5.0),
    "repeated_lines": ("100 * n_dup_lines / n_lines", 50.0, 25.0),
}
FIGURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_marked_words", "n_shouts", "n_echoes",
)
BAD, ABSTAIN, GOOD = 0, 1, 2


def judge_documents(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Measure every text, take the rules' votes and return a verdict for each row.

    Needs a column text. Words end at the space and the controls 9 to 13. Returns row (the
    input row, as a struct of all its columns), the figures n_words, word_chars, n_symbols,
    n_dup_lines and n_repeat_words, base_failed (fewer than 50 words, or over half of them
    in repeated three-word windows), kept (false where base_failed, else whether the
    posterior reaches ``threshold``) and posterior. Null and empty texts have zero words and
    so fail; a rule whose divisor is zero abstains; repeated rows get equal verdicts.
    """
    # At most three votes a rule: a few thousand patterns, however many documents there are.
    votes = _voted(documents.select("text")).groupBy("votes").count().collect()
    quality = posteriors({r["votes"]: r["count"] for r in votes})
    quality = documents.sparkSession.createDataFrame(list(quality.items()), "votes string, posterior double")
    base_failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return _voted(documents).join(F.broadcast(quality), "votes").withColumn("base_failed", F.expr(base_failed)).select(
        "row", *FIGURES[:5], "base_failed",
        (~F.col("base_failed") & (F.col("posterior") >= threshold)).alias("kept"), "posterior",
    )


def _voted(documents: DataFrame) -> DataFrame:
    """Each row with its figures and the rules' votes, one character a rule."""
    rows = documents.select(F.struct("*").alias("row"))
    kinds = [*rows.schema.fields, *(StructField(name, LongType()) for name in FIGURES)]
    votes = F.concat(*[_vote(*rule).cast("string") for rule in RULES.values()])
    return rows.mapInArrow(_measure, StructType(kinds)).withColumn("votes", votes)


def _vote(figure: str, bad_from: float, good_to: float) -> F.Column:
    share = F.expr(figure.replace("/", "/ nullif(") + ", 0)")
    return F.when(share >= bad_from, BAD).when(share <= good_to, GOOD).otherwise(ABSTAIN)


def posteriors(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability of being good for each vote pattern, by expectation-maximisation.

    Rules count as independent given the quality, and abstaining says nothing. The start
    calls a pattern bad that has any bad vote. Small prior counts, in proportion to the
    corpus, say that a bad vote on a good document is rare; they keep rules that never fire
    defined.
    """
    if not counts:
        return {}
    patterns = np.array([[int(v) for v in p] for p in counts])
    weight = np.array(list(counts.values()), float)
    weight /= weight.sum()
    chosen = patterns[:, :, None] == np.array([BAD, GOOD])
    prior = {True: np.array([0.0001, 0.01]), False: np.array([0.003, 0.003])}
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        likelihood = {}
        for is_good, share in ((True, good), (False, 1 - good)):
            seen = np.einsum("p,prv->rv", weight * share, chosen) + prior[is_good]
            accuracy = seen / seen.sum(axis=1, keepdims=True)
            odds = (np.log(accuracy)[None] * chosen).sum(axis=(1, 2))
            likelihood[is_good] = odds + np.log(weight @ share + 1e-3)
        after = 1 / (1 + np.exp(np.clip(likelihood[False] - likelihood[True], -500, 500)))
        if np.abs(after - good).max() < 1e-9:
            break
        good = after
    return dict(zip(counts, good.tolist(), strict=True))


_SYMBOLS, _CAPITALS = byte_set(b"#*$%&|<>"), byte_set(bytes(range(65, 91)))
_NEWLINE = byte_set(b"\n")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(field(batch.column(0), "text")):
            figures = text_figures(texts)
            yield pa.record_batch(
                [batch.column(0).slice(texts.first_row, len(texts)), *(pa.array(figures[f], pa.int64()) for f in FIGURES)],
                ["row", *FIGURES],
            )


def text_figures(texts: Texts) -> dict[str, np.ndarray]:
    """The figures that the rules look at, one array entry a text."""
    words = split_words(texts)
    hashes = span_hashes(texts.data, words.start, words.end)
    owner = words.text_of()

    def in_bytes(mask: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(mask))

    def per_text(sums: np.ndarray) -> np.ndarray:
        return sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]

    def per_word(mask: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weights=mask, minlength=len(texts)).astype(np.int64)

    # UTF-8 bytes 128 to 191 continue a character.
    characters = in_bytes((texts.data & 0xC0) != 0x80)
    symbols, capitals = in_bytes(_SYMBOLS[texts.data]), in_bytes(_CAPITALS[texts.data])
    length = characters[words.end] - characters[words.start]
    last = texts.data[words.end - 1] if len(words) else texts.data

    lines = split_words(texts, _NEWLINE)
    holds_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_owner = lines.text_of()[holds_word]
    line_hash = span_hashes(texts.data, lines.start, lines.end)[holds_word]
    n_lines = np.bincount(line_owner, minlength=len(texts))
    _, first = np.unique(_of_text(line_hash, line_owner), return_index=True)
    distinct = np.bincount(line_owner[first], minlength=len(texts))

    starts = window_starts(words, 3)
    windows = _of_text(window_hashes(hashes, 3)[starts], owner[starts])
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    repeated = np.zeros(len(words), bool)
    for step in range(3):
        repeated[starts[again] + step] = True
    echo = np.zeros(len(words), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    return {
        "n_words": words.counts(), "word_chars": per_word(length), "n_symbols": per_text(symbols),
        "n_dup_lines": n_lines - distinct, "n_repeat_words": per_word(repeated), "n_lines": n_lines,
        "n_capitals": per_text(capitals), "n_marked_words": per_word(symbols[words.end] > symbols[words.start]),
        "n_shouts": per_word(last == ord("!")), "n_echoes": per_word(echo),
    }


def _of_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
