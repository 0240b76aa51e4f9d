"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only whole documents have labels. Every passage is
encoded; a gated attention network, learned from the documents' labels, weighs the
passages; and the weighted representation of the document gives its score. So a page with
one telling part is judged by that part, however long the rest is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from xgscope.llm.textarrays import Texts, byte_set, field, mix, span_hashes, split_words, text_chunks

PASSAGE_WORDS = 64
#: Hash buckets of a passage's words.
BUCKETS = 256
#: Kinds of characters whose shares describe a passage.
KINDS = [byte_set(x) for x in (
    bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b"!?", b".,;:'\"()-", b"#*$%&|<>", b"/\\@_=+~^`[]{}",
    bytes(range(128, 256)),
)]
FEATURES = len(KINDS) + 4 + BUCKETS


@dataclass
class QualityModel:
    """Weights of the passage encoder, the attention network and the scoring layer."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, passages: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of quality label 1 for each document; its passages begin at ``first``."""
        return _forward(self.weights, (passages - self.centre) / self.scale, first)["score"]


def passage_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A row of numbers for each passage, and each text's first row; a wordless text has one row of zeros."""
    words = split_words(texts)
    counts = words.counts()
    per_text = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.cumsum(per_text) - per_text
    owner = words.text_of()
    row = first[owner] + (np.arange(len(words)) - words.first[owner]) // PASSAGE_WORDS
    n = int(per_text.sum())
    size = np.bincount(row, minlength=n)
    add = lambda x: np.bincount(row, x, n)
    length = words.end - words.start
    chars, out = np.maximum(1, add(length)), np.zeros((n, FEATURES), np.float32)
    for k, kind in enumerate(KINDS):
        sums = np.append(0, np.cumsum(kind[texts.data], dtype=np.int32))
        out[:, k] = add(sums[words.end] - sums[words.start]) / chars
    hashes, divisor = span_hashes(texts.data, words.start, words.end), np.maximum(1, size)
    again = np.zeros(len(words), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    distinct = np.unique(mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    out[:, len(KINDS)] = add(length) / divisor / 10
    out[:, len(KINDS) + 1] = add(again) / divisor
    out[:, len(KINDS) + 2] = np.bincount(row[distinct], minlength=n) / divisor
    out[:, len(KINDS) + 3] = size / PASSAGE_WORDS
    bucket = row * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64)
    out[:, -BUCKETS:] = np.sqrt(np.bincount(bucket, minlength=n * BUCKETS).reshape(n, BUCKETS) / divisor[:, None])
    return out, first


def fit_quality(documents: DataFrame, labels: DataFrame, max_documents: int = 4000, seed: int = 7) -> QualityModel:
    """Learn from labelled documents.

    ``documents`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1); other columns are ignored. Rows whose
    quality is another value or null, and doc_ids labelled both ways, don't count. The model is fitted on all passages
    of at most ``max_documents`` labelled documents, chosen by a hash of the doc_id; rows that repeat a doc_id count
    one by one, up to twice that number. Without any label every text scores 0.5.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("other")
    ).where("quality = other")
    chosen = labels.select(F.col("doc_id").cast("long").alias("id"), F.col("quality").cast("int")).orderBy(F.xxhash64("doc_id")).limit(max_documents)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(0)):
                rows, first = passage_features(texts)
                bags = [bag.astype(np.float16).tobytes() for bag in np.split(rows, first[1:])]
                part = batch.slice(texts.first_row, len(texts))
                yield pa.record_batch([part.column(1), part.column(2), pa.array(bags, pa.binary())], ["id", "quality", "bag"])

    texts = documents.select("doc_id", "text")
    sample = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("text", "id", "quality")
    found = sample.mapInArrow(describe, "id long, quality int, bag binary").orderBy("id", "bag").limit(2 * max_documents).collect()
    if not found:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), _start(np.random.default_rng(seed), 0.0))
    bags = [np.frombuffer(r["bag"], np.float16).reshape(-1, FEATURES).astype(np.float32) for r in found]
    return _train(bags, np.array([r["quality"] for r in found], np.float32), seed)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text; returns row (the input row, as a struct of all its columns) and score.

    Needs a column text. The score is the probability of quality label 1, from the text alone; null, empty and wordless
    texts get one, too.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(field(batch.column(0), "text")):
                scores = model.score(*passage_features(texts)).astype(float)
                yield pa.record_batch([batch.column(0).slice(texts.first_row, len(texts)), pa.array(scores)], ["row", "score"])

    rows = documents.select(F.struct("*").alias("row"))
    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("score", DoubleType())]))


def _start(rng: np.random.Generator, bias: float, width: int = 24, attention: int = 12) -> dict[str, np.ndarray]:
    shapes = {"encode": (FEATURES, width), "tanh": (width, attention), "gate": (width, attention), "attend": (attention,)}
    weights = {k: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for k, shape in shapes.items()}
    return weights | {"out": np.zeros(width, np.float32), "bias": np.full(1, bias, np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _forward(w: dict[str, np.ndarray], rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Encode passages, weigh them within their documents by gated attention, and score the weighted sums."""
    bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rows))))
    code = np.tanh(rows.astype(np.float32) @ w["encode"])
    shape, gate = np.tanh(code @ w["tanh"]), _sigmoid(code @ w["gate"])
    raw = (shape * gate) @ w["attend"]
    share = np.exp(raw - np.maximum.reduceat(raw, first)[bag])
    share /= np.add.reduceat(share, first)[bag]
    pooled = np.add.reduceat(share[:, None] * code, first)
    score = _sigmoid(pooled @ w["out"] + w["bias"])
    return {"bag": bag, "code": code, "shape": shape, "gate": gate, "share": share, "pooled": pooled, "score": score}


def _gradients(w: dict[str, np.ndarray], rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss."""
    f = _forward(w, rows, first)
    off = (f["score"] - labels) / len(labels)
    to_pooled = (off[:, None] * w["out"])[f["bag"]]
    to_share = (to_pooled * f["code"]).sum(axis=1)
    to_raw = f["share"] * (to_share - np.add.reduceat(f["share"] * to_share, first)[f["bag"]])
    to_product = to_raw[:, None] * w["attend"]
    to_tanh = to_product * f["gate"] * (1 - f["shape"] ** 2)
    to_gate = to_product * f["shape"] * f["gate"] * (1 - f["gate"])
    to_code = f["share"][:, None] * to_pooled + to_tanh @ w["tanh"].T + to_gate @ w["gate"].T
    return {
        "encode": rows.T @ (to_code * (1 - f["code"] ** 2)), "tanh": f["code"].T @ to_tanh, "gate": f["code"].T @ to_gate,
        "attend": (f["shape"] * f["gate"]).T @ to_raw, "out": f["pooled"].T @ off, "bias": off.sum(keepdims=True),
    }


def _train(bags: list[np.ndarray], labels: np.ndarray, seed: int, epochs: int = 30, batch: int = 128) -> QualityModel:
    """Adam on small batches, with a decay that keeps the weights of rare word buckets small."""
    rng, rows = np.random.default_rng(seed), np.concatenate(bags)
    model = QualityModel(rows.mean(axis=0), rows.std(axis=0) + 0.02, {})
    bags = [(b - model.centre) / model.scale for b in bags]
    good = labels.mean().clip(0.01, 0.99)
    w = _start(rng, float(np.log(good / (1 - good))))
    mean, square, step = {k: 0 * x for k, x in w.items()}, {k: 0 * x for k, x in w.items()}, 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for part in np.split(order, range(batch, len(order), batch)):
            chosen = [bags[i] for i in part]
            first = np.cumsum([0, *map(len, chosen[:-1])])
            step += 1
            for k, g in _gradients(w, np.concatenate(chosen), first, labels[part]).items():
                g = g + 1e-3 * w[k] * (k != "bias")
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                w[k] = (w[k] - 0.003 * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    model.weights = w
    return model
