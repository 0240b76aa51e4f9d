"""The corpus operators applied to a folder of tables, with production parameters.

Each function reads the whole Parquet tables that it names from ``tables_dir``.
Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from hashlib import sha256
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xgscope.llm import (
    byte_bpe, importance, license_scan, minhash_dedup, packing, passage_quality, repeated_windows, source_divergence,
    source_mix, token_files, vector_dedup, warc, weak_rules,
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _ids_digest(digest: Callable[[np.ndarray], object], kind: str) -> Column:
    """A digest of the column ids, of each row's as little-endian unsigned 32-bit integers."""

    def digests(ids: pa.Array) -> pa.Array:
        values = np.asarray(ids.values).astype("<u4", copy=False)
        return pa.array([digest(values[a:b]) for a, b in pairwise(ids.offsets.to_pylist())])

    return F.arrow_udf(digests, kind)("ids")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return minhash_dedup.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores, learned without the quarter of the documents that is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = passage_quality.fit_quality(documents, _table(spark, tables_dir, "labels").where(~held_out))
    return passage_quality.score_quality(documents, model).select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of 0.93 or more."""
    return vector_dedup.near_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.93)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdicts of the quality rules."""
    judged = weak_rules.judge_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("row.doc_id", *[c for c in judged.columns if c != "row"])


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and checksum of every document in freshly written token files."""
    documents = _table(spark, tables_dir, "documents")
    found = token_files.read_token_files(token_files.write_token_files(documents, tokenizer_file("word_bpe_49k.json")))
    return found.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), _ids_digest(crc32, "long").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 35-word passages that occur elsewhere."""
    cut = repeated_windows.remove_repeated_windows(_table(spark, tables_dir, "documents").select("doc_id", "text"), window_words=35)
    return cut.select("row.doc_id", "n_words", "n_removed", "kept_sha256")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and checksums of the pieces of training sequences of up to 4096 tokens."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), size=4096)
    return pieces.select("doc_id", "piece", "start", "length", _ids_digest(crc32, "long").alias("ids_crc32"), "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of freshly written web archives of all pages."""
    records = warc.read_warc(warc.write_warc(_table(spark, tables_dir, "pages")))
    header, revisit = F.col("headers").getItem, F.col("record_type") == "revisit"
    return records.select(
        header("x-page-id").try_cast("long").alias("page_id"),
        F.when(revisit, header("x-payload-length").cast("long")).otherwise(F.octet_length("content")).alias("payload_bytes"),
        F.when(revisit, F.replace(header("warc-payload-digest"), F.lit("sha256:"), F.lit(""))).otherwise(F.sha2("content", 256)).alias("payload_digest"),
        "record_type", header("x-refers-to-page-id").cast("long").alias("refers_to"),
    )


def byte_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's byte-level BPE ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _ids_digest(lambda ids: sha256(ids).hexdigest(), "string").alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents")).drop("blocks")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by 3, 1 and 2 takes."""
    mix = source_mix.mix_sources(_table(spark, tables_dir, "documents").select("doc_id", "text", "source"), (3, 1, 2), share=1.5)
    taken = F.col("copies") * F.col("size") + F.col("part")
    return mix.select("row.doc_id", "size", "source_size", "target", taken.alias("taken"))


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return source_divergence.source_divergence(_table(spark, tables_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of all documents by the wording of the benchmark texts, and a draw of 5 % by them."""
    return importance.importance_resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
