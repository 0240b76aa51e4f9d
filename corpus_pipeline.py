"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir). All but the last return documents
with the columns they got; what a stage drops or cuts is gone for the next one. Each stage
takes empty tables and any further columns. Null and empty texts are scored as they are by the
first stage, and have too few words for the second. Repeated rows get equal verdicts there; the third keeps one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from xgscope.llm import minhash_dedup, packing, passage_quality, repeated_windows, weak_rules
from xgscope.llm.queries import tokenizer_file
from xgscope.llm.storage import written


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a classifier trained on the table labels finds more likely good than bad."""
    model = passage_quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return passage_quality.score_quality(docs, model).where("score >= 0.5").select("row.*")


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the rules' joint verdict."""
    return weak_rules.judge_documents(docs).where("kept").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group that shares 80 % of five-word shingles.

    Rows are told apart by all their values, nulls included, so a repeated or missing doc_id does no harm; of
    rows that are equal in every column one stays.
    """
    rows = docs.select(F.struct("*").alias("row"), _values_hash(docs, 1).alias("id"), _values_hash(docs, 2).alias("more_id"))
    groups = minhash_dedup.near_duplicates(rows.select(F.col("id").alias("doc_id"), "row.text"))
    groups = groups.select(F.col("doc_id").alias("id"), "component_id").distinct()
    numbers = rows.select("id", "row.doc_id").distinct().join(groups, "id")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "id")
    kept = numbers.groupBy("component_id").agg(F.min(first).alias("first")).select("first.id").distinct()
    return rows.join(kept, "id").dropDuplicates(["id", "more_id"]).select("row.*")


def _values_hash(docs: DataFrame, seed: int) -> Column:
    """A hash of a row's values and of which are null; nested values count by their JSON text."""
    columns = [(F.col(f"`{f.name}`"), isinstance(f.dataType, (ArrayType, MapType, StructType))) for f in docs.schema.fields]
    return F.xxhash64(F.lit(seed), *[c.isNull() for c, _ in columns], *[F.to_json(c) if nested else c for c, nested in columns])


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that occur more than once."""
    cut = repeated_windows.remove_repeated_windows(docs, window_words=50).select("row.*", F.col("kept_text").alias("text"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of up to 4096."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), size=4096)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table documents; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
