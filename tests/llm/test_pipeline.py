"""The corpus pipeline on odd tables, and words built to have equal hashes; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from xgscope.llm.minhash_dedup import near_duplicates
from xgscope.llm.passage_quality import fit_quality, score_quality
from xgscope.llm.queries import tokenizer_file
from xgscope.llm.repeated_windows import remove_repeated_windows
from xgscope.llm.textarrays import span_hashes
from xgscope.llm.token_files import read_token_files, write_token_files


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(n)).capitalize() + "."


def alternating(letters: str, size: int) -> str:
    """The Thue-Morse word: with its letters swapped it has the same hash modulo 2**64 by any one base."""
    return "".join(letters[i.bit_count() % 2] for i in range(size))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("tables")), random.Random(4)
    texts = [prose(rng, 120) for _ in range(60)]
    rows = [(i, t, 1, 2, {"k": "v"}) for i, t in enumerate(texts)]
    rows += [(100, None, 1, 2, None), (101, "", None, None, None), (102, texts[0], 1, 2, None), (0, texts[0], 1, 2, {"k": "v"}), (None, texts[1], 1, 2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, _row int, more map<string,string>")
    docs.withColumn("score", F.lit("x")).withColumn("row", F.lit(1)).withColumn("quality", F.lit("q")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_take_clashing_columns_and_repeated_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns, name
        docs = after
    ids = sorted(r["doc_id"] for r in docs.select("doc_id").collect())
    assert ids == list(range(60))
    packed = corpus_pipeline.run(spark, tables)
    assert sorted({r["doc_id"] for r in packed.select("doc_id").collect()}) == ids


def test_stages_take_empty_tables(spark, tables):
    empty = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0


def test_rows_that_differ_only_in_which_value_is_missing_stay(spark, tables):
    a, b = (prose(random.Random(i), 80) for i in (1, 2))
    rows = spark.createDataFrame([(None, a, None), (None, None, a), (None, b, None), (None, b, None)], "doc_id long, text string, title string")
    kept = corpus_pipeline.near_duplicates(spark, rows, tables)
    assert sorted((r["text"] or "", r["title"] or "") for r in kept.collect()) == sorted([(a, ""), ("", a), (b, "")])


def test_one_bad_passage_late_in_a_text_is_learned(spark):
    """Documents of thirty passages, of which those with label 0 have symbols in the twentieth alone."""
    rng, rows = random.Random(8), []
    for i in range(500):
        passages = [prose(rng, 64) for _ in range(30)]
        if i % 2:
            passages[19] = passages[19].replace(" ", "*#* ")
        rows.append((i, "\n".join(passages), 1 - i % 2))
    frame = spark.createDataFrame(rows, "doc_id int, text string, quality int").withColumn("id", F.lit(0))
    model = fit_quality(frame, frame.where("doc_id < 400"))
    found = score_quality(frame.where("doc_id >= 400"), model).select("row.quality", "score").collect()
    assert sum((r["score"] >= 0.5) == r["quality"] for r in found) >= 95


def test_words_built_to_collide_stay_apart(spark):
    a, b = alternating("ab", 2048), alternating("ba", 2048)
    data = np.frombuffer(f"{a} {b} {a}".encode(), np.uint8)
    first, second, third = span_hashes(data, np.array([0, 2049, 4098]), np.array([2048, 4097, 6146]))
    assert first == third != second
    docs = spark.createDataFrame([(1, a), (2, b), (3, f"{a} {b}")], "doc_id long, text string").coalesce(1)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    sizes = {r["doc_id"]: len(r["ids"]) for r in read_token_files(write_token_files(docs, tokenizer_file("word_bpe_49k.json"))).collect()}
    assert sizes == {r["doc_id"]: len(tokenizer.encode(r["text"], add_special_tokens=False).ids) + 1 for r in docs.collect()}
    passages = spark.createDataFrame([(1, f"x {a}"), (2, f"x {b}")], "doc_id long, text string")
    assert {r["n_removed"] for r in remove_repeated_windows(passages, window_words=2).collect()} == {0}


def test_similarities_that_the_index_would_miss_are_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates(spark.createDataFrame([], "doc_id long, text string"), percent=50)
