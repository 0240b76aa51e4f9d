"""Quality models, weak rules and licence notices, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from xgscope.llm.license_scan import TEMPLATES, _most_shared, scan_licenses
from xgscope.llm.passage_quality import fit_quality, score_quality
from xgscope.llm.weak_rules import judge_documents


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(n)).capitalize() + "."


def sample(n: int, seed: int = 5) -> list[tuple[int, str, int]]:
    """Good prose, and prose whose middle has a symbol after every word or is all capitals."""
    rng, out = random.Random(seed), []
    for i in range(n):
        text = prose(rng, rng.randint(80, 300))
        if i % 3 == 0:
            spoiled = prose(rng, 150)
            text += "\n" + (spoiled.replace(" ", "*** ") if i % 2 else spoiled.upper().replace(" ", "!! "))
        out.append((i, text, int(i % 3 != 0)))
    return out


def test_held_out_documents_are_scored_right(spark):
    rows = spark.createDataFrame(sample(1200), "doc_id int, text string, quality int")
    model = fit_quality(rows.select("doc_id", "text"), rows.where("doc_id % 4 != 2"))
    found = score_quality(rows, model).select("row.quality", "score").where("row.doc_id % 4 = 2").collect()
    assert sum((r["score"] >= 0.5) == r["quality"] for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(None, None), (1, ""), (2, " \n")], "doc_id int, text string")
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, model).collect())
    unlabelled = fit_quality(rows.select("doc_id", "text"), rows.where("quality > 1"))
    assert {r["score"] for r in score_quality(odd, unlabelled).collect()} == {0.5}


def test_rules_keep_good_documents_and_reject_spoiled_ones(spark):
    rows = [*sample(300), (1000, None, 0), (1001, "few words", 0), (1002, "same line here\n" * 60, 0)]
    found = judge_documents(spark.createDataFrame(rows, "doc_id int, text string, quality int")).select("row.*", "*").collect()
    assert all(r["kept"] == bool(r["quality"]) for r in found)
    lines = next(r for r in found if r["doc_id"] == 1002)
    assert (lines["n_words"], lines["n_dup_lines"], lines["n_repeat_words"], lines["base_failed"]) == (180, 59, 180, True)


def test_licence_phrases_and_notices(spark):
    notice = TEMPLATES["bsd"][0]
    texts = [
        None, "", "Released under the MIT  License. See cc-by!", f"Some words\n\n{notice}\n\nmore", notice.replace("source", "x"),
        "\n".join([notice[:60], notice[60:]]), "mit", notice.replace("source", "x").replace("binary", "y"),
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r for r in scan_licenses(rows).collect()}
    assert [found[i]["labels"] for i in range(8)] == ["", "", "cc-by,mit", "bsd", "bsd", "bsd", "", ""]
    assert tuple(found[2])[1:6] == (8, 2, 3, 6, "cc-by,mit")
    assert found[0]["n_words"] == 0 and found[0]["first_word"] is None and found[0]["score"] == 0


def test_every_matching_block_is_returned(spark):
    notice = TEMPLATES["bsd"][0]
    n = len(notice.replace("/", " ").replace("-", " ").split())
    rows = spark.createDataFrame([(1, f"Two words\n\n{notice}\n\nmore\n\n{notice}")], "doc_id int, text string")
    blocks = scan_licenses(rows).first()["blocks"]
    assert [tuple(b) for b in blocks] == [("bsd", 0, 2, 2 + n, 1.0), ("bsd", 0, 3 + n, 3 + 2 * n, 1.0)]


def test_blocks_of_repeated_words_are_passed_over():
    assert _most_shared(np.array([7] * 30), 35, 19) == 6
    assert _most_shared(np.array([7, 8]), 35, 19) == 21
