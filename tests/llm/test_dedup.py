"""Near duplicates and repeated passages against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from xgscope.llm import vector_dedup
from xgscope.llm.components import connected_components
from xgscope.llm.minhash_dedup import near_duplicates
from xgscope.llm.repeated_windows import remove_repeated_windows
from xgscope.llm.vector_dedup import near_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "One", "two words", "a b é x", "x " * 3000]


def smallest_reachable(nodes: list, linked) -> dict:
    """Each node's smallest reachable node, by comparing all pairs."""
    root = {n: n for n in nodes}
    pairs = [(a, b) for a in nodes for b in nodes if a < b and linked(a, b)]
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def edited_texts(seed: int) -> list[str]:
    """Groups of texts that differ in a few words, and texts of their own."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    out = []
    for _ in range(6):
        base = rng.choices(vocabulary, k=rng.randint(30, 150))
        for edits in (0, 0, 1, 2, 3, 5, 9):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            out.append(" ".join(words))
    return out


def test_near_duplicates_equal_all_pairs(spark):
    texts = edited_texts(1) + ODD_TEXTS
    rows = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id int, text string, root string")
    low = {i: i + 32 for i in range(65, 91)}
    words = [WORD.findall((t or "").translate(low)) for t in texts]
    sets = [set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} if w else set() for w in words]
    expected = smallest_reachable(
        list(range(len(texts))), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    )
    found = near_duplicates(rows, 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(sets[i]), root, root == i) for i, root in expected.items()
    }


def test_near_duplicates_of_nothing_and_of_rows_without_id(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "q"), (4, "a b c"), (4, "a b c")], "doc_id long, text string")
    assert near_duplicates(rows.limit(0)).count() == 0
    found = Counter((r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(rows).collect())
    assert found == {(None, 4, False): 1, (None, None, True): 1, (4, 4, True): 2}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | {100: 100, 101: 100}


@pytest.mark.parametrize("width", [3, 12])
def test_repeated_windows_equal_counting_them(spark, width):
    texts = [*edited_texts(2), *ODD_TEXTS]
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    expected = {}
    for n, w in enumerate(words):
        gone = set()
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i : i + width])] > 1:
                gone.update(range(i, i + width))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected[n] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept if gone else texts[n] or "")
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, chunk int")
    found = remove_repeated_windows(rows, width).select("row.*", "n_words", "n_removed", "kept_sha256", "kept_text").collect()
    assert {r["doc_id"]: tuple(r[2:]) for r in found} == expected
    assert remove_repeated_windows(rows.limit(0), width).count() == 0


@pytest.mark.parametrize("tile_rows", [2048, 7])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(vector_dedup, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    vectors = [(base[i % 12] + rng.normal(scale=0.25, size=16)).tolist() for i in range(60)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors + vectors[:5])]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, vectors[0], None), (104, [1.0, None], 1), (105, [], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    linked = lambda a, b: labels[a] == labels[b] and unit[a] @ unit[b] >= 0.93
    expected = {a: (sum(linked(a, b) for b in unit if b != a), root) for a, root in smallest_reachable(list(unit), linked).items()}
    expected |= {i: (0, i) for i, *_ in odd}
    found = near_vectors(spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected
