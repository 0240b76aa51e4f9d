"""Source mixing, source divergence and importance resampling against brute force, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from xgscope.llm.importance import importance_resample, intern
from xgscope.llm.source_divergence import source_divergence
from xgscope.llm.source_mix import mix_sources

DOCUMENTS = "doc_id long, text string, lang string, source string"


def made_up(n: int, seed: int = 3) -> list[tuple]:
    """Documents of five sources, the first with half of them; some rows have nulls, copies or no words."""
    rng, out = random.Random(seed), []
    for i in range(n):
        source = rng.choice(["a", "a", "a", "a", "b", "c", "é", None])
        words = rng.choices(["Word", "word", "næve", "x1y", "END", "b", "of", "--", "tree"], k=rng.choice([0, 3, 30, 90]))
        text = rng.choice([" ", "\n", " \x0b "]).join(words)
        out.append((i, rng.choice([None, text, text, "Copied text of END"]), rng.choice(["en", "de", None]), source))
    return [*out, (n, "long " * 3000, "en", "b"), (n + 1, "one", "xx", "alone")]


def brute_targets(sizes: dict, weights: tuple, share: float) -> dict:
    """Shares by weight; what is above twice a source's size goes to the others until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, rest = set(), share * sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        total = sum(weight[s] for s in open_)
        target = {s: rest * weight[s] / total for s in open_}
        above = [s for s in open_ if target[s] > 2 * sizes[s]]
        if not above:
            return target | {s: 2.0 * sizes[s] for s in full}
        full.update(above)
        rest -= sum(2 * sizes[s] for s in above)


def test_mix_meets_targets_and_is_the_same_again(spark):
    rows = [(*r, "clash") for r in made_up(600)]
    frame = spark.createDataFrame(rows, DOCUMENTS + ", draw string").withColumn("size", F.lit(1))
    found = mix_sources(frame, (3, 1, 2), share=1.5).select("row.doc_id", "row.source", *["size", "source_size", "target", "copies", "part"]).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    of_source = Counter()
    for r in rows:
        of_source[r[3]] += size[r[0]]
    targets, taken = brute_targets(of_source, (3, 1, 2), 1.5), Counter()
    for r in found:
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], of_source[r["source"]])
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert r["part"] <= r["size"] and r["copies"] * r["size"] + r["part"] <= 2 * r["size"]
        taken[r["source"]] += r["copies"] * r["size"] + r["part"]
    assert all(abs(taken[s] - t) <= 1.5 for s, t in targets.items())
    # At most one document a source is cut.
    assert all(n <= 1 for n in Counter(r["source"] for r in found if 0 < r["part"] < r["size"]).values())
    again = mix_sources(frame.repartition(5), (3, 1, 2), share=1.5).select("row.doc_id", "part").collect()
    assert {(r["doc_id"], r["part"]) for r in found} == {tuple(r) for r in again}


def test_every_document_of_a_source_is_drawn_about_equally_often(spark):
    frame = spark.createDataFrame([(i, "two words", "en", "a") for i in range(4000)], DOCUMENTS)
    drawn = mix_sources(frame, share=0.25).where("part > 0").select("row.doc_id").collect()
    assert len(drawn) == 1000
    assert all(200 < sum(low <= r["doc_id"] < low + 1000 for r in drawn) < 300 for low in range(0, 4000, 1000))


def test_repeated_rows_share_the_border_and_empty_tables_give_none(spark):
    alike = mix_sources(spark.createDataFrame([(None, "a b c d", "en", None)] * 100, DOCUMENTS), share=0.5)
    assert {(r["copies"], r["part"], r["target"]) for r in alike.collect()} == {(0, 2, 200.0)}
    assert mix_sources(spark.createDataFrame([], DOCUMENTS)).count() == 0
    assert [tuple(r)[1:] for r in mix_sources(spark.createDataFrame([(1, None, None, "s")], DOCUMENTS)).collect()] == [(0, 0, 0.0, 0, 0)]


def brute_divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    seen, uses, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in ((r[0], *[x or "" for x in r[1:4]]) for r in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        seen[lang].update(set(terms))
        uses[lang, source].update(terms)
        groups.add((lang, source))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in seen[lang].items() if n >= least]
        sources = sorted(s for g, s in groups if g == lang)
        together = sum((uses[lang, s] for s in sources), Counter())

        def scaled(counts: Counter, kept: list[str] = kept) -> dict[str, int]:
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: scaled(uses[lang, s]) for s in sources}, scaled(together)
        for s in sources:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in sources if o != s]
            marks = [(t, p[s][t] - q[t]) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", marks, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("least, top", [(1, 50), (30, 2), (10_000, 50)])
def test_divergence_equals_brute_force(spark, least, top):
    rows = made_up(500)
    found = source_divergence(spark.createDataFrame(rows, DOCUMENTS).withColumn("term", F.lit(1)), least, top)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_divergence(rows, least, top)


def test_divergence_of_an_empty_table_and_of_long_texts(spark):
    assert source_divergence(spark.createDataFrame([], DOCUMENTS)).count() == 0
    rows = [(1, "Some words " * 200_000 + "ünd", "en", "a"), (2, "other", "en", "b")]
    assert {tuple(r) for r in source_divergence(spark.createDataFrame(rows, DOCUMENTS), 1).collect()} == brute_divergence(rows, 1, 50)


def runs(text: str | None) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute_resample(rows: list[tuple], target: list[str | None]) -> set[tuple]:
    def buckets(texts: list) -> Counter:
        return Counter(crc32(f.encode()) % 10_000 for text in texts for f in runs(text))

    s, t = buckets([r[1] for r in rows]), buckets(target)
    n_s, n_t = s.total() + 10_000, t.total() + 10_000
    out, eligible = {}, []
    for doc_id, text, *_ in rows:
        features = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in (crc32(f.encode()) % 10_000 for f in features))
        h = int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[doc_id] = (len(features), weight, score)
        if len(features) >= 57:  # twenty words
            eligible.append((-score, doc_id))
    drawn = {doc_id: i + 1 for i, (_, doc_id) in enumerate(sorted(eligible)[: 5 * len(eligible) // 100])}
    return {(doc_id, *figures, drawn.get(doc_id)) for doc_id, figures in out.items()}


def test_resampling_equals_brute_force(spark):
    rows, target = made_up(700), ["the END of a tree", None, "x1y næve næve"]
    frame = spark.createDataFrame(rows, DOCUMENTS).withColumn("row", F.lit("clash"))
    found = [tuple(r) for r in importance_resample(frame, spark.createDataFrame([(t,) for t in target], "text string")).collect()]
    assert len(found) == len(rows) and set(found) == brute_resample(rows, target)


def test_long_texts_repeated_rows_and_empty_tables_are_weighed(spark):
    nothing = spark.createDataFrame([], DOCUMENTS)
    assert importance_resample(nothing, nothing).count() == 0
    rng = random.Random(1)
    rows = [(1, " ".join(rng.choices(["some", "words", "tree", "é"], k=600_000)), None, None), (2, "word " * 20, None, None)]
    target = spark.createDataFrame([("some tree",)], "text string")
    assert {tuple(r) for r in importance_resample(spark.createDataFrame(rows, DOCUMENTS), target).collect()} == brute_resample(rows, ["some tree"])
    same = importance_resample(spark.createDataFrame([(None, "word " * 20, None, None)] * 100, DOCUMENTS), target)
    assert sorted(r["rank"] for r in same.collect() if r["rank"]) == [1, 2, 3, 4, 5]


def test_spans_share_a_slot_only_if_their_bytes_are_equal():
    words = [b"a", b"", b"abcdefgh", b"abcdefghi", b"abcdefgh" * 3, b"abcdefgh" * 2 + b"abcdefgx"] * 40
    end = np.cumsum([len(w) for w in words])
    slots, _ = intern(b"".join(words), end - [len(w) for w in words], end, 10)
    assert len({*zip(slots.tolist(), words, strict=True)}) == 6 == len(set(slots.tolist()))
