"""How the wording of each source departs from the other sources of its language.

Copies of a text are common in crawled corpora, so identical texts are first put together
per language, with how often each source has them, and split into terms once. What follows
works on counted terms. Sources are compared by sums over the terms that they use; what
two sources' unused terms add is a product, so no table of all terms by all sources is made.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xgscope.llm.bytewords import word_lists, word_table
from xgscope.llm.storage import written
from xgscope.llm.textarrays import release_memory

_TERM_BYTES = word_table(digits=False)
#: Terms of texts that a task counts before it hands the counts on; repeated ones take no room.
MAX_COUNTED = 2_000_000
SMOOTHING, SCALE = 5, 1_000_000_000


def source_divergence(documents: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Needs text, lang and source; null counts as '' in all three. A language keeps the terms
    in at least ``min_documents`` of its documents. Each source's and each language's counts of
    the kept terms, smoothed by 5, are scaled to whole numbers that add up to about 10**9; all
    figures are exact. Returns lang, source, part, item, value and rank: for part 'pair', item
    is each other source of the language and value the sum of the differences; for part 'term',
    item is one of the ``top_terms`` kept terms that the source uses most above its language.
    Sources without any term take part as well. The result has a row for each pair of sources of
    a language, so sources should be few next to terms.
    """
    groups = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    uses = written(_uses(documents, min_documents), "kept-terms")
    languages = uses.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.count("*").alias("v"), F.sum("n").alias("lang_n"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    groups = written(
        groups.join(languages, "lang", "left").join(totals, ["lang", "source"], "left").select(
            "lang", "source", F.coalesce("v", F.lit(0)).alias("v"), *[F.coalesce(c, F.lit(0)).cast("decimal(28,0)").alias(c) for c in ("lang_n", "source_n")]
        ).withColumn("unused", F.when(F.col("v") > 0, _scaled(F.lit(0), "source_n")).otherwise(0)),
        "source-groups",
    )
    shares = written(
        uses.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", _scaled("n", "source_n").alias("p"), F.col("unused").alias("p0"), _scaled("all_n", "lang_n").alias("lang_p")
        ),
        "term-shares",
    )
    marks = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("lang_p")).alias("value"))
    marks = marks.where("value > 0").withColumn("rank", _rank()).where(F.col("rank") <= top_terms)
    return _distances(shares, groups).withColumn("rank", _rank()).unionByName(marks)


def _rank() -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))


def _scaled(count: str | Column, total: str) -> Column:
    """1 + floor(SCALE * smoothed share) of a count of terms, as a long; decimals hold any corpus's counts."""
    share = F.lit(SCALE) * (F.col(count) if isinstance(count, str) else count).cast("decimal(28,0)") + SCALE * SMOOTHING
    return F.lit(1).cast("long") + F.call_function("div", share.cast("decimal(38,0)"), (F.col(total) + SMOOTHING * F.col("v")).cast("decimal(38,0)"))


def _distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of |p - q| over all kept terms for each two sources of a language.

    Start as if neither used any term; then each term that one uses changes the sum by a known
    amount; then correct for the terms that both use.
    """
    ours = groups.select("lang", "source", "v", F.col("unused").alias("p0"))
    theirs = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("q0"))
    pairs = ours.join(theirs, "lang").where("source != item")
    # Many terms have the same few uses and so the same p; they are put together before they meet other sources.
    one_sided = (
        shares.groupBy("lang", "source", "p").agg(F.count("*").alias("terms")).join(pairs, ["lang", "source"])
        .groupBy("lang", "source", "item").agg(F.sum(F.expr("terms * (abs(p - q0) - abs(p0 - q0))")).alias("more"))
    )
    others = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("p0").alias("q0"))
    both = (
        shares.join(others, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item")
        .agg(F.sum(F.expr("abs(p - q) - abs(p - q0) - abs(q - p0) + abs(p0 - q0)")).alias("more"))
    )

    # The distance is the same both ways, so each change counts for both.
    ways = F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    changes = one_sided.union(both).select("lang", "more", ways).groupBy("lang", "source", "item").agg(F.sum("more").alias("more"))
    return pairs.join(changes, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.expr("v * abs(p0 - q0) + coalesce(more, 0)").alias("value")
    )


def _uses(documents: DataFrame, min_documents: int) -> DataFrame:
    """How often each source (n) and all sources of a language (all_n) use each of its kept terms.

    Tasks put equal rows together before anything is sent, so even the most copied text or commonest
    term arrives once a batch; both are then dealt out once, and grouped where they are.
    """
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "text", "source")])
    copies = texts.mapInArrow(_put_together, "lang string, text string, source string, copies long").repartition("lang", "text")
    copies = copies.groupBy("lang", "text", "source").agg(F.sum("copies").alias("copies"))
    distinct = copies.groupBy("lang", "text").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    counted = distinct.select("lang", "sources", "text").mapInArrow(
        _count_terms, "lang string, term string, uses array<struct<source:string,documents:long,n:long>>"
    )
    by_source = counted.repartition("lang", "term").select("lang", "term", F.inline("uses")).groupBy("lang", "term", "source").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("n")
    )
    of_term = Window.partitionBy("lang", "term")
    everywhere = by_source.select("*", F.sum("documents").over(of_term).alias("all_documents"), F.sum("n").over(of_term).alias("all_n"))
    return everywhere.where(F.col("all_documents") >= min_documents).select("lang", "term", "source", "n", "all_n")


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.Table.from_batches([batch]).group_by(["lang", "text", "source"]).aggregate([([], "count_all")])
        yield from rows.rename_columns(["lang", "text", "source", "copies"]).combine_chunks().to_batches()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def flush() -> Iterator[pa.RecordBatch]:
        for lang in {lang for lang, _ in counts}:
            parts = []
            for source in sorted(s for g, s in counts if g == lang):
                seen, uses = counts[lang, source]
                parts.append(pa.table({
                    "term": pa.array(uses, pa.binary()), "source": pa.repeat(source, len(uses)),
                    "documents": pa.array([seen[t] for t in uses], pa.int64()), "n": pa.array(uses.values(), pa.int64()),
                }))
            rows = pa.concat_tables(parts).sort_by("term").combine_chunks()
            if len(rows):
                terms = rows["term"].combine_chunks()
                first = np.flatnonzero(np.append(True, pc.not_equal(terms[1:], terms[:-1]).to_numpy(zero_copy_only=False)))
                uses = pa.StructArray.from_arrays([rows[c].combine_chunks() for c in ("source", "documents", "n")], ["source", "documents", "n"])
                yield pa.record_batch(
                    [pa.repeat(lang, len(first)), terms.take(first).cast(pa.string()), pa.ListArray.from_arrays(np.append(first, len(rows)).astype(np.int32), uses)],
                    ["lang", "term", "uses"],
                )
        counts.clear()
        release_memory()

    added = 0
    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary())
        for i, (lang, sources) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
            distinct: set[bytes] = set()
            for words in word_lists(texts[i].as_py(), _TERM_BYTES):
                distinct.update(words)
                for source in sources:
                    _count(counts[lang, source["source"]][1], words, source["copies"])
            for source in sources:
                _count(counts[lang, source["source"]][0], distinct, source["copies"])
            added += len(distinct) * len(sources)
            if added > MAX_COUNTED:
                yield from flush()
                added = 0
    yield from flush()


def _count(counts: Counter, terms: Iterable[bytes], times: int) -> None:
    if times == 1:
        counts.update(terms)
    else:
        for term, n in Counter(terms).items():
            counts[term] += n * times
