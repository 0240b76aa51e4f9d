"""Mix sources to target weights by Pareto order sampling.

Each source gets a target in words. Documents whose expected number of copies reaches one
are certain of their whole copies; for the rest, each document has random odds divided by
the odds of its inclusion, and the lowest ranks are taken until the source's target is
full. Everything is Spark's own expressions: no task holds a source, and what is sorted is
a bounded share of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xgscope.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
#: Rank ranges a source's documents are counted in; only the range that holds the border is looked at row by row.
RANGES = 1 << 16


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = (1,), share: float = 1.0, max_copies: int = 2, seed: int = 42
) -> DataFrame:
    """How much of each document the mix takes, for sources that share ``share`` times all words by weight.

    Needs doc_id, text and source. Sources, ordered by code point with null last, take the
    weights in turn. No source gets more than ``max_copies`` times its words; what it can't
    take goes to the others by weight. Returns for every row: row (the input row, as a struct
    of all its columns), size (words of its text; null and empty texts have none), source_size,
    target, copies (whole copies) and part (first words of one more copy). ``part`` is the
    whole text for the documents drawn, shorter for the one at the border, so that a source's
    words reach its target to the word. The draw depends on the seed, doc_id and text
    only, so that reruns agree; rows alike in both are treated alike and share the border.
    """
    sized = written(documents.select("source", _size().alias("size"), _draw(seed).alias("draw")), "document-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_copies)
    targets = written(targets, "source-targets")
    borders = written(targets.join(_borders(sized, targets), "number", "left"), "source-borders")

    rows = documents.select(F.struct("*").alias("row"), F.col("source").alias("_of"), _size().alias("size"), _draw(seed).alias("draw"))
    rank = _rank()
    drawn = F.when(rank < F.col("border"), F.col("size")).when(
        rank == F.col("border"), F.floor(F.col("size") * F.col("border_share")).cast("long")
    )
    return rows.join(borders, F.col("_of").eqNullSafe(F.col("source"))).select(
        "row", "size", "source_size", "target", F.col("copies").cast("int").alias("copies"), F.coalesce(drawn, F.lit(0).cast("long")).alias("part")
    )


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, max_copies: int) -> DataFrame:
    """Each source's target, and what its documents get for certain: number, source, source_size, target, copies, chance.

    ``sources`` has a row a source, with its words; the windows below sort these rows alone.
    The targets are the weights times one level, cut at each source's limit. Were the sources
    with the lowest limits for their weight full, the rest would share what is left at some
    level; the highest of these levels is the one at which nobody is above the limit.
    """
    by_name, everyone = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    fuller = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    left = share * F.sum("source_size").over(everyone) - (F.sum("limit").over(fuller) - F.col("limit"))
    sharing = F.sum("weight").over(everyone) - (F.sum("weight").over(fuller) - F.col("weight"))
    target = F.least(F.col("limit"), F.col("weight") * F.max("level").over(everyone))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return (
        sources.withColumn("number", F.row_number().over(by_name)).withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(max_copies))
        .withColumn("level", left / sharing).withColumn("target", target)
        .withColumn("copies", F.floor(rate)).withColumn("chance", rate - F.col("copies"))
        .select("number", "source", "source_size", "target", "copies", "chance")
    )


def _borders(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the rank at which its target is full, and the share of the words at that rank that still fits."""
    ranked = sized.withColumnRenamed("source", "_of").join(
        targets.where("chance > 0"), F.col("_of").eqNullSafe(F.col("source"))
    ).select("number", "size", _rank().alias("rank"), F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long").alias("open"))
    in_range = F.floor(F.col("rank") * RANGES).cast("int")
    counted = ranked.groupBy("number", "open", in_range.alias("range")).agg(F.sum("size").alias("words"))
    at_border = _reached(counted, "range").select("number", "range", F.col("rest").alias("open"))
    inside = ranked.drop("open").withColumn("range", in_range).join(at_border, ["number", "range"])
    counted = inside.groupBy("number", "open", "rank").agg(F.sum("size").alias("words"))
    return _reached(counted, "rank").select(
        "number", F.col("rank").alias("border"), (F.col("rest") / F.col("words")).alias("border_share")
    )


def _reached(counted: DataFrame, place: str) -> DataFrame:
    """The rows at which the running sum of words reaches ``open``, with the rest that is open there."""
    before = F.sum("words").over(Window.partitionBy("number").orderBy(place)) - F.col("words")
    return counted.withColumn("rest", F.col("open") - before).where("rest > 0 and rest <= words")


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """A random number between 0 and 1, never either, that belongs to the document."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    return (bits + 0.5) / float(1 << 52)


def _rank() -> Column:
    """Random odds over inclusion odds, x, as x / (1 + x): about half for the last document drawn, whatever its chance."""
    ours, theirs = F.col("draw") * (1 - F.col("chance")), (1 - F.col("draw")) * F.col("chance")
    return ours / (ours + theirs)
