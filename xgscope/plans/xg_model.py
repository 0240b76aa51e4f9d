"""An xG model of our own: the chance that a shot scores, from where and how it was taken.

The model is a logistic regression on the shot's place, situation, body part, minute and last action. It sees no
result, score or other xG figure. All models of a run are fitted together by Newton's method: each step is one pass that
sums the shots up in their tasks, so shots are neither kept in memory nor written, however many there are.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LENGTH, WIDTH, POST = 105.0, 68.0, 3.66
"""A pitch in metres; coordinates are shares of it, and the goal's posts stand 3.66 m from its middle."""

KINDS = ["situation", "body_part", "last_action", "missing", "period", "way"]
FIGURES = ["near", "far", "angle", "head_far", "kick_far"]
VALUES = 100
"""Values of a kind that have a weight of their own, the most frequent ones; others count as unknown, with none."""

Terms = list[tuple[str, str | None]]
"""What a model has weights for: the base, each figure, and each value of a kind."""


def shot_features(shots: DataFrame) -> DataFrame:
    """``shots`` with the columns ``KINDS`` and ``FIGURES`` in a struct ``features``.

    An unknown place counts as the penalty spot and is marked as unknown.
    """
    ahead = LENGTH * (1 - F.coalesce(F.col("x_coord").cast("double"), F.lit(0.895)))
    aside = WIDTH * F.abs(F.coalesce(F.col("y_coord").cast("double"), F.lit(0.5)) - 0.5)
    distance = F.sqrt(ahead * ahead + aside * aside)
    # The angle between the lines from the shot to both posts.
    angle = F.atan2(2 * POST * ahead, ahead * ahead + aside * aside - POST * POST)
    header = F.coalesce(F.col("body_part") == "Head", F.lit(False))
    features = {
        "situation": F.col("situation"), "body_part": F.col("body_part"), "last_action": F.col("last_action"),
        "missing": (F.col("x_coord").isNull() | F.col("y_coord").isNull()).cast("string"),
        "period": F.least(F.floor(F.col("minute") / 15), F.lit(6)).cast("string"),
        "way": F.concat_ws("/", F.coalesce("situation", F.lit("")), F.coalesce("body_part", F.lit(""))),
        "near": F.log1p(distance), "far": distance / 10, "angle": angle,
        "head_far": F.when(header, distance / 10).otherwise(0.0), "kick_far": F.when(F.col("situation") == "DirectFreekick", distance / 10).otherwise(0.0),
    }
    return shots.withColumn("features", F.struct(*[c.alias(name) for name, c in features.items()]))


def model_terms(featured: DataFrame) -> Terms:
    """The terms of a model of these shots."""
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"features.{kind}").alias("value")) for kind in KINDS])
    counted = featured.select(F.inline(pairs)).where("value is not null").groupBy("kind", "value").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.col("n").desc(), "value"))
    common = counted.select("kind", "value", place.alias("place")).where(F.col("place") <= VALUES).orderBy("kind", "value")
    return [("base", None), *[(name, None) for name in FIGURES], *[(r["kind"], r["value"]) for r in common.collect()]]


def _sum_shots(batches: Iterator[pa.RecordBatch], terms: Terms, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each model, the loss of a task's shots, its slope and curvature by weight, and the terms' squares, in one row.

    Model 0 is of all shots; model ``i`` leaves out those of part ``i - 1``.
    """
    models, size = weights.shape
    values = {kind: pa.array([value for k, value in terms if k == kind], pa.string()) for kind in KINDS}
    first = {kind: min((i for i, term in enumerate(terms) if term[0] == kind), default=0) for kind in KINDS}
    loss, slope, curve, squares = np.zeros(models), np.zeros((models, size)), np.zeros((models, size, size)), np.zeros((models, size))
    for batch in batches:
        x = np.zeros((batch.num_rows, size))
        x[:, 0] = 1
        for i, name in enumerate(FIGURES, 1):
            x[:, i] = batch[name]
        for kind in KINDS:
            at = pc.fill_null(pc.index_in(batch[kind], values[kind], skip_nulls=True), -1).to_numpy(zero_copy_only=False)
            x[np.flatnonzero(at >= 0), first[kind] + at[at >= 0]] = 1
        goal, part = np.asarray(batch["goal"]), np.asarray(batch["part"])
        for m in range(models):
            taken = (part != m - 1).astype(float)
            score = x @ weights[m]
            chance = 1 / (1 + np.exp(-score))
            loss[m] += taken @ (np.logaddexp(0, score) - goal * score)
            slope[m] += (taken * (chance - goal)) @ x
            curve[m] += x.T @ (x * (taken * chance * (1 - chance))[:, None])
            squares[m] += taken @ (x * x)
    sums = np.concatenate([loss[:, None], slope, squares, curve.reshape(models, -1)], axis=1)
    yield pa.RecordBatch.from_arrays([pa.array(range(models), pa.int32()), pa.array(list(sums), pa.list_(pa.float64()))], ["model", "sums"])


def fit_xg_models(featured: DataFrame, terms: Terms, parts: int, steps: int = 25) -> np.ndarray:
    """Weights of a model of all shots, and for each part of one fitted without that part's shots.

    One further shot, a tenth of a goal, keeps a fit defined for few or no shots. Small weights are slightly preferred.
    """
    known = featured.where("is_goal is not null").select("features.*", F.col("is_goal").cast("double").alias("goal"), F.col("part").cast("int").alias("part"))
    size = len(terms)
    weights = np.zeros((parts + 1, size))
    weights[:, 0] = math.log(0.1 / 0.9)
    step, before, fitting = np.zeros_like(weights), np.full(parts + 1, np.inf), np.full(parts + 1, True)
    for _ in range(steps):
        summed = known.mapInArrow(lambda batches, at=weights.copy(): _sum_shots(batches, terms, at), "model int, sums array<double>")
        found = summed.groupBy("model").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).collect()
        sums = {r["model"]: r["sums"].toArray() for r in found}
        for m in np.flatnonzero(fitting):
            loss, slope, squares, curve = np.split(sums.get(m, np.zeros(1 + 2 * size + size * size)), [1, 1 + size, 1 + 2 * size])
            chance, small = 1 / (1 + math.exp(-weights[m, 0])), 1e-5 * squares + 1e-9
            small[0] = 0
            loss = loss[0] + small @ weights[m] ** 2 / 2 + math.log1p(math.exp(weights[m, 0])) - 0.1 * weights[m, 0]
            if loss > before[m] + 1e-9 * abs(before[m]):
                # The last step went too far.
                step[m] /= 2
                weights[m] -= step[m]
                continue
            slope, curve = slope + small * weights[m], curve.reshape(size, size) + np.diag(small)
            slope[0] += chance - 0.1
            curve[0, 0] += chance * (1 - chance)
            before[m], step[m] = loss, -np.linalg.solve(curve, slope)
            weights[m] += step[m]
            # What the step gains at most, for each shot.
            fitting[m] = -slope @ step[m] > 1e-8 * (squares[0] + 1)
        if not fitting.any():
            break
    return weights


def chance_of_goal(terms: Terms, weights: np.ndarray) -> Column:
    """The chance that a shot with ``features`` scores, above 0 and below 1."""
    weight = {term: F.lit(float(w)) for term, w in zip(terms, weights, strict=True)}
    score = [weight["base", None], *[weight[name, None] * F.col(f"features.{name}") for name in FIGURES]]
    for kind in KINDS:
        if pairs := [c for (k, value), w in weight.items() if k == kind and value is not None for c in (F.lit(value), w)]:
            score.append(F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(f"features.{kind}")), F.lit(0.0)))
    chance = 1 / (1 + F.exp(-reduce(Column.__add__, score)))
    return F.least(F.lit(1 - 1e-6), F.greatest(F.lit(1e-6), chance))


def save_model(spark: SparkSession, terms: Terms, weights: np.ndarray, folder: str) -> None:
    rows = [(name, value, float(w)) for (name, value), w in zip(terms, weights, strict=True)]
    spark.createDataFrame(rows, "term string, value string, weight double").coalesce(1).write.parquet(folder)


def load_model(spark: SparkSession, folder: str) -> tuple[Terms, np.ndarray]:
    rows = spark.read.parquet(folder).collect()
    return [(r["term"], r["value"]) for r in rows], np.array([r["weight"] for r in rows])


def score_new_shots(shots: DataFrame, folder: str) -> DataFrame:
    """Score shots with the model of all shots that :func:`train_xg_model` saved in ``folder``."""
    chance = chance_of_goal(*load_model(shots.sparkSession, os.path.join(folder, "all")))
    return shot_features(shots).withColumn("xg_model", chance).drop("features")


def train_xg_model(shots: DataFrame, folder: str, parts: int = 3) -> DataFrame:
    """Save a model of all shots in ``folder``, and score each shot by one fitted without its match.

    Matches are dealt into ``parts``; each part is scored by a model of the others, saved beside the first.
    """
    featured = shot_features(shots).withColumn("part", F.pmod(F.xxhash64("match_id"), F.lit(parts)))
    terms = model_terms(featured)
    chance = F.lit(None).cast("double")
    for i, weights in enumerate(fit_xg_models(featured, terms, parts)):
        saved = os.path.join(folder, f"without-{i - 1}" if i else "all")
        save_model(shots.sparkSession, terms, weights, saved)
        if i:
            chance = F.when(F.col("part") == i - 1, chance_of_goal(*load_model(shots.sparkSession, saved))).otherwise(chance)
    return featured.select("shot_id", "match_id", "is_goal", "xg_value", chance.alias("xg_model"))
