"""Players who shoot alike: from the same places, in the same situations and with the same parts of the body.

Players are grouped by k-means and each is compared with the groups nearest to it only, so the work grows with the
number of players and not with its square. Groups are compared in parts of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xgscope.sources.warehouse import Warehouse, new_folder

FOLDS = 128
"""Cells are folded into this many sums to find a player's groups; similarities use all cells."""


def shot_profiles(shots: DataFrame, min_shots: int) -> DataFrame:
    """Number of shots per cell, as two arrays, of each player with ``min_shots`` or more.

    A cell is a situation, a body part and a tenth of the pitch's length and width; NULL is a value like others.
    """
    cell = F.xxhash64(F.to_json(F.struct(
        "situation", "body_part", F.floor(F.col("x_coord") * 10).alias("x"), F.floor(F.col("y_coord") * 10).alias("y")
    )))
    counted = shots.groupBy("player_id", cell.alias("cell")).agg(F.count("*").alias("n"))
    listed = counted.groupBy("player_id").agg(F.sum("n").alias("shots"), F.collect_list(F.struct("cell", "n")).alias("cells"))
    return listed.where(F.col("shots") >= min_shots).select("player_id", F.col("cells.cell").alias("cells"), F.col("cells.n").alias("counts"))


def find_similar_shooters(
    wh: Warehouse, min_shots: int = 20, most: int = 10, group_size: int = 1000, probes: int = 12, sample: int = 50_000
) -> DataFrame:
    """The ``most`` players most similar to each player, by the cosine of their profiles.

    Groups have about ``group_size`` players; their centres are fitted on about ``sample`` players. A player is compared
    with the ``probes`` nearest groups, which are all there are up to ``group_size * probes`` players. Similarities shown are exact.
    """
    spark, folder = wh.shots.sparkSession, new_folder(wh.shots.sparkSession, "shot-profiles")
    shot_profiles(wh.shots, min_shots).write.parquet(folder)
    profiles = spark.read.parquet(folder)
    players = profiles.count()
    folded = profiles.mapInPandas(_fold, "player_id long, folded array<double>").select(array_to_vector("folded").alias("features"))
    groups = math.ceil(players / group_size)
    centres = np.zeros((1, FOLDS))
    if groups > 1:
        some = folded.sample(min(1.0, sample / players), seed=1)
        centres = np.array(KMeans(k=groups, distanceMeasure="cosine", seed=1, maxIter=10).fit(some).clusterCenters())
    near = profiles.mapInPandas(
        lambda batches: _nearest_groups(batches, centres, probes), f"{profiles.schema.simpleString()[7:-1]},groups:array<int>"
    )
    near.write.parquet(f"{folder}-grouped")
    near = spark.read.parquet(f"{folder}-grouped")

    # A group's members, and those who ask it, are dealt into parts; each part of the one meets each of the other.
    members = near.withColumn("group", F.col("groups")[0])
    asking = near.withColumn("group", F.explode("groups"))
    parts = members.groupBy("group").agg(F.ceil(F.count("*") / (2 * group_size)).cast("int").alias("parts"))
    ask_parts = asking.groupBy("group").agg(F.ceil(F.count("*") / (4 * group_size)).cast("int").alias("ask_parts"))
    parts = parts.join(ask_parts, "group")
    place = F.xxhash64("player_id")
    columns = ["group", "part", "ask_part", "player_id", "cells", "counts"]
    members = members.join(parts, "group").withColumn("part", F.pmod(place, "parts")).withColumn(
        "ask_part", F.explode(F.expr("sequence(0L, ask_parts - 1L)"))
    ).select(columns).toDF(*columns)
    asking = asking.join(parts, "group").withColumn("ask_part", F.pmod(place, "ask_parts")).withColumn(
        "part", F.explode(F.expr("sequence(0L, parts - 1L)"))
    ).select(columns).toDF(*columns)
    key = ["group", "part", "ask_part"]
    found = asking.groupBy(key).cogroup(members.groupBy(key)).applyInPandas(
        lambda ours, theirs: _most_similar(ours, theirs, most), "player_id long, similar_id long, similarity double"
    )
    rank = F.row_number().over(Window.partitionBy("player_id").orderBy(F.desc("similarity"), "similar_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("player_id", "rank", "similar_id", "similarity")


def _folded(profiles: pd.DataFrame) -> np.ndarray:
    """Unit vectors of the profiles with cells folded together; never zero, as counts only add up."""
    folded = np.zeros((len(profiles), FOLDS))
    for row, cells, counts in zip(folded, profiles["cells"], profiles["counts"], strict=True):
        np.add.at(row, cells % FOLDS, counts)
    return folded / np.linalg.norm(folded, axis=1, keepdims=True)


def _fold(batches):
    for profiles in batches:
        yield pd.DataFrame({"player_id": profiles["player_id"], "folded": list(_folded(profiles))})


def _nearest_groups(batches, centres: np.ndarray, probes: int):
    """Add each player's nearest groups, nearest first."""
    for profiles in batches:
        nearest = np.argsort(-_folded(profiles) @ centres.T, axis=1, kind="stable")[:, :probes]
        yield profiles.assign(groups=list(nearest.astype("int32")))


def _most_similar(ours: pd.DataFrame, theirs: pd.DataFrame, most: int) -> pd.DataFrame:
    """For each of ``ours``, the ``most`` similar of ``theirs``, without itself."""
    if ours.empty or theirs.empty:
        return pd.DataFrame({"player_id": [], "similar_id": [], "similarity": []})
    known = np.unique(np.concatenate(theirs["cells"].to_list()))
    matrix = np.zeros((len(theirs), len(known)))
    for row, cells, counts in zip(matrix, theirs["cells"], theirs["counts"], strict=True):
        row[np.searchsorted(known, cells)] = counts
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ids, found = theirs["player_id"].to_numpy(), []
    for player, cells, counts in zip(ours["player_id"], ours["cells"], ours["counts"], strict=True):
        at = np.minimum(np.searchsorted(known, cells), len(known) - 1)
        shared = known[at] == cells
        similarity = matrix[:, at[shared]] @ (counts[shared] / np.linalg.norm(counts))
        similarity[ids == player] = -1
        best = np.argsort(-similarity, kind="stable")[:most]
        best = best[similarity[best] >= 0]
        found.append(pd.DataFrame({"player_id": player, "similar_id": ids[best], "similarity": np.minimum(1, similarity[best])}))
    return pd.concat(found)
