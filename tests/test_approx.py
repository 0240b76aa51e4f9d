"""Sketch-based profiles against exact brute force."""

from __future__ import annotations

import os

from helpers import data_dir
from pyspark.sql import functions as F

from xgscope.operators.profile import approx_column_profile, approx_quantiles
from xgscope.plans import pipeline


def test_distinct_estimates_within_five_percent(spark):
    feed = spark.read.parquet(os.path.join(data_dir("sf0.01"), "shot_feed.parquet"))
    exact = feed.agg(*[F.count_distinct(F.col(c)).alias(c) for c in feed.columns]).first().asDict()
    nulls = feed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in feed.columns]).first().asDict()
    rows = feed.count()
    for r in approx_column_profile(feed).collect():
        assert r["rows"] == rows and r["nulls"] == nulls[r["column"]]
        assert abs(r["approx_distinct"] - exact[r["column"]]) <= 0.05 * exact[r["column"]]


def test_quartiles_within_one_percent_of_rank(spark):
    shots = pipeline.warehouse_from_feeds(spark, data_dir("odd")).shots
    got = approx_quantiles(shots, ["situation", "body_part"], "xg_value").collect()
    groups = {}
    for r in shots.select("situation", "body_part", F.col("xg_value").cast("double").alias("x")).collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for r in got:
        values = sorted(groups[(r["situation"], r["body_part"])])
        n = len(values)
        assert r["shots"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            lo = sum(v < q for v in values)
            hi = sum(v <= q for v in values)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
