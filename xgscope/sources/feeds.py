"""The raw provider feeds, landed as Parquet tables in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("season_calendar", "match_feed", "shot_feed", "player_feed", "team_payloads")


def feed_path(feeds_dir: str, name: str) -> str:
    """Path of one feed table inside a feeds folder."""
    return os.path.join(feeds_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """Read one raw feed. Column pruning and filters reach the Parquet scan."""
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}; expected one of {FEEDS}")
    return spark.read.parquet(feed_path(feeds_dir, name))
