"""The shot stream ends where a batch load of the same rows ends, across a restart."""

from __future__ import annotations

import os

import pytest
from helpers import data_dir, rows_of
from pyspark.sql import functions as F

from xgscope.operators import load
from xgscope.operators.clean import clean_shots
from xgscope.plans import pipeline, views
from xgscope.streaming import shots as stream_shots


@pytest.fixture(scope="module")
def odd_wh(spark):
    return pipeline.warehouse_from_feeds(spark, data_dir("odd"))


def test_stream_survives_restart_and_late_rows(spark, tmp_path, odd_wh):
    feed = spark.read.parquet(os.path.join(data_dir("odd"), "shot_feed.parquet"))
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "stream")
    # Land the latest fetches first, so older versions and repeats arrive late.
    ranked = feed.withColumn("part", F.ntile(3).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.col("fetched_at").desc(), "id")))
    for part in (1, 2):
        ranked.filter(F.col("part") == part).drop("part").write.parquet(os.path.join(landing, f"part{part}"))
    schema = feed.schema
    source = os.path.join(landing, "*")
    stream_shots.start_shot_stream(spark, stream_shots.read_shot_stream(spark, source, schema), odd_wh, root).awaitTermination()
    ranked.filter(F.col("part") == 3).drop("part").write.parquet(os.path.join(landing, "part3"))
    feed.limit(500).write.parquet(os.path.join(landing, "part4-repeats"))
    stream_shots.start_shot_stream(spark, stream_shots.read_shot_stream(spark, source, schema), odd_wh, root).awaitTermination()

    expected = stream_shots.place_shots(load.latest_per_key(clean_shots(feed), ["shot_id"]), odd_wh)
    assert rows_of(stream_shots.current_shots(spark, root, odd_wh)) == rows_of(expected)
    expected_shadow = views.shadow_from_sides(odd_wh, views.match_side_xg(views.sum_shots(expected), odd_wh.matches))
    assert rows_of(stream_shots.current_match_shadow(spark, root, odd_wh)) == rows_of(expected_shadow)
    assert rows_of(expected) == rows_of(odd_wh.shots)


def test_small_files_share_a_batch_and_moved_shots_leave_their_match(spark, tmp_path, odd_wh):
    feed = spark.read.parquet(os.path.join(data_dir("odd"), "shot_feed.parquet"))
    landing, schema = str(tmp_path / "landing"), feed.schema
    matches = [r[0] for r in odd_wh.shots.groupBy("match_id").count().orderBy(F.desc("count"), "match_id").limit(2).collect()]
    first = feed.where(F.col("match_id").isin(matches))
    # Made up for the test: a later fetch places every shot of the first match in the second one.
    moved = first.where(F.col("match_id") == matches[0]).withColumns(
        {"match_id": F.lit(matches[1]), "fetched_at": F.lit("2030-01-01").cast("timestamp_ntz")}
    )
    for name, rows in [("1", first), ("2", moved), ("3", first)]:
        rows.coalesce(1).write.parquet(os.path.join(landing, name))
    expected = stream_shots.place_shots(clean_shots(first.unionByName(moved)), odd_wh)
    expected_shadow = rows_of(views.shadow_from_sides(odd_wh, views.match_side_xg(views.sum_shots(expected), odd_wh.matches)))
    assert [r[0] for r in expected_shadow] == [matches[1]]
    for size, batches in [(1 << 30, 1), (1, 3)]:
        root = str(tmp_path / f"stream-{size}")
        stream = stream_shots.read_shot_stream(spark, os.path.join(landing, "*"), schema, size)
        stream_shots.start_shot_stream(spark, stream, odd_wh, root).awaitTermination()
        assert len([f for f in os.listdir(os.path.join(root, "shot_log")) if f.startswith("batch=")]) == batches
        assert rows_of(stream_shots.current_shots(spark, root, odd_wh)) == rows_of(expected)
        assert rows_of(stream_shots.current_match_shadow(spark, root, odd_wh)) == expected_shadow


def test_first_batch_places_each_shot_once_and_without_text(spark, tmp_path, odd_wh, monkeypatch):
    feed = spark.read.parquet(os.path.join(data_dir("odd"), "shot_feed.parquet"))
    place, placed = stream_shots.place_shots, []
    monkeypatch.setattr(stream_shots, "place_shots", lambda versions, wh: placed.append(versions) or place(versions, wh))
    stream_shots.apply_batch(spark, feed, 0, odd_wh, str(tmp_path))
    [versions] = placed
    assert versions.where("situation is not null or last_action is not null").isEmpty()
    monkeypatch.undo()
    expected = views.shadow_from_sides(odd_wh, views.match_side_xg(views.sum_shots(odd_wh.shots), odd_wh.matches))
    assert rows_of(stream_shots.current_match_shadow(spark, str(tmp_path), odd_wh)) == rows_of(expected)
