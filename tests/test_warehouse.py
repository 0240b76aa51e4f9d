"""Publishing: loads that add files, loads at once, and the audit's counts.

Names, ids and figures in the hand-built rows are made up for the tests.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from helpers import STAT_DDL, data_dir, frame, rows_of, ts

from xgscope.operators import load
from xgscope.operators.constraints import check_constraints
from xgscope.plans import analyses, pipeline, views
from xgscope.sources import warehouse
from xgscope.sources.warehouse import TABLE_SCHEMAS, Version, Warehouse, latest, publish, read_warehouse


@pytest.fixture(scope="module")
def processed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("processed"))
    return pipeline.write_processed(spark, folder, pipeline.clean_feeds(pipeline.read_feeds(spark, data_dir("sf0.001"))))


def _halves(processed):
    """Two loads that each have some of the shots, and all that shots refer to."""
    return [replace(processed, shots=processed.shots.filter(f"shot_id % 2 = {i}")) for i in (0, 1)]


def test_a_load_writes_only_what_is_new(spark, tmp_path, processed):
    root = str(tmp_path)
    first_half, second_half = _halves(processed)
    pipeline.load_warehouse(spark, root, first_half)
    first = latest(spark, root)
    n = read_warehouse(spark, root).shots.count()
    pipeline.load_warehouse(spark, root, first_half)
    assert latest(spark, root) == Version(2, first.folders, latest(spark, root).report)
    staged = pipeline.stage_load(spark, root, first_half)
    assert staged.version.folders == first.folders
    pipeline.load_warehouse(spark, root, second_half)
    third = latest(spark, root).folders
    assert third["shots"][0] == first.folders["shots"][0] and len(third["shots"]) == 2
    assert {t: f for t, f in third.items() if t != "shots"} == {t: f for t, f in first.folders.items() if t != "shots"}
    added = spark.read.parquet(f"{root}/{third['shots'][1]}")
    assert added.count() == read_warehouse(spark, root).shots.count() - n


def test_a_table_of_many_folders_is_written_anew(spark, tmp_path, processed, monkeypatch):
    monkeypatch.setattr(pipeline, "MAX_FOLDERS", 1)
    root = str(tmp_path)
    for part in _halves(processed):
        pipeline.load_warehouse(spark, root, part)
    assert len(latest(spark, root).folders["shots"]) == 1
    whole = str(tmp_path / "whole")
    pipeline.load_warehouse(spark, whole, processed)
    assert rows_of(read_warehouse(spark, root).shots) == rows_of(read_warehouse(spark, whole).shots)


def test_of_two_loads_at_once_both_are_kept(spark, tmp_path, processed):
    root = str(tmp_path / "warehouse")
    with ThreadPoolExecutor(2) as pool:
        reports = list(pool.map(lambda part: pipeline.load_warehouse(spark, root, part).collect(), _halves(processed)))
    assert latest(spark, root).number == 2
    whole = str(tmp_path / "whole")
    pipeline.load_warehouse(spark, whole, processed)
    for table, df in read_warehouse(spark, whole).tables().items():
        assert rows_of(getattr(read_warehouse(spark, root), table)) == rows_of(df)
    inserted = Counter(r["outcome"] for report in reports for r in report if r["table"] == "teams")
    assert inserted == {"inserted": 1, "already_present": 1}


def test_a_version_is_published_once(spark, tmp_path):
    assert publish(spark, str(tmp_path), Version(1, {"shots": ["a"]}))
    assert not publish(spark, str(tmp_path), Version(1, {"shots": ["b"]}))
    assert latest(spark, str(tmp_path)).folders == {"shots": ["a"]}
    # Shared file systems get the marker by renaming.
    marker, files = warehouse.file_system(spark, str(tmp_path / "_commits" / "2.json"))
    assert warehouse._rename_new(spark, files, marker, "draft-1", '{"number": 2}')
    assert not warehouse._rename_new(spark, files, marker, "draft-2", '{"number": 3}')
    assert latest(spark, str(tmp_path)) == Version(2)


def test_every_kind_of_violation_is_counted(spark):
    rows = {
        "seasons": [
            {"season_id": 1, "season_name": "2023/24", "league": "L", "country": "C"},
            {"season_id": 2, "season_name": "2023/24", "league": "L", "country": None},
            {"season_id": None, "season_name": "x" * 11, "league": "L", "country": "C"},
        ],
        "teams": [{"team_id": 1, "team_name": "A"}, {"team_id": 2, "team_name": "B" * 101}],
        "players": [{"player_id": 1, "full_name": None}] * 3,
        "matches": [
            {"match_id": 1, "season_id": 1, "home_team_id": 1, "away_team_id": 9},
            {"match_id": 2, "season_id": 8, "home_team_id": 9, "away_team_id": 9},
        ],
        "shots": [
            {"shot_id": 1, "match_id": 1, "player_id": 1, "team_id": 1, "is_goal": True, "situation": "s" * 31},
            {"shot_id": 1, "match_id": 7, "player_id": 7, "team_id": None, "is_goal": True},
            {"shot_id": None, "match_id": 7, "player_id": 1, "team_id": 1, "is_goal": None},
        ],
        "team_match_stats": [
            {"match_id": 1, "team_id": 1, "h_a": "h"}, {"match_id": 1, "team_id": 1, "h_a": "away"},
            {"match_id": 1, "team_id": None, "h_a": "h"}, {"match_id": 2, "team_id": 1, "h_a": "a"},
        ],
    }
    wh = Warehouse(**{table: frame(spark, ddl, rows[table]) for table, ddl in TABLE_SCHEMAS.items()})
    audit = check_constraints(wh, {("shots", "xg_value"): 4})
    found = {f"{r['table']}.{r['constraint']}": r["violations"] for r in audit.collect()}
    assert len(found) == 61
    assert {rule: n for rule, n in found.items() if n} == {
        "seasons.primary_key": 1, "seasons.unique_season_league": 2, "seasons.not_null_country": 1, "seasons.max_length_season_name": 1,
        "teams.max_length_team_name": 1, "players.primary_key": 3, "players.not_null_full_name": 3,
        "matches.fk_season_id": 1, "matches.fk_home_team_id": 1, "matches.fk_away_team_id": 2,
        "shots.primary_key": 3, "shots.fk_match_id": 2, "shots.fk_player_id": 1, "shots.not_null_team_id": 1, "shots.not_null_xg_value": 3,
        "shots.not_null_is_goal": 1, "shots.max_length_situation": 1, "shots.precision_xg_value": 4,
        "team_match_stats.primary_key": 3, "team_match_stats.not_null_team_id": 1, "team_match_stats.max_length_h_a": 1,
    }
    # Shots are read once.
    assert audit._jdf.queryExecution().optimizedPlan().toString().count("shots.primary_key, rule") == 1


def test_the_audit_of_a_staged_load_reports_what_would_refuse_it(spark, tmp_path, processed):
    from pyspark.sql import functions as F

    long_text = processed.shots.withColumn("situation", F.when(F.col("shot_id") == F.lit(processed.shots.first()["shot_id"]), "s" * 31).otherwise(F.col("situation")))
    staged = pipeline.stage_load(spark, str(tmp_path), replace(processed, shots=long_text))
    assert [tuple(r) for r in staged.audit().filter("violations > 0").collect()] == [("shots", "max_length_situation", 1)]
    with pytest.raises(pipeline.ConstraintViolation):
        pipeline.publish_staged(spark, str(tmp_path), staged)
    assert latest(spark, str(tmp_path)).number == 0


def test_of_equal_team_history_entries_the_later_kick_off_counts(spark):
    """Neither entry has the fixture's kick-off; a later season or league doesn't outweigh a later kick-off."""
    matches = frame(spark, "match_id bigint, match_date timestamp_ntz, home_team_id bigint, away_team_id bigint", [
        {"match_id": 10, "match_date": ts("2024-05-12 15:00:00"), "home_team_id": 1, "away_team_id": 2},
    ])
    teams = frame(spark, "team_id bigint", [{"team_id": 1}, {"team_id": 2}])
    base = {"team_name": "1", "h_a": "h", "fetched_at": ts("2024-06-01"), "result": "w", "xGA": 0.5}
    stats = frame(spark, STAT_DDL, [
        {**base, "season": "2023", "league": "L", "match_date": ts("2024-05-12 18:00:00"), "xG": 1.0},
        {**base, "season": "2023", "league": "L", "match_date": ts("2024-05-12 18:00:00"), "xG": 1.5},
        {**base, "season": "2024", "league": "M", "match_date": ts("2024-05-12 12:00:00"), "xG": 9.0},
    ])
    empty = spark.createDataFrame([], warehouse.schema_of("team_match_stats"))
    assert [float(r["xg_for"]) for r in load.load_team_match_stats(empty, stats, matches, teams).table.collect()] == [1.5]


def test_stored_sums_follow_the_shots_and_spare_analyses_reading_them(spark, tmp_path, processed):
    root = str(tmp_path)
    for part in [*_halves(processed), processed]:
        pipeline.load_warehouse(spark, root, part)
    wh = read_warehouse(spark, root)
    assert len(latest(spark, root).folders["shots"]) == 2
    anew = replace(wh, totals=None)
    for name, build in (analyses.ANALYSES | views.VIEWS).items():
        found = build(wh)
        assert not [file for file in found.inputFiles() if "/shots/" in file], name
        assert found.dtypes == build(anew).dtypes, name
        assert rows_of(found) == rows_of(build(anew)), name
