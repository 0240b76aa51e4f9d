"""Loading: skip rules, latest-fetch choice, idempotent reloads and refused loads.

Team names, ids, dates and figures in the hand-built rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from helpers import SHOT_DDL, STAT_DDL, data_dir, frame, rows_of, ts
from pyspark.sql import functions as F

from xgscope.operators import load
from xgscope.plans import pipeline
from xgscope.sources.warehouse import current_version, read_warehouse, schema_of


def _empty(spark, table):
    return spark.createDataFrame([], schema_of(table))


def test_latest_per_key_keeps_latest_fetch_once(spark):
    df = frame(spark, "k bigint, v string, fetched_at timestamp_ntz", [
        {"k": 1, "v": "old", "fetched_at": ts("2024-01-01")},
        {"k": 1, "v": "new", "fetched_at": ts("2024-02-01")},
        {"k": 1, "v": "new", "fetched_at": ts("2024-02-01")},
        {"k": 2, "v": "only", "fetched_at": ts("2024-01-05")},
        {"k": 3, "v": None, "fetched_at": ts("2024-03-01")},
        {"k": 3, "v": "earlier", "fetched_at": ts("2024-01-01")},
    ])
    got = rows_of(load.latest_per_key(df, ["k"]))
    assert [(k, v) for k, v, _ in got] == [(1, "new"), (2, "only"), (3, None)]


def test_latest_per_key_sorts_no_rows_before_the_exchange(spark):
    df = frame(spark, "k bigint, v string, fetched_at timestamp_ntz", [{"k": 1, "v": "only", "fetched_at": ts("2024-01-01")}])
    plan = load.latest_per_key(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan.partition("Exchange")[2]


def test_shot_skip_reasons_in_order(spark):
    teams = frame(spark, "team_id bigint, team_name string", [
        {"team_id": 1, "team_name": "Alpha"}, {"team_id": 2, "team_name": "Beta"}, {"team_id": 3, "team_name": "Beta"},
    ])
    matches = frame(spark, "match_id bigint", [{"match_id": 10}])
    players = frame(spark, "player_id bigint", [{"player_id": 100}])
    base = {"match_id": 10, "player_id": 100, "home_team_name": "Alpha", "away_team_name": "Beta",
            "h_a": "h", "xg_value": 0.1, "is_goal": False, "fetched_at": ts("2024-01-01")}
    shots = frame(spark, SHOT_DDL, [
        {**base, "shot_id": 1},
        {**base, "shot_id": 2, "h_a": "a"},
        {**base, "shot_id": 3, "home_team_name": "Gamma"},
        {**base, "shot_id": 4, "xg_value": None},
        {**base, "shot_id": 5, "match_id": 11},
        {**base, "shot_id": 6, "player_id": 101},
        {**base, "shot_id": 7},
        {**base, "shot_id": 7, "xg_value": None, "fetched_at": ts("2024-02-01")},
        {**base, "shot_id": 8, "home_team_name": "Gamma", "player_id": 101},
        {**base, "shot_id": 9}, {**base, "shot_id": 9},
    ])
    result = load.load_shots(_empty(spark, "shots"), shots, teams, matches, players)
    outcomes = dict((r[0], (r[1], r[2])) for r in result.outcomes.collect())
    assert outcomes == {
        1: ("inserted", None), 2: ("inserted", None), 3: ("skipped", "no_team"), 4: ("skipped", "null_xg"),
        5: ("skipped", "no_match"), 6: ("skipped", "no_player"), 7: ("skipped", "null_xg"),
        8: ("skipped", "no_team"), 9: ("inserted", None),
    }
    table = {r["shot_id"]: r["team_id"] for r in result.table.collect()}
    assert table == {1: 1, 2: 3, 9: 1}


def test_team_history_rows_find_their_fixture(spark):
    matches = frame(spark, "match_id bigint, match_date timestamp_ntz, home_team_id bigint, away_team_id bigint", [
        {"match_id": 10, "match_date": ts("2023-08-12 15:00:00"), "home_team_id": 1, "away_team_id": 3},
        {"match_id": 11, "match_date": ts("2023-08-12 17:30:00"), "home_team_id": 1, "away_team_id": 2},
    ])
    teams = frame(spark, "team_id bigint", [{"team_id": 1}, {"team_id": 2}, {"team_id": 3}])
    fetch = ts("2024-01-01")
    base = {"season": "2023", "league": "L", "fetched_at": fetch, "xG": 1.0, "xGA": 0.5, "result": "w"}
    stats = frame(spark, STAT_DDL, [
        {**base, "team_name": "1", "h_a": "h", "match_date": ts("2023-08-12 17:30:00"), "xG": 2.0},
        {**base, "team_name": "1", "h_a": "h", "match_date": ts("2023-08-12 15:00:00"), "xG": 1.5},
        {**base, "team_name": "3", "h_a": "a", "match_date": ts("2023-08-12 15:00:00")},
        {**base, "team_name": "3", "h_a": "a", "match_date": ts("2023-08-12 15:00:00"),
         "fetched_at": ts("2023-12-01"), "xG": 9.0},
        {**base, "team_name": "01", "h_a": "h", "match_date": ts("2023-08-12 15:00:00")},
        {**base, "team_name": "1203x", "h_a": "h", "match_date": ts("2023-08-12 15:00:00")},
        {**base, "team_name": "2", "h_a": "a", "match_date": ts("2023-08-13 17:30:00")},
        {**base, "team_name": "2", "h_a": "h", "match_date": ts("2023-08-12 17:30:00")},
    ])
    result = load.load_team_match_stats(_empty(spark, "team_match_stats"), stats, matches, teams)
    got = {(r["match_id"], r["team_id"]): (r["stat_id"], float(r["xg_for"])) for r in result.table.collect()}
    assert got == {(10, 1): (20, 1.5), (10, 3): (21, 1.0)}
    report = {(r["outcome"], r["reason"]): r["count"] for r in result.outcomes.groupBy("outcome", "reason").count().collect()}
    assert report == {("inserted", None): 2, ("skipped", "no_team"): 2, ("skipped", "no_match"): 2}


def test_players_upsert_keeps_nationality(spark):
    existing = frame(spark, "player_id bigint, full_name string, position string, nationality string", [
        {"player_id": 1, "full_name": "Old", "position": "DF", "nationality": "Varnholt"},
        {"player_id": 2, "full_name": "Kept", "position": "MF", "nationality": None},
    ])
    latest = frame(spark, "player_id bigint, full_name string, position string", [
        {"player_id": 1, "full_name": "New", "position": None},
        {"player_id": 3, "full_name": "Fresh", "position": "FW"},
    ])
    result = load.load_players(existing, latest)
    assert rows_of(result.table) == [
        (1, "New", None, "Varnholt"), (2, "Kept", "MF", None), (3, "Fresh", "FW", None),
    ]
    assert sorted((r[0], r[1]) for r in result.outcomes.collect()) == [(1, "already_present"), (3, "inserted")]


@pytest.fixture(scope="module")
def odd_processed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("processed"))
    return pipeline.write_processed(spark, folder, pipeline.clean_feeds(pipeline.read_feeds(spark, data_dir("odd"))))


def test_reload_changes_nothing(spark, tmp_path, odd_processed):
    root = str(tmp_path / "warehouse")
    first = {(r[0], r[1], r[2]): r[3] for r in pipeline.load_warehouse(spark, root, odd_processed).collect()}
    before = {t: rows_of(df) for t, df in read_warehouse(spark, root).tables().items()}
    second = {(r[0], r[1], r[2]): r[3] for r in pipeline.load_warehouse(spark, root, odd_processed).collect()}
    after = {t: rows_of(df) for t, df in read_warehouse(spark, root).tables().items()}
    assert before == after
    assert all(outcome != "inserted" for _, outcome, _ in second)
    for table in ("seasons", "teams", "players", "matches", "shots", "team_match_stats"):
        assert sum(v for k, v in first.items() if k[0] == table) == sum(v for k, v in second.items() if k[0] == table)
    assert len(after["shots"]) == sum(v for k, v in first.items() if k[0] == "shots" and k[1] == "inserted")


def test_refused_load_keeps_the_old_warehouse(spark, tmp_path, odd_processed):
    root = str(tmp_path / "warehouse")
    pipeline.load_warehouse(spark, root, odd_processed)
    before = {t: rows_of(df) for t, df in read_warehouse(spark, root).tables().items()}
    too_long = frame(spark, "team_id bigint, team_name string, short_name string, country string, league string", [
        {"team_id": 987654, "team_name": "N" * 101, "short_name": "N", "country": "C", "league": "L"},
    ])
    bad = pipeline.Processed(**{**odd_processed.datasets(), "teams": odd_processed.teams.unionByName(too_long)})
    with pytest.raises(pipeline.ConstraintViolation, match="max_length_team_name"):
        pipeline.load_warehouse(spark, root, bad)
    assert current_version(spark, root) == 1
    assert {t: rows_of(df) for t, df in read_warehouse(spark, root).tables().items()} == before


def test_constraints_all_zero_on_a_load(spark, tmp_path, odd_processed):
    from xgscope.operators.constraints import check_constraints

    root = str(tmp_path / "warehouse")
    pipeline.load_warehouse(spark, root, odd_processed)
    audit = check_constraints(read_warehouse(spark, root), {})
    assert audit.count() == 61
    assert audit.filter(F.col("violations") != 0).count() == 0
