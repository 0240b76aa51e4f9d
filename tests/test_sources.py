"""Stage CSV round trips, per-season raw CSV reads and landed-payload flattening."""

from __future__ import annotations

import json
import os

import pytest
from helpers import data_dir, frame, rows_of, ts
from pyspark.sql import functions as F

from xgscope.operators import profile
from xgscope.operators.clean import clean_team_stats
from xgscope.sources import payloads

# Made-up text values for the test: separators, quotes, line breaks, accents, blanks.
ODD_TEXT = [
    'comma, inside', 'quote " inside', "apostrophe's", "line\nbreak", "  leading and trailing  ",
    "Søren Müller", "", None, "None", "back\\slash", "\t",
]


def test_team_history_flattening(spark):
    entry = {"h_a": "h", "xG": 1.25, "xGA": 0.5, "npxG": 1.25, "npxGA": 0.5, "npxGD": 0.75, "xpts": 2.1,
             "ppda": {"att": 300, "def": 25}, "ppda_allowed": {"att": 200}, "deep": 5, "deep_allowed": 3,
             "scored": 2, "missed": 0, "wins": 1, "draws": 0, "loses": 0, "pts": 3, "result": "w",
             "date": "2023-08-12 15:00:00"}
    # Made-up payloads for the test: one valid with an empty history, one cut off, one odd key.
    good = json.dumps({"101": {"id": "101", "title": "A", "history": [entry, {**entry, "h_a": "a"}]},
                       "102": {"id": "102", "title": "B", "history": []},
                       "1203x": {"id": "1203x", "title": "C", "history": [entry]}})
    landed = frame(spark, "league string, season string, fetched_at timestamp_ntz, payload string", [
        {"league": "L", "season": "2023", "fetched_at": ts("2024-01-01"), "payload": good},
        {"league": "L", "season": "2023", "fetched_at": ts("2024-01-02"), "payload": good[:40]},
    ])
    history = payloads.ingest_team_history(landed)
    got = sorted((r["team_name"], r["h_a"], r["ppda"]["def"], r["ppda_allowed"].get("def")) for r in history.collect())
    assert got == [("101", "a", "25", None), ("101", "h", "25", None), ("1203x", "h", "25", None)]
    cleaned = clean_team_stats(history).select("ppda_att", "ppda_def", "ppda_allowed_att", "ppda_allowed_def").distinct()
    assert [tuple(r) for r in cleaned.collect()] == [(300, 25, 200, 0)]


def test_shot_payloads_need_a_finished_match(spark):
    shot = {"id": 5, "minute": 10, "result": "Goal", "X": 0.9, "Y": 0.5, "xG": 0.4, "player": "P",
            "player_id": 7, "situation": "OpenPlay", "shotType": "Head", "player_assisted": None, "lastAction": "Cross"}
    landed = frame(spark, "match_id bigint, fetched_at timestamp_ntz, payload string", [
        {"match_id": 1, "fetched_at": ts("2024-01-01"), "payload": json.dumps({"h": [shot], "a": [{**shot, "id": 6}]})},
        {"match_id": 1, "fetched_at": ts("2024-01-02"), "payload": json.dumps({"h": [{**shot, "id": 8}]})},
        {"match_id": 2, "fetched_at": ts("2024-01-01"), "payload": json.dumps({"h": [{**shot, "id": 9}]})},
        {"match_id": 3, "fetched_at": ts("2024-01-01"), "payload": "{broken"},
    ])
    side = "struct<id:string,title:string,short_title:string>"
    matches = spark.createDataFrame([
        (1, True, "2023-08-12 15:00:00", ("11", "Home", "HOM"), ("12", "Away", "AWA"), ("2", "1"), "2023"),
        (2, False, "2023-08-13 15:00:00", ("11", "Home", "HOM"), ("13", "Other", "OTH"), (None, None), "2023"),
    ], f"id bigint, isResult boolean, datetime string, h {side}, a {side}, goals struct<h:string,a:string>, season string")
    got = payloads.ingest_shots_payload(landed, matches)
    assert sorted((r["id"], r["h_a"], r["h_team"], r["a_team"], r["h_goals"], r["a_goals"]) for r in got.collect()) == [
        (5, "h", "Home", "Away", 2, 1), (6, "a", "Home", "Away", 2, 1), (8, "h", "Home", "Away", 2, 1),
    ]


def test_stage_csv_query_restores_processed_shots(spark):

    from xgscope.plans import feed_queries

    feeds = data_dir("odd")
    assert rows_of(feed_queries.write_stage_csv(spark, feeds)) == rows_of(feed_queries.clean_shots(spark, feeds))


def test_player_lists_become_a_row_per_player(spark):
    player = {
        "id": 7, "player_name": "Åsa O'Dell", "games": 3, "time": 201, "xG": 1.25, "xA": 0.5, "npxG": 0.49, "xGChain": 2.0,
        "xGBuildup": 0.125, "position": "F S", "team_title": "Old FC,New FC",
    }
    payload = json.dumps([player, {**player, "id": 8, "position": None, "xG": None}])
    rows = spark.createDataFrame([("L", "2023", ts("2024-01-01"), payload)], "league string, season string, fetched_at timestamp_ntz, payload string")
    figures = (3, 201, 1.25, 0.5, 0.49, 2.0, 0.125)
    rest = ("Old FC,New FC", "2023", "L", ts("2024-01-01"))
    assert rows_of(payloads.ingest_players_payload(rows)) == [
        (7, "Åsa O'Dell", *figures, "F S", *rest), (8, "Åsa O'Dell", 3, 201, None, *figures[3:], None, *rest)
    ]


def test_column_profiles_count_rows_and_nulls(spark):
    rows = spark.createDataFrame([(1, "", None), (1, "", None), (None, None, float("nan"))], "`a.b` int, text string, x double")
    assert rows_of(profile.profile_columns(rows)) == [("a.b", "int", 3, 1), ("text", "string", 3, 1), ("x", "double", 3, 2)]


def test_payloads_of_one_file_are_dealt_out_before_they_are_parsed(spark):
    # Made up for the test: an empty history is enough to see the plan.
    landed = spark.createDataFrame([("L", "2023", None, "{}")], "league string, season string, fetched_at timestamp_ntz, payload string")
    plan = payloads.ingest_team_history(landed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("from_json") < plan.index("RepartitionByExpression")


def test_shot_payloads_meet_their_match_before_they_are_parsed(spark):
    # Made up for the test: one payload and one match are enough to see the plan.
    landed = spark.createDataFrame([(1, None, "{}")], "match_id bigint, fetched_at timestamp_ntz, payload string")
    side, goals = "struct<id:string,title:string,short_title:string>", "struct<h:string,a:string>"
    matches = spark.createDataFrame([], f"id bigint, isResult boolean, datetime string, h {side}, a {side}, goals {goals}, season string")
    shots = payloads.ingest_shots_payload(landed, matches.union(matches))
    plan = shots._jdf.queryExecution().analyzed().toString()
    assert plan.index("from_json") < plan.index("Join Inner")
